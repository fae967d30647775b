"""Visits: runs of one session's tool calls with less than 30 minutes between neighbours.

A visit is kept as one row: its first and last call and its counts. Such rows can be merged
in any order and any grouping and always give the same visits, so a stream needs the
rows only, never the calls behind them.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BREAK = timedelta(minutes=30)
LATE_AFTER = timedelta(hours=24)
VISIT_SCHEMA = "session_id string, visit_start timestamp, visit_end timestamp, calls long, failed long"


def is_late() -> Column:
    """Whether a call was logged more than 24 hours after it started; a call without a logging time is not late."""
    return F.coalesce(F.col("logged_at") > F.col("started_at") + F.lit(LATE_AFTER), F.lit(False))


def visit_pieces(calls: DataFrame) -> DataFrame:
    """Distinct calls as pieces of visits: one row per session and half hour of the clock.

    Calls within one half hour always belong together. Adding them up first leaves at most 48
    rows a day of a session that never rests.
    """
    half_hour = F.floor(F.unix_micros("started_at") / F.lit(BREAK // timedelta(microseconds=1)))
    return calls.groupBy("session_id", half_hour.alias("half_hour")).agg(
        F.min("started_at").alias("visit_start"), F.max("started_at").alias("visit_end"),
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("outcome").isin("error", "timeout")).alias("failed"),
    ).drop("half_hour")


def merge_visits(pieces: DataFrame) -> DataFrame:
    """Pieces of visits joined wherever less than 30 minutes lie between them."""
    order = Window.partitionBy("session_id").orderBy("visit_start", "visit_end")
    last = F.max("visit_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("visit_start") >= last + F.lit(BREAK), F.lit(True))
    numbered = pieces.withColumn("begins", begins.cast("int")).withColumn("visit", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("session_id", "visit").agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"),
        F.sum("calls").alias("calls"), F.sum("failed").alias("failed"),
    ).drop("visit")


def agent_visits(calls: DataFrame) -> DataFrame:
    """All visits in a complete log of ``calls``; repeated rows of a call count once, late calls don't count."""
    return merge_visits(visit_pieces(calls.dropDuplicates(["call_id"]).where(~is_late())))
