"""Pairs of time spans that overlap, joined on equal keys rather than on a range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def starts_within(spans: DataFrame, points: DataFrame) -> DataFrame:
    """Each of ``spans`` (begin, end, ...) with each of ``points`` (at, ...) where begin <= at < end; all whole numbers.

    Spans are sorted by length into levels, each twice as long as the one before. A span meets
    two buckets of its level at most, however long it is; a point falls in one bucket of
    every level that occurs (a few dozen at most).
    """
    level = F.ceil(F.log2((F.col("end") - F.col("begin")).cast("double"))).cast("int")
    bucket = lambda at: F.expr(f"shiftright({at}, level)")
    levelled = spans.withColumn("level", F.greatest(level, F.lit(0)))
    levels = levelled.select("level").distinct().agg(F.collect_list("level")).scalar()
    dealt = levelled.withColumn("bucket", F.explode(F.sequence(bucket("begin"), bucket("end - 1"))))
    placed = points.withColumn("level", F.explode(levels)).withColumn("bucket", bucket("at"))
    return dealt.join(placed, ["level", "bucket"]).where("begin <= at and at < end").drop("level", "bucket")


def calls_during_timeouts(calls: DataFrame) -> DataFrame:
    """Every other call that ran while a call timed out: ``timeout_id, other_id, other_tool, overlap_us``.

    Of two calls that overlap, one starts while the other runs, or both start at once; each case is
    one join. Repeated log rows count once; calls without a positive duration are left out.
    """
    times = F.unix_micros("started_at").alias("begin"), F.unix_micros("ended_at").alias("end")
    once = calls.dropDuplicates(["call_id"]).select("call_id", "tool", "outcome", *times).where("end > begin")
    timed_out = once.where(F.col("outcome") == "timeout")
    name = lambda df, prefix, *columns: df.select(*(F.col(c).alias(a) for c, a in columns), F.col("call_id").alias(f"{prefix}_id"))
    other_later = starts_within(
        name(timed_out, "timeout", ("begin", "begin"), ("end", "end")),
        name(once, "other", ("begin", "at"), ("end", "until"), ("tool", "other_tool")))
    other_earlier = starts_within(
        name(once, "other", ("begin", "begin"), ("end", "end"), ("tool", "other_tool")),
        name(timed_out, "timeout", ("begin", "at"), ("end", "until"))).where("begin < at")
    both = other_later.where("timeout_id <> other_id").unionByName(other_earlier)
    return both.select("timeout_id", "other_id", "other_tool", (F.least("end", "until") - F.col("at")).alias("overlap_us"))
