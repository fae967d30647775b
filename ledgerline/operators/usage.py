"""Agent usage from the question log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def question_days(log: DataFrame) -> DataFrame:
    """Logged questions with their UTC day and route (``none`` when no tool ran)."""
    return log.select(
        "question_id",
        "session_id",
        F.to_date("asked_at").alias("day"),
        F.coalesce(F.col("route"), F.lit("none")).alias("route"),
        F.col("embedding").isNotNull().alias("has_vector"),
    )


def question_activity(log: DataFrame) -> DataFrame:
    """Per UTC day and route: distinct questions, distinct sessions and questions with a vector.

    Repeated log rows of a question are identical, so each question counts once.
    """
    once = question_days(log).dropDuplicates(["question_id"])
    return once.groupBy("day", "route").agg(
        F.count_distinct("question_id").alias("questions"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_if("has_vector").alias("with_vector"),
    )
