"""The streaming jobs run over the table files of a folder, read as arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import overlaps, usage
from ledgerline.plans.sales import MONTHLY_SALES_SQL
from ledgerline.plans.tables import SALES_CLEAN_SQL
from ledgerline.schemas import BRONZE_SCHEMA
from ledgerline.session import new_work_dir, session_salt
from ledgerline.sources.files import read_table, table_path
from ledgerline.sources.lake import read_latest
from ledgerline.streaming import jobs


def streaming_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "bronze-stream")
    jobs.run_bronze_stream(spark, table_path(data_dir, "retail_lines"), f"{root}/bronze", f"{root}/checkpoint")
    return spark.read.schema(BRONZE_SCHEMA).parquet(f"{root}/bronze")


def streaming_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "silver-stream")
    jobs.run_silver_upsert(spark, table_path(data_dir, "retail_lines"), root, f"{root}/checkpoint", session_salt(spark))
    return jobs.read_stream_silver(spark, root)


def streaming_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "monthly-stream")
    jobs.run_silver_upsert(spark, table_path(data_dir, "retail_lines"), root, f"{root}/checkpoint", session_salt(spark))
    return jobs.read_stream_monthly(spark, root)


def streaming_question_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "question-stream")
    jobs.run_question_activity(spark, table_path(data_dir, "question_log"), root, f"{root}/checkpoint")
    return read_latest(spark, f"{root}/question_activity")


def streaming_agent_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long people stay with the agent, how much they ask and what fails, from the log as it arrives."""
    root = new_work_dir(spark, "visit-stream")
    jobs.run_agent_visits(spark, table_path(data_dir, "tool_calls"), root, f"{root}/checkpoint")
    return jobs.read_agent_visits(spark, root)


def question_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.question_activity(read_table(spark, data_dir, "question_log"))


def calls_during_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return overlaps.calls_during_timeouts(read_table(spark, data_dir, "tool_calls"))


QUESTION_ACTIVITY_SQL = """
WITH q AS (SELECT DISTINCT ON (question_id) * FROM question_log)
SELECT CAST(asked_at AT TIME ZONE 'UTC' AS DATE) AS day, coalesce(route, 'none') AS route,
       count(DISTINCT question_id) AS questions, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE embedding IS NOT NULL) AS with_vector
FROM q GROUP BY 1, 2"""
STREAMING_QUESTION_ACTIVITY_SQL = QUESTION_ACTIVITY_SQL
STREAMING_SILVER_UPSERT_SQL = SALES_CLEAN_SQL
STREAMING_MONTHLY_SALES_SQL = MONTHLY_SALES_SQL
CALLS_DURING_TIMEOUTS_SQL = """
WITH c AS (SELECT DISTINCT ON (call_id) * FROM tool_calls WHERE ended_at > started_at)
SELECT t.call_id AS timeout_id, o.call_id AS other_id, o.tool AS other_tool,
       epoch_us(least(t.ended_at, o.ended_at)) - epoch_us(greatest(t.started_at, o.started_at)) AS overlap_us
FROM c t JOIN c o ON t.outcome = 'timeout' AND o.call_id <> t.call_id AND o.started_at < t.ended_at AND t.started_at < o.ended_at"""

STREAMING_AGENT_VISITS_SQL = """
WITH c AS (SELECT DISTINCT ON (call_id) * FROM tool_calls),
t AS (SELECT *, lag(started_at) OVER (PARTITION BY session_id ORDER BY started_at) AS before FROM c
      WHERE logged_at IS NULL OR epoch_us(logged_at) - epoch_us(started_at) <= 86400000000),
v AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR epoch_us(started_at) - epoch_us(before) >= 1800000000)
                OVER (PARTITION BY session_id ORDER BY started_at) AS visit FROM t)
SELECT session_id, min(started_at) AS visit_start, max(started_at) AS visit_end, count(*) AS calls,
       count(*) FILTER (WHERE outcome IN ('error', 'timeout')) AS failed
FROM v GROUP BY session_id, visit"""
