"""Named metrics, ad-hoc SQL, capped results and JSON export over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import query as ops
from ledgerline.operators import sales
from ledgerline.plans.medallion import ingest_bronze, clean_silver, publish_gold, read_export
from ledgerline.plans.tables import SALES_CLEAN_CTE, silver_of
from ledgerline.session import new_work_dir, session_salt
from ledgerline.sources.files import read_table, table_path
from ledgerline.sources.lake import latest_version


# Distinct SQL texts validated and run per Spark job, so the plan of one job stays small
# however many different texts the log holds.
TEXTS_PER_JOB = 200


def _one_per_question(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    log = read_table(spark, data_dir, "question_log").filter(F.col(column).isNotNull())
    return log.dropDuplicates(["question_id"]).select("question_id", column)


def named_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged metric request resolved against the catalog and the gold tables."""
    gold = sales.gold_frames(silver_of(spark, data_dir))
    catalog = read_table(spark, data_dir, "metric_catalog")
    return ops.resolve_metric_requests(_one_per_question(spark, data_dir, "metric_id"), catalog, gold)


def capped_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 500 clean lines in time order, flagged when more exist."""
    order = [F.asc(c) for c in ("invoice_date", "invoice_no", "stock_code", "customer_id_hash", "quantity")]
    return ops.capped_result(silver_of(spark, data_dir), order)


def rows_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rows_as_json(sales.monthly_sales(silver_of(spark, data_dir)))


def adhoc_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and run every logged SQL text against freshly published silver and gold.

    Distinct texts are run once each; the returned rows are kept, keyed by question,
    in the work folder next to the summary.
    """
    root = new_work_dir(spark, "adhoc-sql")
    ingest_bronze(read_export(spark, table_path(data_dir, "retail_lines"), fmt="parquet"), root)
    clean_silver(spark, root, session_salt(spark))
    publish_gold(spark, root, register_views=False)
    views = {"sales_clean": latest_version(spark, f"{root}/silver")}
    views.update({name: latest_version(spark, f"{root}/{name}") for name in ops.QUERY_VIEWS if name != "sales_clean"})
    session = ops.query_session(spark, views)
    allowed = set()
    for name in ops.QUERY_VIEWS:
        allowed |= set(session.table(name).inputFiles())

    asked = _one_per_question(spark, data_dir, "sql_text").withColumn("text_id", F.sha2(F.col("sql_text"), 256))
    texts = {r["text_id"]: r["sql_text"] for r in asked.select("text_id", "sql_text").distinct().collect()}
    keys = sorted(texts)
    for start in range(0, max(len(keys), 1), TEXTS_PER_JOB):
        chunk = {k: texts[k] for k in keys[start : start + TEXTS_PER_JOB]}
        summary, rows = ops.run_queries(session, chunk, allowed)
        summary.write.mode("append").parquet(f"{root}/adhoc_summary")
        rows.write.mode("append").parquet(f"{root}/adhoc_rows")
    verdicts = spark.read.parquet(f"{root}/adhoc_summary")
    returned = spark.read.parquet(f"{root}/adhoc_rows")
    asked.join(returned, "text_id").select("question_id", "row").write.parquet(f"{root}/adhoc_rows_by_question")
    return asked.join(verdicts, "text_id").select("question_id", "accepted", "row_count", "truncated")


# DuckDB statements of the same results, for checking.
CAPPED_RESULT_SQL = SALES_CLEAN_CTE + """
, top AS (
    SELECT * FROM sales_clean
    ORDER BY invoice_date, invoice_no, stock_code, customer_id_hash, quantity LIMIT 501
)
SELECT * EXCLUDE (n), (SELECT count(*) FROM top) > 500 AS truncated
FROM (SELECT *, row_number() OVER (ORDER BY invoice_date, invoice_no, stock_code, customer_id_hash, quantity) AS n
      FROM top)
WHERE n <= 500"""

NAMED_METRIC_SQL = SALES_CLEAN_CTE + """
, mc AS (SELECT metric_id FROM metric_catalog),
sizes AS (
    SELECT 'total_revenue' AS metric_id, 1 AS row_count
    UNION ALL SELECT 'top_products_by_quantity', (SELECT least(10, count(DISTINCT stock_code)) FROM sales_clean)
    UNION ALL SELECT 'monthly_revenue_trend', (SELECT count(DISTINCT sale_month) FROM sales_clean)
    UNION ALL SELECT 'monthly_revenue_summary', 1
),
known AS (SELECT sizes.* FROM sizes JOIN mc USING (metric_id)),
q AS (SELECT DISTINCT ON (question_id) question_id, metric_id FROM question_log WHERE metric_id IS NOT NULL)
SELECT q.question_id, q.metric_id, known.metric_id IS NOT NULL AS known, CAST(known.row_count AS INTEGER) AS row_count,
       CASE WHEN known.metric_id IS NULL THEN 'unknown metric ''' || q.metric_id || '''; valid ids: '
            || (SELECT string_agg(metric_id, ', ' ORDER BY metric_id) FROM mc) END AS error
FROM q LEFT JOIN known ON q.metric_id = known.metric_id"""
