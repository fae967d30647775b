"""The medallion jobs: land bronze, clean silver, publish gold, the daily run and merges.

Every layer is published as a whole new version (staging folder, then one rename), so
readers never see a half-written layer. A run carries a run id; each layer's version
is tagged with it, so a run stopped at any point and started again with the same id
skips the layers it already finished and rewrites the rest, ending equal to a run
that never stopped. Each layer is read back from Parquet before the next starts,
which also cuts the lineage between jobs.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import cleaning, quality, sales
from ledgerline.plans import refresh
from ledgerline.schemas import BRONZE_SCHEMA, RAW_SCHEMA, SILVER_SCHEMA
from ledgerline.session import new_work_dir, session_salt
from ledgerline.sources.files import csv_scan, read_table, table_path
from ledgerline.sources.jdbc import jdbc_overwrite
from ledgerline.sources.lake import publish, read_latest, stored
from ledgerline.plans.tables import SALES_CLEAN_CTE, SALES_CLEAN_SQL, silver_of

_log = logging.getLogger(__name__)

GOLD_TABLES = ("total_revenue", "top_products", "monthly_sales", "monthly_stats")
LAYERS = ("bronze", "silver") + GOLD_TABLES
MONTH_FILES = 16


def read_export(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """The raw export with its declared schema: CSV with a header row, or Parquet."""
    if fmt == "csv":
        return csv_scan(spark, path, RAW_SCHEMA)
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def _report_rows(spark: SparkSession, path: str, layer: str) -> str:
    """Log how many rows a published layer holds (Parquet footers only); returns ``path``."""
    _log.info("%s: %d rows written to %s", layer, spark.read.parquet(path).count(), path)
    return path


def ingest_bronze(raw: DataFrame, root: str, source_file: str = cleaning.DEFAULT_SOURCE_FILE, tag=None, at=None) -> str:
    """Land the export as a new bronze version, log its row count and return its path."""
    path = publish(cleaning.bronze(raw, source_file, at), f"{root}/bronze", tag=tag)
    return _report_rows(raw.sparkSession, path, "bronze")


def clean_silver(spark: SparkSession, root: str, salt: str, tag=None, jdbc: dict | None = None) -> str:
    """Clean the current bronze into a new silver version (and the warehouse copy).

    Logs the row count and returns the version's path.
    """
    if not salt:
        raise ValueError("silver needs a pseudonymisation salt")
    bronze = read_latest(spark, f"{root}/bronze", BRONZE_SCHEMA)
    path = publish(cleaning.silver(bronze, salt), f"{root}/silver", tag=tag)
    if jdbc:
        jdbc_overwrite(spark.read.parquet(path), jdbc["url"], "sales_clean", jdbc.get("options"))
    return _report_rows(spark, path, "silver")


def quarantine_rejects(spark: SparkSession, root: str, tag=None) -> str:
    """Publish the bronze lines that silver does not keep, with reasons, next to silver."""
    bronze = read_latest(spark, f"{root}/bronze", BRONZE_SCHEMA)
    path = publish(quality.silver_rejects(bronze), f"{root}/silver_rejects", tag=tag)
    return _report_rows(spark, path, "silver_rejects")


def reconcile_published(spark: SparkSession, root: str) -> DataFrame:
    """Compare the stored gold tables with the stored silver, so stale or damaged gold shows."""
    total, monthly = (read_latest(spark, f"{root}/{name}") for name in ("total_revenue", "monthly_sales"))
    return quality.reconcile_gold(read_latest(spark, f"{root}/silver", SILVER_SCHEMA), total, monthly)


def publish_gold(spark: SparkSession, root: str, tag=None, jdbc: dict | None = None, register_views: bool = True) -> dict[str, str]:
    """Build the four gold tables from the current silver and publish each.

    Silver is read back from its published version, so Parquet, the warehouse and the
    views all hold the same rows. Each table is registered as a temporary view.
    """
    silver = read_latest(spark, f"{root}/silver", SILVER_SCHEMA)
    paths = {}
    for name, df in sales.gold_frames(silver).items():
        paths[name] = publish(df, f"{root}/{name}", tag=tag)
        written = spark.read.parquet(paths[name])
        if jdbc:
            jdbc_overwrite(written, jdbc["url"], name, jdbc.get("options"))
        if register_views:
            written.createOrReplaceTempView(name)
    if register_views:
        silver.createOrReplaceTempView("sales_clean")
    return paths


def layer_counts(spark: SparkSession, root: str, layers=LAYERS) -> DataFrame:
    """Rows each published layer holds: ``layer, row_count`` (Parquet footers only)."""
    out = None
    for name in layers:
        part = read_latest(spark, f"{root}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
        part = part.select(F.lit(name).alias("layer"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def run_daily(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    salt: str,
    run_id: str | None = None,
    source_file: str = cleaning.DEFAULT_SOURCE_FILE,
    jdbc: dict | None = None,
    on_gold: Callable[[str], None] | None = None,
) -> DataFrame:
    """The daily full reload: bronze, then silver with its rejects, then gold, strictly in order.

    Restart with the same ``run_id`` to resume a stopped run. ``on_gold`` is called with
    the root once gold is published (the hand-off to the report refresh).
    """
    if not salt:
        raise ValueError("the daily run needs a pseudonymisation salt")
    run_id = run_id or uuid.uuid4().hex[:12]
    ingest_bronze(raw, root, source_file, tag=run_id)
    clean_silver(spark, root, salt, tag=run_id, jdbc=jdbc)
    quarantine_rejects(spark, root, tag=run_id)
    publish_gold(spark, root, tag=run_id, jdbc=jdbc)
    if on_gold is not None:
        on_gold(root)
    return layer_counts(spark, root)


def merge_load(spark: SparkSession, root: str, bronze_rows: DataFrame, salt: str, tag=None) -> str:
    """Upsert one more export into the stored silver by the dedup key (a new version).

    The key holds the invoice time, so only stored lines from months of the export are
    compared with it; the others go into the new version as they are.
    """
    before = read_latest(spark, f"{root}/silver", SILVER_SCHEMA)
    incoming = stored(cleaning.hashed_filtered_lines(bronze_rows, salt).select(*cleaning.LINE_COLUMNS), "incoming-lines")
    month = F.unix_seconds(F.date_trunc("month", "invoice_date"))
    touched = F.coalesce(month.isin([r[0] for r in incoming.select(month).distinct().collect()]), F.lit(False))
    merged = cleaning.merge_silver(before.where(touched), incoming)
    return publish(before.where(~touched).unionByName(merged), f"{root}/silver", tag=tag)


def publish_silver_by_month(silver: DataFrame, root: str, tag=None) -> str:
    """Publish silver with one partition per sale month, so month filters prune files.

    Rows are dealt by month and invoice slice first: a month gets at most ``MONTH_FILES``
    files, and a busy month is still written by several tasks.
    """
    dealt = silver.repartition("sale_month", F.pmod(F.xxhash64("invoice_no"), F.lit(MONTH_FILES)))
    return publish(dealt, f"{root}/silver_by_month", tag=tag, partition_by=["sale_month"])


# --------------------------------------------------------------------------- over a folder


def raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, table_path(data_dir, "retail_lines"), fmt="parquet")


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land ``retail_lines`` as bronze in a fresh work folder and read it back."""
    root = new_work_dir(spark, "bronze-ingest")
    return spark.read.parquet(ingest_bronze(raw_export(spark, data_dir), root))


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land bronze, clean it into silver and read the published silver back."""
    root = new_work_dir(spark, "silver-clean")
    ingest_bronze(raw_export(spark, data_dir), root)
    return spark.read.schema(SILVER_SCHEMA).parquet(clean_silver(spark, root, session_salt(spark)))


def up_to_gold(spark: SparkSession, data_dir: str, label: str) -> str:
    """Publish all layers of ``retail_lines`` in a fresh work folder; returns the folder."""
    root = new_work_dir(spark, label)
    ingest_bronze(raw_export(spark, data_dir), root)
    clean_silver(spark, root, session_salt(spark))
    publish_gold(spark, root)
    return root


def rag_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report-and-index refresh after a medallion run."""
    root = up_to_gold(spark, data_dir, "rag-refresh")
    seed = read_table(spark, data_dir, "refresh_history")
    return refresh.refresh_published(spark, root, seed).select("changed", "rebuilt", "reports", "chunks")


def refresh_if_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change decision against the saved states, rebuilding when it changed."""
    root = up_to_gold(spark, data_dir, "refresh")
    seed = read_table(spark, data_dir, "refresh_history")
    decided = ("row_count", "total_revenue", "previous_row_count", "previous_total_revenue", "changed", "rebuilt")
    return refresh.refresh_published(spark, root, seed).select(*decided)


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the layers up to gold and report the rows written per gold table."""
    root = up_to_gold(spark, data_dir, "gold-publish")
    return layer_counts(spark, root, GOLD_TABLES).withColumnRenamed("layer", "table_name")


def daily_medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily reload over ``retail_lines`` into a fresh work folder, reports and index included."""
    root = new_work_dir(spark, "daily-run")
    hand_off = lambda done: refresh.refresh_published(spark, done)
    return run_daily(spark, raw_export(spark, data_dir), root, session_salt(spark), on_gold=hand_off)


def silver_by_month_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver written partitioned by month and read back."""
    root = new_work_dir(spark, "silver-by-month")
    path = publish_silver_by_month(silver_of(spark, data_dir), root)
    return spark.read.schema(SILVER_SCHEMA).parquet(path).select(*[f.name for f in SILVER_SCHEMA.fields])


# DuckDB statements of the published results, for checking.
GOLD_PUBLISH_SQL = SALES_CLEAN_CTE + """
SELECT 'total_revenue' AS table_name, 1 AS row_count
UNION ALL SELECT 'top_products', (SELECT least(10, count(DISTINCT stock_code)) FROM sales_clean)
UNION ALL SELECT 'monthly_sales', (SELECT count(DISTINCT sale_month) FROM sales_clean)
UNION ALL SELECT 'monthly_stats', 1"""

DAILY_MEDALLION_RUN_SQL = SALES_CLEAN_CTE + """
SELECT 'bronze' AS layer, (SELECT count(*) FROM retail_lines) AS row_count
UNION ALL SELECT 'silver', (SELECT count(*) FROM sales_clean)
UNION ALL SELECT 'total_revenue', 1
UNION ALL SELECT 'top_products', (SELECT least(10, count(DISTINCT stock_code)) FROM sales_clean)
UNION ALL SELECT 'monthly_sales', (SELECT count(DISTINCT sale_month) FROM sales_clean)
UNION ALL SELECT 'monthly_stats', 1"""

SILVER_CLEAN_SQL = SALES_CLEAN_SQL
SILVER_BY_MONTH_LAYOUT_SQL = SALES_CLEAN_SQL

REFRESH_IF_CHANGED_SQL = SALES_CLEAN_CTE + """
, fp AS (
    SELECT count(*) AS row_count,
           coalesce(CAST(round(sum(CAST(revenue AS DECIMAL(18,2))), 2) AS DOUBLE), 0.0) AS total_revenue
    FROM sales_clean
), prev AS (SELECT row_count, total_revenue FROM refresh_history ORDER BY run_id DESC LIMIT 1)
SELECT fp.row_count, fp.total_revenue, prev.row_count AS previous_row_count,
       prev.total_revenue AS previous_total_revenue,
       (prev.row_count IS NULL OR fp.row_count <> prev.row_count OR fp.total_revenue <> prev.total_revenue) AS changed,
       (prev.row_count IS NULL OR fp.row_count <> prev.row_count OR fp.total_revenue <> prev.total_revenue) AS rebuilt
FROM fp LEFT JOIN prev ON true"""
