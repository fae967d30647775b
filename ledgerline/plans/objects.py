"""Jobs that load exports, publish the business objects and erase customers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import exact_money_sum
from ledgerline.functions.parsing import whole_number
from ledgerline.operators import objects
from ledgerline.operators.cleaning import hash_pii
from ledgerline.plans import medallion
from ledgerline.plans.tables import SALES_CLEAN_CTE, silver_of
from ledgerline.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from ledgerline.session import new_work_dir, session_salt
from ledgerline.sources.exports import export_lines, parse_exports
from ledgerline.sources.files import read_table
from ledgerline.sources.lake import discard_staged, latest_version, publish, publish_staged, read_latest, stage, stored

_log = logging.getLogger(__name__)


def load_exports(files: DataFrame, root: str, at=None) -> DataFrame:
    """Publish the good records of ``files`` as bronze and the bad ones as quarantine.

    The files are parsed once, into a work table that both are written from. Logs the
    rows of each table and returns the new bronze.
    """
    spark = files.sparkSession
    work = new_work_dir(spark, "export-records")
    parse_exports(files).write.parquet(work)
    records = spark.read.parquet(work)
    quarantine = publish(records.where("not good").select("source_file", "record_no"), f"{root}/quarantine")
    bronze = spark.read.parquet(publish(export_lines(records, at), f"{root}/bronze"))
    _log.info("%d records written to bronze, %d to quarantine", bronze.count(), spark.read.parquet(quarantine).count())
    return bronze


def publish_objects(sales: DataFrame, root: str) -> DataFrame:
    """Publish the four business objects under ``root`` and report their rows.

    They are staged and checked first; with a repeated key or an unresolved reference
    nothing is published.
    """
    spark, lines = sales.sparkSession, stored(sales, "object-lines")
    paths = {name: stage(table, f"{root}/{name}") for name, table in objects.business_objects(lines).items()}
    staged = {name: spark.read.parquet(path) for name, path in paths.items()}
    repeated = objects.repeated_keys(staged)
    counts = stored(objects.object_counts(staged), "object-counts")
    if repeated or not counts.where("unmatched > 0").isEmpty():
        for path in paths.values():
            discard_staged(spark, path)
        raise ValueError(f"business objects are inconsistent; repeated keys in: {repeated}")
    for name, path in paths.items():
        publish_staged(spark, path, f"{root}/{name}")
    return counts


def erase(spark: SparkSession, root: str, requests: DataFrame, salt: str) -> DataFrame:
    """Remove every line of the requested customers from bronze, the quarantined rejects, silver and gold.

    A run that was stopped can be repeated; lines already gone count 0 then.
    Returns each request with what its customer had before; the report holds no customer
    id. The new versions no longer hold these customers. Older versions still do until
    the deployment's retention removes them, which must follow an erasure.
    """
    work = new_work_dir(spark, "erasure")
    bronze, silver = read_latest(spark, f"{root}/bronze", BRONZE_SCHEMA), read_latest(spark, f"{root}/silver", SILVER_SCHEMA)
    wanted = hash_pii(requests.select("customer_id", F.col("customer_id").alias("id")).where("id is not null").distinct(), salt)
    numbered = bronze.withColumn("id", whole_number(F.col("CustomerID")))
    in_bronze = numbered.join(wanted, "id", "left_semi").groupBy("id").agg(F.count(F.lit(1)).alias("bronze_lines"))
    in_silver = silver.join(wanted, "customer_id_hash", "left_semi").groupBy("customer_id_hash").agg(F.count(F.lit(1)).alias("silver_lines"), exact_money_sum(F.col("revenue")).alias("revenue"))
    found = wanted.join(in_bronze, "id", "left").join(in_silver, "customer_id_hash", "left")
    report = requests.select("request_id", F.col("customer_id").alias("id")).join(found, "id", "left")
    report.select("request_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("bronze_lines", "silver_lines", "revenue"))).write.parquet(work)
    raw = {"bronze": bronze}
    if latest_version(spark, f"{root}/silver_rejects"):
        raw["silver_rejects"] = read_latest(spark, f"{root}/silver_rejects")
    for name, table in raw.items():
        number = whole_number(F.col("CustomerID"))
        publish(table.withColumn("id", number).join(wanted, "id", "left_anti").select(*table.columns), f"{root}/{name}")
    publish(silver.join(wanted, "customer_id_hash", "left_anti").select(*silver.columns), f"{root}/silver")
    medallion.publish_gold(spark, root)
    return spark.read.parquet(work)


def ingest_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_exports(read_table(spark, data_dir, "export_files"), new_work_dir(spark, "exports"))


def publish_business_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_objects(silver_of(spark, data_dir), new_work_dir(spark, "business-objects"))


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    root = medallion.up_to_gold(spark, data_dir, "erase-customers")
    return erase(spark, root, read_table(spark, data_dir, "erasure_requests"), session_salt(spark))


PUBLISH_BUSINESS_OBJECTS_SQL = SALES_CLEAN_CTE + """
SELECT 'customer' AS table_name, count(DISTINCT customer_id_hash) AS row_count, 0 AS unmatched FROM sales_clean
UNION ALL SELECT 'transaction', count(DISTINCT (customer_id_hash, invoice_no)), 0 FROM sales_clean
UNION ALL SELECT 'product', count(DISTINCT stock_code), 0 FROM sales_clean
UNION ALL SELECT 'transaction_product', count(*), 0 FROM sales_clean"""

ERASE_CUSTOMERS_SQL = SALES_CLEAN_CTE + """
, b AS (SELECT customer_id, count(*) AS n FROM parsed GROUP BY 1),
s AS (SELECT customer_id_hash, count(*) AS n, CAST(sum(CAST(revenue AS DECIMAL(18,2))) AS DOUBLE) AS revenue
      FROM sales_clean GROUP BY 1)
SELECT request_id, coalesce(b.n, 0) AS bronze_lines, coalesce(s.n, 0) AS silver_lines, coalesce(s.revenue, 0) AS revenue
FROM erasure_requests r LEFT JOIN b USING (customer_id)
LEFT JOIN s ON s.customer_id_hash = sha256(CAST(r.customer_id AS VARCHAR) || 'fixture-salt')"""
