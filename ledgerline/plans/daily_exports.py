"""Merges newly arrived CSV exports into the stored layers and accounts for every record.

A load first decides about each record and stores these decisions as one batch. Every layer is
then brought up to date from that batch and remembers its tag. A load that stopped is
finished by the next one, from the same decisions, and no record is lost or counted twice.

Layers under one folder: ``bronze`` and ``quarantine`` as batches, ``silver`` with one part per
sale month, the gold tables under ``gold``, ``decisions``, and ``reports`` on the finished loads.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import exact_money_sum
from ledgerline.operators import cleaning
from ledgerline.operators.sales import gold_frames
from ledgerline.plans.tables import bronze_of
from ledgerline.schemas import BRONZE_SCHEMA, RAW_COLUMNS, SILVER_COLUMNS, SILVER_KEY, SILVER_SCHEMA
from ledgerline.session import new_work_dir, session_salt
from ledgerline.sources.exports import export_lines, parse_exports
from ledgerline.sources.files import read_table
from ledgerline.sources.lake import append_batch, batch_tags, publish, read_batches, stored
from ledgerline.streaming.jobs import month_label, read_stream_silver, upsert_batch

_BRONZE, _SILVER = (", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in schema) for schema in (BRONZE_SCHEMA, SILVER_SCHEMA))
# One row per record, and one with the decision "file" for each file, so that empty files count too.
DECISION_SCHEMA = f"source_file string, record_no long, decision string, line struct<{_BRONZE}>, sale struct<{_SILVER}>"
REPORT_SCHEMA = "source_file string, records long, malformed long, rejected long, merged long, duplicates long, revenue double"


def start_layers(bronze: DataFrame, root: str, salt: str) -> None:
    """Store the history that later exports are merged into."""
    spark = bronze.sparkSession
    append_batch(bronze, f"{root}/bronze", "history")
    upsert_batch(spark, root, cleaning.silver(read_batches(spark, f"{root}/bronze", BRONZE_SCHEMA), salt), "history", monthly=False)
    _publish_gold(spark, root, "history")


def _publish_gold(spark: SparkSession, root: str, tag: str) -> None:
    for name, table in gold_frames(read_stream_silver(spark, root)).items():
        publish(table, f"{root}/gold/{name}", tag=tag)


def decide(files: DataFrame, root: str, salt: str, at=None) -> DataFrame:
    """What becomes of each record of ``files (path, text)``: malformed, rejected, merged or duplicate.

    Of the lines with one key, stored ones included, the first in the survivor order is kept.
    Where that leaves several, a stored one stays, else the one from the smallest path and record number.
    """
    spark = files.sparkSession
    records = stored(parse_exports(files), "export-records")
    lines = export_lines(records, at or datetime.now(timezone.utc)).select(*RAW_COLUMNS, "record_no", F.struct(*BRONZE_SCHEMA.names).alias("line"))
    parsed = cleaning.cast_columns(cleaning.rename_columns(lines))
    passing = cleaning.hash_pii(parsed.where(cleaning.passes_filters()), salt)
    sales = stored(cleaning.calendar_columns(cleaning.add_line_revenue(passing)).select(*SILVER_COLUMNS, "record_no", "line"), "export-sales")

    # A key holds the invoice time, so stored lines from other days have none of the new keys.
    day = F.unix_date("sale_date")
    dates = sales.select(month_label(), day).distinct().collect()
    before = read_stream_silver(spark, root, sorted({r[0] for r in dates})).where(day.isin([r[1] for r in dates])).select(*cleaning.LINE_COLUMNS)
    ties = [F.col("line").isNotNull(), F.col("line.source_file"), F.col("record_no")]
    order = Window.partitionBy(*SILVER_KEY).orderBy(*cleaning.survivor_order(raw_ties=False), *ties)
    ranked = sales.unionByName(before, allowMissingColumns=True).withColumn("kept", F.row_number().over(order) == 1).where("line IS NOT NULL")

    row = lambda df, decision, line="line", sale=None: df.select(
        F.col("line.source_file" if line else "source_file").alias("source_file"), F.col("record_no").cast("long"),
        decision.alias("decision"), F.col(line) if line else F.lit(None).alias("line"), (F.lit(None) if sale is None else sale).alias("sale"))
    merged = row(ranked, F.when(F.col("kept"), "merged").otherwise("duplicate"), sale=F.when(F.col("kept"), F.struct(*SILVER_COLUMNS)))
    rejected = row(parsed.where(~cleaning.passes_filters()), F.lit("rejected"))
    malformed = row(records.where("not good"), F.lit("malformed"), line=None)
    listed = row(files.select(F.col("path").alias("source_file"), F.lit(None).alias("record_no")).distinct(), F.lit("file"), line=None)
    return merged.unionByName(rejected).unionByName(malformed).unionByName(listed)


def _apply(spark: SparkSession, root: str, tag: str) -> None:
    """Bring every layer up to date with the stored decisions of one load, and report on it."""
    decisions = spark.read.schema(DECISION_SCHEMA).parquet(f"{root}/decisions/batch-{tag}")
    append_batch(decisions.where("line IS NOT NULL").select("line.*"), f"{root}/bronze", tag)
    append_batch(decisions.where("decision = 'malformed'").select("source_file", "record_no"), f"{root}/quarantine", tag)
    upsert_batch(spark, root, decisions.where("decision = 'merged'").select("sale.*"), tag, monthly=False)
    _publish_gold(spark, root, tag)
    count = lambda name, decision: F.count_if(F.col("decision") == decision).alias(name)
    report = decisions.groupBy("source_file").agg(
        F.count_if(F.col("decision") != "file").alias("records"), count("malformed", "malformed"), count("rejected", "rejected"),
        count("merged", "merged"), count("duplicates", "duplicate"), F.coalesce(exact_money_sum(F.col("sale.revenue")), F.lit(0.0)).alias("revenue"))
    append_batch(report, f"{root}/reports", tag)


def merge_exports(files: DataFrame, root: str, salt: str, at=None) -> DataFrame:
    """Merge those of ``files (path, text)`` that were not loaded before; returns the report on each of ``files``.

    Only months that gain a line are rewritten. Files are known by their path, and
    a repeated path counts once; null and empty texts have no records. One load may run at a time.
    """
    spark = files.sparkSession
    for tag in sorted(batch_tags(spark, f"{root}/decisions") - batch_tags(spark, f"{root}/reports")):
        _apply(spark, root, tag)
    loaded = read_batches(spark, f"{root}/decisions", DECISION_SCHEMA).where("decision = 'file'")
    new = files.dropDuplicates(["path"]).join(loaded.select(F.col("source_file").alias("path")), "path", "left_anti")
    if not new.isEmpty():
        tag = uuid.uuid4().hex
        append_batch(decide(new, root, salt, at), f"{root}/decisions", tag)
        _apply(spark, root, tag)
    return read_batches(spark, f"{root}/reports", REPORT_SCHEMA).join(files.select(F.col("path").alias("source_file")), "source_file", "left_semi")


def merge_daily_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and resent export files merged into the layers of the history, with a report on each file."""
    root, salt = new_work_dir(spark, "daily-exports"), session_salt(spark)
    start_layers(bronze_of(spark, data_dir), root, salt)
    arrived = [read_table(spark, data_dir, name).select("path", "text") for name in ("export_files", "resent_exports")]
    return merge_exports(arrived[0].unionByName(arrived[1]), root, salt)
