"""Jobs that write: restartable daily run, atomic index swap, refresh decisions, layouts, plans."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cleaning, sales
from ledgerline.plans import medallion, refresh
from ledgerline.plans.tables import SAMPLE_SALT, silver_of
from ledgerline.schemas import SILVER_COLUMNS, SILVER_SCHEMA
from ledgerline.session import SALT_CONF, SALT_VARIABLE
from ledgerline.sources.lake import latest_version, publish, read_latest


def _raw(spark, data_dir):
    return medallion.read_export(spark, os.path.join(data_dir, "retail_lines.parquet"), fmt="parquet")


def _null_safe(row):
    return tuple((x is None, str(x)) for x in row)


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=_null_safe)


def test_daily_run_restarts_without_duplicates(spark, sf_small):
    root = tempfile.mkdtemp(prefix="daily-")
    raw = _raw(spark, sf_small)
    medallion.ingest_bronze(raw, root, tag="run1")
    medallion.ingest_bronze(raw, root, tag="run1")
    counts = {r["layer"]: r["row_count"] for r in medallion.run_daily(spark, raw, root, SAMPLE_SALT, run_id="run1").collect()}
    assert counts["bronze"] == raw.count()
    assert counts["silver"] == silver_of(spark, sf_small).count()
    assert counts["total_revenue"] == 1 and counts["monthly_stats"] == 1
    again = {r["layer"]: r["row_count"] for r in medallion.run_daily(spark, raw, root, SAMPLE_SALT, run_id="run2").collect()}
    assert again == counts
    handed = []
    medallion.run_daily(spark, raw, root, SAMPLE_SALT, run_id="run3", on_gold=handed.append)
    assert handed == [root]


def test_gold_rerun_writes_identical_tables(spark, sf_small):
    root = tempfile.mkdtemp(prefix="gold-")
    medallion.ingest_bronze(_raw(spark, sf_small), root)
    medallion.clean_silver(spark, root, SAMPLE_SALT)
    first = medallion.publish_gold(spark, root)
    second = medallion.publish_gold(spark, root)
    for name in medallion.GOLD_TABLES:
        a, b = spark.read.parquet(first[name]), spark.read.parquet(second[name])
        assert _rows(a, a.columns) == _rows(b, b.columns)
    assert spark.table("monthly_sales").count() == spark.read.parquet(first["monthly_sales"]).count()


def test_stored_gold_is_checked_against_silver(spark, sf_small):
    root = medallion.up_to_gold(spark, sf_small, "reconcile")
    assert all(r["ok"] for r in medallion.reconcile_published(spark, root).collect())
    total = read_latest(spark, f"{root}/total_revenue")
    publish(total.select((F.col("total_revenue") + 1).alias("total_revenue")), f"{root}/total_revenue")
    ok = {r["check_name"]: r["ok"] for r in medallion.reconcile_published(spark, root).collect()}
    assert ok == {"total_vs_silver": False, "months_vs_total": False, "items_vs_silver": True}


def test_layers_need_a_salt(spark, sf_small, monkeypatch):
    monkeypatch.delenv(SALT_VARIABLE, raising=False)
    spark.conf.unset(SALT_CONF)
    try:
        with pytest.raises(ValueError, match="salt"):
            medallion.silver_clean(spark, sf_small)
        with pytest.raises(ValueError, match="salt"):
            silver_of(spark, sf_small)
    finally:
        spark.conf.set(SALT_CONF, SAMPLE_SALT)


def test_reports_read_the_stored_gold(spark, sf_small):
    root = medallion.up_to_gold(spark, sf_small, "refresh")
    assert refresh.refresh_published(spark, root).first()["reports"] == 5
    silver = read_latest(spark, f"{root}/silver", SILVER_SCHEMA)
    fresh = refresh.reports.report_documents(silver, sales.gold_frames(silver))
    stored = read_latest(spark, f"{root}/reports")
    assert _rows(stored, ["path", "text"]) == _rows(fresh, ["source", "text"])


def test_failed_validation_keeps_the_previous_version(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    first = publish(spark.range(3), root)

    def reject(df):
        raise ValueError("bad table")

    with pytest.raises(ValueError):
        publish(spark.range(5), root, validate=reject)
    assert latest_version(spark, root) == first


def test_empty_corpus_keeps_the_old_index(spark, sf_small):
    root = tempfile.mkdtemp(prefix="index-")
    docs = spark.read.parquet(os.path.join(sf_small, "report_docs.parquet"))
    first = refresh.build_index(docs, f"{root}/index")
    assert first is not None
    empty = spark.createDataFrame([("a.md", "   "), ("b.txt", "## x")], "path string, text string")
    assert refresh.build_index(empty, f"{root}/index") is None
    assert latest_version(spark, f"{root}/index") == first
    index = spark.read.parquet(first)
    assert index.select(F.size("embedding")).distinct().collect()[0][0] == 1536
    assert index.select("chunk_id").distinct().count() == index.count()


def test_refresh_runs_skips_and_obeys_flags(spark, sf_small):
    root = tempfile.mkdtemp(prefix="refresh-")
    silver = spark.read.parquet(publish(silver_of(spark, sf_small), f"{root}/silver"))
    first = refresh.refresh_run(spark, silver, root).first()
    assert first["changed"] and first["rebuilt"] and first["reports"] == 5 and first["chunks"] >= 5
    second = refresh.refresh_run(spark, silver, root).first()
    assert not second["changed"] and not second["rebuilt"] and second["chunks"] is None
    forced = refresh.refresh_run(spark, silver, root, force=True).first()
    assert forced["rebuilt"] and not forced["changed"]
    history = read_latest(spark, f"{root}/refresh_history")
    before = history.count()
    checked = refresh.refresh_run(spark, silver.limit(10), root, check_only=True).first()
    assert checked["changed"] and not checked["rebuilt"]
    assert read_latest(spark, f"{root}/refresh_history").count() == before


def test_silver_by_month_prunes_partitions(spark, sf_small):
    root = tempfile.mkdtemp(prefix="bymonth-")
    path = medallion.publish_silver_by_month(silver_of(spark, sf_small), root)
    months = {d for d in os.listdir(path) if d.startswith("sale_month=")}
    table = spark.read.schema(SILVER_SCHEMA).parquet(path)
    assert len(months) == table.select("sale_month").distinct().count()
    trailing = sales.trailing_months(table)
    trailing.collect()
    plan = _plan(trailing)
    assert "PartitionFilters: [isnotnull(sale_month" in plan and ">= Subquery" in plan
    assert _rows(table, SILVER_COLUMNS) == _rows(silver_of(spark, sf_small), SILVER_COLUMNS)


def test_merge_twice_equals_cleaning_at_once(spark, sf_small):
    root = tempfile.mkdtemp(prefix="merge-")
    raw = _raw(spark, sf_small)
    early = F.coalesce(F.col("InvoiceDate") < F.lit("2011-07"), F.lit(False))
    medallion.ingest_bronze(raw.filter(early), root)
    medallion.clean_silver(spark, root, SAMPLE_SALT)
    late = cleaning.bronze(raw.filter(~early))
    medallion.merge_load(spark, root, late, SAMPLE_SALT)
    once = read_latest(spark, f"{root}/silver", SILVER_SCHEMA)
    medallion.merge_load(spark, root, late, SAMPLE_SALT)
    twice = read_latest(spark, f"{root}/silver", SILVER_SCHEMA)
    want = _rows(silver_of(spark, sf_small), SILVER_COLUMNS)
    assert _rows(once, SILVER_COLUMNS) == want and _rows(twice, SILVER_COLUMNS) == want


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_use_partial_topk_and_group_limits(spark, sf_small):
    silver = silver_of(spark, sf_small)
    assert "TakeOrderedAndProject" in _plan(sales.top_products(silver))
    assert "WindowGroupLimit" in _plan(sales.top_products_per_month(silver))
    assert "Python" not in _plan(silver) and "ArrowEval" not in _plan(silver)
