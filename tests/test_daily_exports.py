"""Merging daily exports: hand-written counts, stops, untouched months, and equality with cleaning everything."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cleaning
from ledgerline.plans import daily_exports
from ledgerline.plans.tables import SAMPLE_SALT, bronze_of
from ledgerline.schemas import BRONZE_SCHEMA, RAW_SCHEMA, SILVER_COLUMNS
from ledgerline.session import new_work_dir
from ledgerline.sources.exports import export_lines, parse_exports
from ledgerline.sources.files import read_table
from ledgerline.sources.lake import part_versions, read_batches, read_latest
from ledgerline.streaming.jobs import read_stream_silver

# Made-up history and files. Columns: InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country.
HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
HISTORY = [
    ("1", "10", "CUP", 2.0, "2011-01-05 10:00:00", 3.0, 7.0, "France", 6.0),
    ("2", "11", "BOX", 1.0, "2011-02-05 10:00:00", 5.0, 7.0, "France", 5.0),
]
FILES = [
    # Equal to a stored line; cheaper than a stored one, so it replaces that; a return; a field short; new in March.
    ("b.csv", HEADER + "1,10,CUP,2,2011-01-05 10:00:00,3,7,France\n2,11,BOX,1,2011-02-05 10:00:00,4.5,7,France\n"
              "C3,11,BOX,-1,2011-02-06 10:00:00,5,7,France\n4,12\n5,12,PEN,3,2011-03-01 09:00:00,1.1,8,Spain\n"),
    # The same new line from a smaller path, twice.
    ("a.csv", HEADER + "5,12,PEN,3,2011-03-01 09:00:00,1.1,8,Spain\n" * 2),
    ("empty.csv", ""), ("null.csv", None),
]
REPORT = [("a.csv", 2, 0, 0, 1, 1, 3.3), ("b.csv", 5, 1, 1, 1, 2, 4.5), ("empty.csv", 0, 0, 0, 0, 0, 0.0), ("null.csv", 0, 0, 0, 0, 0, 0.0)]


@pytest.fixture
def root(spark):
    folder = new_work_dir(spark, "daily-exports-test")
    daily_exports.start_layers(cleaning.bronze(spark.createDataFrame(HISTORY, RAW_SCHEMA)), folder, SAMPLE_SALT)
    return folder


def _files(spark, rows=FILES):
    return spark.createDataFrame(rows, "path string, text string")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _layers(spark, root):
    counts = [read_batches(spark, f"{root}/{name}", schema).count() for name, schema in (("bronze", BRONZE_SCHEMA), ("quarantine", "source_file string, record_no long"))]
    return *counts, read_latest(spark, f"{root}/gold/total_revenue").first()[0], _rows(read_stream_silver(spark, root).select("invoice_no", "unit_price"))


LAYERS = (2 + 6, 1, 6.0 + 4.5 + 3.3, [("1", 3.0), ("2", 4.5), ("5", 1.1)])


def test_every_record_is_accounted_for_once(spark, root):
    january = part_versions(spark, f"{root}/silver", ["2011-01"])
    assert _rows(daily_exports.merge_exports(_files(spark), root, SAMPLE_SALT)) == REPORT
    assert _layers(spark, root) == LAYERS
    assert part_versions(spark, f"{root}/silver", ["2011-01"]) == january
    parts = part_versions(spark, f"{root}/silver")
    assert _rows(daily_exports.merge_exports(_files(spark, FILES[::-1] + FILES), root, SAMPLE_SALT)) == REPORT
    assert _layers(spark, root) == LAYERS and part_versions(spark, f"{root}/silver") == parts


@pytest.mark.parametrize("step", ["upsert_batch", "_publish_gold", "exact_money_sum"])
def test_a_stopped_load_is_finished_by_the_next(spark, root, monkeypatch, step):
    def stop(*args, **named):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(daily_exports, step, stop)
        with pytest.raises(RuntimeError, match="stopped for the test"):
            daily_exports.merge_exports(_files(spark), root, SAMPLE_SALT)
    assert _rows(daily_exports.merge_exports(_files(spark), root, SAMPLE_SALT)) == REPORT
    assert _layers(spark, root) == LAYERS


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merging_equals_cleaning_everything(spark, folder):
    data_dir, root = os.path.join(os.environ["TEST_DATA_DIR"], folder), new_work_dir(spark, "daily-exports-test")
    files = read_table(spark, data_dir, "export_files").select("path", "text").unionByName(read_table(spark, data_dir, "resent_exports").select("path", "text"))
    daily_exports.start_layers(bronze_of(spark, data_dir), root, SAMPLE_SALT)
    report = daily_exports.merge_exports(files, root, SAMPLE_SALT)
    assert report.count() == files.select("path").distinct().count()
    assert report.where("records <> malformed + rejected + merged + duplicates").count() == 0
    good = export_lines(parse_exports(files.dropDuplicates(["path"]))).select(*BRONZE_SCHEMA.names)
    want = cleaning.silver(bronze_of(spark, data_dir).unionByName(good), SAMPLE_SALT)
    assert _rows(read_stream_silver(spark, root).select(*SILVER_COLUMNS)) == _rows(want.select(*SILVER_COLUMNS))
    assert report.agg(F.sum("records")).first()[0] == parse_exports(files.dropDuplicates(["path"])).count()


def test_only_stored_lines_of_the_same_days_are_compared(spark, root):
    plan = daily_exports.decide(_files(spark), root, SAMPLE_SALT)._jdf.queryExecution().optimizedPlan().toString()
    assert [line for line in plan.splitlines() if "Filter" in line and "unix_date(sale_date#" in line]
