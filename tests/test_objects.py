"""Export loading, business objects and erasure."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from ledgerline.operators.objects import business_objects
from ledgerline.plans import medallion, objects
from ledgerline.plans.tables import SAMPLE_SALT
from ledgerline.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from ledgerline.operators.cleaning import silver
from ledgerline.session import new_work_dir
from ledgerline.sources.files import read_table
from ledgerline.sources.lake import read_latest
from oracle import assert_same, duck


def test_exports_by_hand(spark):
    # Made-up files: a byte-order mark, other column orders, quoted breaks, bad records.
    files = [
        ("a.csv", '\ufeffStockCode,Extra,InvoiceNo,Quantity\r\n12,x," 1 ", +5 \r\n\r\n13,y\r\n14,,"",1e3\r\n'),
        ("b.csv", 'InvoiceNo,Description\n7,"say ""hi"", then\nleave"\n8,5" SIGN\n8,5" SIGN'),
        ("empty.csv", ""), ("null.csv", None), ("header.csv", "InvoiceNo\n"),
    ]
    root = new_work_dir(spark, "exports-test")
    got = objects.load_exports(spark.createDataFrame(files, "path string, text string"), root)
    rows = sorted(tuple(r) for r in got.select("source_file", "record_no", "InvoiceNo", "StockCode", "Description", "Quantity").collect())
    assert rows == [
        ("a.csv", 1, "1", "12", None, 5.0), ("a.csv", 3, None, "14", None, None),
        ("b.csv", 1, "7", None, 'say "hi", then\nleave', None), ("b.csv", 2, "8", None, '5" SIGN', None), ("b.csv", 3, "8", None, '5" SIGN', None),
    ]
    assert [tuple(r) for r in read_latest(spark, f"{root}/quarantine").collect()] == [("a.csv", 2)]


@pytest.mark.parametrize("name", ["publish_business_objects", "erase_customers"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(objects, name)(spark, data_dir), duck(data_dir), getattr(objects, name.upper() + "_SQL"))


def test_latest_line_decides(spark):
    columns = "customer_id_hash string, invoice_no string, stock_code string, description string, invoice_date string, quantity double, unit_price double, country string, revenue double"
    lines = [("c", "1", "p", "x", "2020-01-01", 1.0, 9.0, "A", 9.0), ("c", "2", "p", None, "2020-02-01", 1.0, 3.0, "C", 3.0), ("c", "2", "p", "w", "2020-02-01", 2.0, 2.0, "B", 4.0)]
    tables = business_objects(spark.createDataFrame(lines, columns).selectExpr("* except (invoice_date)", "cast(invoice_date as timestamp) invoice_date"))
    assert [tuple(r) for r in tables["customer"].collect()] == [("c", "B")]
    assert [tuple(r) for r in tables["product"].collect()] == [("p", "x", 2.0)]
    assert tables["transaction"].count() == 2


def test_objects_are_written_once_and_only_published_when_consistent(spark, tmp_path, monkeypatch):
    columns = "customer_id_hash string, invoice_no string, stock_code string, description string, invoice_date timestamp, quantity double, unit_price double, country string, revenue double"
    lines = spark.createDataFrame([("c", "1", "p", "x", datetime(2020, 1, 1), 1.0, 9.0, "A", 9.0)], columns)
    for name, table in business_objects(lines).items():
        below = table._jdf.queryExecution().executedPlan().toString().rpartition("HashAggregate")[2]
        assert name == "transaction_product" or "Sort" not in below, name
    written = []
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **b: written.append(path) or write(self, path, *a, **b))
    assert objects.publish_objects(lines, f"{tmp_path}/good").where("row_count = 1 AND unmatched = 0").count() == 4
    assert sum(path.startswith(f"{tmp_path}/good/transaction_product/") for path in written) == 1 and len(written) == 6
    monkeypatch.setattr(objects.objects, "repeated_keys", lambda tables: ["product"])
    with pytest.raises(ValueError, match="product"):
        objects.publish_objects(lines, f"{tmp_path}/bad")
    assert [os.listdir(f"{tmp_path}/bad/{name}") for name in business_objects(lines)] == [[]] * 4


def test_erased_customers_stay_away(spark, sf_small):
    root = medallion.up_to_gold(spark, sf_small, "erasure-test")
    medallion.quarantine_rejects(spark, root)
    requests = read_table(spark, sf_small, "erasure_requests")
    assert objects.erase(spark, root, requests, SAMPLE_SALT).where("bronze_lines > 0").count() > 0
    bronze, kept = read_latest(spark, f"{root}/bronze", BRONZE_SCHEMA), read_latest(spark, f"{root}/silver", SILVER_SCHEMA)
    gone = {r[0] for r in requests.select("customer_id").collect()} - {None}
    for table in (bronze, read_latest(spark, f"{root}/silver_rejects")):
        left = {r[0] for r in table.select("CustomerID").distinct().collect()}
        assert left and not gone & {int(c) for c in left if c is not None and c == c}
    again = silver(bronze, SAMPLE_SALT)
    assert again.exceptAll(kept).isEmpty() and kept.exceptAll(again).isEmpty()
    assert objects.erase(spark, root, requests, SAMPLE_SALT).where("bronze_lines + silver_lines + revenue > 0").isEmpty()
