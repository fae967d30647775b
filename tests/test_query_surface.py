"""Queries without a SQL statement: ad-hoc SQL, JSON export, sketches, bronze, reports."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import approx, query, reports, sales
from ledgerline.plans import medallion
from ledgerline.plans import query as query_plans
from ledgerline.plans.tables import SAMPLE_SALT, raw_of, silver_of
from ledgerline.sources.lake import latest_version
from oracle import duck


@pytest.fixture(scope="module")
def published(spark, sf_small):
    root = tempfile.mkdtemp(prefix="adhoc-")
    medallion.ingest_bronze(raw_of(spark, sf_small), root)
    medallion.clean_silver(spark, root, SAMPLE_SALT)
    medallion.publish_gold(spark, root, register_views=False)
    views = {"sales_clean": latest_version(spark, f"{root}/silver")}
    views.update({n: latest_version(spark, f"{root}/{n}") for n in query.QUERY_VIEWS if n != "sales_clean"})
    session = query.query_session(spark, views)
    allowed = set()
    for name in query.QUERY_VIEWS:
        allowed |= set(session.table(name).inputFiles())
    return session, allowed


TEXTS = {
    "count": ("SELECT count(*) AS n FROM sales_clean;", True, 1, False),
    "all": ("select * from sales_clean", True, 500, True),
    "limit3": ("SELECT * FROM monthly_sales ORDER BY sale_month LIMIT 3", True, 3, False),
    "limit1000": ("SELECT stock_code FROM top_products LIMIT 1000", True, 10, False),
    "with": ("WITH m AS (SELECT sale_month, sum(revenue) r FROM sales_clean GROUP BY 1) SELECT * FROM m", True, 25, False),
    "union": ("SELECT country FROM sales_clean UNION SELECT country FROM sales_clean", True, 13, False),
    "empty": ("   ", False, None, None),
    "ddl": ("DROP TABLE monthly_stats", False, None, None),
    "two": ("SELECT 1; DROP TABLE sales_clean", False, None, None),
    "unknown": ("SELECT * FROM customers", False, None, None),
    "typo": ("SELEC * FROM sales_clean", False, None, None),
    "files": ("SELECT * FROM parquet.`/tmp`", False, None, None),
    "schema": ("SELECT * FROM Public.Total_Revenue", True, 1, False),
    "comment": ("-- the months\nSELECT /* all */ count(*) FROM monthly_sales", True, 1, False),
    "constant": ("SELECT 1", True, 1, False),
    "brackets": ("SELECT 1) AS a, (SELECT 2", False, None, None),
    "subquery": ("SELECT (SELECT max(id) FROM other_table) FROM sales_clean", False, None, None),
    "java": ("SELECT reflect('java.lang.System', 'lineSeparator')", False, None, None),
    "insert": ("WITH a AS (SELECT 1) INSERT INTO other_table SELECT * FROM a", False, None, None),
    "column": ("SELECT no_such_column FROM sales_clean", True, None, None),
    "zero": ("SELECT 1 / (quantity - quantity) FROM sales_clean", True, None, None),
}


def test_adhoc_sql_accepts_queries_and_rejects_the_rest(spark, published):
    session, allowed = published
    other = tempfile.mkdtemp(prefix="other-") + "/table"
    spark.range(3).write.parquet(other)
    session.read.parquet(other).createOrReplaceTempView("other_table")
    summary, rows = query.run_queries(session, {k: v[0] for k, v in TEXTS.items()}, allowed)
    got = {r["text_id"]: (r["accepted"], r["row_count"], r["truncated"]) for r in summary.collect()}
    assert got == {k: v[1:] for k, v in TEXTS.items()}
    kept = {r["text_id"]: 0 for r in rows.collect()}
    assert set(kept) == {k for k, v in TEXTS.items() if v[2]}
    assert spark.catalog.tableExists("monthly_stats") is False or spark.table("monthly_stats").count() == 1


def test_adhoc_sql_plan_keeps_rows_per_question(spark, sf_small):
    out = query_plans.adhoc_sql(spark, sf_small).collect()
    log = spark.read.parquet(os.path.join(sf_small, "question_log.parquet"))
    assert len(out) == log.filter(F.col("sql_text").isNotNull()).select("question_id").distinct().count()
    assert all(r["row_count"] is None for r in out if not r["accepted"])


def test_rows_as_json_round_trip(spark, sf_small):
    monthly = sales.monthly_sales(silver_of(spark, sf_small))
    exported = query.rows_as_json(monthly).collect()
    by_month = {r["sale_month"]: r for r in monthly.collect()}
    for r in exported:
        obj = json.loads(r["json"])
        assert set(obj) == {"sale_month", "invoices_count", "revenue", "items_sold"}
        assert obj["sale_month"] == r["sale_month"].strftime("%Y-%m-%dT%H:%M:%S")
        row = by_month[r["sale_month"]]
        assert obj["revenue"] == row["revenue"] and obj["invoices_count"] == row["invoices_count"]
    nulls = spark.createDataFrame([(None, None, None, None)], "sale_month timestamp, invoices_count long, revenue double, items_sold double")
    assert json.loads(query.rows_as_json(nulls).first()["json"]) == dict.fromkeys(["sale_month", "invoices_count", "revenue", "items_sold"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sketches_stay_within_their_bounds(spark, folder):
    silver = silver_of(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    exact = {
        (r["country"], r["sale_month"]): r["n"]
        for r in silver.groupBy("country", "sale_month").agg(F.count_distinct("customer_id_hash").alias("n")).collect()
    }
    for r in approx.approx_customers_by_country_month(silver).collect():
        n = exact[(r["country"], r["sale_month"])]
        assert r["customers_estimate"] >= 1 and abs(r["customers_estimate"] - n) <= 0.05 * n
    invoices = {r["sale_month"]: r["invoices_count"] for r in sales.monthly_sales(silver).collect()}
    for r in approx.approx_monthly_invoices(silver).collect():
        assert abs(r["invoices_estimate"] - invoices[r["sale_month"]]) <= 0.05 * invoices[r["sale_month"]]
    values = {}
    for r in silver.select("sale_month", "revenue").collect():
        values.setdefault(r["sale_month"], []).append(r["revenue"])
    for r in approx.approx_line_revenue_quantiles(silver).collect():
        ordered = sorted(values[r["sale_month"]])
        n = len(ordered)
        assert r["lines"] == n
        for q, v in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


def test_bronze_round_trip_keeps_every_row(spark, sf_small):
    out = medallion.bronze_ingest(spark, sf_small)
    con = duck(sf_small)
    cols = ["InvoiceNo", "StockCode", "Description", "InvoiceDate", "Country"]
    sql = "SELECT " + ", ".join(f"trim({c}, ' ') AS {c}" for c in cols) + " FROM retail_lines"
    want = sorted(tuple("~" if x is None else x for x in row) for row in con.execute(sql).fetchall())
    got = sorted(tuple("~" if x is None else x for x in r) for r in out.select(*cols).collect())
    assert got == want
    assert out.select("ingested_at").distinct().count() == 1
    assert out.filter(F.isnan("Quantity")).count() == con.execute("SELECT count(*) FROM retail_lines WHERE isnan(Quantity)").fetchall()[0][0]


def test_reports_print_the_computed_figures(spark, sf_small):
    silver = silver_of(spark, sf_small)
    docs = {r["source"]: r["text"] for r in reports.report_documents(silver, sales.gold_frames(silver)).collect()}
    assert sorted(docs) == ["clean-table.md", "countries.md", "orders.md", "products.md", "sales-by-month.md"]
    total = sales.total_revenue(silver).first()["total_revenue"]
    assert f"£{total:,.2f}" in docs["sales-by-month.md"]
    top = sales.top_products(silver).first()["stock_code"]
    assert f"| 1 | {top} |" in docs["products.md"]
    assert all(text.count("\n## ") >= 1 for text in docs.values())
