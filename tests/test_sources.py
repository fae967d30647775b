"""Sources and invariants: CSV quoting, Markdown folders, partition independence, totals."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ledgerline.operators import cleaning, sales
from ledgerline.operators import retrieval as ops
from ledgerline.plans.tables import SAMPLE_SALT, bronze_of, silver_of
from ledgerline.schemas import SILVER_COLUMNS, SILVER_KEY
from ledgerline.sources import files, lake


def test_csv_quoted_field_with_comma_and_doubled_quotes(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "export.csv")
    # A made-up two-line export for the test.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country,Revenue\n")
        fh.write('500001,51234,"MUG, ""LARGE""",2,2011-01-01 10:00:00,1.5,17.0,France,3.0\n')
    rows = files.csv_scan(spark, path).collect()
    assert len(rows) == 1 and rows[0]["Description"] == 'MUG, "LARGE"' and rows[0]["Quantity"] == 2.0


def test_markdown_folder_scan_reads_only_md_files(spark):
    folder = tempfile.mkdtemp(prefix="docs-")
    # Made-up report files for the test: one kept, two skipped by name.
    for name, text in [("a.md", "\ufeff# A\r\n## One\r\nx"), ("b.MD", "## B"), ("c.md.bak", "## C")]:
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    docs = files.markdown_scan(spark, folder).collect()
    assert [(d["source"], d["text"]) for d in docs] == [("a.md", "\ufeff# A\r\n## One\r\nx")]
    chunks = ops.chunk_markdown(files.markdown_scan(spark, folder)).collect()
    assert [c["section"] for c in chunks] == ["Introduction", "One"]


def test_silver_does_not_depend_on_input_partitioning(spark, sf_small):
    bronze = bronze_of(spark, sf_small)
    a = cleaning.silver(bronze, SAMPLE_SALT)
    b = cleaning.silver(bronze.repartition(13, "Country"), SAMPLE_SALT)
    assert sorted(map(tuple, a.select(*SILVER_COLUMNS).fillna("~").collect())) == sorted(
        map(tuple, b.select(*SILVER_COLUMNS).fillna("~").collect())
    )


def test_silver_keys_unique_and_no_raw_id(spark, sf_small):
    silver = silver_of(spark, sf_small)
    assert silver.count() == silver.select(*SILVER_KEY).distinct().count()
    assert "customer_id" not in silver.columns and "CustomerID" not in silver.columns


def test_country_and_month_revenues_add_up(spark, sf_small):
    silver = silver_of(spark, sf_small)
    total = sales.total_revenue(silver).first()["total_revenue"]
    by_country = sales.revenue_by_country(silver).agg(F.sum("revenue")).first()[0]
    by_month = sales.monthly_sales(silver).agg(F.sum("revenue")).first()[0]
    n = sales.revenue_by_country(silver).count()
    assert abs(by_country - total) <= 0.005 * n and abs(by_month - total) <= 0.005 * n * 10


def test_publish_tables_registers_views(spark):
    root = tempfile.mkdtemp(prefix="pub-")
    paths = lake.publish_tables({"numbers_for_test": spark.range(4)}, root)
    assert spark.table("numbers_for_test").count() == 4 and lake.latest_version(spark, f"{root}/numbers_for_test") == paths["numbers_for_test"]


def test_vector_top_k_and_text_search(spark):
    index = ops.embed_text(
        spark.createDataFrame(
            [(1, "a", "r.md", "Revenue", "monthly revenue trend"), (2, "b", "r.md", "Products", "top products by units")],
            "id long, chunk_id string, source string, section string, content string",
        ),
        "content",
    )
    asked = spark.createDataFrame([(9, "which products sell most units")], "question_id long, question string")
    hits = ops.search_text(index, asked, k=1).collect()
    assert [(h["question_id"], h["id"]) for h in hits] == [(9, 2)]
    q = index.select(F.col("id").alias("query_id"), "embedding")
    top = ops.vector_top_k(index, q, k=1).orderBy("query_id").collect()
    assert [(t["query_id"], t["id"], t["score"]) for t in top] == [(1, 1, 1.0), (2, 2, 1.0)]
