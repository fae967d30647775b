"""Plans over all lines move each line about once, however many measures they compute."""

from __future__ import annotations

import datetime as dt
import re
import tracemalloc

import pandas as pd

from ledgerline.operators import cleaning, insights, keywords, recommend, retrieval, sales
from ledgerline.plans import medallion
from ledgerline.schemas import RAW_SCHEMA
from ledgerline.sources.lake import batch_tags, read_latest
from ledgerline.streaming import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_subtotals_count_distinct_values_without_copies_of_lines(spark):
    january, february = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [
        ("France", january, "1", "i1", "a"), ("France", february, "1", "i1", "a"), ("Spain", january, "1", "i1", "b"), ("Spain", february, "1", "i2", "a"),
        ("France", january, "2", "i1", "a"), ("Spain", january, "2", "i2", "b"), ("France", january, "1", "i3", "a"), ("France", january, "1", "i3", "a"),
    ]
    lines = spark.createDataFrame([(*r, 2.0, 1.5) for r in rows], "country string, sale_month timestamp, stock_code string, invoice_no string, customer_id_hash string, quantity double, revenue double")
    expected = {}
    for keep in range(8):
        for r in rows:
            key = tuple(value if keep >> i & 1 else None for i, value in enumerate(r[:3]))
            expected.setdefault(key, []).append(r)
    result = sales.sales_subtotals(lines)
    found = {tuple(r[:3]): tuple(r[3:]) for r in result.collect()}
    assert found == {k: (len(v), 2.0 * len(v), 1.5 * len(v), len({r[3] for r in v}), len({r[4] for r in v})) for k, v in expected.items()}
    assert not [x for x in plan(result).splitlines() if "Expand" in x and "stock_code#" in x and re.search("invoice(_no)?#", x)]


def test_texts_are_encoded_a_few_at_a_time(spark):
    texts = spark.range(3000, numPartitions=1).selectExpr("id", "CAST(id AS STRING) AS text")
    together = lambda some: [[len(some), float(t)] for t in some]
    rows = retrieval.embed_text(texts, "text", together, dim=2).collect()
    assert {r["id"]: r["embedding"][1] for r in rows} == {i: float(i) for i in range(3000)}
    assert max(r["embedding"][0] for r in rows) <= retrieval.ENCODE_ROWS


def test_search_reads_the_index_as_it_comes(spark):
    points = spark.range(1, 3001).selectExpr("id AS cid", "array(CAST(id AS FLOAT), 1F) AS vec")
    hits = retrieval.blocked_top_k(points.where("cid IN (1, 2)").withColumnRenamed("cid", "qid"), points, 2, exclude_self=True, query_block_rows=1, slice_rows=7)
    assert sorted((r["qid"], r["rank"], r["cid"]) for r in hits.collect()) == [(1, 1, 2), (1, 2, 3), (2, 1, 3), (2, 2, 4)]
    assert "CoGroup" not in plan(hits)


def test_small_files_that_wait_are_one_batch(spark, tmp_path):
    rows = spark.range(30).selectExpr("id AS question_id", "TIMESTAMP '2024-01-01 10:00:00' AS asked_at", "'s' AS session_id")
    rows.repartition(3).write.parquet(f"{tmp_path}/landing")
    jobs.run_question_activity(spark, f"{tmp_path}/landing", str(tmp_path), f"{tmp_path}/checkpoint")
    assert len(batch_tags(spark, f"{tmp_path}/questions")) == 1
    assert read_latest(spark, f"{tmp_path}/question_activity").first()["questions"] == 30


def test_customer_rankings_do_not_read_the_lines_again(spark):
    lines = spark.createDataFrame(
        [("a", dt.date(2024, 1, 1), "1", 2.0), ("a", dt.date(2024, 1, 3), "2", 1.0), ("b", dt.date(2024, 1, 2), "3", 5.0)],
        "customer_id_hash string, sale_date date, invoice_no string, revenue double")
    scores = insights.customer_rfm(lines)
    assert sorted(tuple(r)[:4] for r in scores.collect()) == [("a", 1, 2, 3.0), ("b", 2, 1, 5.0)]
    assert "invoice_no" not in plan(scores)


def test_word_search_scores_few_questions_at_a_time():
    asked = pd.DataFrame({"key": range(4096), "words": [["cup"]] * 4096})
    chunks = pd.DataFrame({"id": range(4096), "words": [["cup"]] * 4096, "weights": [[1.0]] * 4096})
    tracemalloc.start()
    found = keywords._best(2)(asked, chunks)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 8192 and set(found["id"]) == {0, 1}
    assert peak < 100 * 2**20


def test_lines_of_an_invoice_move_together_when_silver_is_cleaned(spark):
    row = lambda code, price: ("1", code, "cup", 1.0, "2024-01-01 10:00:00", price, 7.0, "France", 1.0)
    raw = spark.createDataFrame([row("2", 3.0), row("2", 1.0), row("3", 2.0)], RAW_SCHEMA)
    silver = cleaning.silver(cleaning.bronze(raw), "salt")
    assert sorted((r["stock_code"], r["unit_price"]) for r in silver.collect()) == [("2", 1.0), ("3", 2.0)]
    physical = silver._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"hashpartitioning\((\w+)#\w+, (\w+)#\w+, \d+\)", physical.partition("Initial Plan")[0]) == [("customer_id", "invoice_no")]


def test_new_months_are_written_once_and_stored_months_are_merged(spark, tmp_path, monkeypatch):
    merged = []
    merge = cleaning.merge_silver
    monkeypatch.setattr(cleaning, "merge_silver", lambda stored, new: merged.append((stored.count(), new.count())) or merge(stored, new))
    row = lambda code, month, price: ("1", code, "cup", 1.0, f"2024-{month}-01 10:00:00", price, 7.0, "France", 1.0)
    for tag, rows in (("a", [row("2", "01", 3.0), row("2", "02", 3.0)]), ("b", [row("2", "02", 1.0), row("3", "02", 2.0), row("2", "03", 5.0)])):
        incoming = cleaning.silver(cleaning.bronze(spark.createDataFrame(rows, RAW_SCHEMA)), "salt")
        jobs.upsert_batch(spark, str(tmp_path), incoming, tag)
    assert merged == [(1, 2)]
    stored = jobs.read_stream_silver(spark, str(tmp_path)).collect()
    assert sorted((r["sale_month"].month, r["stock_code"], r["unit_price"]) for r in stored) == [(1, "2", 3.0), (2, "2", 1.0), (2, "3", 2.0), (3, "2", 5.0)]
    assert sorted((r["sale_month"].month, r["revenue"]) for r in jobs.read_stream_monthly(spark, str(tmp_path)).collect()) == [(1, 3.0), (2, 3.0), (3, 5.0)]


def test_a_merge_compares_only_the_months_of_its_export(spark, tmp_path, monkeypatch):
    compared = []
    merge = cleaning.merge_silver
    monkeypatch.setattr(cleaning, "merge_silver", lambda stored, new: compared.append(stored.count()) or merge(stored, new))
    row = lambda code, month, price: ("1", code, "cup", 1.0, f"2024-{month}-01 10:00:00", price, 7.0, "France", 1.0)
    bronze = lambda *rows: cleaning.bronze(spark.createDataFrame(list(rows), RAW_SCHEMA))
    medallion.ingest_bronze(spark.createDataFrame([row("2", "01", 3.0), row("3", "01", 3.0), row("2", "02", 3.0)], RAW_SCHEMA), str(tmp_path))
    medallion.clean_silver(spark, str(tmp_path), "salt")
    medallion.merge_load(spark, str(tmp_path), bronze(row("2", "02", 1.0), row("2", "02", 2.0), row("2", "03", 5.0)), "salt")
    assert compared == [1]
    merged = read_latest(spark, f"{tmp_path}/silver").collect()
    assert sorted((r["sale_month"].month, r["stock_code"], r["unit_price"], r["revenue"]) for r in merged) == [(1, "2", 3.0, 3.0), (1, "3", 3.0, 3.0), (2, "2", 1.0, 1.0), (3, "2", 5.0, 5.0)]
    medallion.merge_load(spark, str(tmp_path), bronze(), "salt")
    assert compared == [1, 0] and read_latest(spark, f"{tmp_path}/silver").count() == 4


def test_purchases_are_counted_by_numbers(spark, monkeypatch):
    kept = []
    store = recommend.stored
    monkeypatch.setattr(recommend, "stored", lambda df, label: kept.append((label, plan(df))) or store(df, label))
    lines = [("a", "1", "i1"), ("a", "1", "i1"), ("a", "1", "i2"), ("a", "2", "i1"), ("b", "2", "i3")]
    found = recommend.recommend_products(spark.createDataFrame(lines, "customer_id_hash string, stock_code string, invoice_no string"))
    assert [tuple(r)[:3] for r in found.collect()] == [("b", 1, "1")]
    grouped = [line for _, text in kept for line in text.splitlines() if "Aggregate" in line and "invoice_no" in line]
    assert grouped and not [line for line in grouped if "customer_id_hash" in line]


def test_product_totals_do_not_sort_lines(spark):
    lines = spark.createDataFrame([("1", "cup", 2.0, 1.5), ("1", None, 1.0, 0.1), ("1", "mug", 1.0, 0.2), ("2", None, 1.0, None)], "stock_code string, description string, quantity double, revenue double")
    totals = sales.product_totals(lines)
    assert sorted(tuple(r) for r in totals.collect()) == [("1", "mug", 4.0, 1.8), ("2", None, 1.0, None)]
    below = totals._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0].rpartition("HashAggregate")[2]
    assert "Sort" not in below
