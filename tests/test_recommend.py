"""Recommendations on made-up purchases of customers with known tastes."""

from __future__ import annotations

import random

from ledgerline.operators import recommend

SCHEMA = "customer_id_hash string, stock_code string, invoice_no string"


def test_learns_tastes_and_beats_bestsellers(spark):
    """Each customer buys from one of four shelves, and everyone buys a few bestsellers; each holds back three later purchases."""
    pick = random.Random(3)
    shelves = [[f"{'abcd'[s]}{i:02}" for i in range(20)] for s in range(4)]
    before, later = [], {}
    for c in range(200):
        liked = pick.sample(shelves[c % 4], 11)
        later[f"c{c}"] = set(liked[8:])
        before += [(f"c{c}", p, f"{c}-{i}") for i, p in enumerate(liked[:8] + pick.sample(["top1", "top2", "top3", "top4"], 3))]
    got = recommend.recommend_products(spark.createDataFrame(before, SCHEMA), 5).toPandas()
    bought = {(c, p) for c, p, _ in before}
    assert not bought & set(zip(got.customer_id_hash, got.stock_code))
    assert got.groupby("customer_id_hash")["rank"].apply(sorted).map(lambda r: r == [1, 2, 3, 4, 5]).all()
    sold = {}
    for _, p, _ in before:
        sold[p] = sold.get(p, 0) + 1
    ranked = sorted(sold, key=lambda p: -sold[p])
    best = sum(len(later[c] & set([p for p in ranked if (c, p) not in bought][:5])) for c in later)
    hits = sum(p in later[c] for c, p in zip(got.customer_id_hash, got.stock_code))
    assert hits > 2 * best


def test_blocks_do_not_change_the_result(spark, monkeypatch):
    rows = [(f"c{c}", f"p{(c * 7 + i * i) % 23}", str(i)) for c in range(30) for i in range(6)]
    sales = spark.createDataFrame(rows, SCHEMA)
    whole = {tuple(r)[:3] for r in recommend.recommend_products(sales, 4).collect()}
    monkeypatch.setattr(recommend, "CUSTOMER_BLOCK_ROWS", 7)
    monkeypatch.setattr(recommend, "PRODUCT_BLOCK_ROWS", 5)
    assert {tuple(r)[:3] for r in recommend.recommend_products(sales, 4).collect()} == whole


def test_nothing_left_to_recommend(spark):
    rows = [("x", "a", "1"), ("x", "b", "1"), ("y", "a", "2")]
    got = recommend.recommend_products(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r)[:3] for r in got] == [("y", 1, "b")]
    assert recommend.recommend_products(spark.createDataFrame([], SCHEMA)).count() == 0
