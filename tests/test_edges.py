"""Edge cases of the cleaning rules, money, windows and caps, on small literal tables."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.operators import cleaning, insights, query, sales
from ledgerline.schemas import RAW_SCHEMA

SALT = "k"


def raw_rows(spark, rows):
    """Made-up export rows for the test; missing fields are filled with valid values."""
    base = dict(
        InvoiceNo="100", StockCode="51234", Description="MUG", Quantity=1.0, InvoiceDate="2011-01-01 12:00:00",
        UnitPrice=1.0, CustomerID=7.0, Country="France", Revenue=1.0,
    )
    full = [tuple({**base, **r}[c] for c in RAW_SCHEMA.fieldNames()) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def silver_of(spark, rows):
    return cleaning.silver(cleaning.bronze(raw_rows(spark, rows)), SALT)


def test_trim_keeps_tabs_and_empty_strings(spark):
    df = raw_rows(spark, [{"Description": "   "}, {"Description": "\tMUG "}])
    got = [r["Description"] for r in cleaning.bronze(df).collect()]
    assert got == ["", "\tMUG"]


def test_stock_code_parsing(spark):
    codes = ["80595.0", "007", "85123A", "12D", "12E3", "-5", "051234"]
    df = raw_rows(spark, [{"StockCode": c} for c in codes])
    got = [r["stock_code"] for r in cleaning.parse_export(cleaning.bronze(df)).collect()]
    assert got == ["80595", "7", None, None, None, "-5", "51234"]


def test_bad_dates_and_nan_become_null(spark):
    df = raw_rows(
        spark,
        [{"InvoiceDate": "31/12/2011 10:00"}, {"InvoiceDate": "2011-02-30 10:00:00"}, {"Quantity": float("nan")},
         {"UnitPrice": float("inf")}],
    )
    rows = cleaning.parse_export(cleaning.bronze(df)).collect()
    assert rows[0]["invoice_date"] is None and rows[1]["invoice_date"] is None
    assert rows[2]["quantity"] is None and rows[3]["unit_price"] is None
    assert silver_of(spark, [{"Quantity": float("nan")}]).count() == 0


def test_cancellation_prefix_is_case_sensitive(spark):
    df = silver_of(spark, [{"InvoiceNo": "C100"}, {"InvoiceNo": "c100"}, {"InvoiceNo": None}])
    assert [r["invoice_no"] for r in df.collect()] == ["c100"]


def test_description_and_source_revenue_may_be_missing(spark):
    assert silver_of(spark, [{"Description": None}, {"Revenue": None, "StockCode": "2"}]).count() == 2


def test_ranges_and_test_country(spark):
    rows = [{"Quantity": 0.0}, {"UnitPrice": 0.0, "StockCode": "2"}, {"UnitPrice": -0.01, "StockCode": "3"},
            {"Country": "  UTOPIA ", "StockCode": "4"}]
    got = silver_of(spark, rows).collect()
    assert [(r["stock_code"], r["unit_price"]) for r in got] == [("2", 0.0)]


def test_dedup_keeps_lowest_price_and_separates_customers(spark):
    rows = [{"UnitPrice": 3.0}, {"UnitPrice": 2.0}, {"CustomerID": 8.0}]
    got = {r["customer_id_hash"]: r["unit_price"] for r in silver_of(spark, rows).collect()}
    assert got == {hashlib.sha256(b"7k").hexdigest(): 2.0, hashlib.sha256(b"8k").hexdigest(): 1.0}


def test_hash_is_sha256_of_integer_text_and_salt(spark):
    got = silver_of(spark, [{"CustomerID": 7.0}]).first()["customer_id_hash"]
    assert got == hashlib.sha256(b"7k").hexdigest() and got.startswith("516e61e3")


def test_silver_refuses_without_salt(spark):
    with pytest.raises(ValueError):
        cleaning.silver(cleaning.bronze(raw_rows(spark, [{}])), "")


def test_revenue_rounds_half_up(spark):
    got = silver_of(spark, [{"UnitPrice": 1.005}, {"UnitPrice": 3.005, "Quantity": 3.0, "StockCode": "2"}]).collect()
    assert sorted(r["revenue"] for r in got) == [1.01, 9.02]


def test_invoice_in_two_months_counts_in_both(spark):
    rows = [{"InvoiceDate": "2011-01-31 23:00:00"}, {"InvoiceDate": "2011-02-01 01:00:00", "StockCode": "2"}]
    monthly = sales.monthly_sales(silver_of(spark, rows)).collect()
    assert [r["invoices_count"] for r in monthly] == [1, 1]


def test_monthly_stats_small_cases(spark):
    one = spark.createDataFrame([(dt.datetime(2011, 1, 1), 1, 5.0, 1.0)], "sale_month timestamp, invoices_count long, revenue double, items_sold double")
    assert sales.monthly_stats(one).first()["standard_deviation_monthly_revenue"] is None
    two = spark.createDataFrame(
        [(dt.datetime(2011, 1, 1), 1, 1.01, 1.0), (dt.datetime(2011, 2, 1), 1, 1.02, 1.0)],
        "sale_month timestamp, invoices_count long, revenue double, items_sold double",
    )
    assert sales.monthly_stats(two).first()["median_monthly_revenue"] == 1.02


def test_trailing_months_spans_seven(spark):
    rows = [{"InvoiceDate": f"2011-{m:02d}-15 10:00:00", "StockCode": str(m)} for m in range(1, 13)]
    got = sales.trailing_months(silver_of(spark, rows)).select("sale_month").distinct().count()
    assert got == 7


def test_top_ties_go_to_the_first_stock_code(spark):
    rows = [{"StockCode": c, "UnitPrice": 2.0} for c in ["30", "20", "10", "40"]]
    df = silver_of(spark, rows)
    assert [r["stock_code"] for r in sales.top_products(df, 3).collect()] == ["10", "20", "30"]
    per_month = sales.top_products_per_month(df, n=3).collect()
    assert [r["stock_code"] for r in per_month] == ["10", "20", "30"]


def test_rolling_mean_counts_rows_not_months(spark):
    rows = [
        {"InvoiceDate": "2011-01-10 10:00:00", "UnitPrice": 10.0, "Country": "Australia"},
        {"InvoiceDate": "2011-02-10 10:00:00", "UnitPrice": 20.0, "Country": "Australia", "StockCode": "2"},
        {"InvoiceDate": "2011-05-10 10:00:00", "UnitPrice": 60.0, "Country": "Australia", "StockCode": "3"},
        {"InvoiceDate": "2011-05-10 10:00:00", "UnitPrice": 60.0, "Country": "australia", "StockCode": "4"},
    ]
    got = [r["rolling_3m_avg_revenue"] for r in sales.rolling_revenue(silver_of(spark, rows)).collect()]
    assert got == [10.0, 15.0, 30.0]


@pytest.mark.parametrize("n,truncated", [(499, False), (500, False), (501, True)])
def test_cap_flags_only_above_the_limit(spark, n, truncated):
    df = spark.range(n).withColumnRenamed("id", "v")
    out = query.capped_result(df, [F.asc("v")], 500).collect()
    assert len(out) == min(n, 500) and all(r["truncated"] == truncated for r in out)
    assert [r["v"] for r in out] == list(range(min(n, 500)))


def test_unknown_metric_lists_the_valid_ids(spark):
    with pytest.raises(KeyError) as err:
        query.metric_frame({}, " total_revenue")
    for metric_id in query.METRIC_TABLES:
        assert metric_id in str(err.value)


def test_global_rank_matches_a_single_window(spark):
    from ledgerline.operators.ranking import global_row_number

    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("v"), F.col("id"))
    got = sorted((r["id"], r["rank"]) for r in global_row_number(df, [F.desc("v"), F.asc("id")], "rank", 5).collect())
    want = sorted((r["id"], i + 1) for i, r in enumerate(df.orderBy(F.desc("v"), F.asc("id")).collect()))
    assert got == want


def test_global_rank_has_no_gaps_on_many_rows(spark):
    from ledgerline.operators.ranking import global_row_number

    df = spark.range(0, 200_000, 1, 7).select(F.xxhash64("id").alias("v"), "id", F.repeat(F.lit("x"), 30).alias("note"))
    ranks = global_row_number(df, [F.desc("v"), F.asc("id")], "rank", 8)
    got = ranks.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(got) == (200_000, 1, 200_000)


def test_a_code_with_a_line_break_is_no_number(spark):
    from ledgerline.functions.parsing import integer_code

    codes = spark.createDataFrame([("51234",), ("51234.0",), ("51234\n",)], "c string")
    assert [r[0] for r in codes.select(integer_code(F.col("c"))).collect()] == ["51234", "51234", None]


def test_step_changes_flag_big_moves(spark):
    monthly = spark.createDataFrame(
        [(dt.datetime(2011, 1, 1), 1, 10.0, 1.0), (dt.datetime(2011, 3, 1), 1, 25.0, 1.0), (dt.datetime(2011, 4, 1), 1, 0.0, 1.0),
         (dt.datetime(2011, 5, 1), 1, 5.0, 1.0)],
        "sale_month timestamp, invoices_count long, revenue double, items_sold double",
    )
    got = [(r["ratio"], r["flagged"]) for r in insights.revenue_step_changes(monthly).orderBy("sale_month").collect()]
    assert got == [(None, False), (2.5, True), (0.0, True), (None, False)]


def test_half_up_quotient_is_exact(spark):
    from ledgerline.functions.money import half_up_quotient

    rows = [(5, 2), (-5, 2), (2, 635), (1, 3), (7, 0), (4999999, 1000000)]
    df = spark.createDataFrame(rows, "total long, n long")
    got = [r[0] for r in df.select(half_up_quotient(F.col("total"), F.col("n"), 0)).collect()]
    assert got == [3.0, -3.0, 0.0, 0.0, None, 5.0]
    got4 = [r[0] for r in df.select(half_up_quotient(F.col("total"), F.col("n"), 4)).collect()]
    assert got4[2] == 0.0031 and got4[0] == 2.5


def test_shares_round_once(spark):
    from ledgerline.functions.money import share_pct

    df = spark.createDataFrame([(2, 635), (1, 8)], "part long, whole long")
    assert [r[0] for r in df.select(share_pct(F.col("part"), F.col("whole"))).collect()] == [0.31, 12.5]


def test_each_filter_rule_drops_its_line(spark):
    rows = [{"InvoiceNo": "C1"}, {"StockCode": None}, {"Quantity": 0.0}, {"UnitPrice": -1.0}, {"Country": "Utopia"}, {}]
    parsed = cleaning.parse_export(cleaning.bronze(raw_rows(spark, rows)))
    assert cleaning.filtered_lines(parsed).count() == 1


def test_large_amounts_keep_their_revenue_or_fail(spark):
    lines = spark.createDataFrame([(3.0, 2.5), (2.0, 1e12), (1e13, 3.0), (float("nan"), 1.0), (None, 1.0)], "q double, p double")
    got = [r[0] for r in lines.select(money.line_revenue(F.col("q"), F.col("p"))).collect()]
    assert got == [7.5, 2e12, 3e13, None, None]
    total = lines.agg(money.pounds(money.sum_pence(money.line_revenue(F.col("q"), F.col("p"))))).first()[0]
    assert total == 32000000000007.5
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE|CAST_OVERFLOW"):
        spark.createDataFrame([(1e20,)], "amount double").select(money.to_pence(F.col("amount"))).collect()
