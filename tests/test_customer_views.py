"""Revenue phases, rolling activity and subtotals."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
from fractions import Fraction

import pytest

from ledgerline.operators import approx, phases
from ledgerline.plans import insights, sales
from ledgerline.plans.tables import silver_of
from oracle import assert_same, duck


def _every_split(values, shortest=3):
    n, mean = len(values), Fraction(sum(values), len(values))
    price = 2 * math.log(n) * float(sum((v - mean) ** 2 for v in values) / n)
    found = []
    for k in range(max(1, n // shortest)):
        for cuts in itertools.combinations(range(1, n), k):
            ends = [*cuts, n]
            parts = [values[a:b] for a, b in zip([0, *cuts], ends, strict=True)]
            if k and min(map(len, parts)) < shortest:
                continue
            cost = sum(sum((v - Fraction(sum(p), len(p))) ** 2 for v in p) for p in parts)
            found.append((round(float(cost) + len(parts) * price, 6), len(parts), ends))
    return min(found)[2]


def test_splits_equal_trying_every_one():
    rng = random.Random(8)
    for n in [*range(1, 13)] * 4:
        level, values = 100, []
        for _ in range(n):
            level = rng.choice([level, level, level, 400, 100, 900])
            values.append(level + rng.choice([0, 0, 5, -7]))
        assert phases.best_split(values) == _every_split(values), values
    assert phases.best_split([5] * 9) == [9] and phases.best_split([0, 0, 0, 9, 9, 9]) == [3, 6]


def test_phases_of_each_country(spark):
    month = lambda i: dt.datetime(2020 + i // 12, i % 12 + 1, 1)
    lines = [("A", month(i), 10.0 if i < 6 else 90.005) for i in range(12)] + [("B", month(3), 1.5), ("B", month(9), 2.0)]
    got = phases.revenue_phases(spark.createDataFrame(lines + lines[:1] * 0, "country string, sale_month timestamp, revenue double")).collect()
    assert sorted((r["country"], r["phase"], r["first_month"].month, r["last_month"].month, r["months"], r["mean_revenue"]) for r in got) == [
        ("A", 1, 1, 6, 6, 10.0), ("A", 2, 7, 12, 6, 90.01), ("B", 1, 4, 10, 2, 1.75)]


def test_rolling_counts_stay_close_to_exact(spark, sf_mid):
    got = {(r["day"], r["days"]): r for r in insights.rolling_active_customers(spark, sf_mid).collect()}
    lines = silver_of(spark, sf_mid).select("sale_date", "customer_id_hash", "invoice_no", "revenue").toPandas()
    by_day = {day: part for day, part in lines.groupby("sale_date")}
    assert {k[0] for k in got} == set(by_day) and len(got) == 4 * len(by_day)
    for day in list(by_day)[::15]:
        for days in approx.PERIODS:
            span = [part for other, part in by_day.items() if 0 <= (day - other).days < days]
            row = got[day, days]
            for column, estimate in (("customer_id_hash", "customers_estimate"), ("invoice_no", "invoices_estimate")):
                exact = len(set().union(*(part[column] for part in span)))
                assert abs(row[estimate] - exact) <= 0.05 * exact
            assert row["revenue"] == round(sum(part["revenue"].sum() for part in span), 2)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_subtotals_equal_their_own_aggregates(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(sales.sales_subtotals(spark, data_dir), duck(data_dir), sales.SALES_SUBTOTALS_SQL)
