"""Forecast of customers who buy again: hand-written periods, and better than simple forecasts on the sample tables."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np

from ledgerline.operators.repurchase import purchase_habits, repeat_purchases
from ledgerline.plans.tables import silver_of
from ledgerline.sources.lake import stored

SCHEMA = "customer_id_hash string, sale_date date"
LAST = date(2024, 12, 31)


def _sales(spark, ago):
    """Made-up sales, as days before the last one for each customer."""
    return spark.createDataFrame([(c, LAST - timedelta(days=d)) for c, days in ago.items() for d in days], SCHEMA)


def test_only_days_before_the_period_count_as_habits(spark):
    days = _sales(spark, {"a": [200, 91, 90, 89], "b": [89, 0], "c": [90], "d": [300, 0]})
    rows = {r["customer_id_hash"]: r for r in purchase_habits(days, LAST - timedelta(days=89)).collect()}
    assert {c: r["bought"] for c, r in rows.items()} == {"a": True, "c": False, "d": True}
    assert np.allclose(np.exp([rows["a"]["since_last"], rows["a"]["since_first"], rows["a"]["days_bought"]]), [1, 111, 3])
    assert np.isclose(np.expm1(rows["a"]["recent_days"]), 2)


def test_regular_customers_are_likelier_than_lapsed_ones(spark):
    ago = {f"regular{i}": range(i % 14, 400, 14) for i in range(30)} | {f"lapsed{i}": [300 + i, 310 + i] for i in range(30)} | {"new": [3, 3]}
    rows = {r["customer_id_hash"]: r for r in repeat_purchases(_sales(spark, ago)).collect()}
    assert len(rows) == 61 and rows["new"]["test_bought"] is None and rows["new"]["test_forecast"] is None
    for column in ("test_forecast", "next_forecast"):
        assert min(rows[f"regular{i}"][column] for i in range(30)) > 0.8 and max(rows[f"lapsed{i}"][column] for i in range(30)) < 0.2
    assert rows["regular1"]["test_bought"] and not rows["lapsed1"]["test_bought"]


def test_few_customers_or_none(spark):
    assert repeat_purchases(_sales(spark, {})).count() == 0
    assert [tuple(r) for r in repeat_purchases(_sales(spark, {"a": [0]})).collect()] == [("a", None, None, 0.5)]


def test_forecast_beats_a_constant_and_the_latest_purchase(spark, sf_mid):
    sales = stored(silver_of(spark, sf_mid).select("customer_id_hash", "sale_date"), "sales")
    days = sales.distinct().toPandas()
    start = days["sale_date"].max() - timedelta(days=89)
    before, known = days[days["sale_date"] < start], set(days[days["sale_date"] < start - timedelta(days=90)]["customer_id_hash"])
    constant = len(known & set(before[before["sale_date"] >= start - timedelta(days=90)]["customer_id_hash"])) / len(known)
    got = repeat_purchases(sales).toPandas()
    assert len(got) == days["customer_id_hash"].nunique() and got["next_forecast"].between(0, 1).all()
    tested = got.dropna()
    bought, forecast = tested["test_bought"].to_numpy(bool), tested["test_forecast"].to_numpy()
    latest = tested["customer_id_hash"].map(before.groupby("customer_id_hash")["sale_date"].max()).map(date.toordinal).to_numpy()
    ranked = lambda x: (np.sign(x[bought][:, None] - x[~bought]) + 1).mean()
    assert ((forecast - bought) ** 2).mean() < ((constant - bought) ** 2).mean()
    assert ranked(forecast) > ranked(latest)
