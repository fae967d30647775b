"""Quality audits and report analyses against their DuckDB statements."""

from __future__ import annotations

import os

import pytest

from ledgerline.plans import insights
from oracle import assert_same, duck
INSIGHTS = [
    "country_share",
    "revenue_step_changes",
    "partial_months",
    "phase_summary",
    "extreme_months",
    "volume_vs_value",
    "invoice_summary",
    "cancellation_summary",
    "net_revenue_after_returns",
    "customer_rfm",
    "customer_concentration",
    "returns_by_product",
    "country_month_share",
    "customer_retention",
    "first_purchase_cohorts",
    "product_month_growth",
]


def _check(spark, module, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(module, name)(spark, data_dir)
    assert_same(df, duck(data_dir), getattr(module, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", INSIGHTS)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_insights_match_sql(spark, name, folder):
    _check(spark, insights, name, folder)
