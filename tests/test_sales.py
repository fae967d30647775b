"""Sales analyses against their DuckDB statements on the sample and odd tables."""

from __future__ import annotations

import pytest

from ledgerline.plans import sales
from oracle import assert_same, duck

ORDERED = {"monthly_sales", "best_months", "top_products_per_month", "rolling_revenue", "ranked_products"}

CASES = [
    "total_revenue",
    "product_totals",
    "top_products",
    "ranked_products",
    "monthly_sales",
    "monthly_stats",
    "best_months",
    "trailing_months",
    "monthly_product_revenue",
    "top_products_per_month",
    "country_monthly_revenue",
    "rolling_revenue",
    "rolling_revenue_by_country",
    "revenue_by_country",
    "purchase_profile",
    "lines_per_invoice",
    "clean_snapshot",
]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, name, folder):
    import os

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(sales, name)(spark, data_dir)
    sql = getattr(sales, name.upper() + "_SQL")
    assert_same(df, duck(data_dir), sql, ordered=name in ORDERED)
