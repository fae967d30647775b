"""Approximate aggregates for dashboards over very large silver tables.

HyperLogLog++ sketches and quantile summaries merge map-side, so these never shuffle
raw lines or distinct values; each group ships a fixed-size sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import pounds, sum_pence

# Relative standard deviation of the distinct-count sketches (well inside a 5% bound).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10000
# Size of the stored distinct-count sketches: 2^14 buckets keep the relative error near 0.8%.
SKETCH_SIZE = 14
PERIODS = (7, 30, 90, 365)


def approx_customers_by_country_month(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per country and month: exact lines, estimated distinct customers (at least 1)."""
    return sales.groupBy("country", "sale_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.greatest(F.approx_count_distinct("customer_id_hash", rsd), F.lit(1)).cast("long").alias("customers_estimate"),
    )


def approx_monthly_invoices(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month: estimated distinct invoices with exact revenue and units."""
    return sales.groupBy("sale_month").agg(
        F.approx_count_distinct("invoice_no", rsd).cast("long").alias("invoices_estimate"),
        pounds(sum_pence(F.col("revenue"))).alias("revenue"),
        F.sum("quantity").alias("items_sold"),
    )


def approx_line_revenue_quantiles(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per month: line count and approximate 50th, 90th and 99th percentile line revenue."""
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    per_month = sales.groupBy("sale_month").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return per_month.select(
        "sale_month",
        "lines",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def daily_activity(sales: DataFrame) -> DataFrame:
    """One summary per day with lines: ``sale_date, pence``, and sketches of its customers and invoices.

    The sketches of several days can be merged, so any period is answered without its lines.
    """
    return sales.groupBy("sale_date").agg(
        sum_pence(F.col("revenue")).alias("pence"),
        F.hll_sketch_agg("customer_id_hash", SKETCH_SIZE).alias("customers"),
        F.hll_sketch_agg("invoice_no", SKETCH_SIZE).alias("invoices"),
    )


def rolling_activity(daily: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Customers, invoices and revenue of the days up to each day, for each length in ``periods``.

    Returns ``day, days, customers_estimate, invoices_estimate, revenue``. One customer or invoice on
    several days counts once. The window has one row per calendar day, so one task holds it.
    """
    number = F.datediff("sale_date", F.lit("1970-01-01").cast("date"))
    rows = []
    for days in periods:
        span = Window.orderBy(number).rangeBetween(1 - days, 0)
        distinct = lambda column: F.hll_sketch_estimate(F.hll_union_agg(column).over(span))
        rows.append(F.struct(F.lit(days).alias("days"), distinct("customers").alias("customers_estimate"), distinct("invoices").alias("invoices_estimate"), pounds(F.sum("pence").over(span)).alias("revenue")))
    return daily.select(F.col("sale_date").alias("day"), F.array(*rows).alias("periods")).select("day", F.inline("periods"))
