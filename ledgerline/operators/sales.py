"""Revenue, product and month aggregates over silver, the gold tables and their windows.

Money is summed as whole pence (partial aggregation before the shuffle, exact), then
rounded once. Windows run over aggregated rows, partitioned wherever a key exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import (
    half_up_quotient,
    mean_half_up,
    median_half_up,
    pounds,
    stddev_half_up,
    sum_pence,
    to_pence,
)

DEFAULT_COUNTRY = "Australia"


def total_revenue(sales: DataFrame) -> DataFrame:
    """One row: total revenue of all clean lines (null on no lines)."""
    return sales.agg(pounds(sum_pence(F.col("revenue"))).alias("total_revenue"))


def product_totals(sales: DataFrame) -> DataFrame:
    """Per stock code: greatest description, units and revenue.

    Lines are added up per description first: the greatest text of a group is only found
    by sorting, which then sees a few rows per product instead of all lines.
    """
    described = sales.groupBy("stock_code", "description").agg(F.sum("quantity").alias("quantity"), sum_pence(F.col("revenue")).alias("pence"))
    return described.groupBy("stock_code").agg(
        F.max("description").alias("description"),
        F.sum("quantity").alias("total_quantity"),
        pounds(F.sum("pence")).alias("total_revenue"),
    )


def top_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with most units, then most revenue, then by stock code."""
    return product_totals(sales).orderBy(
        F.desc("total_quantity"), F.desc("total_revenue"), F.asc("stock_code")
    ).limit(k)


def ranked_products(top: DataFrame) -> DataFrame:
    """Number the top products from 1 in their order (a window over at most ``k`` rows)."""
    order = Window.orderBy(F.desc("total_quantity"), F.desc("total_revenue"), F.asc("stock_code"))
    return top.select(
        F.row_number().over(order).alias("rank"),
        "stock_code",
        "description",
        "total_quantity",
        "total_revenue",
    )


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Per calendar month with lines: distinct invoices, revenue and units, in month order."""
    return (
        sales.groupBy("sale_month")
        .agg(
            F.count_distinct("invoice_no").alias("invoices_count"),
            pounds(sum_pence(F.col("revenue"))).alias("revenue"),
            F.sum("quantity").alias("items_sold"),
        )
        .orderBy("sale_month")
    )


def monthly_trend(monthly: DataFrame) -> DataFrame:
    """Months in time order."""
    return monthly.orderBy("sale_month")


def monthly_stats(monthly: DataFrame) -> DataFrame:
    """Mean, median, peak, low and sample deviation of the rounded monthly revenues."""
    cents = to_pence(F.col("revenue"))
    return monthly.agg(
        mean_half_up(cents).alias("avg_monthly_revenue"),
        median_half_up(cents).alias("median_monthly_revenue"),
        pounds(F.max(cents)).alias("peak_monthly_revenue"),
        pounds(F.min(cents)).alias("lowest_monthly_revenue"),
        stddev_half_up(cents).alias("standard_deviation_monthly_revenue"),
    )


def best_months(monthly: DataFrame, k: int = 24) -> DataFrame:
    """Months by revenue, best first, numbered from 1."""
    top = monthly.orderBy(F.desc("revenue"), F.asc("sale_month")).limit(k)
    order = Window.orderBy(F.desc("revenue"), F.asc("sale_month"))
    return top.select(
        F.row_number().over(order).alias("rank"), "sale_month", "invoices_count", "revenue", "items_sold"
    )


def trailing_months(sales: DataFrame, months_back: int = 6) -> DataFrame:
    """Lines of the latest month and the ``months_back`` months before it.

    The latest month is an uncorrelated scalar subquery: Spark evaluates it once and
    the comparison filters the scan (and prunes partitions of a month-partitioned silver).
    """
    latest = sales.select(F.max("sale_month")).scalar()
    cutoff = latest - F.make_ym_interval(F.lit(0), F.lit(int(months_back)))
    return sales.filter(F.col("sale_month") >= cutoff)


def monthly_product_revenue(sales: DataFrame) -> DataFrame:
    """Per month and stock code: greatest description and revenue."""
    return sales.groupBy("sale_month", "stock_code").agg(
        F.max("description").alias("description"),
        pounds(sum_pence(F.col("revenue"))).alias("revenue"),
    )


def top_products_per_month(sales: DataFrame, n: int = 3, months_back: int = 6) -> DataFrame:
    """The ``n`` products with most revenue in each of the trailing months.

    Ranking is partitioned by month and filtered right after, which Spark plans as a
    per-month group limit before the sort.
    """
    per_month = monthly_product_revenue(trailing_months(sales, months_back))
    order = Window.partitionBy("sale_month").orderBy(F.desc("revenue"), F.asc("stock_code"))
    return (
        per_month.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= n)
        .select("sale_month", "stock_code", "description", "revenue", "rank")
        .orderBy(F.desc("sale_month"), F.asc("rank"))
    )


def country_monthly_revenue(sales: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Monthly revenue of one country, matched exactly (case-sensitive)."""
    return (
        sales.filter(F.col("country") == F.lit(country))
        .groupBy("sale_month")
        .agg(pounds(sum_pence(F.col("revenue"))).alias("monthly_revenue"))
    )


def _rolling_mean(periods: int, partition: list[str]):
    frame = Window.partitionBy(*partition).orderBy("sale_month").rowsBetween(-(periods - 1), 0)
    total = F.sum(to_pence(F.col("monthly_revenue"))).over(frame)
    return half_up_quotient(total, F.count("monthly_revenue").over(frame)) / F.lit(100.0)


def rolling_revenue(sales: DataFrame, country: str = DEFAULT_COUNTRY, periods: int = 3) -> DataFrame:
    """Mean of this month's revenue and the ``periods - 1`` rows before, for one country.

    Frames count rows, so a run of empty months is skipped over.
    """
    monthly = country_monthly_revenue(sales, country).withColumn("_country", F.lit(country))
    return (
        monthly.withColumn("rolling_3m_avg_revenue", _rolling_mean(periods, ["_country"]))
        .select("sale_month", "monthly_revenue", "rolling_3m_avg_revenue")
        .orderBy("sale_month")
    )


def rolling_revenue_by_country(sales: DataFrame, periods: int = 3) -> DataFrame:
    """The rolling mean for every country at once, one window partition per country."""
    monthly = sales.groupBy("country", "sale_month").agg(
        pounds(sum_pence(F.col("revenue"))).alias("monthly_revenue")
    )
    return monthly.withColumn("rolling_3m_avg_revenue", _rolling_mean(periods, ["country"])).select(
        "country", "sale_month", "monthly_revenue", "rolling_3m_avg_revenue"
    )


def _firsts(rows: DataFrame, member: str) -> DataFrame:
    """Add 0/1 columns that mark one line per ``member`` of a product: in all, per country, per month and per both.

    Their sums over any lines of a product are distinct counts, so they can be added up.
    """
    by_country = Window.partitionBy("stock_code", member).orderBy("country", "sale_month")
    by_month = Window.partitionBy("stock_code", member, "sale_month").orderBy("country")
    new_country = F.row_number().over(by_country) == 1
    new_country = new_country | (F.lag("country").over(by_country) != F.col("country"))
    new_month = new_country | (F.lag("sale_month").over(by_country) != F.col("sale_month"))
    return rows.select(
        "*",
        (F.row_number().over(by_country) == 1).cast("long").alias(f"{member}_s"), new_country.cast("long").alias(f"{member}_cs"),
        new_month.cast("long").alias(f"{member}_cms"), (F.row_number().over(by_month) == 1).cast("long").alias(f"{member}_ms"),
    )


def sales_subtotals(sales: DataFrame) -> DataFrame:
    """Lines, units, revenue, invoices and customers for every selection of country, month and product.

    A dimension that a row covers as a whole is null; three nulls are the grand total. Distinct
    invoices and customers don't add up. Within a product one line of each is therefore marked,
    per selection, and the marks are added up; so lines are dealt out by product once and never
    multiplied. Selections across products count distinct values among whole invoices.
    """
    cells, members = ["country", "sale_month", "stock_code"], ["invoice", "customer"]
    # The digest stands for the long pseudonym, which would be most of what is moved.
    lines = sales.select(*cells, F.col("invoice_no").alias("invoice"), F.unhex(F.md5("customer_id_hash")).alias("customer"), "quantity", "revenue")
    marked = lines.repartition("stock_code")
    for member in members:
        marked = _firsts(marked, member)
    kinds = [f"{member}_{kind}" for member in members for kind in ("s", "cs", "ms", "cms")]
    cell = marked.groupBy(*cells).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), sum_pence(F.col("revenue")).alias("pence"), *(F.sum(c).alias(c) for c in kinds))
    # grouping_id has a bit for each dimension that is left out: country 4, month 2, product 1.
    distinct = lambda member: (
        F.when(F.grouping_id() == 0, F.sum(f"{member}_cms")).when(F.grouping_id() == 2, F.sum(f"{member}_cs"))
        .when(F.grouping_id() == 4, F.sum(f"{member}_ms")).when(F.grouping_id() == 6, F.sum(f"{member}_s")))
    sums = cell.cube(*cells).agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units"), pounds(F.sum("pence")).alias("revenue"), *(distinct(m).alias(f"{m}s") for m in members))
    across = lines.select("country", "sale_month", *members).distinct().cube("country", "sale_month").agg(
        *(F.count_distinct(m).alias(f"all_{m}s") for m in members)).withColumnsRenamed({"country": "_country", "sale_month": "_month"})
    # Only selections across products find a partner: clean lines have no null dimension.
    same = F.col("stock_code").isNull() & F.col("country").eqNullSafe(F.col("_country")) & F.col("sale_month").eqNullSafe(F.col("_month"))
    return sums.join(across, same, "left").select(
        *cells, "lines", "units", "revenue", *(F.coalesce(f"{m}s", f"all_{m}s").alias(f"{m}s") for m in members))


def revenue_by_country(sales: DataFrame) -> DataFrame:
    """Per country: revenue, lines and distinct customers, highest revenue first."""
    return (
        sales.groupBy("country")
        .agg(
            pounds(sum_pence(F.col("revenue"))).alias("revenue"),
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("customer_id_hash").alias("customers"),
        )
        .orderBy(F.desc("revenue"), F.asc("country"))
    )


def purchase_profile(sales: DataFrame) -> DataFrame:
    """One row: lines, distinct invoices and customers, mean unit price."""
    return sales.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.count_distinct("customer_id_hash").alias("customers"),
        F.round(F.avg(F.col("unit_price").cast("decimal(24,12)")), 2).cast("double").alias("avg_unit_price"),
    )


def lines_per_invoice(sales: DataFrame) -> DataFrame:
    """Mean lines per invoice, rounded half-up to one place."""
    per_invoice = sales.groupBy("invoice_no").agg(F.count(F.lit(1)).alias("n"))
    return per_invoice.agg(half_up_quotient(F.sum("n"), F.count("n"), 1).alias("avg_lines_per_invoice"))


def clean_snapshot(sales: DataFrame) -> DataFrame:
    """One row for the quality report: lines, products, countries, revenue and date range."""
    return sales.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("stock_code").alias("products"),
        F.count_distinct("country").alias("countries"),
        pounds(sum_pence(F.col("revenue"))).alias("revenue"),
        F.date_format(F.min("sale_date"), "yyyy-MM-dd").alias("min_date"),
        F.date_format(F.max("sale_date"), "yyyy-MM-dd").alias("max_date"),
    )


def gold_frames(silver: DataFrame) -> dict[str, DataFrame]:
    """The four gold tables as plans over silver."""
    monthly = monthly_sales(silver)
    return {
        "total_revenue": total_revenue(silver),
        "top_products": top_products(silver),
        "monthly_sales": monthly,
        "monthly_stats": monthly_stats(monthly),
    }
