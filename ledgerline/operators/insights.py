"""Analyses the reports call for: shares, step changes, phases, customers and returns.

Per-key work is grouped on its key; whole-table figures (a total, the first and last
day) are uncorrelated scalar subqueries; rankings over customers or products use
range-partitioned global row numbers rather than a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import line_revenue, median_half_up, pounds, share_pct, sum_pence, to_pence
from ledgerline.operators import cleaning
from ledgerline.operators.ranking import global_row_number
from ledgerline.operators.sales import product_totals
from ledgerline.sources.lake import stored


def country_share(sales: DataFrame) -> DataFrame:
    """Per country: revenue, lines, customers, invoices, share of total and gap to the leader."""
    per_country = sales.groupBy("country").agg(
        sum_pence(F.col("revenue")).alias("_pence"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_id_hash").alias("customers"),
        F.count_distinct("invoice_no").alias("invoices"),
    )
    total = sales.select(sum_pence(F.col("revenue"))).scalar()
    leader = per_country.select(F.max("_pence")).scalar()
    return per_country.select(
        "country",
        pounds(F.col("_pence")).alias("revenue"),
        "lines",
        "customers",
        "invoices",
        share_pct(F.col("_pence"), total).alias("share_pct"),
        pounds(leader - F.col("_pence")).alias("gap_to_leader"),
    )


def revenue_step_changes(monthly: DataFrame, factor: float = 2.0) -> DataFrame:
    """Ratio of each month's revenue to the previous month with data, flagging big moves.

    The lag runs over monthly rows (one per calendar month), a small, bounded window.
    """
    order = Window.orderBy("sale_month")
    prev = monthly.select(
        "sale_month",
        "revenue",
        F.lag("sale_month").over(order).alias("prev_month"),
        F.lag("revenue").over(order).alias("prev_revenue"),
    )
    # Money has two decimals; as decimal(20,2) the quotient keeps 18 before rounding.
    ratio = F.round(
        F.try_divide(F.col("revenue").cast("decimal(20,2)"), F.nullif(F.col("prev_revenue"), F.lit(0.0)).cast("decimal(20,2)")),
        4,
    ).cast("double")
    with_ratio = prev.withColumn("ratio", ratio)
    flagged = F.coalesce((F.col("ratio") >= factor) | (F.col("ratio") <= 1.0 / factor), F.lit(False))
    return with_ratio.withColumn("flagged", flagged)


def partial_months(sales: DataFrame) -> DataFrame:
    """Per month its first and last day with lines, flagging a partly covered first or last month."""
    per_month = sales.groupBy("sale_month").agg(
        F.min("sale_date").alias("first_day"), F.max("sale_date").alias("last_day")
    )
    d0 = sales.select(F.min("sale_date")).scalar()
    d1 = sales.select(F.max("sale_date")).scalar()
    month = F.trunc(F.col("first_day"), "month")
    first_partial = (month == F.trunc(d0, "month")) & (d0 > F.trunc(d0, "month"))
    last_partial = (month == F.trunc(d1, "month")) & (d1 < F.last_day(d1))
    return per_month.select(
        "sale_month", "first_day", "last_day", F.coalesce(first_partial | last_partial, F.lit(False)).alias("partial")
    )


def phase_summary(monthly: DataFrame, cutover: str = "2010-12-01") -> DataFrame:
    """Month count and revenue and invoice ranges before and after a cutover month."""
    phase = F.when(F.col("sale_month") < F.to_timestamp(F.lit(cutover)), "before").otherwise("after")
    cents = to_pence(F.col("revenue"))
    return monthly.groupBy(phase.alias("phase")).agg(
        F.count(F.lit(1)).alias("months"),
        pounds(F.min(cents)).alias("min_revenue"),
        pounds(F.max(cents)).alias("max_revenue"),
        median_half_up(cents).alias("median_revenue"),
        F.min("invoices_count").alias("min_invoices"),
        F.max("invoices_count").alias("max_invoices"),
    )


def extreme_months(monthly: DataFrame) -> DataFrame:
    """The strongest and weakest month by revenue (ties to the earliest), with invoices."""
    cents = to_pence(F.col("revenue"))
    value = F.struct("sale_month", "revenue", "invoices_count")
    picked = monthly.agg(
        F.min_by(value, F.struct(-cents, F.col("sale_month"))).alias("strongest"),
        F.min_by(value, F.struct(cents, F.col("sale_month"))).alias("weakest"),
    )
    rows = picked.select(
        F.inline(
            F.array(
                F.struct(F.lit("strongest").alias("kind"), F.col("strongest").alias("m")),
                F.struct(F.lit("weakest").alias("kind"), F.col("weakest").alias("m")),
            )
        )
    )
    return rows.filter(F.col("m").isNotNull()).select(
        "kind", F.col("m.sale_month").alias("sale_month"), F.col("m.revenue").alias("revenue"),
        F.col("m.invoices_count").alias("invoices_count"),
    )


def volume_vs_value(sales: DataFrame, k: int = 10) -> DataFrame:
    """Each product in the top ``k`` by units or by revenue, with both of its ranks."""
    totals = product_totals(sales)
    by_quantity = global_row_number(
        totals, [F.desc("total_quantity"), F.desc("total_revenue"), F.asc("stock_code")], "quantity_rank"
    )
    by_revenue = global_row_number(
        totals.select("stock_code", "total_quantity", "total_revenue"),
        [F.desc("total_revenue"), F.desc("total_quantity"), F.asc("stock_code")],
        "revenue_rank",
    ).select("stock_code", "revenue_rank")
    ranked = by_quantity.join(by_revenue, "stock_code")
    top_units = ranked.select(F.sum(F.when(F.col("quantity_rank") <= k, F.col("total_quantity")))).scalar()
    all_units = totals.select(F.sum("total_quantity")).scalar()
    return ranked.filter((F.col("quantity_rank") <= k) | (F.col("revenue_rank") <= k)).select(
        "stock_code",
        "quantity_rank",
        "revenue_rank",
        "total_quantity",
        "total_revenue",
        ((F.col("quantity_rank") <= k) & (F.col("revenue_rank") <= k)).alias("in_both"),
        share_pct(top_units, all_units).alias("top_share_pct"),
    )


def invoice_summary(sales: DataFrame) -> DataFrame:
    """Per invoice: lines, units, revenue and the customers, countries and months it touches."""
    return sales.groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        pounds(sum_pence(F.col("revenue"))).alias("revenue"),
        F.count_distinct("customer_id_hash").alias("customers"),
        F.count_distinct("country").alias("countries"),
        F.count_distinct("sale_month").alias("months"),
        F.min("invoice_date").alias("first_at"),
        F.max("invoice_date").alias("last_at"),
    )


def cancellation_summary(bronze: DataFrame) -> DataFrame:
    """Cancelled lines, invoices, units and value per month, repeats counted."""
    parsed = cleaning.parse_export(bronze)
    cancelled = parsed.filter(cleaning.cancellation() & F.col("invoice_date").isNotNull())
    return cancelled.groupBy(F.date_trunc("month", F.col("invoice_date")).alias("sale_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.sum("quantity").alias("units"),
        F.coalesce(pounds(sum_pence(line_revenue(F.col("quantity"), F.col("unit_price")))), F.lit(0.0)).alias("value"),
    )


def net_revenue_after_returns(monthly: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Monthly sales revenue plus the (usually negative) value of cancellations."""
    joined = monthly.select("sale_month", "revenue").join(
        cancellations.select("sale_month", "value"), "sale_month", "full_outer"
    )
    gross = F.coalesce(F.col("revenue"), F.lit(0.0))
    cancelled = F.coalesce(F.col("value"), F.lit(0.0))
    return joined.select(
        "sale_month",
        gross.alias("gross_revenue"),
        cancelled.alias("cancelled_value"),
        pounds(to_pence(gross) + to_pence(cancelled)).alias("net_revenue"),
    )


def customer_rfm(sales: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per customer, with 1-5 quintile scores.

    The customers' own figures are stored first: each ranking reads those, not the lines again.
    """
    per_customer = stored(sales.groupBy("customer_id_hash").agg(
        F.max("sale_date").alias("_last"),
        F.count_distinct("invoice_no").alias("frequency"),
        sum_pence(F.col("revenue")).alias("_pence"),
    ), "customer-figures")
    as_of = F.date_add(per_customer.select(F.max("_last")).scalar(), 1)
    base = per_customer.select(
        "customer_id_hash",
        F.datediff(as_of, F.col("_last")).cast("int").alias("recency_days"),
        "frequency",
        "_pence",
    )
    n = base.select(F.count(F.lit(1))).scalar()
    h = F.asc("customer_id_hash")
    r = global_row_number(base, [F.desc("recency_days"), h], "_r")
    f = global_row_number(base.select("customer_id_hash", "frequency"), [F.asc("frequency"), h], "_f")
    m = global_row_number(base.select("customer_id_hash", "_pence"), [F.asc("_pence"), h], "_m")

    def score(i):
        return (F.floor(F.lit(5) * (F.col(i) - 1) / n) + 1).cast("int")

    return (
        r.join(f.select("customer_id_hash", "_f"), "customer_id_hash")
        .join(m.select("customer_id_hash", "_m"), "customer_id_hash")
        .select(
            "customer_id_hash",
            "recency_days",
            "frequency",
            pounds(F.col("_pence")).alias("monetary"),
            score("_r").alias("r_score"),
            score("_f").alias("f_score"),
            score("_m").alias("m_score"),
        )
    )


def customer_concentration(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest customers by revenue with their share and the running share."""
    per_customer = sales.groupBy("customer_id_hash").agg(
        F.count(F.lit(1)).alias("lines"), sum_pence(F.col("revenue")).alias("_pence")
    )
    top = per_customer.orderBy(F.desc("_pence"), F.asc("customer_id_hash")).limit(k)
    total = sales.select(sum_pence(F.col("revenue"))).scalar()
    order = Window.orderBy(F.desc("_pence"), F.asc("customer_id_hash"))
    running = F.sum("_pence").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return top.select(
        F.row_number().over(order).alias("rank"),
        "customer_id_hash",
        "lines",
        pounds(F.col("_pence")).alias("revenue"),
        share_pct(F.col("_pence"), total).alias("share_pct"),
        share_pct(running, total).alias("cumulative_share_pct"),
    )


def returns_by_product(bronze: DataFrame) -> DataFrame:
    """Cancelled lines, units and value per parsed stock code, repeats counted.

    Cancellations are parsed as silver parses lines; lines whose stock code does not
    parse are grouped under a null code.
    """
    parsed = cleaning.parse_export(bronze)
    cancelled = parsed.filter(cleaning.cancellation())
    return cancelled.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.sum("quantity").alias("units"),
        F.coalesce(pounds(sum_pence(line_revenue(F.col("quantity"), F.col("unit_price")))), F.lit(0.0)).alias("value"),
    )


def country_month_share(sales_df: DataFrame) -> DataFrame:
    """Each country's revenue in each month and its share of that month's revenue.

    The share window is partitioned by month over aggregated (country, month) rows.
    """
    per = sales_df.groupBy("sale_month", "country").agg(sum_pence(F.col("revenue")).alias("_pence"))
    month_total = F.sum("_pence").over(Window.partitionBy("sale_month"))
    return per.select(
        "sale_month",
        "country",
        pounds(F.col("_pence")).alias("revenue"),
        share_pct(F.col("_pence"), month_total).alias("share_pct"),
    )


def customer_retention(sales_df: DataFrame) -> DataFrame:
    """Per month: its distinct customers and how many of them buy again in a later month.

    Customer-months are deduplicated first, so a customer's window holds one row per
    month it bought in (bounded by the calendar, however many lines it has).
    """
    active = sales_df.select("customer_id_hash", "sale_month").distinct()
    last = F.max("sale_month").over(Window.partitionBy("customer_id_hash"))
    flagged = active.withColumn("returns", F.col("sale_month") < last)
    return flagged.groupBy("sale_month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if("returns").alias("returning"),
    ).withColumn("retention_pct", share_pct(F.col("returning"), F.col("customers")))


def first_purchase_cohorts(sales_df: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first purchase, with their customers and
    revenue in that and every later month (``months_since`` 0, 1, ...).

    Lines are first summed per customer and month, so the per-customer window that finds
    the first month holds one row per month, however many lines a customer has.
    """
    per_month = sales_df.groupBy("customer_id_hash", "sale_month").agg(sum_pence(F.col("revenue")).alias("_pence"))
    first = F.min("sale_month").over(Window.partitionBy("customer_id_hash"))
    cohorts = per_month.withColumn("cohort_month", first)
    since = (F.months_between(F.col("sale_month"), F.col("cohort_month"))).cast("int")
    return cohorts.groupBy("cohort_month", "sale_month").agg(
        F.count(F.lit(1)).alias("customers"), pounds(F.sum("_pence")).alias("revenue")
    ).select("cohort_month", "sale_month", since.alias("months_since"), "customers", "revenue")


def product_month_growth(sales_df: DataFrame) -> DataFrame:
    """Each product's monthly revenue against its previous month with sales.

    The lag runs per product over its monthly rows (at most one per calendar month), so
    a best-selling product holding a third of all lines is still a short window.
    """
    per = sales_df.groupBy("stock_code", "sale_month").agg(sum_pence(F.col("revenue")).alias("_pence"))
    order = Window.partitionBy("stock_code").orderBy("sale_month")
    prev = per.select(
        "stock_code",
        "sale_month",
        "_pence",
        F.lag("sale_month").over(order).alias("prev_month"),
        F.lag("_pence").over(order).alias("_prev"),
    )
    change = F.col("_pence") - F.col("_prev")
    return prev.select(
        "stock_code",
        "sale_month",
        pounds(F.col("_pence")).alias("revenue"),
        "prev_month",
        pounds(F.col("_prev")).alias("prev_revenue"),
        pounds(change).alias("change"),
        share_pct(change, F.nullif(F.col("_prev"), F.lit(0))).alias("growth_pct"),
    )
