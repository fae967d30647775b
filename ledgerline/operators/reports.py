"""The five Markdown reports, rendered with Spark string expressions.

Each report is one row ``(source, text)``. Figures come from aggregates; tables are
built from small aggregated frames (months, countries, the top products), so only
bounded rows are ever collected into one string. Only computed values are printed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.formatting import count_text, month_label, pounds_text
from ledgerline.functions.money import pounds, share_pct, sum_pence
from ledgerline.operators import sales

def markdown_table(rows: DataFrame, header: list[str], cells: list[Column], order: list[Column]) -> Column:
    """A scalar Markdown table of ``rows`` (a small frame), rows in ``order``."""
    line = F.concat(F.lit("| "), F.concat_ws(" | ", *cells), F.lit(" |"))
    numbered = rows.select(F.row_number().over(Window.orderBy(*order)).alias("_i"), line.alias("_line"))
    body = numbered.select(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_i", "_line"))), lambda x: x["_line"]), "\n")
    ).scalar()
    head = "| " + " | ".join(header) + " |\n|" + "---|" * len(header) + "\n"
    return F.concat(F.lit(head), F.coalesce(body, F.lit("")))


def _doc(source: str, base: DataFrame, *parts) -> DataFrame:
    pieces = [F.lit(p) if isinstance(p, str) else p for p in parts]
    return base.select(F.lit(source).alias("source"), F.concat(*pieces).alias("text"))


def revenue_report(silver: DataFrame, monthly: DataFrame, stats: DataFrame) -> DataFrame:
    total = silver.agg(pounds(sum_pence(F.col("revenue"))).alias("t"))
    months = monthly.select(F.count(F.lit(1))).scalar()
    first = monthly.select(F.min("sale_month")).scalar()
    last = monthly.select(F.max("sale_month")).scalar()
    s = {c: stats.select(c).scalar() for c in stats.columns}
    trend = markdown_table(
        monthly,
        ["Month", "Invoices", "Revenue", "Units"],
        [month_label(F.col("sale_month")), count_text(F.col("invoices_count")), pounds_text(F.col("revenue")),
         count_text(F.col("items_sold"))],
        [F.asc("sale_month")],
    )
    best = markdown_table(
        sales.best_months(monthly, 5),
        ["Rank", "Month", "Revenue"],
        [F.col("rank").cast("string"), month_label(F.col("sale_month")), pounds_text(F.col("revenue"))],
        [F.asc("rank")],
    )
    return _doc(
        "sales-by-month.md", total,
        "# Monthly revenue\n\nRevenue over all clean lines is ", pounds_text(F.col("t")), ", across ",
        count_text(months), " months with sales, from ", month_label(first), " to ", month_label(last), ".\n\n",
        "## Monthly statistics\n\n| Measure | Value |\n|---|---|\n",
        "| Mean month | ", pounds_text(s["avg_monthly_revenue"]), " |\n",
        "| Median month | ", pounds_text(s["median_monthly_revenue"]), " |\n",
        "| Best month | ", pounds_text(s["peak_monthly_revenue"]), " |\n",
        "| Weakest month | ", pounds_text(s["lowest_monthly_revenue"]), " |\n",
        "| Standard deviation | ", pounds_text(s["standard_deviation_monthly_revenue"]), " |\n\n",
        "## Monthly trend\n\n", trend, "\n\n## Best months\n\n", best, "\n",
    )


def product_report(silver: DataFrame, top: DataFrame) -> DataFrame:
    products = silver.agg(F.count_distinct("stock_code").alias("n"))
    ranked = sales.ranked_products(top)
    table = markdown_table(
        ranked,
        ["Rank", "Stock code", "Description", "Units", "Revenue"],
        [F.col("rank").cast("string"), F.col("stock_code"), F.coalesce(F.col("description"), F.lit("")),
         count_text(F.col("total_quantity")), pounds_text(F.col("total_revenue"))],
        [F.asc("rank")],
    )
    return _doc(
        "products.md", products,
        "# Product performance\n\n", count_text(F.col("n")), " products sold at least one clean line.\n\n",
        "## Top products by units\n\n", table, "\n",
    )


def geography_report(silver: DataFrame) -> DataFrame:
    by_country = sales.revenue_by_country(silver)
    total = silver.select(sum_pence(F.col("revenue"))).scalar()
    shares = by_country.withColumn("share", share_pct(F.round(F.col("revenue") * 100).cast("long"), total))
    base = by_country.agg(F.count(F.lit(1)).alias("n"))
    table = markdown_table(
        shares,
        ["Country", "Revenue", "Share", "Lines", "Customers"],
        [F.col("country"), pounds_text(F.col("revenue")), F.concat(F.format_number(F.col("share"), 2), F.lit("%")),
         count_text(F.col("lines")), count_text(F.col("customers"))],
        [F.desc("revenue"), F.asc("country")],
    )
    return _doc(
        "countries.md", base,
        "# Geographic distribution\n\nSales reach ", count_text(F.col("n")), " countries.\n\n",
        "## Revenue by country\n\n", table, "\n",
    )


def purchasing_report(silver: DataFrame) -> DataFrame:
    profile = sales.purchase_profile(silver)
    per_invoice = sales.lines_per_invoice(silver).select("avg_lines_per_invoice").scalar()
    return _doc(
        "orders.md", profile,
        "# Purchasing behaviour\n\n## Profile\n\n| Measure | Value |\n|---|---|\n",
        "| Lines | ", count_text(F.col("lines")), " |\n",
        "| Invoices | ", count_text(F.col("invoices")), " |\n",
        "| Customers | ", count_text(F.col("customers")), " |\n",
        "| Mean unit price | ", pounds_text(F.col("avg_unit_price")), " |\n",
        "| Mean lines per invoice | ", F.coalesce(F.format_number(per_invoice, 1), F.lit("0.0")), " |\n",
    )


def quality_report(silver: DataFrame) -> DataFrame:
    snap = sales.clean_snapshot(silver)
    return _doc(
        "clean-table.md", snap,
        "# Data quality\n\n## Clean table\n\n| Measure | Value |\n|---|---|\n",
        "| Lines | ", count_text(F.col("lines")), " |\n",
        "| Products | ", count_text(F.col("products")), " |\n",
        "| Countries | ", count_text(F.col("countries")), " |\n",
        "| Revenue | ", pounds_text(F.col("revenue")), " |\n",
        "| First day | ", F.coalesce(F.col("min_date"), F.lit("n/a")), " |\n",
        "| Last day | ", F.coalesce(F.col("max_date"), F.lit("n/a")), " |\n\n",
        "## Checks\n\nRevenue is recomputed as quantity times unit price, rounded to pence; "
        "cancellations, incomplete lines, non-positive quantities, negative prices, the test "
        "country and duplicate lines are removed before any figure here is computed.\n",
    )


def report_documents(silver: DataFrame, gold: dict[str, DataFrame]) -> DataFrame:
    """The five reports as ``(source, text)`` rows."""
    docs = [
        revenue_report(silver, gold["monthly_sales"], gold["monthly_stats"]),
        product_report(silver, gold["top_products"]),
        geography_report(silver),
        purchasing_report(silver),
        quality_report(silver),
    ]
    out = docs[0]
    for d in docs[1:]:
        out = out.unionByName(d)
    return out
