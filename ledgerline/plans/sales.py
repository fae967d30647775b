"""Sales analyses over the silver layer built from a folder of tables.

Each function takes a session and the folder holding ``retail_lines`` and returns
the analysis as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import sales as ops
from ledgerline.plans.tables import SALES_CLEAN_CTE, silver_of


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.total_revenue(silver_of(spark, data_dir))


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.product_totals(silver_of(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_products(silver_of(spark, data_dir))


def ranked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ranked_products(ops.top_products(silver_of(spark, data_dir)))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_sales(silver_of(spark, data_dir))


def monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_stats(ops.monthly_sales(silver_of(spark, data_dir)))


def best_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.best_months(ops.monthly_sales(silver_of(spark, data_dir)))


def trailing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.trailing_months(silver_of(spark, data_dir))


def monthly_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_product_revenue(silver_of(spark, data_dir))


def top_products_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_products_per_month(silver_of(spark, data_dir))


def country_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.country_monthly_revenue(silver_of(spark, data_dir))


def rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rolling_revenue(silver_of(spark, data_dir))


def rolling_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rolling_revenue_by_country(silver_of(spark, data_dir))


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sales_subtotals(silver_of(spark, data_dir))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.revenue_by_country(silver_of(spark, data_dir))


def purchase_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.purchase_profile(silver_of(spark, data_dir))


def lines_per_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.lines_per_invoice(silver_of(spark, data_dir))


def clean_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.clean_snapshot(silver_of(spark, data_dir))


# DuckDB statements of the same analyses over ``retail_lines``, for checking.
_S = SALES_CLEAN_CTE
_PENCE = "CAST(round(sum(CAST(revenue AS DECIMAL(18,2))), 2) AS DOUBLE)"

TOTAL_REVENUE_SQL = _S + f"SELECT {_PENCE} AS total_revenue FROM sales_clean"

PRODUCT_TOTALS_SQL = _S + f"""
SELECT stock_code, max(description) AS description, sum(quantity) AS total_quantity,
       {_PENCE} AS total_revenue
FROM sales_clean GROUP BY stock_code"""

TOP_PRODUCTS_SQL = (
    "WITH pt AS (" + PRODUCT_TOTALS_SQL + ")\n"
    "SELECT * FROM pt ORDER BY total_quantity DESC, total_revenue DESC, stock_code LIMIT 10"
)

RANKED_PRODUCTS_SQL = (
    "WITH tp AS (" + TOP_PRODUCTS_SQL + ")\n"
    "SELECT row_number() OVER (ORDER BY total_quantity DESC, total_revenue DESC, stock_code) AS rank, "
    "stock_code, description, total_quantity, total_revenue FROM tp"
)

MONTHLY_SALES_SQL = _S + f"""
SELECT sale_month, count(DISTINCT invoice_no) AS invoices_count, {_PENCE} AS revenue,
       sum(quantity) AS items_sold
FROM sales_clean GROUP BY sale_month ORDER BY sale_month"""

MONTHLY_STATS_SQL = (
    "WITH ms AS (" + MONTHLY_SALES_SQL + ")\n"
    """SELECT ((2 * sum(CAST(round(revenue * 100) AS BIGINT)) + count(*)) // (2 * count(*))) / 100
           AS avg_monthly_revenue,
       CAST(round(CAST(quantile_cont(CAST(round(revenue * 100) AS BIGINT), 0.5) AS DECIMAL(38,1)) / 100, 2)
            AS DOUBLE) AS median_monthly_revenue,
       max(revenue) AS peak_monthly_revenue, min(revenue) AS lowest_monthly_revenue,
       round(stddev_samp(revenue), 2) AS standard_deviation_monthly_revenue
FROM ms"""
)

BEST_MONTHS_SQL = (
    "WITH ms AS (" + MONTHLY_SALES_SQL + ")\n"
    "SELECT row_number() OVER (ORDER BY revenue DESC, sale_month) AS rank, sale_month, invoices_count, "
    "revenue, items_sold FROM ms ORDER BY revenue DESC, sale_month LIMIT 24"
)

TRAILING_MONTHS_SQL = _S + """
SELECT * FROM sales_clean
WHERE sale_month >= (SELECT max(sale_month) FROM sales_clean) - INTERVAL 6 MONTH"""

MONTHLY_PRODUCT_REVENUE_SQL = _S + f"""
SELECT sale_month, stock_code, max(description) AS description, {_PENCE} AS revenue
FROM sales_clean GROUP BY sale_month, stock_code"""

TOP_PRODUCTS_PER_MONTH_SQL = _S + f"""
, mp AS (
    SELECT sale_month, stock_code, max(description) AS description, {_PENCE} AS revenue
    FROM sales_clean
    WHERE sale_month >= (SELECT max(sale_month) FROM sales_clean) - INTERVAL 6 MONTH
    GROUP BY sale_month, stock_code
), ranked_mp AS (
    SELECT *, row_number() OVER (PARTITION BY sale_month ORDER BY revenue DESC, stock_code) AS rank FROM mp
)
SELECT sale_month, stock_code, description, revenue, rank FROM ranked_mp
WHERE rank <= 3 ORDER BY sale_month DESC, rank"""

COUNTRY_MONTHLY_REVENUE_SQL = _S + f"""
SELECT sale_month, {_PENCE} AS monthly_revenue FROM sales_clean
WHERE country = 'Australia' GROUP BY sale_month"""

ROLLING_REVENUE_SQL = (
    "WITH cm AS (" + COUNTRY_MONTHLY_REVENUE_SQL + ")\n"
    """SELECT sale_month, monthly_revenue,
       ((2 * sum(CAST(round(monthly_revenue * 100) AS BIGINT)) OVER w + count(*) OVER w)
        // (2 * count(*) OVER w)) / 100 AS rolling_3m_avg_revenue
FROM cm WINDOW w AS (ORDER BY sale_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
ORDER BY sale_month"""
)

ROLLING_REVENUE_BY_COUNTRY_SQL = _S + f"""
, cm AS (
    SELECT country, sale_month, {_PENCE} AS monthly_revenue FROM sales_clean GROUP BY country, sale_month
)
SELECT country, sale_month, monthly_revenue,
       ((2 * sum(CAST(round(monthly_revenue * 100) AS BIGINT)) OVER w + count(*) OVER w)
        // (2 * count(*) OVER w)) / 100 AS rolling_3m_avg_revenue
FROM cm WINDOW w AS (PARTITION BY country ORDER BY sale_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"""

REVENUE_BY_COUNTRY_SQL = _S + f"""
SELECT country, {_PENCE} AS revenue, count(*) AS lines, count(DISTINCT customer_id_hash) AS customers
FROM sales_clean GROUP BY country ORDER BY revenue DESC, country"""

PURCHASE_PROFILE_SQL = _S + """
SELECT count(*) AS lines, count(DISTINCT invoice_no) AS invoices,
       count(DISTINCT customer_id_hash) AS customers,
       CAST(round(avg(CAST(unit_price AS DECIMAL(24,12))), 2) AS DOUBLE) AS avg_unit_price
FROM sales_clean"""

LINES_PER_INVOICE_SQL = _S + """
, per_invoice AS (SELECT invoice_no, count(*) AS n FROM sales_clean GROUP BY invoice_no)
SELECT CAST(round(avg(CAST(n AS DECIMAL(18,0))), 1) AS DOUBLE) AS avg_lines_per_invoice FROM per_invoice"""

CLEAN_SNAPSHOT_SQL = _S + f"""
SELECT count(*) AS lines, count(DISTINCT stock_code) AS products, count(DISTINCT country) AS countries,
       {_PENCE} AS revenue, strftime(min(sale_date), '%Y-%m-%d') AS min_date,
       strftime(max(sale_date), '%Y-%m-%d') AS max_date
FROM sales_clean"""

SALES_SUBTOTALS_SQL = SALES_CLEAN_CTE + """
SELECT country, sale_month, stock_code, count(*) AS lines, sum(quantity) AS units,
       CAST(sum(CAST(revenue AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       count(DISTINCT invoice_no) AS invoices, count(DISTINCT customer_id_hash) AS customers
FROM sales_clean GROUP BY CUBE (country, sale_month, stock_code) HAVING count(*) > 0"""
