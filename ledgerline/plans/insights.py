"""Report analyses over the silver layer built from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import approx, insights, phases, sales
from ledgerline.plans.tables import SALES_CLEAN_CTE, bronze_of, silver_of
from ledgerline.session import new_work_dir
from ledgerline.sources.lake import publish


def country_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.country_share(silver_of(spark, data_dir))


def revenue_step_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.revenue_step_changes(sales.monthly_sales(silver_of(spark, data_dir)))


def partial_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.partial_months(silver_of(spark, data_dir))


def phase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.phase_summary(sales.monthly_sales(silver_of(spark, data_dir)))


def revenue_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    return phases.revenue_phases(silver_of(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save one summary per day, then answer every period from the saved summaries."""
    saved = publish(approx.daily_activity(silver_of(spark, data_dir)), new_work_dir(spark, "daily-activity"))
    return approx.rolling_activity(spark.read.parquet(saved))


def extreme_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.extreme_months(sales.monthly_sales(silver_of(spark, data_dir)))


def volume_vs_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.volume_vs_value(silver_of(spark, data_dir))


def invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.invoice_summary(silver_of(spark, data_dir))


def cancellation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.cancellation_summary(bronze_of(spark, data_dir))


def net_revenue_after_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly = sales.monthly_sales(silver_of(spark, data_dir))
    return insights.net_revenue_after_returns(monthly, insights.cancellation_summary(bronze_of(spark, data_dir)))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.customer_rfm(silver_of(spark, data_dir))


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.customer_concentration(silver_of(spark, data_dir))


def returns_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.returns_by_product(bronze_of(spark, data_dir))


def country_month_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.country_month_share(silver_of(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.customer_retention(silver_of(spark, data_dir))


def first_purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.first_purchase_cohorts(silver_of(spark, data_dir))


def product_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.product_month_growth(silver_of(spark, data_dir))


def approx_customers_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_customers_by_country_month(silver_of(spark, data_dir))


def approx_monthly_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_monthly_invoices(silver_of(spark, data_dir))


def approx_line_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_line_revenue_quantiles(silver_of(spark, data_dir))


# DuckDB statements of the same analyses over ``retail_lines``, for checking.
_S = SALES_CLEAN_CTE
_DEC = "CAST(revenue AS DECIMAL(18,2))"
_MONTHLY = f"""
, ms AS (
    SELECT sale_month, count(DISTINCT invoice_no) AS invoices_count,
           CAST(round(sum({_DEC}), 2) AS DOUBLE) AS revenue, sum(quantity) AS items_sold
    FROM sales_clean GROUP BY sale_month
)"""
_LINE_VALUE = "round(CAST(quantity AS DECIMAL(24,12)) * CAST(unit_price AS DECIMAL(24,12)), 2)"


def _pct(part: str, whole: str) -> str:
    """Exact half-up ``part / whole * 100`` to 2 places for integer amounts (pence, counts)."""
    return (
        f"CASE WHEN coalesce({whole}, 0) = 0 THEN NULL ELSE "
        f"sign({part}) * ((abs({part}) * 20000 + abs({whole})) // (2 * abs({whole}))) / 100 END"
    )

COUNTRY_SHARE_SQL = _S + f"""
, pc AS (
    SELECT country, sum({_DEC}) AS rev, count(*) AS lines, count(DISTINCT customer_id_hash) AS customers,
           count(DISTINCT invoice_no) AS invoices
    FROM sales_clean GROUP BY country
)
SELECT country, CAST(rev AS DOUBLE) AS revenue, lines, customers, invoices,
       {_pct("CAST(rev * 100 AS BIGINT)", "(SELECT CAST(sum(rev) * 100 AS BIGINT) FROM pc)")} AS share_pct,
       CAST((SELECT max(rev) FROM pc) - rev AS DOUBLE) AS gap_to_leader
FROM pc"""

REVENUE_STEP_CHANGES_SQL = _S + _MONTHLY + """
SELECT sale_month, revenue, prev_month, prev_revenue, ratio, coalesce(ratio >= 2 OR ratio <= 0.5, false) AS flagged
FROM (
    SELECT sale_month, revenue, lag(sale_month) OVER w AS prev_month, lag(revenue) OVER w AS prev_revenue,
           CASE WHEN coalesce(lag(revenue) OVER w, 0) = 0 THEN NULL ELSE
               ((2 * CAST(round(revenue * 100) AS BIGINT) * 10000 + CAST(round(lag(revenue) OVER w * 100) AS BIGINT))
                // (2 * CAST(round(lag(revenue) OVER w * 100) AS BIGINT))) / 10000 END AS ratio
    FROM ms WINDOW w AS (ORDER BY sale_month)
)"""

PARTIAL_MONTHS_SQL = _S + """
, pm AS (SELECT sale_month, min(sale_date) AS first_day, max(sale_date) AS last_day FROM sales_clean GROUP BY 1),
ends AS (SELECT min(sale_date) AS d0, max(sale_date) AS d1 FROM sales_clean)
SELECT sale_month, first_day, last_day,
       (date_trunc('month', first_day) = date_trunc('month', d0) AND d0 > date_trunc('month', d0))
       OR (date_trunc('month', first_day) = date_trunc('month', d1) AND d1 < last_day(d1)) AS partial
FROM pm, ends"""

PHASE_SUMMARY_SQL = _S + _MONTHLY + """
SELECT CASE WHEN sale_month < TIMESTAMP '2010-12-01' THEN 'before' ELSE 'after' END AS phase,
       count(*) AS months, min(revenue) AS min_revenue, max(revenue) AS max_revenue,
       CAST(round(CAST(quantile_cont(CAST(round(revenue * 100) AS BIGINT), 0.5) AS DECIMAL(38,1)) / 100, 2)
            AS DOUBLE) AS median_revenue,
       min(invoices_count) AS min_invoices, max(invoices_count) AS max_invoices
FROM ms GROUP BY 1"""

EXTREME_MONTHS_SQL = _S + _MONTHLY + """
(SELECT 'strongest' AS kind, sale_month, revenue, invoices_count FROM ms ORDER BY revenue DESC, sale_month LIMIT 1)
UNION ALL
(SELECT 'weakest' AS kind, sale_month, revenue, invoices_count FROM ms ORDER BY revenue, sale_month LIMIT 1)"""

VOLUME_VS_VALUE_SQL = _S + f"""
, pt AS (
    SELECT stock_code, sum(quantity) AS total_quantity, CAST(round(sum({_DEC}), 2) AS DOUBLE) AS total_revenue
    FROM sales_clean GROUP BY stock_code
), r AS (
    SELECT *, row_number() OVER (ORDER BY total_quantity DESC, total_revenue DESC, stock_code) AS quantity_rank,
              row_number() OVER (ORDER BY total_revenue DESC, total_quantity DESC, stock_code) AS revenue_rank
    FROM pt
)
SELECT stock_code, quantity_rank, revenue_rank, total_quantity, total_revenue,
       quantity_rank <= 10 AND revenue_rank <= 10 AS in_both,
       {_pct("(SELECT CAST(sum(total_quantity) AS BIGINT) FROM r WHERE quantity_rank <= 10)",
             "(SELECT CAST(sum(total_quantity) AS BIGINT) FROM pt)")} AS top_share_pct
FROM r WHERE quantity_rank <= 10 OR revenue_rank <= 10"""

INVOICE_SUMMARY_SQL = _S + f"""
SELECT invoice_no, count(*) AS lines, sum(quantity) AS units, CAST(round(sum({_DEC}), 2) AS DOUBLE) AS revenue,
       count(DISTINCT customer_id_hash) AS customers, count(DISTINCT country) AS countries,
       count(DISTINCT sale_month) AS months, min(invoice_date) AS first_at, max(invoice_date) AS last_at
FROM sales_clean GROUP BY invoice_no"""

_CANCELLATIONS = f"""
, cs AS (
    SELECT date_trunc('month', invoice_date) AS sale_month, count(*) AS lines,
           count(DISTINCT invoice_no) AS invoices, sum(quantity) AS units,
           coalesce(CAST(round(sum({_LINE_VALUE}), 2) AS DOUBLE), 0.0) AS value
    FROM flagged WHERE f_cancellation AND invoice_date IS NOT NULL GROUP BY 1
)"""

CANCELLATION_SUMMARY_SQL = _S + _CANCELLATIONS + "\nSELECT * FROM cs"

NET_REVENUE_AFTER_RETURNS_SQL = _S + _MONTHLY + _CANCELLATIONS + """
SELECT coalesce(ms.sale_month, cs.sale_month) AS sale_month, coalesce(ms.revenue, 0.0) AS gross_revenue,
       coalesce(cs.value, 0.0) AS cancelled_value,
       CAST(round(CAST(coalesce(ms.revenue, 0.0) AS DECIMAL(18,2)) + CAST(coalesce(cs.value, 0.0) AS DECIMAL(18,2)), 2)
            AS DOUBLE) AS net_revenue
FROM ms FULL OUTER JOIN cs ON ms.sale_month = cs.sale_month"""

CUSTOMER_RFM_SQL = _S + f"""
, pc AS (
    SELECT customer_id_hash, max(sale_date) AS last_day, count(DISTINCT invoice_no) AS frequency,
           sum({_DEC}) AS monetary
    FROM sales_clean GROUP BY customer_id_hash
), b AS (
    SELECT customer_id_hash,
           CAST(datediff('day', last_day, (SELECT max(sale_date) + 1 FROM sales_clean)) AS INTEGER) AS recency_days,
           frequency, monetary
    FROM pc
), n AS (SELECT count(*) AS n FROM b)
SELECT customer_id_hash, recency_days, frequency, CAST(monetary AS DOUBLE) AS monetary,
       CAST(floor(5 * (row_number() OVER (ORDER BY recency_days DESC, customer_id_hash) - 1) / (SELECT n FROM n)) + 1
            AS INTEGER) AS r_score,
       CAST(floor(5 * (row_number() OVER (ORDER BY frequency, customer_id_hash) - 1) / (SELECT n FROM n)) + 1
            AS INTEGER) AS f_score,
       CAST(floor(5 * (row_number() OVER (ORDER BY monetary, customer_id_hash) - 1) / (SELECT n FROM n)) + 1
            AS INTEGER) AS m_score
FROM b"""

CUSTOMER_CONCENTRATION_SQL = _S + f"""
, pc AS (SELECT customer_id_hash, count(*) AS lines, sum({_DEC}) AS rev FROM sales_clean GROUP BY 1),
t AS (SELECT sum(rev) AS total FROM pc),
r AS (
    SELECT *, row_number() OVER (ORDER BY rev DESC, customer_id_hash) AS rank,
           sum(rev) OVER (ORDER BY rev DESC, customer_id_hash ROWS UNBOUNDED PRECEDING) AS cum
    FROM pc
)
SELECT rank, customer_id_hash, lines, CAST(rev AS DOUBLE) AS revenue,
       {_pct("CAST(rev * 100 AS BIGINT)", "(SELECT CAST(total * 100 AS BIGINT) FROM t)")} AS share_pct,
       {_pct("CAST(cum * 100 AS BIGINT)", "(SELECT CAST(total * 100 AS BIGINT) FROM t)")} AS cumulative_share_pct
FROM r WHERE rank <= 10"""

RETURNS_BY_PRODUCT_SQL = _S + f"""
SELECT stock_code, count(*) AS lines, count(DISTINCT invoice_no) AS invoices, sum(quantity) AS units,
       coalesce(CAST(round(sum({_LINE_VALUE}), 2) AS DOUBLE), 0.0) AS value
FROM flagged WHERE f_cancellation GROUP BY stock_code"""

COUNTRY_MONTH_SHARE_SQL = _S + f"""
, per AS (SELECT sale_month, country, sum({_DEC}) AS rev FROM sales_clean GROUP BY 1, 2)
SELECT sale_month, country, CAST(rev AS DOUBLE) AS revenue,
       {_pct("CAST(rev * 100 AS BIGINT)", "CAST(sum(rev) OVER (PARTITION BY sale_month) * 100 AS BIGINT)")} AS share_pct
FROM per"""

CUSTOMER_RETENTION_SQL = _S + """
, active AS (SELECT DISTINCT customer_id_hash, sale_month FROM sales_clean),
retention AS (
    SELECT *, sale_month < max(sale_month) OVER (PARTITION BY customer_id_hash) AS returns FROM active
)
SELECT sale_month, count(*) AS customers, count(*) FILTER (WHERE returns) AS returning,
       ((20000 * count(*) FILTER (WHERE returns) + count(*)) // (2 * count(*))) / 100 AS retention_pct
FROM retention GROUP BY sale_month"""

FIRST_PURCHASE_COHORTS_SQL = _S + f"""
, cm AS (SELECT customer_id_hash, sale_month, sum({_DEC}) AS rev FROM sales_clean GROUP BY 1, 2),
co AS (SELECT *, min(sale_month) OVER (PARTITION BY customer_id_hash) AS cohort_month FROM cm)
SELECT cohort_month, sale_month, CAST(datediff('month', cohort_month, sale_month) AS INTEGER) AS months_since,
       count(*) AS customers, CAST(sum(rev) AS DOUBLE) AS revenue
FROM co GROUP BY cohort_month, sale_month"""

PRODUCT_MONTH_GROWTH_SQL = _S + f"""
, pm AS (SELECT stock_code, sale_month, sum({_DEC}) AS rev FROM sales_clean GROUP BY 1, 2),
lagged AS (
    SELECT *, lag(sale_month) OVER w AS prev_month, lag(rev) OVER w AS prev
    FROM pm WINDOW w AS (PARTITION BY stock_code ORDER BY sale_month)
)
SELECT stock_code, sale_month, CAST(rev AS DOUBLE) AS revenue, prev_month, CAST(prev AS DOUBLE) AS prev_revenue,
       CAST(rev - prev AS DOUBLE) AS change,
       {_pct("CAST((rev - prev) * 100 AS BIGINT)", "CAST(prev * 100 AS BIGINT)")} AS growth_pct
FROM lagged"""
