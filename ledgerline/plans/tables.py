"""The layers as lazy plans over a folder of source tables.

``bronze_of`` and ``silver_of`` rebuild the layers from the raw export in the folder;
nothing is collected, so each query built on them is one Spark plan that reads the
export's columns it needs and grows with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import cleaning
from ledgerline.session import session_salt
from ledgerline.sources.files import read_table

# The salt that the SQL below hashes with; a session compared with it must use the same.
SAMPLE_SALT = "fixture-salt"


def raw_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_lines")


def bronze_of(spark: SparkSession, data_dir: str, source_file: str = cleaning.DEFAULT_SOURCE_FILE, at=None) -> DataFrame:
    return cleaning.bronze(raw_of(spark, data_dir), source_file, at)


def silver_of(spark: SparkSession, data_dir: str, salt: str | None = None) -> DataFrame:
    return cleaning.silver(bronze_of(spark, data_dir), salt or session_salt(spark))


# DuckDB SQL that states the bronze and silver layers over the raw table ``retail_lines``,
# as common table expressions; query-level SQL appends its own SELECT. Used to check
# the Spark plans on the sample tables.
BRONZE_CTE = """
bronze AS (
    SELECT trim(InvoiceNo, ' ') AS InvoiceNo, trim(StockCode, ' ') AS StockCode,
           trim(Description, ' ') AS Description, Quantity, trim(InvoiceDate, ' ') AS InvoiceDate,
           UnitPrice, CustomerID, trim(Country, ' ') AS Country, Revenue
    FROM retail_lines
),
parsed AS (
    SELECT InvoiceNo AS r_InvoiceNo, StockCode AS r_StockCode, Description AS r_Description,
           Quantity AS r_Quantity, InvoiceDate AS r_InvoiceDate, UnitPrice AS r_UnitPrice,
           CustomerID AS r_CustomerID, Country AS r_Country, Revenue AS r_Revenue,
           InvoiceNo AS invoice_no,
           StockCode AS stock_code_text,
           CASE WHEN regexp_full_match(StockCode, '[+-]?[0-9]+([.][0-9]*)?')
                THEN CAST(TRY_CAST(regexp_extract(StockCode, '^([+-]?[0-9]+)', 1) AS BIGINT) AS VARCHAR)
           END AS stock_code,
           Description AS description,
           CASE WHEN isfinite(Quantity) THEN Quantity END AS quantity,
           try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') AS invoice_date,
           CASE WHEN isfinite(UnitPrice) THEN UnitPrice END AS unit_price,
           CASE WHEN isfinite(CustomerID) THEN TRY_CAST(trunc(CustomerID) AS BIGINT) END AS customer_id,
           Country AS country
    FROM bronze
),
flagged AS (
    SELECT *,
           coalesce(starts_with(invoice_no, 'C'), false) AS f_cancellation,
           (invoice_no IS NULL OR stock_code IS NULL OR quantity IS NULL OR invoice_date IS NULL
            OR unit_price IS NULL OR customer_id IS NULL OR country IS NULL) AS f_missing_required,
           (stock_code_text IS NOT NULL AND stock_code IS NULL) AS f_unparsed_stock_code,
           coalesce(quantity <= 0, false) AS f_quantity_not_positive,
           coalesce(unit_price < 0, false) AS f_negative_price,
           coalesce(lower(trim(country, ' ')) = 'utopia', false) AS f_test_country
    FROM parsed
),
filtered AS (
    SELECT *, sha256(CAST(customer_id AS VARCHAR) || 'fixture-salt') AS customer_id_hash
    FROM flagged
    WHERE NOT (f_cancellation OR f_missing_required OR f_quantity_not_positive
               OR f_negative_price OR f_test_country)
),
ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY customer_id, invoice_no, stock_code, invoice_date, quantity
               ORDER BY unit_price, description NULLS LAST, country,
                        stock_code_text NULLS LAST, r_Revenue NULLS LAST) AS survivor
    FROM filtered
)"""

SALES_CLEAN_CTE = (
    "WITH"
    + BRONZE_CTE
    + """,
sales_clean AS (
    SELECT invoice_no, stock_code, description, quantity, invoice_date,
           CAST(invoice_date AS DATE) AS sale_date, date_trunc('month', invoice_date) AS sale_month,
           unit_price, customer_id_hash, country,
           CAST(round(CAST(quantity AS DECIMAL(24,12)) * CAST(unit_price AS DECIMAL(24,12)), 2) AS DOUBLE)
               AS revenue
    FROM ranked WHERE survivor = 1
)
"""
)

SALES_CLEAN_SQL = SALES_CLEAN_CTE + "SELECT * FROM sales_clean"
