"""Declared schemas of the layers."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.DoubleType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.DoubleType()),
        T.StructField("Country", T.StringType()),
        T.StructField("Revenue", T.DoubleType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

BRONZE_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("invoice_date", T.TimestampType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("sale_month", T.TimestampType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id_hash", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

# The dedup key of silver, by pseudonymised customer.
SILVER_KEY = ["customer_id_hash", "invoice_no", "stock_code", "invoice_date", "quantity"]

EMBEDDING_DIM = 1536
