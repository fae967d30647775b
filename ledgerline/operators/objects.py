"""The clean lines split into customers, transactions, products and transaction lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS = {"customer": ["customer_id_hash"], "transaction": ["customer_id_hash", "invoice_no"], "product": ["stock_code"]}


def _latest(value: str) -> Column:
    """Aggregate: the value whose ``at`` is latest; the smallest of several."""
    return F.min_by(value, F.struct(-F.col("at"), F.col(value))).alias(value)


def business_objects(sales: DataFrame) -> dict[str, DataFrame]:
    """The four tables by name; each is an aggregate or projection of the lines.

    Lines with equal values are first reduced to their latest time, which needs no sorting,
    so the choice between values only sees a few rows per key.
    """
    latest = lambda *columns: sales.groupBy(*columns).agg(F.max(F.unix_micros("invoice_date")).alias("at"))
    return {
        "customer": latest(*KEYS["customer"], "country").groupBy(*KEYS["customer"]).agg(_latest("country")),
        "transaction": sales.groupBy(*KEYS["transaction"]).agg(F.min("invoice_date").alias("invoice_date")),
        "product": latest(*KEYS["product"], "description", "unit_price").groupBy(*KEYS["product"]).agg(F.max("description").alias("description"), _latest("unit_price")),
        "transaction_product": sales.select("customer_id_hash", "invoice_no", "stock_code", "invoice_date", "quantity", "unit_price", "country", "revenue"),
    }


def repeated_keys(tables: dict[str, DataFrame]) -> list[str]:
    """Names of the tables whose key is not unique."""
    return [name for name, key in KEYS.items() if not tables[name].groupBy(*key).count().where("count > 1").isEmpty()]


def object_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count, unmatched): rows, and rows whose references do not resolve.

    References are counted per key before they are joined, so a customer with a third of
    all lines is one row in the join.
    """
    def missing(rows: DataFrame, name: str) -> Column:
        used = rows.groupBy(*KEYS[name]).agg(F.count(F.lit(1)).alias("n"))
        return F.coalesce(used.join(tables[name], KEYS[name], "left_anti").select(F.sum("n")).scalar(), F.lit(0))

    lines = tables["transaction_product"]
    unmatched = {"transaction": missing(tables["transaction"], "customer"), "transaction_product": missing(lines, "transaction") + missing(lines, "product")}
    out = None
    for name, table in tables.items():
        row = table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count", unmatched.get(name, F.lit(0)).cast("long").alias("unmatched"))
        out = row if out is None else out.unionByName(row)
    return out
