"""Bronze and silver: trimming, lineage, parsing, the cleaning rules, dedup and hashing.

The cleaning rules are one ordered list of named predicates. The silver filter, the
rule audit and the reject quarantine all read that list, so they cannot drift apart.
Everything is one projection-filter pipeline plus a single shuffle on the dedup key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.money import line_revenue
from ledgerline.functions.parsing import finite, integer_code, invoice_time, whole_number
from ledgerline.schemas import RAW_COLUMNS, SILVER_COLUMNS, SILVER_KEY

DEFAULT_SOURCE_FILE = "retails.csv"

# Export header names and their snake-case silver names; the source revenue is kept
# apart because silver recomputes revenue from quantity and price.
RENAMES = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
    "Revenue": "revenue_source",
}

# Columns a silver line must have; only the description may be missing.
REQUIRED_COLUMNS = [
    "invoice_no",
    "stock_code",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
]

# The test account's country, compared lower-cased and trimmed.
TEST_COUNTRIES = ("utopia",)
CANCELLATION_PREFIX = "C"

# Dedup key (by raw customer id, before hashing) and the survivor order within a key.
DEDUP_KEY = ["customer_id", "invoice_no", "stock_code", "invoice_date", "quantity"]

# The silver columns that the others are computed from.
LINE_COLUMNS = [*SILVER_KEY, "description", "unit_price", "country"]


def survivor_order(raw_ties: bool = True) -> list[Column]:
    """Lowest price first, then description (nulls last), then country.

    With ``raw_ties`` the raw stock code text and source revenue break the remaining
    ties; lines tied up to there give identical silver rows, so this only makes the
    audits deterministic. Merges of stored silver rows use the plain order.
    """
    order = [F.col("unit_price").asc(), F.col("description").asc_nulls_last(), F.col("country").asc()]
    if raw_ties:
        order += [F.col("stock_code_text").asc_nulls_last(), F.col("revenue_source").asc_nulls_last()]
    return order


# --------------------------------------------------------------------------- bronze


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from every string column; others pass through."""
    return df.select(
        [
            F.trim(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def add_lineage(df: DataFrame, source_file: str = DEFAULT_SOURCE_FILE, at=None) -> DataFrame:
    """Add the load time (one value for the whole run) and the source file name."""
    loaded = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumns({"ingested_at": loaded, "source_file": F.lit(source_file)})


def bronze(raw: DataFrame, source_file: str = DEFAULT_SOURCE_FILE, at=None) -> DataFrame:
    """The bronze layer: every export row kept, strings trimmed, lineage added."""
    return add_lineage(trim_strings(raw.select(RAW_COLUMNS)), source_file, at)


# --------------------------------------------------------------------------- parsing


def rename_columns(df: DataFrame, mapping: dict[str, str] = RENAMES) -> DataFrame:
    """Rename the export columns to snake case."""
    return df.withColumnsRenamed(mapping)


def cast_columns(df: DataFrame) -> DataFrame:
    """Parse the renamed export; a bad value becomes null, never an error.

    Only four kinds of column need it: codes lose a decimal fraction, times must have the
    export layout, measures must be finite, and customer numbers become whole. The stock
    code as exported stays in ``stock_code_text`` for the audits.
    """
    parsed = df.withColumn("stock_code_text", F.col("stock_code")).withColumn("stock_code", integer_code(F.col("stock_code")))
    for measure in ("quantity", "unit_price"):
        parsed = parsed.withColumn(measure, finite(F.col(measure)))
    return parsed.withColumns({"invoice_date": invoice_time(F.col("invoice_date")), "customer_id": whole_number(F.col("customer_id"))})


def parse_export(bronze_df: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Bronze rows with silver's parsing applied; optionally the raw row as ``raw``."""
    df = bronze_df
    if keep_raw:
        df = df.withColumn("raw", F.struct(*[F.col(c) for c in RAW_COLUMNS]))
    df = df.select(*RAW_COLUMNS, *(["raw"] if keep_raw else []))
    return cast_columns(rename_columns(df))


# --------------------------------------------------------------------------- rules


def _never_null(predicate: Column) -> Column:
    return F.coalesce(predicate, F.lit(False))


def cancellation() -> Column:
    return _never_null(F.col("invoice_no").startswith(CANCELLATION_PREFIX))


def missing_required() -> Column:
    out = F.lit(False)
    for name in REQUIRED_COLUMNS:
        out = out | F.col(name).isNull()
    return out


def unparsed_stock_code() -> Column:
    return F.col("stock_code_text").isNotNull() & F.col("stock_code").isNull()


def quantity_not_positive() -> Column:
    return _never_null(F.col("quantity") <= 0)


def negative_price() -> Column:
    return _never_null(F.col("unit_price") < 0)


def test_country() -> Column:
    return _never_null(F.lower(F.trim(F.col("country"))).isin(*TEST_COUNTRIES))


# Row rules in audit order; a line may fail several. ``in_filter`` marks the rules the
# silver filter applies (an unparsed stock code is already a missing required column).
CLEANING_RULES = [
    ("cancellation", cancellation, True),
    ("missing_required", missing_required, True),
    ("unparsed_stock_code", unparsed_stock_code, False),
    ("quantity_not_positive", quantity_not_positive, True),
    ("negative_price", negative_price, True),
    ("test_country", test_country, True),
]
DUPLICATE_RULE = "duplicate"
RULE_NAMES = [name for name, _, _ in CLEANING_RULES] + [DUPLICATE_RULE]


def passes_filters() -> Column:
    """True for a parsed line that no silver filter rejects."""
    out = F.lit(True)
    for _, rule, in_filter in CLEANING_RULES:
        if in_filter:
            out = out & ~rule()
    return out


def filtered_lines(parsed: DataFrame) -> DataFrame:
    """Parsed lines that pass every silver filter, before dedup."""
    return parsed.filter(passes_filters())


# --------------------------------------------------------------------------- dedup, hash


def survivor_rank(keys: list[str] = DEDUP_KEY, order: list[Column] | None = None) -> Column:
    """Position of a line within its dedup key under the survivor order (1 survives)."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*(order or survivor_order())))


def deal_by_invoice(df: DataFrame, keys: list[str] = DEDUP_KEY) -> DataFrame:
    """Lines dealt out by customer and invoice, the first two of ``keys``.

    An invoice's lines share most of their text, so moved together they compress well, and
    no task sorts its lines before they move. A customer holding a third of all lines
    still spreads over many partitions.
    """
    return df.repartition(*keys[:2])


def dedup_by_key(df: DataFrame, keys: list[str] = DEDUP_KEY, order: list[Column] | None = None) -> DataFrame:
    """One line per key: the first under ``order``. One shuffle."""
    return deal_by_invoice(df, keys).withColumn("_survivor", survivor_rank(keys, order)).filter("_survivor = 1").drop("_survivor")


def hash_pii(df: DataFrame, salt: str, col: str = "customer_id", out: str = "customer_id_hash") -> DataFrame:
    """Replace the integer id with the hex SHA-256 of its decimal text followed by the salt."""
    if not salt:
        raise ValueError("a non-empty salt is required to pseudonymise customer ids")
    hashed = F.sha2(F.concat(F.col(col).cast("long").cast("string"), F.lit(salt)), 256)
    return df.withColumn(out, hashed).drop(col)


def add_line_revenue(df: DataFrame) -> DataFrame:
    """Revenue as quantity times price, rounded half-up to pence; the source revenue is ignored."""
    return df.withColumn("revenue", line_revenue(F.col("quantity"), F.col("unit_price")))


def calendar_columns(df: DataFrame, ts: str = "invoice_date") -> DataFrame:
    """Add the sale day and the first instant of the sale month."""
    return df.withColumns({"sale_date": F.to_date(F.col(ts)), "sale_month": F.date_trunc("month", F.col(ts))})


def project_silver(df: DataFrame) -> DataFrame:
    return df.select(*SILVER_COLUMNS)


def finish_silver(lines: DataFrame, salt: str) -> DataFrame:
    """Hash, price and date already-deduplicated parsed lines into silver rows."""
    return project_silver(calendar_columns(add_line_revenue(hash_pii(lines, salt))))


def silver(bronze_df: DataFrame, salt: str) -> DataFrame:
    """The silver fact table ``sales_clean`` from bronze rows."""
    if not salt:
        raise ValueError("silver needs a pseudonymisation salt")
    lines = filtered_lines(parse_export(bronze_df))
    return finish_silver(dedup_by_key(lines, DEDUP_KEY, survivor_order(raw_ties=False)), salt)


def hashed_filtered_lines(bronze_df: DataFrame, salt: str) -> DataFrame:
    """Lines that pass the filters, before dedup, with the pseudonymised customer."""
    return hash_pii(filtered_lines(parse_export(bronze_df)), salt)


def merge_silver(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Silver rows after upserting ``incoming`` lines into ``stored`` silver rows by the dedup key.

    A stored line is replaced only by one that sorts first under the survivor order, so
    the merge equals cleaning both loads at once, and merging the same load twice
    changes nothing. ``incoming`` may be silver rows or hashed lines with repeated keys. One
    shuffle on the key; revenue and calendar follow from the other columns, so they don't move.
    """
    both = stored.select(*LINE_COLUMNS).unionByName(incoming.select(*LINE_COLUMNS))
    return project_silver(calendar_columns(add_line_revenue(dedup_by_key(both, SILVER_KEY, survivor_order(raw_ties=False)))))


def clean_batch(bronze_df: DataFrame, salt: str) -> DataFrame:
    """Silver rows of one load on its own (parsed, filtered, deduplicated, hashed)."""
    return silver(bronze_df, salt)
