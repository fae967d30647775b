"""The query surface: named metrics, ad-hoc Spark SQL with a row cap, JSON rows.

Ad-hoc SQL is parsed and analysed by Spark itself in an isolated session that holds
only the five published views, with SQL on raw files switched off. A text is run only
after it passes; every accepted text is then executed once, on its own, capped at
``max_rows + 1`` rows.
"""

from __future__ import annotations

import re

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.formatting import iso_time

MAX_ROWS = 500
QUERY_VIEWS = ("sales_clean", "total_revenue", "top_products", "monthly_sales", "monthly_stats")

# Metric ids and the gold table each reads; the catalog table names the same pairs.
METRIC_TABLES = {
    "total_revenue": "total_revenue",
    "top_products_by_quantity": "top_products",
    "monthly_revenue_trend": "monthly_sales",
    "monthly_revenue_summary": "monthly_stats",
}


# --------------------------------------------------------------------------- metrics


def metric_frame(gold: dict[str, DataFrame], metric_id: str) -> DataFrame:
    """The rows of one named metric; an unknown id raises, listing the valid ids."""
    if metric_id not in METRIC_TABLES:
        raise KeyError(unknown_metric_message(metric_id, sorted(METRIC_TABLES)))
    df = gold[METRIC_TABLES[metric_id]]
    if metric_id == "top_products_by_quantity":
        return df.orderBy(F.desc("total_quantity"), F.desc("total_revenue"), F.asc("stock_code")).limit(10)
    if metric_id == "monthly_revenue_trend":
        return df.orderBy("sale_month")
    return df


def unknown_metric_message(metric_id: str, valid: list[str]) -> str:
    return f"unknown metric '{metric_id}'; valid ids: {', '.join(valid)}"


def resolve_metric_requests(requests: DataFrame, catalog: DataFrame, gold: dict[str, DataFrame]) -> DataFrame:
    """One row per request ``(question_id, metric_id)``: known, row count, or an error.

    Ids match the catalog exactly (case and padding count). Row counts come from the
    metric's gold table, one tiny aggregate per metric.
    """
    sizes = None
    for metric_id in METRIC_TABLES:
        part = metric_frame(gold, metric_id).agg(F.count(F.lit(1)).cast("int").alias("row_count"))
        part = part.select(F.lit(metric_id).alias("metric_id"), "row_count")
        sizes = part if sizes is None else sizes.unionByName(part)
    known = catalog.select("metric_id").join(sizes, "metric_id")
    valid = catalog.select(F.array_join(F.sort_array(F.collect_list("metric_id")), ", ")).scalar()
    joined = requests.join(known.withColumn("_known", F.lit(True)), "metric_id", "left")
    is_known = F.coalesce(F.col("_known"), F.lit(False))
    message = F.concat(F.lit("unknown metric '"), F.col("metric_id"), F.lit("'; valid ids: "), valid)
    return joined.select(
        "question_id",
        "metric_id",
        is_known.alias("known"),
        F.when(is_known, F.col("row_count")).alias("row_count"),
        F.when(~is_known, message).alias("error"),
    )


# --------------------------------------------------------------------------- capped results


def capped_result(df: DataFrame, order: list[Column], max_rows: int = MAX_ROWS) -> DataFrame:
    """The first ``max_rows`` rows in ``order``, each flagged ``truncated`` when more existed.

    Only ``max_rows + 1`` rows leave the scan (a distributed top-k); numbering and the
    flag are computed over those few rows.
    """
    top = df.orderBy(*order).limit(max_rows + 1)
    everything = Window.partitionBy(F.lit(0))
    numbered = top.withColumn("_n", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)))
    flagged = numbered.withColumn("truncated", F.count(F.lit(1)).over(everything) > max_rows)
    return flagged.filter(F.col("_n") <= max_rows).drop("_n")


# --------------------------------------------------------------------------- ad-hoc SQL

_QUOTED = r"'(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\""
_COMMENT = re.compile(rf"({_QUOTED})|--[^\n]*|/\*.*?\*/", re.DOTALL)
_SCHEMA = re.compile(rf"({_QUOTED})|\bpublic\s*\.\s*(?=(?:{'|'.join(QUERY_VIEWS)})\b)", re.IGNORECASE | re.DOTALL)
_LEADING_QUERY = re.compile(r"[\s(]*(select|with)\b", re.IGNORECASE)
# Functions that call Java methods by name.
_CALLS_JAVA = re.compile(r"\b(reflect|java_method|try_reflect)`?\s*\(", re.IGNORECASE)
# Faults in a query over known tables: it is acceptable, but has no result.
_FAILS_WHEN_RUN = ("UNRESOLVED_COLUMN", "UNRESOLVED_ROUTINE", "DATATYPE_MISMATCH", "MISSING_AGGREGATION", "MISSING_GROUP_BY", "WRONG_NUM_ARGS", "AMBIGUOUS_REFERENCE")
# Plan leaves that read no stored table.
_NO_TABLE = {"OneRowRelation", "LocalRelation", "Range", "CTERelationRef"}


def query_session(spark: SparkSession, view_paths: dict[str, str]) -> SparkSession:
    """An isolated session holding only the given Parquet tables as views."""
    iso = spark.newSession()
    iso.conf.set("spark.sql.runSQLOnFiles", "false")
    for name, path in view_paths.items():
        iso.read.parquet(path).createOrReplaceTempView(name)
    return iso


def _items(seq) -> list:
    return [seq.apply(i) for i in range(seq.size())]


def _is_command(plan) -> bool:
    """Whether any part of a parsed plan changes data or settings, such as an insert after WITH."""
    kind = plan.getClass().getSimpleName()
    return kind.endswith(("Command", "Statement")) or any(map(_is_command, _items(plan.children())))


def _reads_only(plan, allowed_files: set[str]) -> bool:
    """Whether an analysed plan reads nothing but the given files, subqueries included."""
    below = _items(plan.children())
    if not below:
        kind = plan.getClass().getSimpleName()
        if kind == "LogicalRelation":
            if not set(plan.relation().location().inputFiles()) <= allowed_files:
                return False
        elif kind not in _NO_TABLE:
            return False
    return all(_reads_only(p, allowed_files) for p in below + _items(plan.subqueries()))


def prepare_query(session: SparkSession, text: str | None, allowed_files: set[str]) -> tuple[bool, DataFrame | None]:
    """Whether a text is acceptable, and its query if Spark can resolve it.

    Acceptable: one SELECT or WITH query (a trailing semicolon allowed) that parses as it
    stands, calls no Java method and reads only the session's views, subqueries included.
    The views may be named with the schema ``public``. Only a parsed query is analysed,
    so a command never runs; nothing is executed here. A query that reads known tables but
    names an unknown column is acceptable and has no result.
    """
    body = _SCHEMA.sub(lambda m: m[1] or "", _COMMENT.sub(lambda m: m[1] or " ", text or "")).strip()
    if not _LEADING_QUERY.match(body) or _CALLS_JAVA.search(body):
        return False, None
    try:
        parsed = session._jsparkSession.sessionState().sqlParser().parsePlan(body)
        if _is_command(parsed):
            return False, None
        df = session.sql(body)
    except PySparkException as error:
        return (error.getCondition() or "").startswith(_FAILS_WHEN_RUN), None
    return (True, df) if _reads_only(df._jdf.queryExecution().analyzed(), allowed_files) else (False, None)


def run_queries(
    session: SparkSession, texts: dict[str, str | None], allowed_files: set[str], max_rows: int = MAX_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Validate and run many SQL texts keyed by an id, each once and on its own.

    Returns ``(summary, rows)``: ``summary`` has ``text_id, accepted, row_count,
    truncated``; ``rows`` holds each accepted text's returned rows as JSON with its
    ``text_id``. At most ``max_rows + 1`` rows of a text leave Spark. A text that fails when
    run has null counts and leaves the others' results intact.
    """
    summary: list[tuple] = []
    kept: list[tuple[str, str]] = []
    for key, text in texts.items():
        accepted, df = prepare_query(session, text, allowed_files)
        count = truncated = None
        if df is not None:
            names = [f"_{i}" for i in range(len(df.columns))]
            row = F.struct(*(F.col(n).alias(c) for n, c in zip(names, df.columns, strict=True)))
            try:
                got = df.limit(max_rows + 1).toDF(*names).select(F.to_json(row, {"ignoreNullFields": "false"})).collect()
            except PySparkException:
                got = None
            if got is not None:
                count, truncated = min(len(got), max_rows), len(got) > max_rows
                kept += [(key, r[0]) for r in got[:max_rows]]
        summary.append((key, accepted, count, truncated))
    return (
        session.createDataFrame(summary, "text_id string, accepted boolean, row_count int, truncated boolean"),
        session.createDataFrame(kept, "text_id string, row string"),
    )


# --------------------------------------------------------------------------- JSON export


def rows_as_json(monthly: DataFrame) -> DataFrame:
    """Each monthly trend row as a JSON object; nulls kept, the month in ISO form."""
    obj = F.struct(
        iso_time(F.col("sale_month")).alias("sale_month"), "invoices_count", "revenue", "items_sold"
    )
    return monthly.select("sale_month", F.to_json(obj, {"ignoreNullFields": "false"}).alias("json"))
