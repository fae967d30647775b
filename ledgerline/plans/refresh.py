"""Report refresh and index build: detect change, render reports, rebuild the index.

The decision compares the silver fingerprint with the last saved state (one row to
the driver). Reports and the index are published as whole versions; the new state is
appended only after both succeed, so a run that fails in between is retried next time.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import quality, reports, retrieval, sales
from ledgerline.plans.tables import silver_of
from ledgerline.schemas import EMBEDDING_DIM, SILVER_SCHEMA
from ledgerline.session import new_work_dir
from ledgerline.sources.files import read_table
from ledgerline.sources.lake import latest_version, publish, read_latest

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
    ]
)
INDEX_COLUMNS = ["chunk_id", "source", "chunk_pos", "section", "content", "embedding", "created_at"]


INDEX_SCHEMA = "chunk_id string, source string, chunk_pos int, section string, content string, embedding array<float>, created_at timestamp"
_log = logging.getLogger(__name__)


class EmptyIndexError(ValueError):
    """Raised when a corpus yields no chunks; the previous index stays current."""


# --------------------------------------------------------------------------- state


def load_history(spark: SparkSession, root: str, seed: DataFrame | None = None) -> DataFrame:
    """The saved refresh states: the newest published version, else ``seed``, else empty."""
    path = latest_version(spark, root)
    if path is not None:
        return spark.read.schema(HISTORY_SCHEMA).parquet(path)
    if seed is not None:
        return seed.select(*[F.col(f.name).cast(f.dataType) for f in HISTORY_SCHEMA.fields])
    return spark.createDataFrame([], HISTORY_SCHEMA)


def refresh_decision(silver: DataFrame, history: DataFrame, force: bool = False, check_only: bool = False) -> DataFrame:
    """One row: the fingerprint, the saved one, whether it changed and whether to rebuild."""
    fp = quality.table_fingerprint(silver)
    prev_rows = history.select(F.max_by("row_count", "run_id")).scalar()
    prev_total = history.select(F.max_by("total_revenue", "run_id")).scalar()
    same = F.col("row_count").eqNullSafe(prev_rows) & F.col("total_revenue").eqNullSafe(prev_total)
    changed = prev_rows.isNull() | ~same
    return fp.select(
        "row_count",
        "total_revenue",
        prev_rows.cast("long").alias("previous_row_count"),
        prev_total.cast("double").alias("previous_total_revenue"),
        changed.alias("changed"),
        ((changed | F.lit(force)) & ~F.lit(check_only)).alias("rebuilt"),
    )


def append_state(spark: SparkSession, root: str, history: DataFrame, row_count: int, total: float, at=None) -> str:
    """Publish the history with one more state row (run id one above the last)."""
    last = history.agg(F.coalesce(F.max("run_id"), F.lit(0)).alias("last")).first()["last"]
    at = at or dt.datetime.now(dt.timezone.utc)
    new = spark.createDataFrame([(int(last) + 1, at, int(row_count), float(total))], HISTORY_SCHEMA)
    return publish(history.unionByName(new), root)


# --------------------------------------------------------------------------- index


def _validate_index(dim: int):
    def check(staged: DataFrame) -> None:
        row = staged.agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct("chunk_id").alias("ids"),
            F.count_if(F.col("embedding").isNull() | (F.size("embedding") != dim)).alias("bad"),
        ).first()
        if row["n"] == 0:
            raise EmptyIndexError("no chunks: the previous index stays in place")
        if row["ids"] != row["n"]:
            raise ValueError("chunk ids are not unique")
        if row["bad"]:
            raise ValueError(f"{row['bad']} vectors do not have {dim} values")

    return check


def build_index(files: DataFrame, index_root: str, encoder=None, dim: int = EMBEDDING_DIM, at=None) -> str | None:
    """Chunk, id and embed ``files (path, text)`` and publish them as the new index.

    Returns the new version's path, or None when the corpus has no chunks (the old
    index stays current). Ids and sizes are checked on the staged table before the swap.
    """
    chunks = retrieval.chunk_ids(retrieval.chunk_markdown(retrieval.markdown_docs(files)))
    embedded = retrieval.embed_text(chunks, "content", encoder, dim)
    stamped = embedded.withColumn("created_at", F.current_timestamp() if at is None else F.lit(at).cast("timestamp"))
    return index_overwrite(stamped, index_root, dim)


def update_index(files: DataFrame, index_root: str, encoder=None, dim: int = EMBEDDING_DIM, at=None) -> DataFrame:
    """Bring the index at ``index_root`` up to date with the folder's ``files (path, text)``.

    Only sections that are new or whose content changed are embedded; the others keep their
    stored vector. Returns every section of either side with its ``action``: added, removed,
    changed or unchanged. The comparison is stored first, so a stopped run can be repeated and
    the new index appears at once. A folder without sections leaves the old index in place and
    logs a warning.
    """
    spark, work = files.sparkSession, new_work_dir(files.sparkSession, "index-update")
    stored = latest_version(spark, index_root)
    old = spark.read.parquet(stored) if stored else spark.createDataFrame([], INDEX_SCHEMA)
    new = retrieval.chunk_ids(retrieval.chunk_markdown(retrieval.markdown_docs(files)))
    before = old.select("chunk_id", *(F.col(c).alias(f"old_{c}") for c in ("source", "section", "content")))
    same = F.col("content") == F.col("old_content")
    action = F.when(F.col("content").isNull(), "removed").when(F.col("old_content").isNull(), "added").when(same, "unchanged").otherwise("changed")
    compared = new.join(before, "chunk_id", "full").select(
        "chunk_id", F.coalesce("source", "old_source").alias("source"), F.coalesce("section", "old_section").alias("section"), "chunk_pos", "content", action.alias("action"))
    compared.write.parquet(work)
    compared = spark.read.parquet(work)

    stamp = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    fresh = retrieval.embed_text(compared.where("action in ('added', 'changed')").drop("action"), "content", encoder, dim).withColumn("created_at", stamp)
    kept = compared.where("action = 'unchanged'").drop("action").join(old.select("chunk_id", "embedding", "created_at"), "chunk_id")
    if index_overwrite(fresh.unionByName(kept), index_root, dim) is None:
        _log.warning("the folder holds no sections: the index at %s stays as it is", index_root)
    return compared


def index_overwrite(chunks: DataFrame, index_root: str, dim: int = EMBEDDING_DIM) -> str | None:
    """Replace the index with ``chunks`` (ids, vectors and ``created_at`` already set).

    Ids must be unique and every vector ``dim`` long; an empty set of chunks leaves the
    old index in place and returns None.
    """
    try:
        path = publish(chunks.select(*INDEX_COLUMNS), index_root, validate=_validate_index(dim))
    except EmptyIndexError:
        return None
    summary = retrieval.index_summary(chunks.sparkSession.read.parquet(path)).first()
    _log.info("index of %d chunks from %s", summary["chunks"], ", ".join(summary["sources"]))
    return path


def publish_reports(silver: DataFrame, root: str, at=None, gold: dict[str, DataFrame] | None = None) -> str:
    """Render the five reports and publish them as a ``(path, text, modified_at)`` table.

    ``gold`` holds the stored gold tables; without it they are computed from ``silver``.
    """
    docs = reports.report_documents(silver, gold or sales.gold_frames(silver))
    stamp = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return publish(docs.select(F.col("source").alias("path"), "text", stamp.alias("modified_at")), root)


def refresh_run(
    spark: SparkSession,
    silver: DataFrame,
    root: str,
    history_seed: DataFrame | None = None,
    force: bool = False,
    check_only: bool = False,
    encoder=None,
    gold: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Detect change, then (when rebuilding) write reports, rebuild the index, save state.

    Returns ``changed, rebuilt, reports, chunks`` plus the fingerprint columns.
    """
    history = load_history(spark, f"{root}/refresh_history", history_seed)
    decision = refresh_decision(silver, history, force, check_only).first()
    n_reports, n_chunks = 0, None
    if decision["rebuilt"]:
        reports_path = publish_reports(silver, f"{root}/reports", gold=gold)
        index_path = build_index(spark.read.parquet(reports_path), f"{root}/index", encoder)
        n_reports = spark.read.parquet(reports_path).count()
        n_chunks = spark.read.parquet(index_path).count() if index_path else 0
        append_state(spark, f"{root}/refresh_history", history, decision["row_count"], decision["total_revenue"])
    row = decision.asDict()
    row.update({"reports": n_reports, "chunks": n_chunks})
    schema = (
        "row_count long, total_revenue double, previous_row_count long, previous_total_revenue double, "
        "changed boolean, rebuilt boolean, reports int, chunks long"
    )
    return spark.createDataFrame([row], schema)


def refresh_published(spark: SparkSession, root: str, history_seed: DataFrame | None = None, force: bool = False, check_only: bool = False) -> DataFrame:
    """``refresh_run`` on the silver and gold tables stored under ``root``."""
    silver = read_latest(spark, f"{root}/silver", SILVER_SCHEMA)
    gold = {name: read_latest(spark, f"{root}/{name}") for name in ("top_products", "monthly_sales", "monthly_stats")}
    return refresh_run(spark, silver, root, history_seed, force, check_only, gold=gold)


# --------------------------------------------------------------------------- over a folder


def report_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = silver_of(spark, data_dir)
    return reports.report_documents(silver, sales.gold_frames(silver))


def build_index_from_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the Markdown files of ``report_docs`` into a fresh index and read it back."""
    root = new_work_dir(spark, "build-index")
    path = build_index(read_table(spark, data_dir, "report_docs"), f"{root}/index")
    if path is None:
        raise EmptyIndexError("report_docs holds no chunks")
    return spark.read.parquet(path)


def incremental_index_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the folder as it was, then update that index to the folder's later state."""
    root = f"{new_work_dir(spark, 'index')}/index"
    build_index(read_table(spark, data_dir, "report_docs"), root)
    return update_index(read_table(spark, data_dir, "report_revisions"), root)
