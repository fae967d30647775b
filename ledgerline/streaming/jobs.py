"""Incremental bronze, silver, monthly sales, question activity and agent visits on Structured Streaming.

Each job reads arriving files with a file source, keeps its progress in a checkpoint
folder and runs until the files present have been processed (``availableNow``), so it
can be scheduled like a batch job and resumes after the last committed batch. Batch
outputs are idempotent by batch id, so a batch replayed after a stop changes nothing.
"""

from __future__ import annotations

import re
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import cleaning, sales, usage, visits
from ledgerline.schemas import RAW_SCHEMA, SILVER_SCHEMA
from ledgerline.sources.lake import append_batch, find_version, is_file, latest_version, publish, publish_parts, read_batches, read_latest, read_parts

BATCH_BYTES = 2**34
MONTHLY_SCHEMA = "sale_month timestamp, invoices_count long, revenue double, items_sold double"
QUESTION_SCHEMA = T.StructType(
    [
        T.StructField("question_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("question", T.StringType()),
        T.StructField("route", T.StringType()),
        T.StructField("metric_id", T.StringType()),
        T.StructField("sql_text", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]
)
CALL_SCHEMA = (
    "call_id long, session_id string, tool string, started_at timestamp, ended_at timestamp, outcome string, logged_at timestamp"
)
# Visits as the stream stores them: ``batch`` names the batch that last changed the row.
STORED_VISIT_SCHEMA = f"{visits.VISIT_SCHEMA}, batch string, closed boolean"


def file_stream(spark: SparkSession, folder: str, schema, glob: str = "*.parquet", files_per_batch: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Arriving files in ``folder``, or one file, as a stream with a declared schema.

    A location that does not exist is an error; it never reads as an empty stream. The
    file source only opens folders and patterns, so one file is named by a pattern that
    matches it alone. A batch takes about ``BATCH_BYTES`` of files, or ``files_per_batch``
    files: each batch also has to read what is stored, so a backlog of many small files must
    not become as many batches.
    """
    if is_file(spark, folder):
        parent, _, name = folder.rpartition("/")
        folder = f"{parent}/" + re.sub(r"([\\{}\[\]*?,])", r"\\\1", name[:-1]) + f"[{name[-1]}]"
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    reader = reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"')
    return reader.format(fmt).load(folder)


def run_bronze_stream(
    spark: SparkSession, folder: str, bronze_path: str, checkpoint: str,
    source_file: str = cleaning.DEFAULT_SOURCE_FILE, glob: str = "*.parquet", files_per_batch: int | None = None, fmt: str = "parquet",
) -> None:
    """Append every arriving export row once to bronze (Parquet file sink, exactly once).

    ``ingested_at`` is the time of the batch that carried the row.
    """
    rows = cleaning.bronze(file_stream(spark, folder, RAW_SCHEMA, glob, files_per_batch, fmt), source_file)
    query = (
        rows.writeStream.format("parquet")
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def _current(spark: SparkSession, root: str, schema) -> DataFrame:
    return read_latest(spark, root, schema) if latest_version(spark, root) else _empty(spark, schema)


MONTH_LABEL = "_month"


def month_label(col: str = "sale_month"):
    return F.date_format(F.col(col), "yyyy-MM")


def read_stream_silver(spark: SparkSession, root: str, months: list[str] | None = None) -> DataFrame:
    """Streaming silver: every month at its latest version (or only ``months``)."""
    return read_parts(spark, f"{root}/silver", SILVER_SCHEMA, months)


def upsert_batch(spark: SparkSession, root: str, incoming: DataFrame, tag: str, monthly: bool = True) -> None:
    """Merge cleaned silver rows into the months they fall in, then their monthly rows.

    ``incoming`` is computed once. Months without stored rows take theirs as they are; only
    the others are read, merged and rewritten, so a batch costs what its months hold rather
    than the whole table.
    """
    labelled = lambda rows: rows.withColumn(MONTH_LABEL, month_label())
    merge = lambda stored, new: labelled(cleaning.merge_silver(stored, new))
    touched = publish_parts(labelled(incoming), f"{root}/silver", MONTH_LABEL, tag, merge)
    if monthly and touched:
        fresh = sales.monthly_sales(read_stream_silver(spark, root, touched))
        publish_parts(labelled(fresh), f"{root}/monthly_sales", MONTH_LABEL, tag)


def read_stream_monthly(spark: SparkSession, root: str) -> DataFrame:
    return read_parts(spark, f"{root}/monthly_sales", MONTHLY_SCHEMA)


def _batch_tag(checkpoint: str, batch_id: int) -> str:
    """Names a batch together with its checkpoint: another checkpoint counts its batches from 0 again."""
    return f"batch{zlib.crc32(checkpoint.encode()):08x}-{batch_id}"


def run_silver_upsert(
    spark: SparkSession, folder: str, root: str, checkpoint: str, salt: str,
    glob: str = "*.parquet", files_per_batch: int | None = None, monthly: bool = True,
) -> None:
    """Clean each arriving batch and upsert it into silver by the dedup key.

    Silver is stored as one versioned folder per sale month; a batch rewrites only the
    months its lines fall in (late lines reopen their own month), and with ``monthly``
    the monthly sales rows of those months are recomputed from the merged lines.
    """
    if not salt:
        raise ValueError("the silver stream needs a pseudonymisation salt")

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(spark, root, cleaning.clean_batch(cleaning.bronze(batch), salt), _batch_tag(checkpoint, batch_id), monthly)

    stream = file_stream(spark, folder, RAW_SCHEMA, glob, files_per_batch)
    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_question_activity(
    spark: SparkSession, folder: str, root: str, checkpoint: str, glob: str = "*.parquet", files_per_batch: int | None = None,
) -> None:
    """Count questions per day and route as the log grows; repeated log rows count once.

    Seen question ids live in the stream's deduplication state, kept in the checkpoint
    across restarts. New questions are appended per batch and only the days a batch
    touches are recounted. A batch that is repeated after a stop runs in full, so that the
    state is saved, but its questions are stored once.
    """
    questions_root, activity_root = f"{root}/questions", f"{root}/question_activity"
    activity_schema = "day date, route string, questions long, sessions long, with_vector long"

    def count(batch: DataFrame, batch_id: int) -> None:
        tag = _batch_tag(checkpoint, batch_id)
        new = spark.read.schema(QUESTION_SCHEMA).parquet(append_batch(batch, questions_root, tag))
        days = usage.question_days(new).select("day").distinct()
        fresh = usage.question_activity(
            read_batches(spark, questions_root, QUESTION_SCHEMA)
            .withColumn("day", F.to_date("asked_at"))
            .join(F.broadcast(days), "day", "left_semi")
            .drop("day")
        )
        stored = _current(spark, activity_root, activity_schema)
        kept = stored.join(F.broadcast(days), "day", "left_anti")
        publish(kept.unionByName(fresh.select(*kept.columns)), activity_root, tag=tag)

    stream = file_stream(spark, folder, QUESTION_SCHEMA, glob, files_per_batch).dropDuplicates(["question_id"])
    query = (
        stream.writeStream.foreachBatch(count)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_agent_visits(
    spark: SparkSession, folder: str, root: str, checkpoint: str, glob: str = "*.parquet", files_per_batch: int | None = None,
) -> None:
    """Group arriving tool calls into visits; calls logged over 24 hours late go to ``late_calls``.

    A batch is merged with the open visits only. Once no call that is still in time can reach a
    visit, judged by the newest logging time of the batch, the visit moves to ``closed_visits``
    and is not read again. Should calls arrive out of order even so, they become a piece of
    their own there, which ``read_agent_visits`` joins to its visit. Copies of a call are
    found among stored calls of the same time span. A batch repeated after a stop finds its
    calls stored and its visits published, and changes neither.
    """
    calls_root, open_root = f"{root}/calls", f"{root}/visits"

    def merge(batch: DataFrame, batch_id: int) -> None:
        tag = _batch_tag(checkpoint, batch_id)
        span = batch.agg(*(F.unix_micros(of(c)) for of, c in ((F.min, "started_at"), (F.max, "started_at"), (F.max, "logged_at")))).first()
        if span[0] is None:
            return
        first, last, logged = (F.timestamp_micros(F.lit(at)) for at in span)
        seen = read_batches(spark, calls_root, CALL_SCHEMA).where(F.col("started_at").between(first, last))
        unseen = batch.dropDuplicates(["call_id"]).join(seen.select("call_id"), "call_id", "left_anti")
        new = spark.read.schema(CALL_SCHEMA).parquet(append_batch(unseen, calls_root, tag))
        append_batch(new.where(visits.is_late()), f"{root}/late_calls", tag)
        if find_version(spark, open_root, tag):
            return
        before, version = _current(spark, open_root, STORED_VISIT_SCHEMA), latest_version(spark, open_root)
        if version:
            # Closed rows stay in their version until the next batch has put them away.
            append_batch(before.where("closed"), f"{root}/closed_visits", version.rpartition("/")[2])
        pieces = before.where("not closed").drop("batch", "closed").unionByName(visits.visit_pieces(new.where(~visits.is_late())))
        reach = logged - F.lit(visits.LATE_AFTER + visits.BREAK)
        merged = visits.merge_visits(pieces).select("*", F.lit(tag).alias("batch"), (F.col("visit_end") < reach).alias("closed"))
        publish(merged, open_root, tag=tag)

    query = (
        file_stream(spark, folder, CALL_SCHEMA, glob, files_per_batch)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_agent_visits(spark: SparkSession, root: str) -> DataFrame:
    """All visits so far, open ones included.

    A closed visit may stand in the newest version and among the closed ones at once; it counts once.
    """
    stored = _current(spark, f"{root}/visits", STORED_VISIT_SCHEMA).unionByName(read_batches(spark, f"{root}/closed_visits", STORED_VISIT_SCHEMA))
    return visits.merge_visits(stored.dropDuplicates(["session_id", "visit_start", "batch"]).drop("batch", "closed"))


def read_late_calls(spark: SparkSession, root: str) -> DataFrame:
    """Calls that were logged too late to count in a visit."""
    return read_batches(spark, f"{root}/late_calls", CALL_SCHEMA)
