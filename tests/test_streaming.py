"""Streaming jobs: many batches, a restart in the middle, and equality with the batch jobs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerline.operators import cleaning, sales, usage
from ledgerline.plans import sales as sales_plans
from ledgerline.plans import streams
from ledgerline.plans.tables import SAMPLE_SALT, silver_of
from ledgerline.schemas import BRONZE_SCHEMA, RAW_COLUMNS, SILVER_COLUMNS
from ledgerline.sources.lake import find_version, publish, read_latest
from ledgerline.streaming import jobs


def _split(df, folder, parts, seed=7):
    """Write ``df`` as ``parts`` files in random row order, as late and out-of-order arrivals."""
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        shuffled.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _landing_with(spark, source, n_files):
    """A landing folder holding only the first ``n_files`` split files (symlinks)."""
    landing = tempfile.mkdtemp(prefix="landing-")
    for path in source[:n_files]:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.symlink(os.path.join(path, name), os.path.join(landing, f"{os.path.basename(path)}-{name}"))
    return landing


def _null_safe(row):
    return tuple((x is None, str(x)) for x in row)


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=_null_safe)


def test_silver_upsert_survives_a_restart(spark, sf_small):
    raw = spark.read.parquet(os.path.join(sf_small, "retail_lines.parquet"))
    split = _split(raw, tempfile.mkdtemp(prefix="split-"), 4)
    root = tempfile.mkdtemp(prefix="silver-stream-")
    landing = _landing_with(spark, split, 2)
    jobs.run_silver_upsert(spark, landing, root, f"{root}/checkpoint", SAMPLE_SALT, files_per_batch=1)
    for path in split[2:]:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.symlink(os.path.join(path, name), os.path.join(landing, f"{os.path.basename(path)}-{name}"))
    jobs.run_silver_upsert(spark, landing, root, f"{root}/checkpoint", SAMPLE_SALT, files_per_batch=1)
    got = jobs.read_stream_silver(spark, root)
    want = cleaning.silver(cleaning.bronze(raw), SAMPLE_SALT)
    assert _rows(got, SILVER_COLUMNS) == _rows(want, SILVER_COLUMNS)
    monthly = jobs.read_stream_monthly(spark, root)
    cols = ["sale_month", "invoices_count", "revenue", "items_sold"]
    assert _rows(monthly, cols) == _rows(sales.monthly_sales(want), cols)


def test_bronze_stream_appends_each_row_once(spark, sf_small):
    raw = spark.read.parquet(os.path.join(sf_small, "retail_lines.parquet"))
    split = _split(raw, tempfile.mkdtemp(prefix="split-"), 3)
    root = tempfile.mkdtemp(prefix="bronze-stream-")
    landing = _landing_with(spark, split, 1)
    jobs.run_bronze_stream(spark, landing, f"{root}/bronze", f"{root}/checkpoint", files_per_batch=1)
    jobs.run_bronze_stream(spark, landing, f"{root}/bronze", f"{root}/checkpoint", files_per_batch=1)
    for path in split[1:]:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.symlink(os.path.join(path, name), os.path.join(landing, f"{os.path.basename(path)}-{name}"))
    jobs.run_bronze_stream(spark, landing, f"{root}/bronze", f"{root}/checkpoint", files_per_batch=1)
    got = spark.read.schema(BRONZE_SCHEMA).parquet(f"{root}/bronze")
    assert got.count() == raw.count()
    assert got.select("source_file").distinct().collect()[0][0] == cleaning.DEFAULT_SOURCE_FILE
    want = cleaning.bronze(raw)
    assert _rows(got.fillna(-1.0), RAW_COLUMNS) == _rows(want.fillna(-1.0), RAW_COLUMNS)


def test_question_activity_counts_copies_across_batches_once(spark, sf_small):
    log = spark.read.parquet(os.path.join(sf_small, "question_log.parquet"))
    doubled = log.unionByName(log)
    split = _split(doubled, tempfile.mkdtemp(prefix="split-"), 3)
    root = tempfile.mkdtemp(prefix="q-stream-")
    landing = _landing_with(spark, split, 2)
    jobs.run_question_activity(spark, landing, root, f"{root}/checkpoint", files_per_batch=1)
    for path in split[2:]:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.symlink(os.path.join(path, name), os.path.join(landing, f"{os.path.basename(path)}-{name}"))
    jobs.run_question_activity(spark, landing, root, f"{root}/checkpoint", files_per_batch=1)
    got = read_latest(spark, f"{root}/question_activity")
    cols = ["day", "route", "questions", "sessions", "with_vector"]
    assert _rows(got, cols) == _rows(usage.question_activity(log), cols)


def test_streams_read_a_table_of_several_files(spark, sf_small):
    """A table stored as a folder of part files gives the same rows as one file."""
    folder = tempfile.mkdtemp(prefix="parts-")
    for name in ("retail_lines", "question_log"):
        spark.read.parquet(os.path.join(sf_small, f"{name}.parquet")).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    assert streams.streaming_bronze_ingest(spark, folder).count() == spark.read.parquet(f"{folder}/retail_lines.parquet").count()
    cols = ["sale_month", "invoices_count", "revenue", "items_sold"]
    assert _rows(streams.streaming_monthly_sales(spark, folder), cols) == _rows(sales_plans.monthly_sales(spark, folder), cols)
    cols = ["day", "route", "questions"]
    assert _rows(streams.streaming_question_activity(spark, folder), cols) == _rows(streams.question_activity(spark, folder), cols)


def test_streams_read_a_table_of_one_file(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="single-")
    for name in ("retail_lines", "question_log"):
        os.symlink(os.path.join(sf_small, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
        os.symlink(os.path.join(sf_small, f"{name}.parquet"), os.path.join(folder, f"old-{name}.parquet"))
    assert streams.streaming_bronze_ingest(spark, folder).count() == spark.read.parquet(f"{folder}/retail_lines.parquet").count()
    assert _rows(streams.streaming_silver_upsert(spark, folder), SILVER_COLUMNS) == _rows(silver_of(spark, folder), SILVER_COLUMNS)
    cols = ["day", "route", "questions"]
    assert _rows(streams.streaming_question_activity(spark, folder), cols) == _rows(streams.question_activity(spark, folder), cols)


def _forget_last_commit(root):
    """The state a job is in when it stops after writing a batch and before committing it."""
    commits = os.path.join(root, "checkpoint", "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_streams_go_on_after_a_stop_between_output_and_commit(spark, sf_small):
    log = spark.read.parquet(os.path.join(sf_small, "question_log.parquet"))
    raw = spark.read.parquet(os.path.join(sf_small, "retail_lines.parquet"))
    folder = tempfile.mkdtemp(prefix="stopped-")
    jobs_by_table = {
        "questions": (log, lambda landing, root: jobs.run_question_activity(spark, landing, root, f"{root}/checkpoint", files_per_batch=1)),
        "lines": (raw, lambda landing, root: jobs.run_silver_upsert(spark, landing, root, f"{root}/checkpoint", SAMPLE_SALT, files_per_batch=1)),
        "bronze": (raw, lambda landing, root: jobs.run_bronze_stream(spark, landing, f"{root}/bronze", f"{root}/checkpoint", files_per_batch=1)),
    }
    for name, (table, run) in jobs_by_table.items():
        landing, root = os.path.join(folder, name), os.path.join(folder, f"{name}-out")
        table.repartition(2).write.parquet(landing)
        run(landing, root)
        _forget_last_commit(root)
        table.limit(40).coalesce(1).write.mode("append").parquet(landing)
        run(landing, root)
    cols = ["day", "route", "questions", "sessions", "with_vector"]
    assert _rows(read_latest(spark, f"{folder}/questions-out/question_activity"), cols) == _rows(usage.question_activity(log), cols)
    assert _rows(jobs.read_stream_silver(spark, f"{folder}/lines-out"), SILVER_COLUMNS) == _rows(cleaning.silver(cleaning.bronze(raw), SAMPLE_SALT), SILVER_COLUMNS)
    assert spark.read.schema(BRONZE_SCHEMA).parquet(f"{folder}/bronze-out/bronze").count() == raw.count() + 40


def test_a_new_checkpoint_recounts_old_questions(spark, sf_small):
    log = spark.read.parquet(os.path.join(sf_small, "question_log.parquet"))
    landing, root = f"{tempfile.mkdtemp(prefix='again-')}/log", tempfile.mkdtemp(prefix="again-out-")
    log.write.parquet(landing)
    for name in ("a", "b"):
        jobs.run_question_activity(spark, landing, root, f"{root}/checkpoint-{name}", files_per_batch=1)
    cols = ["day", "route", "questions", "sessions", "with_vector"]
    assert _rows(read_latest(spark, f"{root}/question_activity"), cols) == _rows(usage.question_activity(log), cols)


def test_a_missing_table_is_an_error(spark):
    with pytest.raises(AnalysisException):
        streams.streaming_bronze_ingest(spark, tempfile.mkdtemp(prefix="nothing-"))


def test_a_new_checkpoint_over_old_silver_adds_its_rows(spark, sf_small):
    raw = spark.read.parquet(os.path.join(sf_small, "retail_lines.parquet"))
    first, second = _split(raw, tempfile.mkdtemp(prefix="split-"), 2)
    root = tempfile.mkdtemp(prefix="silver-stream-")
    jobs.run_silver_upsert(spark, first, root, f"{root}/checkpoint-a", SAMPLE_SALT, monthly=False, files_per_batch=1)
    jobs.run_silver_upsert(spark, second, root, f"{root}/checkpoint-b", SAMPLE_SALT, monthly=False, files_per_batch=1)
    assert jobs.read_stream_silver(spark, root).count() == cleaning.silver(cleaning.bronze(raw), SAMPLE_SALT).count()


def test_run_ids_match_as_a_whole(spark):
    root = tempfile.mkdtemp(prefix="versions-")
    path = publish(spark.range(1), root, tag="2024-05-01")
    assert find_version(spark, root, "2024-05-01") == path and find_version(spark, root, "05-01") is None
