"""Parquet tables published as whole versions.

A write lands in a staging folder and becomes visible with one directory rename, so
readers see the previous version or the new one, never a half-written table. Each
table root holds ``version-*`` folders; the reader takes the newest complete one.
Old versions are left in place for the retention policy of the deployment.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import new_work_dir
from ledgerline.sources.jdbc import jdbc_overwrite

VERSION_PREFIX = "version-"
# Writes land here first; readers only ever list complete ``version-*`` folders.
STAGING_PREFIX = "staging-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and fs.getFileStatus(hpath).isFile()


def _complete_versions(spark: SparkSession, root: str) -> list[str]:
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    names = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            names.append(name)
    return sorted(names)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete version under ``root``, or None."""
    versions = _complete_versions(spark, root)
    return f"{root}/{versions[-1]}" if versions else None


def find_version(spark: SparkSession, root: str, tag: str) -> str | None:
    """Path of the complete version published under ``tag``, or None."""
    for name in _complete_versions(spark, root):
        if name.removeprefix(VERSION_PREFIX).partition("-")[2] == tag:
            return f"{root}/{name}"
    return None


def publish(
    df: DataFrame,
    root: str,
    tag: str | None = None,
    partition_by: list[str] | None = None,
    validate=None,
) -> str:
    """Write ``df`` as a new version of the table at ``root`` and return its path.

    With a ``tag`` (such as a run id) the publish is idempotent: if that version is
    already complete it is returned untouched, so a restarted run does not write twice.
    ``validate`` receives the staged table read back and may raise to stop the publish;
    the previous version then stays current and the staging folder is removed.
    """
    spark = df.sparkSession
    if tag is not None:
        done = find_version(spark, root, tag)
        if done:
            return done
    staging = stage(df, root, partition_by)
    if validate is not None:
        try:
            validate(spark.read.parquet(staging))
        except Exception:
            discard_staged(spark, staging)
            raise
    return publish_staged(spark, staging, root, tag)


def stage(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` next to the versions of the table at ``root``, where readers don't see it; returns its path."""
    staging = f"{root}/{STAGING_PREFIX}{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    return staging


def discard_staged(spark: SparkSession, staging: str) -> None:
    """Remove a table that ``stage`` wrote in this run and that is not to be published."""
    fs, hstaging = _fs(spark, staging)
    fs.delete(hstaging, True)


def publish_staged(spark: SparkSession, staging: str, root: str, tag: str | None = None) -> str:
    """Make a staged table the newest version at ``root`` with one rename; returns its path."""
    final = f"{root}/{VERSION_PREFIX}{time.time_ns():020d}-{tag or uuid.uuid4().hex[:12]}"
    fs, hstaging = _fs(spark, staging)
    if not fs.rename(hstaging, _fs(spark, final)[1]):
        raise OSError(f"could not publish {staging} as {final}")
    return final


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """The newest complete version of the table at ``root``."""
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no published version under {root}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


BATCH_PREFIX = "batch-"


def append_batch(df: DataFrame, root: str, tag: str) -> str:
    """Add one micro-batch as its own folder under ``root`` and return its path.

    The batch always runs in full, since a stream only saves its state for partitions that
    were computed. Of a batch that already has its folder the new copy is thrown away.
    """
    spark = df.sparkSession
    final = f"{root}/{BATCH_PREFIX}{tag}"
    staging = f"{root}/{STAGING_PREFIX}{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    fs, hstaging = _fs(spark, staging)
    if path_exists(spark, final):
        fs.delete(hstaging, True)
    elif not fs.rename(hstaging, _fs(spark, final)[1]):
        raise OSError(f"could not add batch {tag} under {root}")
    return final


def batch_tags(spark: SparkSession, root: str) -> set[str]:
    """The tags of all committed batches under ``root``."""
    fs, hroot = _fs(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(hroot)] if fs.exists(hroot) else []
    return {name.removeprefix(BATCH_PREFIX) for name in names if name.startswith(BATCH_PREFIX)}


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All committed batches under ``root`` as one table (empty when there are none)."""
    if not batch_tags(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{BATCH_PREFIX}*")


def parquet_overwrite(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Replace the table at ``root`` with ``df``: a new complete version, swapped in at once."""
    return publish(df, root, partition_by=partition_by)


def publish_tables(tables: dict[str, DataFrame], root: str, jdbc: dict | None = None) -> dict[str, str]:
    """Publish each named result under ``root/<name>``, mirror it to JDBC when configured,
    and register the written rows as a view of that name."""
    paths = {}
    for name, df in tables.items():
        paths[name] = publish(df, f"{root}/{name}")
        written = df.sparkSession.read.parquet(paths[name])
        if jdbc:
            jdbc_overwrite(written, jdbc["url"], name, jdbc.get("options"))
        written.createOrReplaceTempView(name)
    return paths


PART_PREFIX = "part-"


def publish_parts(df: DataFrame, root: str, label_col: str, tag: str, merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> list[str]:
    """Publish ``df`` as new versions of the parts named by ``label_col`` under ``root``; returns their labels.

    Only the parts present in ``df`` change; each is staged in one write and swapped in
    with its own rename, so a reader sees every part at its old or new version. A part
    that already holds a version with ``tag`` keeps it (a replayed batch writes nothing).
    With ``merge``, a part that has rows already gets ``merge(stored rows, new rows)``,
    which has to name the parts in ``label_col`` again.
    """
    spark = df.sparkSession
    staging = f"{root}/{STAGING_PREFIX}{uuid.uuid4().hex}"
    df.write.mode("errorifexists").partitionBy(label_col).parquet(staging)
    fs, hstaging = _fs(spark, staging)
    staged = {}
    for status in fs.listStatus(hstaging):
        name = status.getPath().getName()
        if status.isDirectory() and "=" in name:
            staged[name.split("=", 1)[1]] = status.getPath()
    fresh = {label: path for label, path in staged.items() if not find_version(spark, f"{root}/{PART_PREFIX}{label}", tag)}
    held = [label for label in fresh if merge and latest_version(spark, f"{root}/{PART_PREFIX}{label}")]
    if held:
        schema = df.drop(label_col).schema
        new = spark.read.schema(schema).parquet(*(fresh.pop(label).toString() for label in held))
        publish_parts(merge(read_parts(spark, root, schema, held), new), root, label_col, tag)
    for label, path in fresh.items():
        part_root = f"{root}/{PART_PREFIX}{label}"
        fs.mkdirs(_fs(spark, part_root)[1])
        final = f"{part_root}/{VERSION_PREFIX}{time.time_ns():020d}-{tag}"
        if not fs.rename(path, _fs(spark, final)[1]):
            raise OSError(f"could not publish part {label} under {root}")
    fs.delete(hstaging, True)
    return sorted(staged)


def part_versions(spark: SparkSession, root: str, labels: list[str] | None = None) -> list[str]:
    """Latest complete version of each part under ``root`` (or of the given labels)."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    paths = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(PART_PREFIX)):
            continue
        if labels is not None and name[len(PART_PREFIX):] not in labels:
            continue
        latest = latest_version(spark, f"{root}/{name}")
        if latest:
            paths.append(latest)
    return paths


def read_parts(spark: SparkSession, root: str, schema, labels: list[str] | None = None) -> DataFrame:
    """The parts under ``root`` at their latest versions, as one table."""
    paths = part_versions(spark, root, labels)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, so that later steps don't compute it again."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
