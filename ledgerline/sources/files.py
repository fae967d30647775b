"""File sources: the CSV export, Parquet layers and folders of Markdown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import RAW_SCHEMA


def csv_scan(spark: SparkSession, path: str, schema=RAW_SCHEMA) -> DataFrame:
    """Read the comma-separated export with a header row and a declared schema.

    Doubled quotes inside a quoted field are an escaped quote, as in the export.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("mode", "PERMISSIVE")
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table or layer."""
    return spark.read.parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))


def markdown_folder_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Each ``*.md`` file in a folder as one row ``(path, text, modified_at)``.

    Files are read whole as UTF-8, byte-order marks and CR characters included; the
    name filter is case-sensitive, so ``.MD`` files are skipped.
    """
    return (
        spark.read.text(folder, wholetext=True, pathGlobFilter="*.md")
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("value").alias("text"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
        )
    )


def markdown_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Each ``*.md`` file of a folder as ``(source, text)``, ``source`` being the file name."""
    files = markdown_folder_scan(spark, folder)
    return files.select(F.substring_index(F.col("path"), "/", -1).alias("source"), "text")
