"""Warehouse tables over JDBC.

The warehouse is optional: every job publishes Parquet first and mirrors to JDBC only
when a URL is configured. Reads can be split across executors by a numeric column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_overwrite(df: DataFrame, url: str, table: str, options: dict | None = None) -> None:
    """Replace a warehouse table with the rows of ``df``."""
    writer = df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    options: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a warehouse table, split into ranges of ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 8)
        )
    return reader.load()
