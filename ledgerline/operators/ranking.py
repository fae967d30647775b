"""Global row numbers without a single-partition window.

An ``ORDER BY`` window without ``PARTITION BY`` moves every row into one task. Here
rows are range-partitioned on the order instead, numbered within each range, and
shifted by the sizes of the ranges before them (one small aggregate of one row per
range). Range bounds come from a sample, so the ranged rows are written once and both
the numbering and the sizes read that copy. The order must end with a unique key so
that numbers are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import new_work_dir


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` numbering rows 1..n in ``order`` across the whole table."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_work_dir(spark, "ranged")
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id())
    ranged.write.parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_range", "_local", "_offset")
    )
