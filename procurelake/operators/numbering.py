"""Consecutive numbering in a global order without a single-task window.

Rows are range-partitioned on the order, numbered within their range,
and shifted by the row counts of the ranges before them. The ranged and
locally numbered rows are checkpointed once (to the session's shared
checkpoint folder): range boundaries come from sampling, so computing the
range shuffle twice could cut the data differently for the counts and for
the numbers. Only one count per range feeds the offsets, so no task ever
holds more than its own range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import state_root


def global_row_number(df: DataFrame, order: list[Column], col: str = "row_no") -> DataFrame:
    """Add ``col``: 1, 2, 3, ... in ``order`` (which must be total)."""
    spark = df.sparkSession
    state_root(spark)  # make sure a checkpoint folder is set
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = (df.repartitionByRange(parts, *order)
             .withColumn("_range", F.spark_partition_id())
             .withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
             .checkpoint(eager=True))
    counts = local.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range, so this table is bounded by the partition count.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0))).select("_range", "_offset")
    return (local.join(F.broadcast(offsets), "_range")
            .withColumn(col, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_range", "_local", "_offset"))
