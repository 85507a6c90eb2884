"""Running sums and last values in order, with long groups spread over tasks.

A window gives each group to one task. Here rows are cut into ranges of (group,
order), so a group that holds a third of a table spans several tasks. What a
range needs from earlier ones is one row for each group that spans ranges, and
there are fewer of these than ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import state_root


def before_each(df: DataFrame, groups: list[str], order: list[Column], sums: list[str] = (),
                lasts: list[str] = ()) -> DataFrame:
    """Add ``<name>_before`` for each column: its sum, or last value that isn't NULL, over the rows before.

    Rows come in ``order``, which must be total, within equal ``groups`` (NULLs
    are equal). Without earlier values a sum is 0 and a last value NULL.
    The ranged rows are checkpointed: their cuts come from a sample, and a second
    computation could cut them elsewhere.
    """
    spark = df.sparkSession
    state_root(spark)  # make sure a checkpoint folder is set
    names = [*sums, *lasts]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *groups, *order).withColumn("_range", F.spark_partition_id())
              .withColumn("_order", F.row_number().over(Window.partitionBy("_range").orderBy(*groups, *order)))
              .checkpoint())
    whole = ranged.groupBy("_range", *groups).agg(
        *[F.sum(c).alias(c) for c in sums],
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_order"))).alias(c) for c in lasts])
    group = Window.partitionBy(*groups)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (whole.withColumn("_ranges", F.count(F.lit(1)).over(group))
               .select(F.col("_range").alias("_r"), *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], "_ranges",
                       *[F.sum(c).over(earlier).alias(f"_{c}") for c in sums],
                       *[F.last(c, ignorenulls=True).over(earlier).alias(f"_{c}") for c in lasts])
               .where("_ranges > 1").drop("_ranges"))
    same = F.col("_range") == F.col("_r")
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    near = Window.partitionBy("_range", *groups).orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    own = ranged.withColumns({f"{c}_before": F.sum(c).over(near) for c in sums}
                             | {f"{c}_before": F.last(c, ignorenulls=True).over(near) for c in lasts})
    zero = F.lit(0)
    return own.join(F.broadcast(carried), same, "left").select(
        *df.columns, *[(F.coalesce(f"{c}_before", zero) + F.coalesce(f"_{c}", zero) if c in sums
                        else F.coalesce(f"{c}_before", f"_{c}")).alias(f"{c}_before") for c in names])
