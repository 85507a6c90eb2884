"""Bring a silver table back in line with its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import month_key, year_key
from ..operators.survivorship import latest_per_key
from ..session import saved
from ..sources import silver


def repair(spark: SparkSession, name: str, source: DataFrame) -> DataFrame:
    """Make silver table ``name`` hold exactly the rows of ``source``; return one row per changed id.

    The source wins whatever the stamps say. ``action`` is ``added``, ``replaced`` or
    ``removed``. Only months that hold a changed line, before or after, are
    rewritten. Columns that the source lacks are not compared and become NULL. A second repair changes nothing.
    """
    table = spark.table(name)
    columns = [c for c in source.columns if c in table.columns]
    held = latest_per_key(table.select(*columns), "id", ["last_updated"])
    values = F.struct(*[F.col(c) for c in columns])
    both = (held.select("id", F.col("last_updated").alias("silver_last_updated"), values.alias("_held"))
            .join(source.select("id", F.col("last_updated").alias("source_last_updated"), values.alias("_true")), "id", "full_outer"))
    action = (F.when(F.col("_held").isNull(), "added").when(F.col("_true").isNull(), "removed")
              .when(~F.col("_held").eqNullSafe(F.col("_true")), "replaced"))
    changed = saved(both.select("id", action.alias("action"), "silver_last_updated", "source_last_updated")
                    .where("action is not null"), "repaired")
    keys = {"year": year_key("last_updated"), "month": month_key("last_updated")}
    true = source.join(changed.select("id"), "id", "left_semi").select(*columns).withColumns(keys)
    months = (table.join(changed.select("id"), "id", "left_semi").select("year", "month")
              .union(true.select("year", "month")).distinct().collect())  # as many as the calendar has
    if months:
        months = [tuple(m) for m in months]
        kept = table.where(silver.in_partitions(months)).join(changed.select("id"), "id", "left_anti")
        silver.rewrite(spark, name, kept.unionByName(true, allowMissingColumns=True), months)
    return changed
