"""Validity periods from stored versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import parse_landed_timestamp, trim_spaces


def landed_versions(landed: DataFrame, values: list[str], file: str = "dump_key") -> DataFrame:
    """One row per id and change stamp of landed text rows, from the greatest file.

    Rows whose id or stamp can't be read are left out.
    """
    read = landed.select(trim_spaces("id").try_cast("bigint").alias("id"),
                         parse_landed_timestamp("last_updated").alias("valid_from"), file, *values)
    return (read.where("id is not null and valid_from is not null").groupBy("id", "valid_from")
            .agg(F.max(F.struct(file, *values)).alias("_v"))
            .select("id", "valid_from", *[F.col(f"_v.{c}").alias(c) for c in values]))


def validity(versions: DataFrame, key: str = "id", start: str = "valid_from") -> DataFrame:
    """Add ``valid_to``, the start of the next version, and ``is_current``.

    Periods of one key meet without gap or overlap, in whatever order the
    versions came. One task sorts the versions of a key, which are as many as
    one line was changed.
    """
    after = F.lead(start).over(Window.partitionBy(key).orderBy(start))
    return versions.withColumn("valid_to", after).withColumn("is_current", F.col("valid_to").isNull())


def as_of(history: DataFrame, time) -> DataFrame:
    """The versions that were valid at ``time`` (a value or a column)."""
    at = F.lit(time).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to"))))
