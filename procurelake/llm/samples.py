"""Folds and bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int = 5) -> Column:
    """CRC-32 of the id's text, modulo the number of folds; 0 for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def per_class(rows: DataFrame, label_col: str, id_col: str, size: int, classes: int = 1000) -> DataFrame:
    """About ``size`` rows of each label by a hash of the id; all of a rarer one.

    Only the most frequent ``classes`` labels take part, so the sample has a
    bound at any input size. The same rows come out on every run.
    """
    counts = (rows.where(F.col(label_col).isNotNull()).groupBy(label_col).count()
              .orderBy(F.desc("count"), label_col).limit(classes).collect())
    if not counts:
        return rows.limit(0)
    share = F.lit(0.0)
    for label, n in counts:
        share = F.when(F.col(label_col) == F.lit(label), F.lit(min(1.0, size / n))).otherwise(share)
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.where(place < share)
