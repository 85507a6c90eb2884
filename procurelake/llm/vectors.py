"""Vector columns as whole numbers, and sums over all vectors of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Greatest size of a whole-number entry; 64 squared differences still fit a 64-bit sum.
LARGEST = (1 << 27) - 1


def whole(rows: DataFrame, scale: int, shift: int = 0) -> DataFrame:
    """(id, vector) with each entry x as floor(scale * x) + shift.

    Vectors that are null, or hold a null, non-finite or too large entry
    (``LARGEST``), are left out.
    """
    fits = F.forall("vector", lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST - abs(shift)), F.lit(False)))
    return (rows.where(F.coalesce(fits, F.lit(False)))
            .select("id", F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("bigint") + shift)
                    .alias("vector")))


def common_length(rows: DataFrame) -> int:
    """The most frequent length of ``vector``, the smaller on a tie; 0 for an empty table."""
    found = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found["n"] if found else 0


def matrix(batch: pa.RecordBatch, name: str = "vector") -> np.ndarray:
    """A list column whose lists have one length as a matrix."""
    return batch[name].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def total(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], size: int, whole_numbers: bool) -> np.ndarray:
    """Sum of ``part(batch)``, an array of ``size`` numbers, over all batches.

    Each partition adds up its own; Spark adds the partitions place by place.
    """
    kind = np.int64 if whole_numbers else np.float64

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(size, kind)
        for batch in batches:
            if batch.num_rows:
                own += part(batch)
        at = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(own[at])], ["place", "value"])

    sums = (rows.mapInArrow(run, f"place bigint, value {'bigint' if whole_numbers else 'double'}")
            .groupBy("place").agg(F.sum("value").alias("value")).toPandas())
    out = np.zeros(size, kind)
    out[sums["place"].to_numpy(np.int64)] = sums["value"].to_numpy(kind)
    return out
