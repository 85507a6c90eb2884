"""Cluster vectors around centroids, found by a threshold algorithm.

For each dimension the centroids are kept sorted by their value there. A
vector starts at its own value in every list and walks outward, one centroid a
step. Each centroid met is compared exactly. The distances at the frontier of
all lists add up to a bound for every centroid not yet met, so the walk ends
when that sum is above the best exact distance. A sum equal to it goes on: a
centroid of smaller number could still tie.

Entries are whole numbers and new centroids are exact floored means, so the
result depends neither on partitions nor on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import saved
from .vectors import common_length, matrix, total, whole

#: Vectors that walk side by side.
BATCH = 1024
_FAR = np.iinfo(np.int64).max


class CentroidLists:
    """Centroids (whole numbers), sorted by value in each dimension."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        self.values = np.take_along_axis(centroids, self.order, 0)

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid; the smaller number on a tie."""
        parts = [self._walk(x[a:a + BATCH]) for a in range(0, len(x), BATCH)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _walk(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        k, dims = self.centroids.shape
        each = np.arange(dims)
        above = np.column_stack([np.searchsorted(self.values[:, j], x[:, j]) for j in each])
        below = above - 1
        distance = np.full((len(x), k), _FAR)
        walking = np.arange(len(x))
        while len(walking):
            own, up, down = x[walking], above[walking], below[walking]
            rise = np.where(up < k, self.values[np.minimum(up, k - 1), each] - own, _FAR)
            fall = np.where(down >= 0, own - self.values[np.maximum(down, 0), each], _FAR)
            higher = rise < fall
            met = self.order[np.where(higher, up, down), each]
            above[walking] += higher
            below[walking] -= ~higher
            new = np.zeros((len(walking), k), dtype=bool)
            new[np.arange(len(walking))[:, None], met] = True
            row, centroid = np.nonzero(new & (distance[walking] == _FAR))
            distance[walking[row], centroid] = ((own[row] - self.centroids[centroid]) ** 2).sum(axis=1)
            best = distance[walking]
            frontier = np.where(higher, rise, fall)
            walking = walking[((frontier ** 2).sum(axis=1) <= best.min(axis=1)) & (best == _FAR).any(axis=1)]
        return distance.argmin(axis=1), distance.min(axis=1)


def _first(rows: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids hash lowest."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return np.array([r["vector"] for r in rows.orderBy(order, "vector").limit(k).collect()], dtype=np.int64)


def _moved(rows: DataFrame, lists: CentroidLists) -> np.ndarray:
    """Each centroid's floored mean of its vectors; one without vectors stays."""
    k, dims = lists.centroids.shape

    def part(batch: pa.RecordBatch) -> np.ndarray:
        x = matrix(batch)
        sums = np.zeros((k, dims + 1), np.int64)
        np.add.at(sums, lists.nearest(x)[0], np.column_stack([x, np.ones(len(x), np.int64)]))
        return sums.ravel()

    sums = total(rows, part, k * (dims + 1), True).reshape(k, dims + 1)
    return np.where(sums[:, -1:] > 0, sums[:, :-1] // np.maximum(sums[:, -1:], 1), lists.centroids)


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, id_col: str = "vec_id",
            vector_col: str = "embedding", dims: int | None = None, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Assign each vector to one of ``k`` centroids; return the assignment and the centroids.

    Entries are counted in steps of 1 / ``scale``, rounded down. ``rounds`` times every
    vector joins its nearest centroid (squared Euclidean distance; the smaller
    number on a tie) and every centroid moves to the floored mean of its vectors.
    The assignment has a row ``vec_id``, ``cluster``, ``distance`` for each row
    with ``dims`` entries (by default the most common length), all of them finite
    and not too large. Repeated rows count each time, a row without id too.
    Fewer vectors than ``k`` give fewer centroids, an empty table none.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"))
    rows = whole(rows, scale)
    rows = saved(rows.where(F.size("vector") == (dims or common_length(rows))), "whole-vectors")
    lists = CentroidLists(_first(rows, k, seed))
    if len(lists.centroids):
        for _ in range(rounds):
            lists = CentroidLists(_moved(rows, lists))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near, distance = lists.nearest(matrix(batch))
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(near, pa.int32()), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])

    return saved(rows.mapInArrow(run, "vec_id bigint, cluster int, distance bigint"), "clusters"), lists.centroids


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clusters of all embeddings of 64 numbers, with the spread of each cluster and of all."""
    found, centroids = cluster(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), dims=64)
    spread = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    marks = [(i, spread.get(i, 0), sum(spread.values()), sha256(",".join(map(str, c)).encode()).hexdigest())
             for i, c in enumerate(centroids.tolist())]
    clusters = spark.createDataFrame(marks, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return (found.join(F.broadcast(clusters), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
