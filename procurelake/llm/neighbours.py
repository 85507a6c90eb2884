"""Approximate nearest neighbours by balanced posting lists.

A bounded sample is split into small, even clusters. Their centroids and a
neighbour graph over them are the only part held in memory. Every vector is
filed under its nearest centroid, and boundary vectors under several. A query
walks the graph to its nearest centroids, keeps the lists whose distance is
within a ratio of the nearest ones, and is compared with their vectors exactly.

How many lists a query must open depends on the vectors and on the number of
lists. So some queries are first compared with all vectors, and the lists that
hold their true neighbours set the number and the ratio for all queries.

Largest inner product becomes least distance by one more coordinate, which
gives every vector the same length. Long lists are cut into parts, so that no
task holds one whole. Of equal vectors only those with the smallest ids can be
among the nearest, so no more of them are filed than a result holds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import saved

SAMPLE = 40_000
LIST_SIZE = 500
MAX_LISTS = 20_000
#: Vectors of a list that one task compares with its queries.
PART_ROWS = 20_000
BATCH = 512
#: Links of a centroid to its nearest ones, and to any others.
NEAR_LINKS, FAR_LINKS = 24, 8
#: Centroids that a walk keeps in view beyond those asked for (and one in 64 of all), and those whose links it follows at once.
WIDER, STEP = 48, 8
#: Lists that every query opens; a single one may be its own vector's and hold no other.
LEAST_LISTS = 8
#: Queries that are compared with all vectors to see how many lists must be opened.
TRIAL_QUERIES = 256


def usable(vector: Column) -> Column:
    """True for vectors that are not null, not zero and hold finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(math.inf)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _lifted(x: np.ndarray, longest: float) -> np.ndarray:
    """Vectors divided by the greatest length, with a coordinate that makes each a unit vector."""
    x = x / longest
    return np.column_stack([x, np.sqrt(np.maximum(0, 1 - (x ** 2).sum(axis=1)))])


def _even_clusters(x: np.ndarray, size: int, random: np.random.Generator) -> list[np.ndarray]:
    """Centroids of clusters of at most ``size`` rows, by repeated small k-means splits."""
    todo, out = [np.arange(len(x))], []
    while todo:
        own = todo.pop()
        if len(own) <= size:
            out.append(x[own].mean(axis=0))
            continue
        k = min(8, -(-len(own) // size) + 1)
        centres = x[random.choice(own, k, replace=False)]
        for _ in range(8):
            near = (x[own] @ centres.T - 0.5 * (centres ** 2).sum(axis=1)).argmax(axis=1)
            centres = np.array([x[own[near == j]].mean(axis=0) if (near == j).any() else centres[j] for j in range(k)])
        parts = [own[near == j] for j in range(k)]
        if max(map(len, parts)) == len(own):  # equal rows: any cut is as good
            parts = np.array_split(own, -(-len(own) // size))
        todo += [p for p in parts if len(p)]
    return out


@dataclass
class CentroidGraph:
    """Centroids, their nearest centroids, and some of them to start from."""

    centroids: np.ndarray
    near: np.ndarray
    entries: np.ndarray
    longest: float

    @classmethod
    def fit(cls, sample: np.ndarray, longest: float, lists: int) -> CentroidGraph:
        """Cluster a sample into about ``lists`` even clusters and link their centroids."""
        random = np.random.default_rng(7)
        c = np.array(_even_clusters(_lifted(sample, longest), max(1, len(sample) // lists), random), dtype=np.float32)
        return cls.over(c, longest, random)

    @classmethod
    def over(cls, c: np.ndarray, longest: float, random: np.random.Generator) -> CentroidGraph:
        """Link each centroid to its nearest ones, and to a few anywhere that lead out of a dead end."""
        close = min(NEAR_LINKS, len(c) - 1)
        near = random.integers(0, len(c), (len(c), close + min(FAR_LINKS, len(c) - 1)))
        for a in range(0, len(c), BATCH):
            distance = cls._distance(c[a:a + BATCH], c)
            distance[np.arange(len(distance)), a + np.arange(len(distance))] = np.inf
            if close:
                near[a:a + BATCH, :close] = np.argpartition(distance, close - 1, axis=1)[:, :close]
        return cls(c, near, random.choice(len(c), min(len(c), 4 * math.isqrt(len(c)) + 1), replace=False), longest)

    @staticmethod
    def _distance(x: np.ndarray, c: np.ndarray) -> np.ndarray:
        return np.maximum((x ** 2).sum(axis=1)[:, None] + (c ** 2).sum(axis=1) - 2 * x @ c.T, 0)

    def nearest(self, x: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """About the ``most`` nearest centroids of each row and their distances, nearest first.

        The walk starts at the best of the entries. Each step follows the links of the
        nearest centroids not yet followed, and ends when all on a list wider than the result have been.
        """
        count, most = len(self.centroids), min(most, len(self.centroids))
        width = min(count, most + WIDER + count // 64)
        length = (self.centroids ** 2).sum(axis=1)
        row = np.arange(len(x))[:, None]
        met = np.zeros((len(x), count), dtype=bool)
        met[:, self.entries] = True
        found = np.tile(self.entries, (len(x), 1))
        distance = self._distance(x, self.centroids[self.entries])
        followed = np.zeros(found.shape, dtype=bool)
        while True:
            order = np.argsort(distance, axis=1, kind="stable")[:, :width]
            found, distance, followed = (np.take_along_axis(v, order, 1) for v in (found, distance, followed))
            step = np.argsort(followed, axis=1, kind="stable")[:, :STEP]
            if np.take_along_axis(followed | np.isinf(distance), step, 1).all():
                return found[:, :most], np.sqrt(distance[:, :most])
            np.put_along_axis(followed, step, True, 1)
            links = np.sort(self.near[np.take_along_axis(found, step, 1)].reshape(len(x), -1), axis=1)
            old = met[row, links]
            old[:, 1:] |= links[:, 1:] == links[:, :-1]
            met[row, links] = True
            at, place = np.nonzero(~old)
            new = links[at, place]
            far = np.full(links.shape, np.inf, dtype=np.float32)
            far[at, place] = np.maximum(
                (x ** 2).sum(axis=1)[at] + length[new] - 2 * np.einsum("ij,ij->i", x[at], self.centroids[new]), 0)
            found, distance = np.concatenate([found, links], axis=1), np.concatenate([distance, far], axis=1)
            followed = np.concatenate([followed, np.zeros(links.shape, dtype=bool)], axis=1)

    def lists(self, vectors: np.ndarray, query: bool, most: int, ratio: float) -> Iterator[np.ndarray]:
        """The lists of each vector: within ``ratio`` times the least distance, ``most`` at most.

        For a query the distance of the list number ``LEAST_LISTS`` counts as the least.
        """
        for a in range(0, len(vectors), BATCH):
            own = vectors[a:a + BATCH]
            for ids, far in zip(*self.nearest(self._placed(own, query), most)):
                yield ids[far <= ratio * far[min(LEAST_LISTS, len(far)) - 1 if query else 0] + 1e-6]

    def _placed(self, x: np.ndarray, query: bool) -> np.ndarray:
        """Queries or vectors as unit vectors among the centroids."""
        return (np.column_stack([x / np.linalg.norm(x, axis=1, keepdims=True), np.zeros(len(x))]) if query
                else _lifted(x, self.longest)).astype(np.float32)

    def needed(self, queries: np.ndarray, neighbours: np.ndarray, copies: int,
               closure: float) -> tuple[np.ndarray, np.ndarray]:
        """For each query and one neighbour of it: how many lists to open, and to what ratio, to meet it."""
        count, ratio = np.zeros(len(queries), dtype=np.int64), np.zeros(len(queries))
        filed = self.lists(neighbours, False, copies, closure)
        for a in range(0, len(queries), BATCH):
            distance = np.sqrt(self._distance(self._placed(queries[a:a + BATCH], True), self.centroids))
            least = min(LEAST_LISTS, len(self.centroids)) - 1
            for i, (far, own) in enumerate(zip(distance, filed), a):
                count[i] = (far <= far[own].min()).sum()
                ratio[i] = far[own].min() / max(np.partition(far, least)[least], 1e-6)
        return count, ratio


def fit(vectors: DataFrame, sample_rows: int = SAMPLE) -> CentroidGraph | None:
    """Fit the graph to about ``sample_rows`` rows of (id, vector); None for an empty table."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    rows, longest = vectors.agg(F.count(F.lit(1)), F.max(length)).first()
    if not rows:
        return None
    share = int(min(1.0, sample_rows / rows) * (1 << 30))
    sample = vectors.where(F.pmod(F.xxhash64(F.lit("fit"), "id"), F.lit(1 << 30)) < share).orderBy("id").toPandas()
    if sample.empty:
        sample = vectors.limit(1).toPandas()
    return CentroidGraph.fit(np.array(sample["vector"].tolist(), dtype=np.float64), longest * (1 + 1e-9),
                             max(1, min(MAX_LISTS, rows // LIST_SIZE)))


def _filed(df: DataFrame, graph: CentroidGraph, query: bool, most: int, ratio: float) -> DataFrame:
    """A row for each list of each vector."""
    @F.pandas_udf("array<int>")
    def lists(vectors: pd.Series) -> pd.Series:
        x = np.array(vectors.tolist(), dtype=np.float64).reshape(len(vectors), -1)
        return pd.Series([ids.tolist() for ids in graph.lists(x, query, most, ratio)])
    return df.withColumn("list", F.explode(lists("vector")))


def _compare(k: int):
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if len(queries) and len(rows):
            q = np.array(queries["vector"].to_pylist(), dtype=np.float64)
            x, ids = np.array(rows["vector"].to_pylist(), dtype=np.float64), rows["id"].to_numpy()
            for i, own in enumerate(queries["id"].to_numpy()):
                rough = x @ q[i]
                rough[ids == own] = -np.inf
                least = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
                at = np.flatnonzero((rough >= least - 1e-9 * abs(least)) & (rough > -np.inf)) if least > -np.inf \
                    else np.flatnonzero(rough > -np.inf)
                score = (x[at] * q[i]).sum(axis=1)  # the same sum in whichever list a vector is
                keep = np.lexsort((ids[at], -score))[:k]
                out.append((np.full(len(keep), own), ids[at][keep], score[keep]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))
    return run


def _nearest(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of the found rows of each query, ranked."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def _breadth(rows: DataFrame, asked: DataFrame, graph: CentroidGraph, k: int, copies: int, closure: float,
             recall: float) -> tuple[int, float]:
    """How many lists to open, and to what ratio, for ``recall`` of the true neighbours of some queries."""
    some = asked.orderBy(F.xxhash64(F.lit("trial"), "id"), "id").limit(TRIAL_QUERIES).toArrow()
    compare = _compare(k)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from compare(some, pa.Table.from_batches([batch])).to_batches()

    true = _nearest(rows.select("id", "vector").mapInArrow(compared, "query_id bigint, vec_id bigint, score double"), k)
    pairs = (rows.join(F.broadcast(true.select("query_id", F.col("vec_id").alias("id"))), "id")
             .select("query_id", "vector").toPandas())
    if pairs.empty:
        return 0, 0.0
    queries = dict(zip(some["id"].to_pylist(), some["vector"].to_pylist()))
    count, ratio = graph.needed(np.array([queries[i] for i in pairs["query_id"]], dtype=np.float64),
                                np.array(pairs["vector"].tolist(), dtype=np.float64), copies, closure)
    widest = float(np.quantile(ratio, (1 + recall) / 2, method="higher"))
    count[ratio > widest] = len(graph.centroids)
    return int(np.quantile(count, recall, method="higher")), widest


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
           vector_col: str = "embedding", copies: int = 6, closure: float = 1.15,
           probes: int = 64, ratio: float = 1.2, recall: float = 0.96) -> DataFrame:
    """The ``k`` rows of largest inner product for each query, by ``query_id``, ``rank``, ``vec_id``, ``score``.

    A row is never its own neighbour. Ties go to the smaller id. Unusable
    vectors (see ``usable``), rows without id, and vectors of another length
    than the most common one take no part. Rows that repeat an id and a vector
    count once. Fewer candidates than ``k`` give fewer rows. A true neighbour is
    found if one of its lists, ``copies`` at most, is among those that its query
    opens. A query opens ``probes`` lists within ``ratio``, or as many more as it
    takes to find the share ``recall`` of the true neighbours of a sample of queries.
    """
    def plain(df: DataFrame) -> DataFrame:
        return (df.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"))
                .where(F.col("id").isNotNull() & usable(F.col("vector"))))

    rows = plain(vectors)
    size = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    if size is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows, asked = (x.where(F.size("vector") == size["n"]).dropDuplicates(["id", "vector"]) for x in (rows, plain(queries)))
    same = [F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")]
    for group in ([*same, F.pmod("id", F.lit(64))], same):
        rows = (rows.withColumn("_n", F.row_number().over(Window.partitionBy(*group).orderBy("id")))
                .where(F.col("_n") <= k + 1).drop("_n"))
    rows = saved(rows, "vectors")
    graph = fit(rows)
    if graph is not None:
        least, widest = _breadth(rows, asked, graph, k, copies, closure, recall)
        probes, ratio = max(probes, least), max(ratio, widest)
    filed = saved(_filed(rows, graph, False, copies, closure), "postings")
    parts = filed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias("parts"))
    parts = saved(parts, "lists")
    filed = (filed.join(parts, "list").withColumn("part", F.expr("int(pmod(xxhash64(id), parts))")))
    routed = (_filed(asked, graph, True, probes, ratio).join(parts, "list")
              .withColumn("part", F.explode(F.expr("sequence(0, parts - 1)"))))
    found = (routed.select("list", "part", "id", "vector").groupBy("list", "part")
             .cogroup(filed.select("list", "part", "id", "vector").groupBy("list", "part"))
             .applyInArrow(_compare(k), "query_id bigint, vec_id bigint, score double"))
    return _nearest(found, k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return search(vectors, vectors.where("vec_id % 20 = 0"))
