"""Whiten vectors by an incremental eigendecomposition of their covariance.

1. Each partition keeps the spectrum (mean, eigenvalues, eigenvectors) of the
   vectors it has read. More vectors change it by rank-one updates: their
   distances from their own mean, then the distance between both means. A
   rank-one update solves the secular equation for the new eigenvalues, after
   parts that the update leaves alone are set aside (deflation). Of a long batch
   the triangular factor is used, whose few rows have the same scatter.
2. Spectra of partitions are merged in the same way, some at a time: the scaled
   eigenvectors of one are the updates of the other.
3. A last pass over all vectors measures the covariance in the basis found
   (Rayleigh-Ritz), which removes what the updates lost to rounding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import saved
from .vectors import common_length, matrix, total, whole

#: Spectra that one task merges.
MERGED = 16
_EPS = np.finfo(float).eps


def _secular_roots(d: np.ndarray, z: np.ndarray) -> np.ndarray:
    """``d[j]`` minus each root (column) of 1 + sum(z**2 / (d - root)) = 0, for rising ``d``.

    Each root lies between two poles and is measured from the nearer one, so
    that small differences keep their digits. Steps follow a curve with these
    two poles; a step out of the bracket halves it instead.
    """
    n, weight = len(d), (z ** 2)[:, None]
    ends = np.append(d, d[-1] + (z ** 2).sum() * (1 + 4 * _EPS) + 4 * _EPS * abs(d[-1]))
    half = np.diff(ends) / 2
    before = np.tri(n, dtype=bool).T  # poles up to the one below the root
    right = 1 + (weight / (d[:, None] - d - half)).sum(axis=0) < 0
    right[-1] = False
    origin = np.where(right, ends[1:], d)
    gap, upper = d[:, None] - origin, ends[1:] - origin
    low, high = np.where(right, -half, 0), np.where(right, 0, np.append(half[:-1], 2 * half[-1]))
    at = (low + high) / 2
    for _ in range(80):
        apart = gap - at
        share = weight / apart
        value = 1 + share.sum(axis=0)
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        slope = share / apart
        left_slope = np.where(before, slope, 0).sum(axis=0)
        left, rest = apart.diagonal(), upper - at
        p, q = left_slope * left ** 2, (slope.sum(axis=0) - left_slope) * rest ** 2
        c = value - p / left - q / rest
        a, b = c * (left + rest) + p + q, left * rest * value
        root = np.sqrt(np.maximum(a ** 2 - 4 * b * c, 0))
        step = at + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        step = np.where((step > low) & (step < high), step, (low + high) / 2)
        exact = np.abs(value) <= n * _EPS * (1 + np.abs(share).sum(axis=0))
        if (exact | (np.abs(step - at) <= 4 * _EPS * np.abs(step))).all():
            break
        at = np.where(exact, at, step)
    return gap - at


def rank_one(values: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors of diag(values) + z z', for rising ``values``."""
    n = len(values)
    basis, vectors, values, z = np.eye(n), np.eye(n), values.copy(), z.copy()
    small = 8 * _EPS * max(np.abs(values).max(), z @ z)
    edges = [0, *(np.flatnonzero(np.diff(values) > small) + 1).tolist(), n]
    for a, b in zip(edges, edges[1:]):  # equal eigenvalues: one direction takes their whole share
        size = np.linalg.norm(z[a:b])
        if b - a > 1 and size:
            mirror = z[a:b].copy()
            mirror[-1] += np.copysign(size, mirror[-1])
            basis[a:b, a:b] -= 2 * np.outer(mirror, mirror) / (mirror @ mirror)
            z[b - 1], z[a:b - 1] = -np.copysign(size, z[b - 1]), 0
    live = np.flatnonzero(np.abs(z) * np.linalg.norm(z) > small)
    if len(live):
        d, own = values[live], z[live]
        with np.errstate(divide="ignore", invalid="ignore"):
            apart = _secular_roots(d, own)
        between = d[:, None] - d + np.eye(len(d))
        # Weights for which the roots found are exact, so that the vectors are orthogonal.
        size = np.exp((np.log(np.abs(apart)).sum(axis=1) - np.log(np.abs(between)).sum(axis=1)) / 2)
        turned = np.copysign(size, own)[:, None] / apart
        vectors[np.ix_(live, live)] = turned / np.linalg.norm(turned, axis=0)
        values[live] = d - apart.diagonal()
    order = np.argsort(values, kind="stable")
    return values[order], (basis @ vectors)[:, order]


class Spectrum:
    """Count, mean, and eigenvalues and eigenvectors of the scatter of some vectors."""

    def __init__(self, dims: int) -> None:
        self.n, self.mean = 0, np.zeros(dims)
        self.values, self.vectors = np.zeros(dims), np.eye(dims)

    def merge(self, n: int, mean: np.ndarray, factor: np.ndarray) -> None:
        """Add ``n`` vectors with this mean, whose scatter is factor' factor."""
        apart = mean - self.mean
        both = self.n + n
        for update in [*factor, np.sqrt(self.n * n / both) * apart]:
            if update.any():
                self.values, turn = rank_one(self.values, self.vectors.T @ update)
                self.vectors = self.vectors @ turn
        self.mean, self.n = self.mean + apart * (n / both), both

    def add(self, x: np.ndarray) -> None:
        """Add the rows of ``x``."""
        mean = x.mean(axis=0)
        centred = x - mean
        self.merge(len(x), mean, np.linalg.qr(centred, mode="r") if len(x) > x.shape[1] else centred)

    def row(self, part: int) -> pa.Table:
        return pa.table({"part": pa.array([part], pa.int64()), "n": [self.n], "mean": [self.mean.tolist()],
                         "values": [self.values.tolist()], "vectors": [self.vectors.ravel().tolist()]})


_ROW = "part bigint, n bigint, mean array<double>, values array<double>, vectors array<double>"


def _merged(rows: pa.Table) -> pa.Table:
    """One spectrum for those of several partitions."""
    rows = rows.sort_by("part")
    out = Spectrum(len(rows["mean"][0]))
    for own in rows.to_pylist():
        vectors = np.array(own["vectors"]).reshape(len(own["values"]), -1)
        out.merge(own["n"], np.array(own["mean"]), np.sqrt(np.maximum(own["values"], 0))[:, None] * vectors.T)
    return out.row(rows["part"][0].as_py() // MERGED)


def eigenvectors(rows: DataFrame, dims: int) -> np.ndarray:
    """An orthonormal basis close to the eigenvectors of the covariance of ``vector``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum(dims)
        for batch in batches:
            if batch.num_rows:
                own.add(matrix(batch).astype(float))
        if own.n:
            yield from own.row(TaskContext.get().partitionId()).to_batches()

    spectra = saved(rows.select("vector").mapInArrow(run, _ROW), "spectra")
    parts = spectra.count()
    while parts > 1:
        spectra = saved(spectra.groupBy(F.floor(F.col("part") / MERGED).alias("group"))
                        .applyInArrow(_merged, _ROW), "spectra")
        parts = spectra.count()
    return np.linalg.qr(np.array(spectra.first()["vectors"]).reshape(dims, dims))[0]


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding",
           scale: int = 1024, shift: int = 0) -> tuple[DataFrame, dict]:
    """Project vectors on their principal components, each scaled to variance one.

    Entries are counted as floor(``scale`` * x) + ``shift``. Returns a row ``vec_id``,
    ``deviation``, ``whitened`` for each vector of the most common length whose
    entries are finite and not too large, and the fit: ``n``, ``variances`` and
    ``explained`` share of each component, ``vectors`` (columns) and ``error``, the
    largest distance between the covariance of ``whitened`` and the identity.
    ``deviation`` is the exact sum of (n x - sum of all x)**2 over the entries, null
    where 64 bits don't hold it. Repeated rows count each time. A component without
    variance (all vectors equal, or few of them) is null in ``whitened``.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"))
    rows = whole(rows, scale, shift)
    dims = common_length(rows)
    none = vectors.sparkSession.createDataFrame([], "vec_id bigint, deviation bigint, whitened array<double>")
    if not dims:
        return none, {"n": 0, "variances": [], "explained": [], "vectors": np.zeros((0, 0)), "error": 0.0}
    rows = saved(rows.where(F.size("vector") == dims), "whole-vectors")
    sums = total(rows, lambda b: np.append(matrix(b).sum(axis=0), b.num_rows), dims + 1, True)
    n = int(sums[-1])
    mean, over = np.divmod(sums[:-1], n)  # the exact mean is mean + over / n
    centred = lambda b: (matrix(b) - mean) - over / n
    basis = eigenvectors(rows, dims)

    def scatter(batch: pa.RecordBatch) -> np.ndarray:
        y = centred(batch) @ basis
        return (y.T @ y).ravel()

    variance, turn = np.linalg.eigh(total(rows, scatter, dims * dims, False).reshape(dims, dims) / n)
    variance, turn = np.maximum(variance[::-1], 0), turn[:, ::-1]
    keep = min(components, dims)
    some = variance[:keep] > dims * _EPS * variance[0]
    axes = (basis @ turn)[:, :keep]
    weights = axes[:, some] / np.sqrt(variance[:keep][some])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                y = centred(batch)
                exact = (n * (matrix(batch) - mean) - over) ** 2
                fits = (y ** 2).sum(axis=1) * float(n) ** 2 < 9e18
                out = np.zeros((len(y), keep))
                out[:, some] = y @ weights
                flat = pa.array(out.ravel(), mask=np.tile(~some, len(y)))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], pa.array(exact.sum(axis=1), mask=~fits),
                     pa.ListArray.from_arrays(np.arange(len(y) + 1, dtype=np.int32) * keep, flat)],
                    ["vec_id", "deviation", "whitened"])

    white = saved(rows.mapInArrow(run, "vec_id bigint, deviation bigint, whitened array<double>"), "whitened")

    def products(batch: pa.RecordBatch) -> np.ndarray:
        y = np.nan_to_num(matrix(batch, "whitened"))
        return np.append(y.sum(axis=0), y.T @ y)

    found = total(white, products, keep + keep * keep, False) / n
    covariance = found[keep:].reshape(keep, keep) - np.outer(found[:keep], found[:keep])
    error = float(np.abs(covariance - np.diag(some)).max())
    explained = variance[:keep] / variance.sum() if variance.any() else variance[:keep]
    return white, {"n": n, "variances": variance[:keep].tolist(), "explained": explained.tolist(), "vectors": axes,
                   "error": error}


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The eight whitened components of every embedding, a row for each."""
    white, fit = whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), shift=100_000)
    explained = F.array(*map(F.lit, fit["explained"])).cast("array<double>")
    return (white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit["n"]).cast("bigint").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(fit["error"]).alias("identity_error")))
