"""Centroids and whitening against plain numpy over invented vectors."""

import math
from hashlib import sha256

import numpy as np
import pytest

from procurelake.llm import centroids, whitening

ODD = [(9000, None), (9001, [math.nan] * 6), (9002, [None] * 6), (9003, [1.0]), (9004, [math.inf] * 6), (9005, [1e300] * 6), (9006, [])]


def plain_clusters(rows, k, rounds, seed):
    """Lloyd's rounds over whole numbers, every centroid compared."""
    ids = [i for i, _ in rows]
    x = np.floor(1024 * np.array([v for _, v in rows])).astype(np.int64)
    order = sorted(range(len(rows)), key=lambda i: (sha256(f"{seed}:{ids[i]}".encode()).hexdigest(), x[i].tolist()))
    c = x[order[:k]]
    for turn in range(rounds + 1):
        distance = ((x[:, None] - c) ** 2).sum(axis=2)
        near = distance.argmin(axis=1)
        if turn < rounds:
            c = np.array([x[near == j].sum(axis=0) // (near == j).sum() if (near == j).any() else c[j] for j in range(len(c))])
    return sorted(zip(ids, near.tolist(), distance.min(axis=1).tolist())), c


def test_clusters_equal_a_full_comparison(spark):
    random = np.random.default_rng(3)
    x = np.concatenate([random.normal(size=(400, 6)), random.integers(-2, 3, size=(300, 6)) / 2])  # the second part has ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [rows[5], rows[5]]
    df = spark.createDataFrame(rows + ODD, "vec_id long, embedding array<double>")
    found, at = centroids.cluster(df.withColumn("cluster", df.vec_id), k=12, rounds=6)
    expected, true = plain_clusters(rows, 12, 6, 3)
    assert sorted(map(tuple, found.collect())) == expected and (at == true).all()


def test_few_equal_and_no_vectors_cluster(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (None, [1.0, 2.0])], "vec_id long, embedding array<double>")
    found, at = centroids.cluster(df)
    assert sorted(r["cluster"] for r in found.collect()) == [0, 0, 0] and len(at) == 3
    found, at = centroids.cluster(df.limit(0))
    assert found.count() == 0 and len(at) == 0


def test_walk_stops_early_only_when_no_centroid_can_tie():
    random = np.random.default_rng(4)
    c = random.integers(-3, 4, size=(200, 5))
    x = random.integers(-4, 5, size=(3000, 5))
    distance = ((x[:, None] - c) ** 2).sum(axis=2)
    near, least = centroids.CentroidLists(c).nearest(x)
    assert (near == distance.argmin(axis=1)).all() and (least == distance.min(axis=1)).all()


@pytest.mark.parametrize("parts", [1, 40])
def test_whitened_components_equal_a_plain_decomposition(spark, parts):
    random = np.random.default_rng(6)
    x = random.normal(size=(700, 6)) @ random.normal(size=(6, 6)) + 3
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5, x[5].tolist())] * 30
    df = spark.createDataFrame(rows + ODD, "vec_id long, embedding array<double>").repartition(parts)
    white, fit = whitening.whiten(df, components=4, shift=100_000)
    whole = np.floor(1024 * np.array([v for _, v in rows])).astype(np.int64)
    values, vectors = np.linalg.eigh(np.cov(whole.T, bias=True))
    assert fit["n"] == len(rows) and fit["error"] < 1e-9
    assert np.allclose(fit["variances"], values[::-1][:4], rtol=1e-12)
    assert np.allclose(fit["explained"], values[::-1][:4] / values.sum(), rtol=1e-12)
    got = white.toPandas().sort_values("vec_id")
    order = np.argsort([i for i, _ in rows], kind="stable")
    true = ((whole - whole.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))[order]
    own = np.array(got["whitened"].tolist())
    assert np.allclose(np.abs(own), np.abs(true), atol=1e-8)
    assert all(np.ptp(np.sign(own[:, j] * true[:, j])[np.abs(true[:, j]) > 1e-6]) == 0 for j in range(4))
    assert got["deviation"].tolist() == ((len(rows) * whole - whole.sum(axis=0)) ** 2).sum(axis=1)[order].tolist()


def test_whitening_without_variance(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 4.0])], "vec_id long, embedding array<double>")
    white, fit = whitening.whiten(df)
    assert fit["explained"] == [1.0, 0.0] and fit["error"] < 1e-12
    assert sorted((r["vec_id"], abs(r["whitened"][0]), r["whitened"][1]) for r in white.collect()) == [(1, 1.0, None), (2, 1.0, None)]
    white, fit = whitening.whiten(df.where("vec_id = 1"))
    assert [tuple(r) for r in white.collect()] == [(1, 0, [None, None])]
    assert whitening.whiten(df.limit(0))[0].count() == 0


def test_rank_one_updates_with_equal_and_idle_parts():
    random = np.random.default_rng(0)
    for turn in range(200):
        n = random.integers(1, 30)
        values = np.sort(random.normal(size=n) ** 2 * 10.0 ** random.integers(-6, 6))
        if turn % 3 == 0:
            values[:n // 2 + 1] = values[0]
        z = random.normal(size=n) * 10.0 ** random.integers(-4, 4) * (random.random(n) < 0.7)
        found, vectors = whitening.rank_one(values, z)
        true = np.diag(values) + np.outer(z, z)
        assert np.abs(vectors * found @ vectors.T - true).max() <= 1e-12 * np.abs(true).max()
        assert np.abs(vectors.T @ vectors - np.eye(n)).max() < 1e-12
