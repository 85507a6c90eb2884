"""Quality rules: fixed counts and a calibrated logistic regression.

The regression reads hashed word and character n-grams. It is trained on a
bounded sample of labelled rows, calibrated on rows kept out of the fit, and
compared with a fixed threshold. Texts are scored whole, in Arrow batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import ngrams, words as w
from .samples import fold, per_class

CHAR_SIZES = (1, 2, 3)
WORD_SIZES = (1, 2)
BITS = 15
MIN_WORDS = 50
#: Most words, in percent, that may lie in repeated three-word windows.
MAX_REPEATED = 50
_SYMBOL = np.zeros(256, dtype=np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of values[offsets[i]:offsets[i + 1]] for each i, empty runs included."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _windows(found: w.Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-word windows inside single texts, and the place of each one's first word."""
    count = len(found.hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(found.offsets) - 1), np.diff(found.offsets))
    at = np.flatnonzero(text[:count] == text[n - 1:])
    out = np.full(len(at), np.uint64(n), dtype=np.uint64)
    for j in range(n):
        out = w.mix(out * np.uint64(0x9E3779B97F4A7C15) + found.hashes[at + j])
    return out, at


def base_counts(texts: list[bytes | None], found: w.Words) -> pd.DataFrame:
    """Counts behind the fixed rules, one row for each text."""
    data, ends = found.data, found.bounds
    characters = ((data & 0xC0) != 0x80) & ~w.SPACE[data]
    hashes, at = _windows(found, 3)
    text = np.searchsorted(found.offsets, at, side="right")
    keys = hashes ^ w.mix(text.astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(found.hashes), dtype=np.int64)
    for j in range(3):
        covered[at[twice] + j] = 1
    lines = [[x for x in (t or b"").split(b"\n") if x.strip()] for t in texts]
    return pd.DataFrame({
        "n_words": np.diff(found.offsets), "word_chars": _sums(characters.astype(np.int64), ends),
        "n_symbols": _sums(_SYMBOL[data], ends), "n_dup_lines": [len(x) - len(set(x)) for x in lines],
        "n_repeat_words": _sums(covered, found.offsets)})


def _features(texts: list[bytes | None], found: w.Words):
    """(buckets, offsets by text) of each kind of n-gram; a kind has its own range of buckets."""
    for k, n in enumerate(WORD_SIZES):
        hashes, at = _windows(found, n)
        yield (hashes >> np.uint64(64 - BITS)).astype(np.int64) + (k << BITS), np.searchsorted(at, found.offsets)
    points, starts = ngrams.code_points([ngrams.decoded(t) for t in texts])
    for k, buckets in enumerate(ngrams.buckets(points, CHAR_SIZES, BITS), len(WORD_SIZES)):
        yield buckets + (k << BITS), np.append(starts, len(points))


@dataclass
class QualityModel:
    """Weights of the n-gram shares, and slope and intercept of the calibration."""

    weights: np.ndarray
    slope: float = 0.0
    intercept: float = 10.0

    def probability(self, texts: list[bytes | None], found: w.Words) -> np.ndarray:
        """Probability that each text is of good quality."""
        total = np.zeros(len(texts))
        for buckets, offsets in _features(texts, found):
            total += _sums(self.weights[buckets], offsets) / np.maximum(np.diff(offsets), 1)
        return logistic(self.slope * total + self.intercept)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _shares(texts: pd.Series) -> pd.DataFrame:
    """Distinct n-gram buckets of each text with their share of its n-grams of that kind."""
    out = []
    for a, b in w.blocks(texts := texts.tolist()):
        kinds = list(_features(texts[a:b], w.words(texts[a:b])))
        for i in range(b - a):
            ids, shares = [], []
            for buckets, offsets in kinds:
                own, n = np.unique(buckets[offsets[i]:offsets[i + 1]], return_counts=True)
                ids.append(own.astype(np.int32))
                shares.append((n / max(n.sum(), 1)).astype(np.float32))
            out.append((np.concatenate(ids).tobytes(), np.concatenate(shares).tobytes()))
    return pd.DataFrame(out, columns=["buckets", "shares"])


def _fit(ids: np.ndarray, shares: np.ndarray, offsets: np.ndarray, y: np.ndarray, steps: int) -> np.ndarray:
    """Logistic regression by Adam over sparse rows, the classes weighing the same."""
    dims = (len(WORD_SIZES) + len(CHAR_SIZES)) << BITS
    scale = 1 / np.sqrt(np.bincount(ids, shares, dims) / len(y) + 1e-6)
    x = shares * scale[ids]
    row = np.repeat(np.arange(len(y)), np.diff(offsets))
    balance = np.where(y > 0, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    v, bias, first, second = np.zeros(dims), 0.0, np.zeros(dims + 1), np.zeros(dims + 1)
    for step in range(1, steps + 1):
        error = (logistic(np.bincount(row, x * v[ids], len(y)) + bias) - y) * balance
        slope = np.append(np.bincount(ids, x * error[row], dims) + 1e-5 * v, error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        move = 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        v, bias = v - move[:-1], bias - move[-1]
    return v * scale


def calibrated(score: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the log odds, by Newton steps on smoothed targets."""
    centre, spread = score.mean(), score.std() + 1e-9
    z = np.column_stack([(score - centre) / spread, np.ones(len(y))])
    goal = np.where(y > 0, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    a = np.zeros(2)
    for _ in range(30):
        p = logistic(z @ a)
        a -= np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + 1e-3 * np.eye(2), z.T @ (p - goal) + 1e-3 * a)
    return a[0] / spread, a[1] - a[0] * centre / spread


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", docs_per_class: int = 1500, steps: int = 120) -> QualityModel:
    """Learn from labelled documents (1 good, 0 bad).

    About ``docs_per_class`` documents of each label are read, whole; one fold
    in five of them only calibrates. If a label is missing, the model keeps
    every document.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("y")).where("y in (0, 1)")
    sample = per_class(marked, "y", "id", docs_per_class)
    share = dict(marked.groupBy("y").count().collect())
    shares_of = F.pandas_udf(_shares, "buckets binary, shares binary")
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
            .join(F.broadcast(sample), "id")
            .select("id", "y", (fold("id") == 0).alias("aside"), shares_of("text").alias("x"))
            .select("id", "y", "aside", "x.*").toPandas().sort_values("id"))
    fit, aside = rows[~rows["aside"]], rows[rows["aside"]]
    weights = np.zeros((len(WORD_SIZES) + len(CHAR_SIZES)) << BITS)
    if min(fit["y"].nunique(), aside["y"].nunique()) < 2:
        return QualityModel(weights)

    def sparse(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = np.frombuffer(b"".join(part["buckets"]), dtype=np.int32)
        offsets = np.cumsum([0, *(len(b) // 4 for b in part["buckets"])])
        return ids, np.frombuffer(b"".join(part["shares"]), dtype=np.float32), offsets

    weights = _fit(*sparse(fit), fit["y"].to_numpy(float), steps)
    ids, shares, offsets = sparse(aside)
    y = aside["y"].to_numpy(float)
    slope, intercept = calibrated(_sums(weights[ids] * shares, offsets), y)
    # The sample evens out the labels; the probability is one for all labelled rows.
    intercept += np.log(share[1] / share[0]) - np.log(y.sum() / (1 - y).sum())
    return QualityModel(weights.astype(np.float32), float(slope), float(intercept))


def assess(text: Column, model: QualityModel, threshold: float = 0.5) -> Column:
    """Struct of the counts, ``base_failed``, ``quality`` (probability) and ``kept``.

    A null text has no words, and fails the fixed rules as any text of fewer
    than 50 words or with over half of its words in repeated windows does.
    """
    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                  "quality double")
    def counts(texts: pd.Series) -> pd.DataFrame:
        texts, out = texts.tolist(), []
        for a, b in w.blocks(texts):
            found = w.words(texts[a:b])
            out.append(base_counts(texts[a:b], found).assign(quality=model.probability(texts[a:b], found)))
        return pd.concat(out) if out else pd.DataFrame(
            columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "quality"])

    return F.transform(F.array(counts(text.cast("binary"))), lambda c: c.withField(
        "base_failed", (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEATED * c["n_words"]))
        .withField("kept", (c["n_words"] >= MIN_WORDS) & (100 * c["n_repeat_words"] <= MAX_REPEATED * c["n_words"])
                   & (c["quality"] >= threshold)))[0]


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.select("doc_id", assess(F.col("text"), model).alias("q")).select(
        "doc_id", *[f"q.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                       "base_failed", "kept", "quality")])
