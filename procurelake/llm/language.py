"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counts are summed in Spark, a small matrix of log probabilities goes to every
task, and texts are scored in Arrow batches. Every n-gram of a text counts.

The posterior only tells which of the learned languages fits best, also for a
text in none of them. So texts kept out of the counts show how likely the
n-grams of each language usually are, and a text far below that is not sure.
For this each piece of a text counts in its own best language, so that a text
in two learned languages is no stranger than one in either.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import ngrams
from .samples import fold, per_class
from ..session import saved

SIZES = (1, 2, 3, 4)
BITS = 16
UNKNOWN = "und"
#: Texts of this many characters vary about 1.4 times as much as long ones, shorter ones more.
SHORT = 200
#: Characters of a piece.
PIECE = 500
#: How far below its language's usual range (per n-gram, natural log) a text is still sure.
MARGIN = 1.0


@dataclass
class LanguageModel:
    """Log probabilities (languages x buckets) and the languages in order.

    ``usual`` has the middle log probability per n-gram of a language's texts
    and how far below it they reach; a language without it takes any text.
    """

    languages: list[str]
    log_p: np.ndarray
    usual: dict[str, tuple[float, float]] = field(default_factory=dict)

    def scores(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Summed log probability of the n-grams of each text (rows) in each language, and by the best of each piece."""
        texts = [t.lower() for t in texts]
        points, starts = ngrams.code_points(texts)
        size = np.array([len(t) for t in texts], dtype=np.int64)
        pieces = np.maximum(1, -(-size // PIECE))
        first = np.cumsum(pieces) - pieces
        begin = np.repeat(starts - PIECE * first, pieces) + PIECE * np.arange(pieces.sum())
        bounds = np.column_stack([begin, np.minimum(begin + PIECE, np.repeat(starts + size, pieces))]).ravel()
        out = np.zeros((len(begin), len(self.languages)))
        for found in ngrams.buckets(points, SIZES, BITS):
            for k, row in enumerate(self.log_p):
                out[:, k] += np.add.reduceat(row[found], bounds, dtype=np.float64)[::2]
        return np.add.reduceat(out, first), np.add.reduceat(out.max(axis=1), first)

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """``lang``, ``score`` (its posterior probability), ``log_p`` (per n-gram) and ``sure``."""
        langs, scores, means, sure = [], [], [], []
        for _, _, block in ngrams.text_blocks(texts.tolist()):
            total, by_piece = self.scores(block) if self.languages else (np.zeros((len(block), 1)), np.zeros(len(block)))
            best = total.argmax(axis=1)
            p = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            for text, k, score, log_p in zip(block, best, p, by_piece):
                known = bool(self.languages) and any(map(str.isalpha, text))
                langs.append(self.languages[k] if known else UNKNOWN)
                scores.append(float(score) if known else 0.0)
                means.append(float(log_p) / (len(SIZES) * len(text.lower())) if known else None)
                middle, reach = self.usual.get(langs[-1], (0.0, np.inf))
                sure.append(known and bool(score >= 0.5 and middle - means[-1] <= (reach + MARGIN) * _spread(len(text))))
        return pd.DataFrame({"lang": langs, "score": scores, "log_p": pd.Series(means, dtype=float), "sure": sure})


def _spread(length):
    """How much texts of a length vary, against very long ones."""
    return np.sqrt(1 + SHORT / length)


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            own = sums.setdefault(lang, np.zeros(1 << BITS, dtype=np.int64))
            for _, _, block in ngrams.text_blocks(rows["text"].tolist()):
                points, _ = ngrams.code_points([t.lower() for t in block])
                for found in ngrams.buckets(points, SIZES, BITS):
                    own += np.bincount(found, minlength=1 << BITS)
    if sums:
        yield pd.DataFrame({"lang": list(sums), "counts": [c.tobytes() for c in sums.values()]})


def _summed(rows: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(c, dtype=np.int64) for c in rows["counts"])
    return pd.DataFrame({"lang": rows["lang"][:1], "counts": [total.tobytes()]})


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          docs_per_language: int = 2500, max_languages: int = 200, smoothing: float = 0.5) -> LanguageModel:
    """Learn from rows with a language and a text.

    About ``docs_per_language`` rows of each of the ``max_languages`` most
    frequent languages are read, whole; one fold in five of them only shows how
    likely texts of the language are. Without such rows the model knows no
    language and answers ``und``.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"),
                           F.col(text_col).cast("binary").alias("text")).where("lang is not null and text is not null")
    aside = F.crc32(F.concat(F.lit("aside"), F.col("id").cast("string")).cast("binary")) % 5 == 0
    sample = saved(per_class(rows, "lang", "id", docs_per_language, max_languages)
                   .select("lang", "text", F.coalesce(aside, F.lit(False)).alias("aside")), "language_sample")
    counted = (sample.where("not aside").select("lang", "text").repartition(12).mapInPandas(_counts, "lang string, counts binary")
               .groupBy("lang").applyInPandas(_summed, "lang string, counts binary").orderBy("lang").collect())
    if not counted:
        return LanguageModel([], np.zeros((0, 1 << BITS), dtype=np.float32))
    counts = np.array([np.frombuffer(r["counts"], dtype=np.int64) for r in counted]) + smoothing
    model = LanguageModel([r["lang"] for r in counted],
                          np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))
    seen = (sample.where("aside").repartition(12)
            .select("lang", F.length(F.col("text").cast("string")).alias("n"), identify(F.col("text"), model).alias("found"))
            .select("lang", "n", "found.lang", "found.log_p").toDF("lang", "n", "best", "log_p")
            .where("lang = best").toPandas())
    for lang, own in seen.groupby("lang"):
        middle = own["log_p"].median()
        model.usual[lang] = middle, float(((middle - own["log_p"]) / _spread(own["n"])).quantile(0.995))
    return model


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang``, ``score`` (0 to 1), ``log_p`` and ``sure`` for a text column.

    ``log_p`` is the mean log probability of the text's n-grams, by the best language of each piece.
    ``sure`` is false if another language may fit better or if ``log_p`` is far
    below that of texts in ``lang``, as in a language that was not learned. A
    null text, or one without a letter, is ``und`` with score 0 and not sure.
    """
    @F.pandas_udf("lang string, score double, log_p double, sure boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts)
    return predict(text.cast("binary"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document; one fold in five is held out of training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("held_out", fold("doc_id") == 0)
    model = train(docs.where("not held_out"))
    return (docs.select("doc_id", "held_out", identify(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
