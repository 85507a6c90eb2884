"""Toxicity from the nearest labelled examples by TF-IDF cosine.

Terms are whole words and short word beginnings, so that inflected forms meet.
Every term of the examples counts. Its TF-IDF weight is multiplied by how
strongly it is tied to the label (G statistic): the plain cosine of whole
documents follows the many words that say nothing about toxicity. A block-max
inverted index of the examples returns the exact nearest ones: for each term
and block of examples it holds the greatest weight, and blocks whose bound
cannot reach the neighbours found so far are never opened. The neighbours vote
by their similarity, and rows kept out of the index turn votes into
probabilities.

Repeated rows are scored alike, and an empty table gives an empty result.
Memory is about forty bytes for each byte of the longest text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import words as w
from .quality import calibrated, logistic
from .samples import fold, per_class
from ..session import saved

PREFIXES = (4, 5, 6)
#: Examples in a block of the index.
BLOCK = 256
#: Terms in at least one of this many examples are stored as full rows.
COMMON = 16
#: All ASCII characters but letters and digits.
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _terms(texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of the texts and the text that each is in."""
    found = w.words([None if t is None else t.lower() for t in texts], _BETWEEN)
    text = np.repeat(np.arange(len(texts)), np.diff(found.offsets))
    parts = [(found.hashes, text), *((h, text[at]) for at, h in w.prefixes(found, PREFIXES))]
    return np.concatenate([h for h, _ in parts]), np.concatenate([t for _, t in parts])


def _term_counts(texts: pd.Series) -> pd.DataFrame:
    """The distinct terms of each text and how often each occurs."""
    terms, counts, texts = [], [], texts.tolist()
    for a, b in w.blocks(texts):
        hashes, text = _terms(texts[a:b])
        for i in range(b - a):
            own, n = np.unique(hashes[text == i], return_counts=True)
            terms.append(own.view(np.int64))
            counts.append(n.astype(np.int32))
    return pd.DataFrame({"terms": terms, "counts": counts})


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges one after another, and how long each range is."""
    size = ends.astype(np.int64) - starts
    return np.repeat(starts - np.cumsum(size) + size, size) + np.arange(size.sum()), size


def label_tie(toxic: np.ndarray, other: np.ndarray, all_toxic: int, all_other: int) -> np.ndarray:
    """G statistic of terms that ``toxic`` and ``other`` examples hold: 0 if they tell nothing of the label."""
    held, everyone = toxic + other, all_toxic + all_other
    tie = np.zeros(len(held))
    for seen, expected in ((toxic, held * all_toxic), (other, held * all_other),
                           (all_toxic - toxic, (everyone - held) * all_toxic),
                           (all_other - other, (everyone - held) * all_other)):
        some = seen > 0
        tie[some] += 2 * seen[some] * np.log(seen[some] * everyone / expected[some])
    return np.where(tie > 1e-9, tie, 0.0)


@dataclass
class ExampleIndex:
    """Labelled examples as unit vectors of weighted terms in a block-max inverted index."""

    ids: np.ndarray  # of the examples
    toxic: np.ndarray
    terms: np.ndarray  # uint64, sorted
    value: np.ndarray  # of each term: inverse document frequency times tie to the label
    slope: float = 0.0
    intercept: float = -10.0
    sent: Broadcast | None = None

    def build(self, example: np.ndarray, term: np.ndarray, n: np.ndarray) -> ExampleIndex:
        """Add postings: example ``example[i]`` holds the term number ``term[i]`` ``n[i]`` times.

        A term in every ``COMMON``-th example or more is in all blocks, so that
        no bound could skip one: it gets a full row of weights instead.
        """
        self.postings = example.astype(np.int32), term.astype(np.int32), n.astype(np.int32)
        weight = (1 + np.log(n)) * self.value[term]
        used = weight > 0
        example, term, weight = example[used], term[used], weight[used]
        weight = (weight / np.sqrt(np.bincount(example, weight ** 2, len(self.ids)))[example]).astype(np.float32)
        common = np.bincount(term, minlength=len(self.terms)) * COMMON >= max(len(self.ids), 1)
        self.row = np.where(common, np.cumsum(common) - 1, -1).astype(np.int32)
        self.rows = np.zeros((int(common.sum()), len(self.ids)), dtype=np.float32)
        full = common[term]
        self.rows[self.row[term[full]], example[full]] = weight[full]
        example, term, weight = example[~full], term[~full], weight[~full]
        order = np.lexsort((example, term))
        self.example, self.weight, term = example[order].astype(np.int32), weight[order], term[order]
        cell = term.astype(np.int64) * (len(self.ids) // BLOCK + 1) + self.example // BLOCK
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        self.most = np.maximum.reduceat(self.weight, first) if len(cell) else self.weight
        self.block = self.example[first] // BLOCK
        self.of_term = np.searchsorted(term[first], np.arange(len(self.terms) + 1)).astype(np.int32)
        self.first = np.append(first, len(cell)).astype(np.int32)
        return self

    def __reduce__(self):
        """Only the postings travel; a worker builds its index from them."""
        return _rebuilt, (self.ids, self.toxic, self.terms, self.value, self.postings)

    def shared(self) -> Broadcast:
        """The index as a broadcast variable, so that each worker receives and builds it once."""
        if self.sent is None:
            self.sent = SparkSession.active().sparkContext.broadcast(self)
        return self.sent

    def neighbours(self, texts: Sequence[bytes | None], k: int):
        """For each text the examples with the ``k`` greatest positive cosines, and those (ties to the first)."""
        vectors = list(self.vectors(texts))
        common = np.zeros((len(vectors), len(self.rows)), dtype=np.float32)
        for own, (term, weight) in zip(common, vectors):
            in_row = self.row[term] >= 0
            own[self.row[term[in_row]]] = weight[in_row]
        near = np.zeros((len(vectors), -(-max(len(self.ids), 1) // BLOCK) * BLOCK), dtype=np.float32)
        near[:, :len(self.ids)] = common @ self.rows
        for own, (term, weight) in zip(near, vectors):
            rare = self.row[term] < 0
            yield self._nearest(own, term[rare], weight[rare], k)

    def _nearest(self, near: np.ndarray, term: np.ndarray, weight: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray]:
        """Complete the cosines ``near`` by the rarer terms, in blocks that may hold one of the nearest."""
        cells, size = _ranges(self.of_term[term], self.of_term[term + 1])
        share, block = np.repeat(weight, size), self.block[cells]
        by_block = near.reshape(-1, BLOCK)
        bound = by_block.max(axis=1) + np.bincount(block, share * self.most[cells], len(by_block))
        ranked = np.argsort(-bound, kind="stable")
        at, step, least = 0, k // BLOCK + 4, 0.0
        while at < len(ranked) and bound[ranked[at]] >= least - 1e-5:
            opened = np.zeros(len(bound), dtype=bool)
            opened[ranked[at:at + step]] = True
            now = opened[block]
            posting, size = _ranges(self.first[cells[now]], self.first[cells[now] + 1])
            near += np.bincount(self.example[posting], np.repeat(share[now], size) * self.weight[posting], len(near))
            at, step = at + step, 4 * step
            done = by_block[ranked[:at]].ravel()
            least = np.partition(done, -k)[-k] if len(done) >= k else 0.0
        found = (ranked[:at, None] * BLOCK + np.arange(BLOCK)).ravel()
        score = near[found].astype(float).round(6)
        found, score = found[score > 0], score[score > 0]
        if len(found) > k:
            reach = score >= np.partition(score, -k)[-k]
            found, score = found[reach], score[reach]
        keep = np.lexsort((found, -score))[:k]
        return found[keep], score[keep]

    def vectors(self, texts: Sequence[bytes | None]):
        """Term numbers and unit weights of each text; terms that tell nothing of the label have none."""
        hashes, text = _terms(texts)
        term = np.minimum(np.searchsorted(self.terms, hashes), max(len(self.terms) - 1, 0))
        known = self.terms[term] == hashes if len(self.terms) else np.zeros(len(hashes), dtype=bool)
        known[known] = self.value[term[known]] > 0
        pairs, n = np.unique(text[known] * np.int64(1 << 32) + term[known], return_counts=True)
        term = pairs & 0xFFFFFFFF
        weight = (1 + np.log(n)) * self.value[term]
        ends = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
        for a, b in zip(ends[:-1], ends[1:]):
            yield term[a:b], weight[a:b] / np.sqrt((weight[a:b] ** 2).sum()) if b > a else weight[a:b]

    def votes(self, texts: Sequence[bytes | None], k: int):
        """(vote from -1 to 1, neighbours, their similarity) of each text."""
        for a, b in w.blocks(texts):
            for best, score in self.neighbours(texts[a:b], k):
                yield float((score * (2 * self.toxic[best] - 1)).sum()) / k, best, score


def _rebuilt(ids, toxic, terms, value, postings) -> ExampleIndex:
    return ExampleIndex(ids, toxic, terms, value).build(*postings)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", docs_per_class: int = 3000, neighbours: int = 15) -> ExampleIndex:
    """Index labelled documents (1 toxic, 0 not).

    About ``docs_per_class`` documents of each label are read, whole, and all
    their terms are indexed. One fold in five of them only calibrates. With one
    label only, every score is 0.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("y")).where("y in (0, 1)")
    sample = per_class(marked, "y", "id", docs_per_class)
    share = dict(marked.groupBy("y").count().collect())
    texts = saved(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
                  .join(F.broadcast(sample), "id").withColumn("aside", F.crc32(F.concat(
                      F.lit("aside"), F.col("id").cast("string")).cast("binary")) % 5 == 0), "examples")
    counts_of = F.pandas_udf(_term_counts, "terms array<bigint>, counts array<int>")
    held = (texts.where("not aside").select("id", "y", counts_of("text").alias("t")).select("id", "y", "t.*")
            .toArrow().sort_by([("id", "ascending"), ("y", "ascending")]).combine_chunks())
    ids, y = held["id"].to_numpy(), held["y"].to_numpy()
    toxic, other = int((y == 1).sum()), int((y == 0).sum())
    if not toxic or not other:
        none = np.zeros(0, np.int64)
        return ExampleIndex(ids, y, none.view(np.uint64), np.zeros(0)).build(none, none, none)
    example = np.repeat(np.arange(len(ids)), pc.list_value_length(held["terms"]).to_numpy())
    terms, term = np.unique(pc.list_flatten(held["terms"]).to_numpy().view(np.uint64), return_inverse=True)
    of_toxic = np.bincount(term, y[example], len(terms))
    in_all = np.bincount(term, minlength=len(terms))
    value = np.log(1 + len(ids) / in_all) * label_tie(of_toxic, in_all - of_toxic, toxic, other)
    index = ExampleIndex(ids, y, terms, value).build(example, term, pc.list_flatten(held["counts"]).to_numpy())

    shared = index.shared()

    @F.pandas_udf("double")
    def vote(texts: pd.Series) -> pd.Series:
        return pd.Series([v for v, _, _ in shared.value.votes(texts.tolist(), neighbours)], dtype=float)

    aside = texts.where("aside").select("id", "y", vote("text").alias("vote")).toPandas().sort_values("id")
    y = aside["y"].to_numpy(float)
    if 0 < y.sum() < len(y):
        slope, intercept = calibrated(aside["vote"].to_numpy(), y)
        # The sample evens out the labels; the score is a probability for all labelled rows.
        index.slope, index.intercept = slope, intercept + np.log(share[1] / share[0]) - np.log(y.sum() / (1 - y).sum())
    return index


def assess(text: Column, index: ExampleIndex, neighbours: int = 15) -> Column:
    """Struct of ``score`` (0 to 1) and ``evidence``, the nearest examples.

    A text without any known term, so a null or empty one too, has no
    neighbours and gets the score of such texts among the labelled rows.
    """
    shared, slope, intercept = index.shared(), index.slope, index.intercept

    @F.pandas_udf("score double, evidence array<struct<id: bigint, toxic: int, similarity: double>>")
    def score(texts: pd.Series) -> pd.DataFrame:
        votes, evidence, known = [], [], shared.value
        for vote, best, near in known.votes(texts.tolist(), neighbours):
            votes.append(vote)
            evidence.append([{"id": i, "toxic": t, "similarity": s} for i, t, s in
                             zip(known.ids[best].tolist(), known.toxic[best].tolist(), near.tolist())])
        return pd.DataFrame({"score": logistic(slope * np.array(votes, dtype=float) + intercept), "evidence": evidence})
    return score(text.cast("binary"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; one fold in five is held out of training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "text", (fold("doc_id") == 0).alias("held_out"))
    index = train(docs.where("not held_out"),
                  spark.read.parquet(f"{sf_dir}/labels.parquet").where(fold("doc_id") != 0))
    return (docs.select("doc_id", "held_out", assess(F.col("text"), index).alias("t"))
            .select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"),
                    "t.evidence"))
