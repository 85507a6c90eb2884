"""Drop lines that an earlier document already has.

1. One pass over the texts fills two Bloom filters: lines seen once, and lines
   seen again in another document. Partitions fill filters of their own, and
   joined filters also mark what two partitions have in common.
2. A second pass tests every line against the second filter. Only lines found
   there are suspects, and only their digests are shuffled. Counting settles
   which of them stand in two documents, and the first document keeps its own.
3. The lines to drop go back to their documents.

The filters have a fixed bound (``MOST_WORDS``). In a table with more lines than
they can tell apart, more lines are suspects, up to all of them; the result is
the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .ngrams import decoded
from ..session import saved

WHITE = b" \t\n\v\f\r"
#: Filter size in 64-bit words: four for each document, within these bounds.
LEAST_WORDS, MOST_WORDS = 1 << 14, 1 << 23
#: Words of the filters that travel in one row.
PIECE = 1 << 11
#: Suspects of one line that one task joins with the decision on it.
HOT_ROWS = 1_000_000

_PLACE = "place struct<unnamed: boolean, id: bigint>"


def digests(text: bytes | None, least: int) -> list[bytes | None]:
    """A 128-bit digest of each line's key; none for keys under ``least`` characters.

    The key is the line without ASCII white space at its ends, A-Z in lower case.
    """
    out = []
    for line in (text or b"").split(b"\n"):
        key = line.strip(WHITE).lower()
        counts = len(key) >= 4 * least or len(key) >= least and len(decoded(key)) >= least
        out.append(blake2b(key, digest_size=16).digest() if counts else None)
    return out


def _bits(found: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter word of each digest and its two bits there."""
    one = np.uint64(1)
    mask = (one << (found[:, 1] & np.uint64(63))) | (one << (found[:, 1] >> np.uint64(6) & np.uint64(63)))
    return (found[:, 0] & np.uint64(words - 1)).astype(np.int64), mask


def _array(found: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(found), dtype="<u8").reshape(-1, 2)


class LineFilters:
    """Bloom filters of the lines seen, and of those seen in two documents."""

    def __init__(self, words: int) -> None:
        self.once, self.twice = np.zeros(words, np.uint64), np.zeros(words, np.uint64)

    def add(self, documents: list[list[bytes | None]]) -> None:
        """Add the lines of some documents; repeats inside a document don't count."""
        found = _array([d for own in documents for d in set(own) if d])
        _, first, n = np.unique(found[:, 0], return_index=True, return_counts=True)
        word, mask = _bits(found[first], len(self.once))
        again = (n > 1) | (self.once[word] & mask == mask)
        np.bitwise_or.at(self.twice, word[again], mask[again])
        np.bitwise_or.at(self.once, word, mask)

    def pieces(self) -> Iterator[pa.RecordBatch]:
        """The parts of both filters that are not empty."""
        for a in range(0, len(self.once), PIECE):
            if self.once[a:a + PIECE].any():
                yield pa.RecordBatch.from_pydict({
                    "piece": pa.array([a // PIECE], pa.int32()),
                    "once": [self.once[a:a + PIECE].tobytes()], "twice": [self.twice[a:a + PIECE].tobytes()]})


def _joined(rows: pa.Table) -> pa.Table:
    """One piece of all partitions' filters as one."""
    once, twice = np.zeros(PIECE, np.uint64), np.zeros(PIECE, np.uint64)
    for a, b in zip(rows["once"], rows["twice"]):
        own = np.frombuffer(a.as_buffer(), np.uint64)
        twice |= np.frombuffer(b.as_buffer(), np.uint64) | (once & own)
        once |= own
    return pa.table({"piece": rows["piece"][:1], "twice": [twice.tobytes()]})


def seen_twice(docs: DataFrame, least: int) -> np.ndarray:
    """Filter of all lines that stand in two documents, and of a few others.

    One task for each core fills filters, however many files there are, so
    that the filters stay small beside the texts.
    """
    words = min(MOST_WORDS, max(LEAST_WORDS, 1 << (4 * docs.count()).bit_length()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = LineFilters(words)
        for batch in batches:
            for a in range(0, batch.num_rows, 256):
                filters.add([digests(t.as_py(), least) for t in batch["text"][a:a + 256]])
        yield from filters.pieces()

    pieces = (docs.select("text").coalesce(docs.sparkSession.sparkContext.defaultParallelism)
              .mapInArrow(run, "piece int, once binary, twice binary")
              .groupBy("piece").applyInArrow(_joined, "piece int, twice binary").toArrow())
    out = np.zeros(words, np.uint64)
    for piece, twice in zip(pieces["piece"].to_pylist(), pieces["twice"].to_pylist()):
        out[piece * PIECE:(piece + 1) * PIECE] = np.frombuffer(twice, np.uint64)
    return out


def _suspects(docs: DataFrame, twice: np.ndarray, least: int) -> DataFrame:
    """(place, key) of every line that the filter holds, once for each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for text in batch["text"]:
                own = sorted({d for d in digests(text.as_py(), least) if d})
                word, mask = _bits(_array(own), len(twice))
                keys.append([own[i] for i in np.flatnonzero(twice[word] & mask == mask)])
            yield pa.RecordBatch.from_arrays([batch["place"], pa.array(keys, pa.list_(pa.binary()))], ["place", "keys"])

    return docs.mapInArrow(run, f"{_PLACE}, keys array<binary>").select("place", F.explode("keys").alias("key"))


def _repeats(suspects: DataFrame) -> DataFrame:
    """(place, drop) with the keys that a document has to lose.

    A line that very many documents share is spread over several tasks. The
    broadcast table holds at most one line for each ``HOT_ROWS`` suspects.
    """
    shared = saved(suspects.groupBy("key").agg(F.min("place").alias("first"), F.max("place").alias("last"),
                                               F.ceil(F.count(F.lit(1)) / HOT_ROWS).cast("int").alias("parts"))
                   .where("first < last").drop("last"), "shared")
    hot = F.broadcast(shared.where("parts > 1").select("key", "parts"))
    spread = (suspects.join(hot, "key", "left")
              .withColumn("part", F.expr("int(pmod(xxhash64(place), coalesce(parts, 1)))")).drop("parts"))
    copies = shared.select("key", "first", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"))
    return (spread.join(copies, ["key", "part"]).where("place <> first")
            .groupBy("place").agg(F.collect_set("key").alias("drop")))


def _kept(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, dropped = [], [], []
            for text, drop in zip(batch["text"], batch["drop"]):
                text, drop = text.as_py() or b"", set(drop.as_py() or ())
                own = text.split(b"\n")
                kept = [x for x, d in zip(own, digests(text, least)) if d not in drop] if drop else own
                texts.append(b"\n".join(kept))
                lines.append(len(own))
                dropped.append(len(own) - len(kept))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.binary()), pa.array(lines, pa.int64()),
                                              pa.array(dropped, pa.int64())], ["doc_id", "text", "n_lines", "n_dropped"])
    return run


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           least: int = 10) -> DataFrame:
    """Documents without the lines that a document of smaller id also has.

    Lines are compared without ASCII white space at their ends and with A-Z as
    a-z. Lines under ``least`` characters stay, and so do repeats inside the
    document that keeps a line. Returns ``doc_id``, ``text``, ``n_lines``
    (before) and ``n_dropped`` for each row; other columns are not read. A null
    or empty text is one empty line; a text that loses every line is empty.
    Rows that repeat an id are one document. Rows without id come after all
    others, each text one document.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    placed = docs.withColumn("place", F.struct(F.col("doc_id").isNull().alias("unnamed"),
                                               F.coalesce("doc_id", F.xxhash64("text")).alias("id")))
    suspects = saved(_suspects(placed, seen_twice(docs, least), least), "suspects")
    return (placed.join(_repeats(suspects), "place", "left").select("doc_id", "text", "drop")
            .mapInArrow(_kept(least), "doc_id bigint, text binary, n_lines bigint, n_dropped bigint")
            .withColumn("text", F.col("text").cast("string")))


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines before, lines dropped and a digest of what is left, for all documents."""
    kept = without_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
