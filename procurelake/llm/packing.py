"""Pack token sequences by the sum-of-squares rule.

Documents become token ids; one longer than a sequence is cut into full pieces.
Each piece goes where the squared counts of open sequences per remaining gap
sum to the least afterwards: into an open sequence or a new one. This keeps a
choice of gaps open for what comes later. Pieces are dealt to groups of some
thousand sequences by a hash and packed there from the longest to the
shortest, one pass with only the open gaps in memory.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .ngrams import decoded
from ..session import saved

#: Sequences packed in one task.
GROUP_SEQUENCES = 16_384
#: Words whose ids a worker remembers; those met again outlast twice as many.
REMEMBERED = 250_000


class WordTokens:
    """Token ids of texts, for tokenizers whose tokens never span white space.

    Most words recur, so the ids of each word are remembered. The tokenizer
    lower-cases and parts letters from punctuation. So the case is changed
    first, and the ids of a new word that ends in a comma or full stop are put
    together from two parts that are often known: the ids stay the same.
    """

    _loaded: dict[int, WordTokens] = {}
    _final = re.compile(rb".*[a-z][.,]", re.S)
    _mark = "\x01"

    def __init__(self, definition: str) -> None:
        # Spark runs a task on every core already; threads of the tokenizer would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.known, self.older = {}, {}
        self.mark = self.tokenizer.encode(self._mark, add_special_tokens=False).ids[0]

    @classmethod
    def of(cls, definition: str) -> WordTokens:
        """The one of this process for a tokenizer's JSON definition."""
        key = hash(definition)
        if key not in cls._loaded:
            cls._loaded[key] = cls(definition)
        return cls._loaded[key]

    def ids(self, text: bytes | None) -> np.ndarray:
        """Ids of a whole text; none for null."""
        text = text or b""
        if b"<|" not in text:  # special tokens are matched before the case is changed
            text = text.lower()
        words = text.split()
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        fresh = []
        for x in set(words).difference(self.known):
            if x in self.older:
                self.known[x] = self.older[x]
            else:
                fresh.append(x)
        ended = [x for x in fresh if self._final.fullmatch(x)]
        if ended:
            parts = {p for x in ended for p in (x[:-1], x[-1:])}
            self._learn(list(parts.union(set(fresh).difference(ended)).difference(self.known)))
            for x in ended:
                self.known[x] = self.known[x[:-1]] + self.known[x[-1:]]
        else:
            self._learn(fresh)
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype=np.uint32)

    def _learn(self, fresh: list[bytes]) -> None:
        """Encode new words some hundred at a time, a marker word after each."""
        plain = [x for x in fresh if b"\x01" not in x]
        for x in set(fresh).difference(plain):
            self.known[x] = np.array(self.tokenizer.encode(decoded(x), add_special_tokens=False).ids, np.uint32).tobytes()
        runs = [plain[i:i + 200] for i in range(0, len(plain), 200)]
        joined = ["".join(f"{decoded(x)} {self._mark} " for x in run) for run in runs]
        for run, found in zip(runs, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(found.ids, dtype=np.uint32)
            start = 0
            for x, end in zip(run, np.flatnonzero(ids == self.mark).tolist()):
                self.known[x] = ids[start:end].tobytes()
                start = end + 1


def token_pieces(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = 2048, end_id: int = 0, with_ids: bool = True) -> DataFrame:
    """Cut documents into pieces of at most ``capacity`` tokens.

    ``definition`` is the tokenizer's JSON text. ``end_id`` closes each
    document, so a null or empty text is one piece of one token. Returns
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers) and, if wanted, ``ids`` and ``copy``: one
    number for each row of ``docs``, new on every run, which tells the pieces of
    repeated documents apart.
    """
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
              ("ids_crc32", pa.int64())] + [("ids", pa.list_(pa.int32())), ("copy", pa.int64())] * with_ids
    schema = pa.schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens.of(definition)
        for batch in batches:
            rows: list[tuple] = []
            size = 0
            for doc, text, copy in zip(batch["doc_id"].to_pylist(), batch["text"], batch["copy"].to_pylist()):
                ids = np.append(tokens.ids(text.as_py()), np.uint32(end_id)).astype("<u4")
                for k, at in enumerate(range(0, len(ids), capacity)):
                    own = ids[at:at + capacity]
                    rows.append((doc, k, at, len(own), zlib.crc32(own.tobytes()), own.astype(np.int32), copy)[:len(fields)])
                size += len(ids)
                if size > 1 << 19:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"),
                        F.monotonically_increasing_id().alias("copy"))
            .mapInArrow(run, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
                        + ", ids array<int>, copy bigint" * with_ids))


class SquaresPacker:
    """Open sequences by their gap; places one piece at a time."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.made = capacity, 0
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.count = np.zeros(capacity + 1, dtype=np.int64)

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) where the squared counts grow least; the smallest gap on a tie."""
        gap = self.capacity - length
        gaps = np.flatnonzero(self.count[length:]) + length
        after = gaps - length
        change = 1 - 2 * self.count[gaps] + np.where(after > 0, 2 * self.count[after] + 1, 0)
        fresh = 2 * self.count[gap] + 1 if gap else 0
        best = int(change.argmin()) if len(gaps) else -1
        if best >= 0 and change[best] <= fresh:
            old = int(gaps[best])
            sequence = self.open[old].pop()
            self.count[old] -= 1
            gap = old - length
        else:
            old, sequence = self.capacity, self.made
            self.made += 1
        if gap:
            self.open[gap].append(sequence)
            self.count[gap] += 1
        return sequence, self.capacity - old


def pack(pieces: DataFrame, capacity: int = 2048, length_col: str = "length",
         keys: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    The input is read twice, so it should be a stored table. ``keys`` tell
    pieces apart; rows equal in them are placed one by one all the same.
    """
    total = pieces.agg(F.sum(length_col)).first()[0] or 0
    groups = max(1, math.ceil(total / capacity / GROUP_SEQUENCES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, first = SquaresPacker(capacity), TaskContext.get().partitionId() << 32
        for batch in batches:
            placed = [packer.place(n) for n in batch[length_col].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + s for s, _ in placed], pa.int64()),
                 pa.array([o for _, o in placed], pa.int64())], [*batch.schema.names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces.repartition(groups, F.xxhash64(*keys))
            .sortWithinPartitions(F.desc(length_col), *keys)
            .mapInArrow(run, f"{schema}, sequence_id bigint, offset bigint"))


def packed_documents(docs: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """All pieces of ``docs`` with their ids, ``sequence_id`` and ``offset``.

    Packing moves only keys and lengths. The ids join the places found at the end.
    """
    pieces = saved(token_pieces(docs, definition, capacity=capacity, end_id=end_id), "pieces")
    places = pack(pieces.select("copy", "piece", "length"), capacity, keys=("copy", "piece"))
    return pieces.join(places.drop("length"), ["copy", "piece"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "copy", "ids")


def tokenizer_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """JSON text of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack(saved(token_pieces(docs, tokenizer_definition(), with_ids=False), "pieces"))
