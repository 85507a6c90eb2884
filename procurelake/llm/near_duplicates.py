"""Near-duplicate documents by bottom-k sketches and exact set similarity.

One hash function serves everything. A document's sketch holds the least
``SKETCH`` hashes of its shingle set.

1. Documents with equal sets form one class; only its smallest id goes on.
2. Inverted lists of the retained hashes propose candidates. Two sets over
   the threshold share well over half of their sketches, so it is enough to
   list each class under the rarer half: very frequent shingles (license
   lines, stock phrases) list nobody who has rarer ones.
3. Pairs from short lists are filtered by the sketch of their union. Long
   lists are not turned into pairs at all: all members meet in one block,
   together with the list's smallest id.
4. Blocks compare full shingle sets and return each member's group. An index of
   each set's rarest shingles picks whom to compare, so unrelated members cost
   little. A block over ``BLOCK_DOCS`` members is cut into parts of which every two meet.
5. Groups that share members are joined into connected components.

The proposal step can miss a link only if two sets over the threshold share
less than half of their sketches (below 1e-7 for 64 hashes at 0.8), and the
filter of step 3 only with a chance of 1e-8 (``MISSED``) for a pair right at the
threshold. No partner, list or candidate is capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import words as w
from ..operators.components import components
from ..session import saved

SKETCH = 64
#: Greatest chance that the sketches of two sets at the threshold rule their link out.
MISSED = 1e-8
#: Lists up to this length are turned into pairs.
PAIR_LIST = 32
#: Members of a block that one task compares.
BLOCK_DOCS = 20_000
#: Size of the bitmap that picks the documents to compare, in 64-bit words.
FILTER_WORDS = 1 << 17


def _set_hashes(texts: list[bytes | None], width: int) -> Iterator[np.ndarray]:
    """The shingle set of each text as sorted 63-bit hashes."""
    for a, b in w.blocks(texts):
        found = w.words([None if t is None else t.lower() for t in texts[a:b]])
        for i in range(b - a):
            own = found.hashes[found.offsets[i]:found.offsets[i + 1]]
            yield np.unique(w.shingles(own, width) >> np.uint64(1)).astype(np.int64)


def _sketches(width: int):
    def run(batches):
        for batch in batches:
            sizes, high, low, kept = [], [], [], []
            for s in _set_hashes(batch["text"].to_pylist(), width):
                u = s.view(np.uint64)
                sizes.append(len(s))
                high.append(int(np.bitwise_xor.reduce(w.mix(u)).view(np.int64)) if len(s) else 0)
                low.append(int(w.mix(u + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)) if len(s) else 0)
                kept.append(s[:SKETCH])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(high, pa.int64()),
                 pa.array(low, pa.int64()), pa.array(kept, pa.list_(pa.int64()))],
                ["doc_id", "n", "high", "low", "sketch"])
    return run


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of several runs, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of its group's first member.

    Groups are connected by links of at least ``percent`` similarity. With the
    rarest hashes first, two linked sets share one of their first few
    (prefix filter). So a set is compared in full only with sets that are listed
    under one of these, have about its size and no group yet.
    """
    size = np.array([len(s) for s in sets], dtype=np.int64)
    _, ids, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    start = np.cumsum(size) - size
    owner = np.repeat(np.arange(len(sets)), size)
    order = np.lexsort((ids, shared[ids], owner))
    first = size + (-percent * size // 100) + 1
    listed = order[(np.arange(len(ids)) - start[owner] < first[owner]) & (shared[ids[order]] > 1)]
    own, of_set = ids[listed], np.searchsorted(owner[listed], np.arange(len(sets) + 1))
    by_id = np.argsort(own, kind="stable")
    names, members = own[by_id], owner[listed][by_id]
    of_id = np.searchsorted(names, np.arange(len(shared) + 1))
    group = np.full(len(sets), -1, dtype=np.int64)
    mark = np.zeros(len(shared), dtype=bool)
    left, kept = len(sets), len(sets)
    for seed in range(len(sets)):
        if group[seed] >= 0:
            continue
        group[seed] = seed
        queue = [seed]
        left -= 1
        while queue:
            at = queue.pop()
            keys = own[of_set[at]:of_set[at + 1]]
            near = members[_runs(of_id[keys], of_id[keys + 1] - of_id[keys])]
            near = near[group[near] < 0]
            near = np.unique(near[100 * np.minimum(size[near], size[at]) >= percent * np.maximum(size[near], size[at])])
            if not len(near):
                continue
            mark[ids[start[at]:start[at] + size[at]]] = True
            common = np.add.reduceat(mark[ids[_runs(start[near], size[near])]], np.cumsum(size[near]) - size[near], dtype=np.int64)
            mark[ids[start[at]:start[at] + size[at]]] = False
            near = near[100 * common >= percent * (size[near] + size[at] - common)]
            group[near] = seed
            queue += near.tolist()
            left -= len(near)
            if left < 0.9 * kept:  # lists without the sets that have a group
                free = group[members] < 0
                names, members, kept = names[free], members[free], left
                of_id = np.searchsorted(names, np.arange(len(shared) + 1))
    return group


def _block_links(width: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("rep")
        sets = list(_set_hashes(table["text"].to_pylist(), width))
        some = np.array([len(s) > 0 for s in sets], dtype=bool)  # a repeated id may have an empty text too
        reps = table["rep"].to_numpy()[some]
        group = linked([s for s in sets if len(s)], percent)
        far = group != np.arange(len(group))
        return pa.table({"a": reps[group[far]], "b": reps[far]})
    return run


def _only(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows whose ``rep`` is wanted, and a few more, without a shuffle of the texts.

    A bitmap of hashed ids is broadcast: 64 bits to a row and ``FILTER_WORDS``
    rows at most, whatever the input. The more ids are wanted, the more others
    pass, which a later join drops.
    """
    place = F.pmod(F.xxhash64("rep"), F.lit(FILTER_WORDS * 64))
    bit = F.expr(f"shiftleft(1L, int(pmod(xxhash64(rep), {FILTER_WORDS * 64}) % 64))")
    words = (wanted.groupBy(F.floor(place / 64).alias("_word")).agg(F.bit_or(bit).alias("_bits")))
    return (docs.withColumn("_word", F.floor(place / 64)).join(F.broadcast(words), "_word")
            .where(F.col("_bits").bitwiseAND(bit) != 0).drop("_word", "_bits"))


def _candidates(classes: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) from short inverted lists and (block, rep) members of long ones."""
    # Dealt once by value; the counts and the join below both read it.
    held = classes.select("rep", "n", F.explode("sketch").alias("value")).repartition("value")
    shared = held.groupBy("value").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    # Unshared hashes are the rarest of all and list nobody, so they only take places.
    rarest = (held.join(shared, "value").groupBy("rep", "n")
              .agg(F.sort_array(F.collect_list(F.struct("df", "value"))).alias("values"))
              .withColumn("size", F.least(F.lit(SKETCH), F.col("n")).cast("int"))
              .withColumn("places", F.expr("size - greatest(1, size div 2) + 1 - (size - size(values))"))
              .where("places > 0")
              .select("rep", "n", F.explode(F.expr("slice(values, 1, places)")).alias("v"))
              .select("rep", "n", F.col("v.value").alias("value")))
    listed = saved(rarest, "lists")
    lists = listed.groupBy("value").agg(F.count(F.lit(1)).alias("m"), F.min("rep").alias("hub")).where("m > 1")
    short = listed.join(lists.where(F.col("m") <= PAIR_LIST).select("value"), "value")
    a, b = short.toDF("value", "a", "na"), short.toDF("value", "b", "nb")
    pairs = a.join(b, "value").where(f"a < b and 100 * na >= {percent} * nb and 100 * nb >= {percent} * na").select("a", "b").distinct()
    long = (listed.join(lists.where(F.col("m") > PAIR_LIST), "value")
            .select(F.col("hub").alias("block"), "rep").distinct())
    return pairs, long


def _least_common(percent: int) -> list[int]:
    """For each size of a union sketch the fewest common hashes that leave the threshold possible."""
    p, least = percent / 100, []
    for k in range(SKETCH + 1):
        n, fewer = 0, (1 - p) ** k
        while n < k and fewer <= MISSED:
            n += 1
            fewer += comb(k, n) * p ** n * (1 - p) ** (k - n)
        least.append(n)
    return least


def _estimated(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs whose union sketch leaves the threshold possible."""
    one = classes.select(F.col("rep").alias("a"), F.col("sketch").alias("sa"))
    two = classes.select(F.col("rep").alias("b"), F.col("sketch").alias("sb"))
    least = F.array(*map(F.lit, _least_common(percent)))
    return (pairs.join(one, "a").join(two, "b")
            .withColumn("u", F.expr(f"slice(array_sort(array_union(sa, sb)), 1, {SKETCH})"))
            .withColumn("k", F.size("u"))
            .withColumn("both", F.size(F.array_intersect(F.array_intersect("u", "sa"), "sb")))
            .where(F.col("both") >= F.element_at(least, F.col("k") + 1))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose ``width``-word shingle sets are ``percent`` % similar.

    Words are split at ASCII white space and A-Z count as a-z. A text with
    fewer words than ``width`` has its whole word sequence as one shingle.
    Returns one row for each input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id that can be reached over links, its own
    included) and ``kept`` (the row has that id). A null or empty text, or one
    of white space, has no shingles and stays alone. Rows that repeat an id with
    another text may join the groups of both texts. A row without id joins the group of a
    text with the same shingles; else it has a null component and is kept.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    prints = saved(docs.mapInArrow(_sketches(width), "doc_id bigint, n bigint, high bigint, low bigint, "
                                   "sketch array<bigint>"), "sketches")
    classes = saved(prints.where("n > 0 and doc_id is not null").groupBy("high", "low", "n")
                    .agg(F.min(F.struct("doc_id", "sketch")).alias("first"))
                    .select("high", "low", "n", F.col("first.doc_id").alias("rep"),
                            F.col("first.sketch").alias("sketch")), "classes")
    pairs, long = _candidates(classes, percent)
    near = saved(_estimated(pairs, classes, percent), "pairs")
    blocks = saved(near.select(F.col("a").alias("block"), F.col("a").alias("rep"))
                   .union(near).union(long).distinct(), "blocks")
    parts = (blocks.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS).cast("int").alias("parts")))
    placed = (blocks.join(parts, "block")
              .withColumn("part", F.expr("int(pmod(xxhash64(rep), parts))"))
              .select("block", "rep", F.explode(F.expr(
                  "transform(sequence(0, parts - 1), q -> struct(least(part, q) as i, greatest(part, q) as j))"))
                  .alias("cell")))
    texts = _only(docs.withColumnRenamed("doc_id", "rep"), blocks)
    links = (placed.join(texts, "rep").select("block", "cell", "rep", "text").groupBy("block", "cell")
             .applyInArrow(_block_links(width, percent), "a bigint, b bigint"))
    return _labelled(prints, classes, components(links))


def _labelled(prints: DataFrame, classes: DataFrame, roots: DataFrame) -> DataFrame:
    """Attach the smallest id of the component to every row."""
    grouped = (classes.select("high", "low", "n", "rep")
               .join(roots.withColumnRenamed("node", "rep"), "rep", "left")
               .withColumn("root", F.coalesce("root", "rep")))
    least = grouped.groupBy("root").agg(F.min("rep").alias("component_id"))
    by_set = grouped.join(least, "root").select("high", "low", "n", "component_id")
    return (prints.select("doc_id", "n", "high", "low").join(by_set, ["high", "low", "n"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"),
                                           F.col("component_id").isNull())))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=2)
