"""Quality counts, mixing targets and shard draws against plain Python over invented rows."""

import math
import random
import re
import struct
from collections import Counter, defaultdict

import xxhash
from pyspark.sql import functions as F

from procurelake.llm import mixing, quality, sharding, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_counts_behind_the_fixed_rules():
    draw = random.Random(3)
    parts = ["a", "bb", "é#", "x<y>", "$", " ", "  ", "\n", "\t\n", "\x0b", "a bb a bb a", "\n \n"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(60))) for _ in range(400)] + ["", None]
    raw = [None if t is None else t.encode() for t in texts]
    got = quality.base_counts(raw, words.words(raw))
    for text, row in zip(texts, got.to_dict("records")):
        own = WORD.findall(text or "")
        windows = [tuple(own[i:i + 3]) for i in range(len(own) - 2)]
        often = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert row == {"n_words": len(own), "word_chars": sum(map(len, own)),
                       "n_symbols": sum(c in "#*$%&|<>" for c in text or ""), "n_dup_lines": len(lines) - len(set(lines)),
                       "n_repeat_words": len(repeated)}


def plain_targets(sizes, weights, epochs):
    """Share by weight; whoever is over the limit stops there and the rest is shared again."""
    target, open_sources, left = {}, set(sizes), float(sum(sizes.values()))
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if unit * weights[s] > epochs * sizes[s]}
        if not full:
            return target | {s: unit * weights[s] for s in open_sources}
        for s in full:
            target[s] = float(epochs * sizes[s])
            left -= target[s]
        open_sources -= full
    return target


def test_targets_follow_the_weights_and_the_limit(spark):
    draw = random.Random(4)
    for turn in range(4):
        sizes = {s: draw.choice([3, 40, 500, 6000]) for s in ["", "B", "a", "b", "é", None][turn % 3:]}
        rows = [(i, s, "word " * n) for i, (s, size) in enumerate(sizes.items()) for n in (size // 2, size - size // 2)]
        df = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("mix", F.lit("own"))
        order = sorted(sizes, key=lambda s: (s is None, s))
        expected = plain_targets(sizes, {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}, 3)
        got = {r["source"]: r["mix"]["target"] for r in mixing.mix(df).collect()}
        assert got.keys() == expected.keys() and all(math.isclose(got[s], expected[s]) for s in got)
    mixed = mixing.mixed_documents(df)
    assert mixed.columns == df.columns and {r["mix"] for r in mixed.collect()} == {"own"}


def test_shards_follow_the_least_weighted_draw(spark):
    tree = {"north": {"r0": {0: 1.0, 1: 2.0}, "r1": {2: 0.5}}, "south": {"r2": {3: 1.0, 4: 0.0}}}

    def draw(name, key, weight):
        value = xxhash.xxh64(struct.pack("<q", key), seed=xxhash.xxh64(name.encode(), seed=42).intdigest()).intdigest()
        return -math.log(((value >> 11) + 0.5) / 2 ** 53) / weight

    def descend(key):
        total = lambda node: sum(map(total, node.values())) if isinstance(node, dict) else node
        node = tree
        while isinstance(node, dict):
            name = min((str(n) for n in node if total(node[n])), key=lambda n: draw(n, key, total({str(k): v for k, v in node.items()}[n])))
            node = {str(k): v for k, v in node.items()}[name]
        return int(name)

    df = spark.range(500).withColumnRenamed("id", "doc_id").withColumns({"_key": F.lit("mine"), "range": F.lit(1), "slot": F.lit(7)})
    rows = sharding.numbered(sharding.place(df, "doc_id", tree), "shard", ["doc_id"]).collect()
    slots = defaultdict(list)
    for r in rows:
        assert r["shard"] == descend(r["doc_id"]) and (r["_key"], r["range"]) == ("mine", 1)
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(rows) == 500
    assert sharding.numbered(sharding.place(df.limit(0), "doc_id", tree), "shard", ["doc_id"]).count() == 0
