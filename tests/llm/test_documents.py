"""Document operators on small invented rows: brute-force versions, odd rows and empty tables."""

import itertools
import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from procurelake.llm import language, mixing, near_duplicates, packing, quality, sharding, toxicity, words

DOCS = "doc_id long, text string, lang string, source string, size long"
SPLIT = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int, stems: str = "abcdefgh") -> str:
    """Made-up words for the tests."""
    r = random.Random(seed)
    return " ".join("".join(r.choices(stems, k=r.randint(2, 6))) for _ in range(n))


def documents(spark, rows):
    """Rows of (doc_id, text, lang, source); ``size`` is an extra column with a name that operators use."""
    return spark.createDataFrame([(*r, 7) for r in rows], DOCS)


ODD = [(9090, None, None, None), (9091, "", "en", ""), (9092, " \n\t ", "en", "b"), (None, "lone words here", None, "a"),
       (9093, "x", "en", None), (9094, "é" * 3000 + " y", "fr", "a")]


def test_words_are_runs_between_ascii_white_space():
    texts = ["a  bc\x0bd\n", None, "", "é\xa0ü x", "a"]
    found = words.words([None if t is None else t.encode() for t in texts])
    assert np.diff(found.offsets).tolist() == [len(SPLIT.findall(t or "")) for t in texts]
    assert found.hashes[0] == found.hashes[-1] and len(set(found.hashes.tolist())) == 5


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_brute_force(spark, width, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PAIR_LIST", 4)
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 8)
    rows, r = [], random.Random(3)
    for group in range(12):
        base = prose(group, 60 + group).split()
        for copy in range(1 + 3 * (group % 5)):
            own = list(base)
            for _ in range(r.randint(0, 6)):
                own[r.randrange(len(own))] = "new" + str(r.random())
            rows.append((len(rows) * 7 % 101, " ".join(own).upper() if copy == 2 else " ".join(own), "en", "a"))
    rows += ODD + [rows[0]]
    got = near_duplicates.near_duplicates(documents(spark, rows), width=width).collect()
    assert len(got) == len(rows)
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[j:j + width]) for j in range(max(1, len(w) - width + 1))} if w else set()
    root = {i: i for i in sets if i is not None}
    for a, b in itertools.combinations(sorted(root), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {k: new if v == old else v for k, v in root.items()}
    for row in got:
        assert row["n_shingles"] == len(sets[row["doc_id"]])
        assert row["component_id"] == root.get(row["doc_id"])
        assert row["kept"] == (row["component_id"] == row["doc_id"])


def test_pages_of_one_template_are_not_all_compared():
    # Three fifths of every set come from the template, so no two sets reach the threshold.
    draw = np.random.default_rng(8)
    template = draw.integers(0, 1 << 62, 120)
    sets = [np.unique(np.append(template, draw.integers(0, 1 << 62, 80))) for _ in range(20_000)]
    began = time.process_time()
    assert len(set(near_duplicates.linked(sets, 80))) == len(sets)
    assert time.process_time() - began < 30


def test_one_row_of_each_text_stays_whatever_its_id(spark):
    a, b, c, d = (prose(i, 60) for i in range(4))
    rows = [(1, a), (2, a), (2, b), (None, c), (None, c + " more"), (3, c), (4, d), (4, d), (4, d), (5, ""), (6, None)]
    docs = documents(spark, [(i, t, "en", "a") for i, t in rows])
    left = [r["text"] for r in corpus_pipeline.without_near_duplicates(spark, docs, "").collect()]
    assert sorted((t or "").removesuffix(" more") for t in left) == sorted([a, b, c, d, "", ""])


def test_only_hopeless_pairs_are_ruled_out_by_their_sketches(spark):
    # Of 64 hashes 36 are common: a chance of about 1e-5 at the threshold. 20 are beyond any chance.
    sketches = [(1, list(range(50))), (2, list(range(14, 64))), (3, list(range(30, 64)))]
    classes = spark.createDataFrame(sketches, "rep long, sketch array<long>")
    pairs = spark.createDataFrame([(1, 2), (1, 3)], "a long, b long")
    assert [tuple(r) for r in near_duplicates._estimated(pairs, classes, 80).collect()] == [(1, 2)]


def test_mix_meets_targets_and_repeats_short_sources(spark):
    rows = [(i, prose(i, 5 + i % 9), "en", s) for s, n in (("a", 300), ("b", 20), ("c", 10)) for i in range(n)] + ODD
    docs = documents(spark, rows)
    got = mixing.mix(docs).select(
        "doc_id", "source", F.col("mix.size").alias("words"), "mix.source_size", "mix.target", "mix.taken").toPandas()
    assert len(got) == len(rows) and (got["taken"] <= 3 * got["words"]).all()
    by = got.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert (abs(by["taken"] - by["target"]) < 2).all() and (by["target"] <= 3 * by["size"]).all()
    assert abs(by["target"].sum() - got["words"].sum()) < 1e-6
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(SPLIT.findall(r["text"])) for r in mixed.collect()) == got["taken"].sum()
    assert mixing.mix(docs.limit(0)).count() == 0


def test_a_new_shard_takes_rows_only_into_itself(spark):
    docs = documents(spark, [(i, None, None, None) for i in range(3000)] + ODD)
    tree = sharding.shard_tree(8)
    placed = sharding.place(sharding.place(docs, "doc_id", tree), "doc_id", sharding.with_new_shard(tree), "grown")
    rows = sharding.numbered(placed, "shard", ["doc_id"]).collect()
    assert {r["grown"] for r in rows if r["grown"] != r["shard"]} == {8}
    assert min(Counter(r["shard"] for r in rows).values()) > 300
    for shard in range(8):
        own = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert own == list(range(len(own)))


def test_a_changed_weight_moves_rows_only_beside_its_subtree(spark):
    tree = sharding.shard_tree(8)
    heavier = {g: {k: dict(s) for k, s in racks.items()} for g, racks in tree.items()}
    heavier["region0"]["rack0"] = {0: 1.0, 1: 0.0}
    docs = documents(spark, [(i, None, None, None) for i in range(3000)])
    rows = sharding.place(sharding.place(docs, "doc_id", tree), "doc_id", heavier, "after").collect()
    moved = [(r["shard"], r["after"]) for r in rows if r["shard"] != r["after"]]
    assert moved and all(a in (0, 1) or a in (2, 3) and b > 3 or b in (4, 5, 6, 7) for a, b in moved)
    assert not any(a > 3 for a, _ in moved)


def test_language_on_held_out_texts(spark):
    rows = [(i, prose(i, 20, s), lang, "a") for lang, s in (("aa", "abcdeé"), ("bb", "cdefgh")) for i in range(60)]
    model = language.train(documents(spark, rows))
    tests = documents(spark, [(i, prose(1000 + i, 20, s), lang, "") for lang, s in (("aa", "abcdeé"), ("bb", "cdefgh"))
                              for i in range(20)])
    got = tests.select("lang", language.identify(F.col("text"), model).alias("r")).collect()
    assert all(r["lang"] == r["r"]["lang"] and 0.5 <= r["r"]["score"] <= 1 for r in got)
    odd = documents(spark, [(1, None, "aa", ""), (2, "12 3!", "aa", "")]).select(language.identify(F.col("text"), model)["lang"])
    assert {r[0] for r in odd.collect()} == {"und"}
    none = language.train(documents(spark, []))
    assert documents(spark, rows[:2]).select(language.identify(F.col("text"), none)["lang"]).first()[0] == "und"


def test_texts_in_no_learned_language_are_not_sure(spark):
    learned = (("aa", "abcdeé"), ("bb", "cdefgh"))
    rows = [(i + 1000 * k, prose(i + 1000 * k, 80, s), lang, "a") for k, (lang, s) in enumerate(learned) for i in range(100)]
    other = [(5000 + i, prose(5000 + i, 80, s), None, "a") for i, s in enumerate(["mnopqr", "бвгдеж", "axyzwv"] * 10)]
    kept = corpus_pipeline.known_language(spark, documents(spark, rows + other + ODD[:4]), "")
    assert {r["doc_id"] for r in kept.collect()} - {None} == {i for i, *_ in rows}


def test_quality_counts_and_classifier(spark):
    good = [(i, prose(i, 80), "en", "a") for i in range(120)]
    bad = [(1000 + i, " ".join(x + "$$$" for x in prose(5000 + i, 80).split()), "en", "a") for i in range(120)]
    lines = (2000, "a b c d\na b c d\n\n \nq <x>\n" + prose(1, 60), "en", "a")
    docs = documents(spark, good + bad + ODD + [lines])
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, *_ in good + bad], "doc_id long, quality int")
    model = quality.train(docs, labels)
    got = {r["doc_id"]: r["q"] for r in docs.select("doc_id", quality.assess(F.col("text"), model).alias("q")).collect()}
    assert sum(got[i]["kept"] for i, *_ in good) > 115 and sum(got[i]["kept"] for i, *_ in bad) < 5
    q = got[2000]
    assert (q["n_words"], q["n_symbols"], q["n_dup_lines"], q["n_repeat_words"]) == (70, 2, 1, 8)
    assert q["word_chars"] == len(re.sub(r"\s", "", lines[1]))
    assert got[9090]["n_words"] == 0 and got[9090]["base_failed"] and not got[9090]["kept"]
    keeps = quality.train(docs.limit(0), labels)
    assert docs.where("doc_id = 5").select(quality.assess(F.col("text"), keeps)["kept"]).first()[0]


def test_nearest_examples_are_exact_and_find_toxic_texts(spark):
    bad = ["zzfoul", "zzvile", "zznasty"]  # made-up insults
    rows = [(i, prose(i, 40) + (" " + " ".join(random.Random(i).choices(bad, k=3)) if i % 4 == 0 else ""), "en", "a")
            for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    docs = documents(spark, rows + ODD)
    index = toxicity.train(docs, labels)
    got = {r["doc_id"]: r["t"] for r in docs.select("doc_id", toxicity.assess(F.col("text"), index).alias("t")).collect()}
    assert all((got[i]["score"] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert 0 <= got[9090]["score"] < 0.5 and got[9090]["evidence"] == []
    by_id = {i: t for i, t, *_ in rows}
    bags = [plain_terms(by_id[i]) for i in index.ids.tolist()]
    n, bad_n = len(bags), int(index.toxic.sum())
    value = {}
    for term in set().union(*bags):
        held = [y for bag, y in zip(bags, index.toxic.tolist()) if term in bag]
        cells = [(sum(held), len(held) * bad_n), (len(held) - sum(held), len(held) * (n - bad_n)),
                 (bad_n - sum(held), (n - len(held)) * bad_n), (n - bad_n - len(held) + sum(held), (n - len(held)) * (n - bad_n))]
        value[term] = math.log(1 + n / len(held)) * sum(2 * x * math.log(x * n / e) for x, e in cells if x)
    examples = [unit(bag, value) for bag in bags]
    texts = [t for _, t, *_ in rows[::9]] + ["", "words nobody knows", " ".join(t for _, t, *_ in rows[:60])]
    for text, (best, score) in zip(texts, index.neighbours([t.encode() for t in texts], 10)):
        query = unit(plain_terms(text), value)
        plain = [sum(x * e.get(t, 0) for t, x in query.items()) for e in examples]
        assert np.allclose(score, sorted((x for x in plain if x > 5e-7), reverse=True)[:10], atol=2e-6)
        assert np.allclose(score, [plain[i] for i in best], atol=2e-6)


def test_blocks_left_closed_hold_no_nearer_example(monkeypatch):
    r = np.random.default_rng(3)
    monkeypatch.setattr(toxicity, "BLOCK", 32)
    monkeypatch.setattr(toxicity, "_terms", lambda texts: (
        np.concatenate([np.frombuffer(t, np.uint8) for t in texts]).astype(np.uint64),
        np.repeat(np.arange(len(texts)), [len(t) for t in texts])))
    bags = [np.unique((r.exponential(30, 12) + i // 32).astype(np.uint8)) for i in range(1500)]
    example, term = np.repeat(np.arange(1500), [len(x) for x in bags]), np.concatenate(bags).astype(np.int64)
    index = toxicity.ExampleIndex(np.arange(1500), np.zeros(1500, int), np.arange(256, dtype=np.uint64), r.random(256) ** 3)
    index.build(example, term, np.ones(len(term)))
    dense = np.zeros((1500, 256))
    dense[example, term] = index.value[term]
    dense /= np.linalg.norm(dense, axis=1)[:, None]
    for i, (_, score) in enumerate(index.neighbours([x.astype(np.uint8).tobytes() for x in bags[::10]], 5)):
        assert np.allclose(score, np.sort(dense @ dense[10 * i])[::-1][:5], atol=2e-6)


def plain_terms(text: str) -> Counter:
    """Words, and the first 4, 5 and 6 letters of longer ones."""
    found = re.findall("[a-z0-9]+", text.lower())
    return Counter(found) + Counter((k, x[:k]) for x in found for k in (4, 5, 6) if len(x) > k)


def unit(bag: Counter, value: dict) -> dict:
    weight = {t: (1 + math.log(c)) * value[t] for t, c in bag.items() if value.get(t)}
    length = math.sqrt(sum(x * x for x in weight.values()))
    return {t: x / length for t, x in weight.items()}


def test_toxicity_of_empty_and_one_sided_tables(spark):
    docs = documents(spark, [(i, prose(i, 20), "en", "a") for i in range(30)] + ODD)
    labels = spark.createDataFrame([(i, 0) for i in range(30)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        index = toxicity.train(docs, known)
        scores = docs.select(toxicity.assess(F.col("text"), index).alias("t")).select("t.*").collect()
        assert len(scores) == 36 and all(r["score"] < 0.01 and r["evidence"] == [] for r in scores)
    assert docs.limit(0).select(toxicity.assess(F.col("text"), index)).count() == 0


def test_packing_keeps_every_token_in_place(spark):
    definition = packing.tokenizer_definition()
    texts = [prose(i, 3 + 40 * (i % 30)) for i in range(80)] + [
        None, "", "Don't. STOP., now!! é, É. <|endoftext|> a\x01b \x01", prose(5, 3000)]
    docs = documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    rows = packing.pack(packing.token_pieces(docs, definition, capacity=256).cache(), capacity=256).collect()
    from tokenizers import Tokenizer
    plain = Tokenizer.from_str(definition)
    by_doc, by_sequence = {}, {}
    for r in sorted(rows, key=lambda r: r["piece"]):
        by_doc.setdefault(r["doc_id"], []).extend(r["ids"])
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, t in enumerate(texts):
        assert by_doc[i] == [*plain.encode(t or "", add_special_tokens=False).ids, 0]
    for parts in by_sequence.values():
        ends = [0, *itertools.accumulate(n for _, n in sorted(parts))]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 256
    assert len(by_sequence) <= 1.05 * sum(r["length"] for r in rows) / 256 + 2
    assert packing.pack(packing.token_pieces(docs.limit(0), definition)).count() == 0
