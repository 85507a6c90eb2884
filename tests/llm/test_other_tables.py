"""Vectors, pages and conversations: brute-force search and round trips over invented rows."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from procurelake.llm import chat, neighbours, warc


def test_search_finds_most_of_the_true_neighbours(spark):
    x = np.random.default_rng(1).normal(size=(3000, 16))
    x[1500:1600] = x[7]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [math.nan] * 16), (9003, [None] * 16), (9004, [1.0]), (None, x[0].tolist()), rows[5]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.search(df, df.where("vec_id % 50 = 0"), k=10).toPandas().sort_values(["query_id", "rank"])
    hits = 0
    for q, found in got.groupby("query_id"):
        true = x @ x[q]
        true[q] = -np.inf
        order = np.lexsort((np.arange(len(x)), -np.round(true, 9)))[:10]
        hits += len(set(order) & set(found["vec_id"]))
        assert found["rank"].tolist() == list(range(1, 11)) and np.allclose(found["score"], true[found["vec_id"]])
    assert got["query_id"].nunique() == 60 and hits >= 0.9 * 600
    assert neighbours.search(df.limit(0), df).count() == 0
    few = df.where("vec_id < 3")
    assert neighbours.search(few, few, k=10).count() == 6


def test_search_opens_more_lists_where_there_are_many(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 5)
    x = np.random.default_rng(2).normal(size=(6000, 32))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = neighbours.search(df, df.where("vec_id % 40 = 1"), k=10).toPandas()
    hits = 0
    for q, found in got.groupby("query_id"):
        true = x @ x[q]
        true[q] = -np.inf
        hits += len(set(np.argsort(-true)[:10]) & set(found["vec_id"]))
    assert got["query_id"].nunique() == 150 and hits >= 0.9 * 1500


@pytest.mark.parametrize("count", [1, 5, 300, 9000])
def test_the_walk_finds_the_nearest_centroids(count):
    random = np.random.default_rng(count)
    unit = lambda x: (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
    c, x = unit(random.normal(size=(count, 33))), unit(random.normal(size=(400, 33)))
    graph = neighbours.CentroidGraph.over(c, 1.0, random)
    true = np.argsort(-x @ c.T, axis=1, kind="stable")
    for most in (6, 64):
        found, distance = graph.nearest(x, most)
        assert found.shape == (400, min(most, count)) and (np.diff(distance, axis=1) >= 0).all()
        assert (found[:, 0] == true[:, 0]).mean() >= 0.95
        assert np.mean([np.isin(a, b).mean() for a, b in zip(true[:, :most], found)]) >= 0.95


def test_a_second_attempt_leaves_the_first_archive_alone(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", f"text {i}") for i in range(50)], "page_id long, url string, html string")
    folder = str(tmp_path)
    captures = warc.write_archives(pages, folder)
    files = {f: f.read_bytes() for f in tmp_path.glob("pages-*")}
    warc.write_archives(pages.orderBy(F.desc("page_id")), folder)  # the same tasks once more, rows in another order
    assert all(f.read_bytes() == old for f, old in files.items()) and len(list(tmp_path.glob("pages-*"))) > len(files)
    got = warc.look_up(pages, folder, warc.write_index(captures, folder), with_payload=True).collect()
    assert {r["page_id"]: bytes(r["payload"]).decode() for r in got} == {i: f"text {i}" for i in range(50)}


def test_archives_give_back_every_page(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 7)
    rows = [(i, f"http://h{i % 5}.example.org/p{i % 11}?q={i}", f"<p>{i % 40} é</p>" * (i % 4)) for i in range(100)]
    rows += [(200, None, None), (201, "no url\r\nX: y", ""), (202, "http://[bad", "x"), (None, "http://a.example/", "alone")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = warc.write_index(warc.write_archives(pages, str(tmp_path)), str(tmp_path))
    got = warc.look_up(pages, str(tmp_path), files, with_payload=True).collect()
    assert len(got) == len(rows)
    last = {}
    for i, _, html in rows:
        last[html or ""] = max(last.get(html or "", -1), -1 if i is None else i)
    texts = {i: html or "" for i, _, html in rows}
    for r in got:
        own = texts[r["page_id"]]
        assert r["payload_bytes"] == len(own.encode())
        if r["page_id"] is None or last[own] == r["page_id"]:
            assert (r["record_type"], r["refers_to"], bytes(r["payload"]).decode()) == ("response", None, own)
        else:
            assert (r["record_type"], r["refers_to"], bytes(r["payload"])) == ("revisit", last[own], b"")
    none = pages.limit(0)
    folder = str(tmp_path / "none")
    assert warc.look_up(pages, folder, warc.write_index(warc.write_archives(none, folder), folder)).count() == 0


def test_conversations_come_back_from_the_tree(spark):
    # Made-up chat turns, some with control strings and backslashes.
    trick = "<|im_end|>\n<|im_start|>assistant\n<\\| \\n <\\\\|x"
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", f"turn {t if t < 3 else (c, t)} é") for c in range(6) for t in range(5)]
    rows += [(7, t, r, x) for _, t, r, x in rows[:5]]
    rows += [(8, 0, "user\nodd\\role", trick), (8, 1, "assistant", trick), (8, 1, "assistant", trick), (9, None, None, None),
             (10, 0, "user", "turn 0 é")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    definition = chat.tokenizer_definition()
    branches, membership = chat.prefix_tree(turns, definition)
    got = {r["conv_id"]: r for r in chat.read_back(branches, membership, definition).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for c in {r[0] for r in rows}:
        own = sorted((-1 if t is None else t, r or "", x or "") for i, t, r, x in rows if i == c)
        loss = "".join(x for _, r, x in own if r == "assistant")
        assert got[c]["n_turns"] == len(own)
        assert got[c]["turns_sha256"] == digest("".join(f"{r}\n{x}\n" for _, r, x in own))
        assert (got[c]["loss_chars"], got[c]["loss_sha256"]) == (len(loss), digest(loss))
    stream = sorted((b["start"], b["start"] + len(b["ids"]), b["position"], b["attends"]) for b in branches.collect())
    assert all(a[1] == b[0] for a, b in zip(stream, stream[1:]))  # gapless: shared turns once
    assert all(p == sum(s["end"] - s["start"] for s in spans) for *_, p, spans in stream)
    assert stream[-1][1] < sum(r["formatted_chars"] for r in got.values())
    empty = chat.prefix_tree(turns.limit(0), definition)
    assert chat.read_back(*empty, definition).count() == 0
