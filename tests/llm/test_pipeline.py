"""The whole corpus pipeline over invented documents."""

from collections import Counter, defaultdict

import corpus_pipeline
from tests.llm.test_documents import prose


def test_pipeline_keeps_clean_documents_and_packs_every_copy(spark, tmp_path):
    # Made-up prose: good texts of three sources, bad ones full of symbols, copies, and texts that are too short.
    good = [(i, prose(i, 90), "en", "abb"[i % 3] if i % 40 else "c") for i in range(240)]
    bad = [(1000 + i, " ".join(x + "$$$" for x in prose(5000 + i, 80).split()), "en", "a") for i in range(120)]
    copies = [(2000 + i, good[i][1] + " end", "en", "a") for i in range(20)]
    short = [(3000, None, None, None), (3001, "", "en", "a"), (3002, "too short", "en", "a")]
    spark.createDataFrame(good + bad + copies + short, "doc_id long, text string, lang string, source string") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 1000)) for i, *_ in good + bad], "doc_id long, quality int") \
        .write.parquet(str(tmp_path / "labels.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    documents = {r["doc_id"] for r in rows}
    assert len(documents) > 180 and documents <= {i for i, *_ in good + copies}
    assert not any({i, 2000 + i} <= documents for i in range(20))
    sequences, pieces = defaultdict(list), Counter()
    for r in rows:
        assert len(r["ids"]) == r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"], r["copy"], r["piece"]] += 1
    assert set(pieces.values()) == {1}
    assert max(Counter(d for d, _, p in pieces if p == 0).values()) > 1  # a small source is repeated
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
