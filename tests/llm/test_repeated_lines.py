"""Repeated lines against a plain loop over invented documents."""

import random

from procurelake.llm import repeated_lines

WHITE = " \t\n\v\f\r"


def plain(rows, least=10):
    """The same rule, document by document in memory."""
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(WHITE))
    place = lambda doc, text: (0, doc) if doc is not None else (1, text)
    first, seen = {}, {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            k = key(line)
            if len(k) >= least:
                seen.setdefault(k, set()).add(place(doc, text))
    # Rows without id come last; which of them is first is open, so tests use one at most for a line.
    first = {k: min(p) for k, p in seen.items()}
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least or first[key(x)] == place(doc, text)]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def found(df, **options):
    got = repeated_lines.without_repeated_lines(df, **options)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    return sorted(map(tuple, got.collect()), key=repr)


def test_only_the_first_document_keeps_a_line(spark):
    draw = random.Random(5)
    # Made-up lines: common ones, own ones, short ones, and variants in case and white space.
    common = [f"common line number {i} é" for i in range(8)] + ["ÄÖÜ ß line", "äöü ß line", "short é", "123456789", "1234567890"]
    rows = []
    for i in range(300):
        lines = [draw.choice([draw.choice(common), f"own line {i} {draw.random()}", "", "  \t", f" {draw.choice(common).upper()}\r"])
                 for _ in range(draw.randrange(12))]
        rows.append((i * 3 % 300, "\n".join(lines)))
    rows += [(400, None), (401, ""), (402, "\n\n"), rows[7], (None, "common line number 1 é\nonly here, without id"),
             (403, "twice in one document\nTWICE in one document "), (-5, "x" * 200_000 + "\n" + "common line number 2 é")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(df) == plain(rows)
    assert found(df, least=1) == plain(rows, 1)


def test_hot_lines_are_spread_and_full_filters_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr(repeated_lines, "HOT_ROWS", 20)
    monkeypatch.setattr(repeated_lines, "LEAST_WORDS", repeated_lines.PIECE)
    monkeypatch.setattr(repeated_lines, "MOST_WORDS", repeated_lines.PIECE)
    rows = [(i, f"every document has this line\nown line of number {i}\n" + "\n".join(f"filler {i} {j} filler" for j in range(60)))
            for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    assert found(df) == plain(rows)


def test_empty_table_and_clashing_names(spark):
    df = spark.createDataFrame([(1, "a line that repeats", 5, "x", "y"), (2, "a line that repeats", 6, "x", "y")],
                               "doc_id long, text string, n_lines long, place string, drop string")
    assert found(df) == [(1, "a line that repeats", 1, 0), (2, "", 1, 1)]
    assert found(df.limit(0)) == []
