"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for f in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(f)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _nearly(a: list[tuple], b: list[tuple]) -> bool:
    """Equal but for the last digits of sums of doubles."""
    number = lambda v: isinstance(v, (int, float)) and not isinstance(v, bool)
    doubles = {i for r in [*a, *b] for i, v in enumerate(r) if isinstance(v, float)}
    rest = lambda r: repr([v for i, v in enumerate(r) if i not in doubles])
    a, b = sorted(a, key=rest), sorted(b, key=rest)
    return len(a) == len(b) and all(
        rest(x) == rest(y) and all(x[i] == y[i] or number(x[i]) and number(y[i]) and math.isclose(x[i], y[i], rel_tol=1e-9, abs_tol=1e-6)
                                   for i in doubles) for x, y in zip(a, b))


def diff(spark_df, data_dir: str, sql: str, limit: int = 5) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    cols, expected = duck(data_dir, sql)
    got = spark_df.collect()
    if list(spark_df.columns) != cols:
        return f"columns differ: spark={spark_df.columns} sql={cols}"
    a, b = multiset(got), multiset(expected)
    if a == b:
        return None
    extra, missing = a - b, b - a
    if _nearly(list(extra.elements()), list(missing.elements())):
        return None
    return (f"rows spark={len(got)} sql={len(expected)}; "
            f"only in spark: {list(extra.elements())[:limit]}; only in sql: {list(missing.elements())[:limit]}")
