"""Builders for small test frames with the source schemas (unlisted columns NULL)."""

from __future__ import annotations

import datetime as dt

from procurelake.sources.domains import GRN, ISSUE, PUR, Domain


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


def frame(spark, domain: Domain, rows: list[dict]):
    cols = domain.columns
    data = []
    for r in rows:
        data.append(tuple(ts(r[c]) if c in r and domain.types[c] == "timestamp_ntz" and isinstance(r[c], str)
                          else r.get(c) for c in cols))
    return spark.createDataFrame(data, domain.ddl)


def pur(spark, rows):
    return frame(spark, PUR, rows)


def grn(spark, rows):
    return frame(spark, GRN, rows)


def issue(spark, rows):
    return frame(spark, ISSUE, rows)
