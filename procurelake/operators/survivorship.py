"""Survivorship: conform domain columns and pick one label per code.

Choosing "the longest name per code" is written as a grouped ``max`` over
a struct that leads with the ranking values. It is an ordinary
aggregate, so Spark combines it map-side before the shuffle: a hot code
(one supplier may hold a large share of all lines) reaches the reducer
as one row per input partition instead of as all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import label_length

# Shared names of each domain's columns, in output order.
CONFORMED = (
    "cost_code", "cost_name", "department_code", "department_name", "category_code",
    "category_name", "item_code", "item_name", "order_number", "supplier_code", "supplier_name",
)

COLUMN_MAP = {
    "PUR": {
        "cost_code": "cost_project", "cost_name": "cost_project_name",
        "department_code": "department", "department_name": "department_name",
        "category_code": "item_category_code", "category_name": "item_category_name",
        "item_code": "item_code", "item_name": "item_name",
        "order_number": "order_number",
        "supplier_code": "supplier_code", "supplier_name": "supplier_name",
    },
    "GRN": {
        "cost_code": "cost_project", "cost_name": "cost_project_name",
        "department_code": "department", "department_name": "department_name",
        "category_code": "item_ctag_code", "category_name": "item_ctag_name",
        "item_code": "item_code", "item_name": "item_name",
        "order_number": "purchase_order_number",
        "supplier_code": "supplier_code", "supplier_name": "supplier_name",
    },
    "ISSUE": {
        "cost_code": "cost_centre_code", "cost_name": "cost_name",
        "department_code": "department_code", "department_name": "department_name",
        "category_code": "item_category_code", "category_name": "item_category_name",
        "item_code": "item_code", "item_name": "item_name",
        "order_number": None,
        "supplier_code": None, "supplier_name": None,
    },
}


def conform(df: DataFrame, domain: str, names: Sequence[str] = CONFORMED,
            keep: Sequence[str] = ()) -> DataFrame:
    """Select a domain's columns under the shared names; absent ones are NULL text."""
    mapping = COLUMN_MAP[domain]
    cols = [F.col(k) for k in keep]
    for name in names:
        src = mapping[name]
        cols.append((F.col(src) if src else F.lit(None).cast("string")).alias(name))
    return df.select(*cols)


def key_not_null(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any key; empty-text keys and NULL labels stay."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def pairs(frames: Sequence[tuple[DataFrame, str]], code: str, name: str) -> DataFrame:
    """(code, name) pairs of several domains, NULL codes dropped, repeats kept."""
    out = None
    for df, domain in frames:
        part = key_not_null(conform(df, domain, (code, name)), [code])
        out = part if out is None else out.unionByName(part)
    return out


def union_distinct(frames: Sequence[DataFrame]) -> DataFrame:
    """Set union of frames with the same columns (SQL UNION)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Multiset union by column name (SQL UNION ALL)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def longest_label(df: DataFrame, key: str | Sequence[str], label: str,
                  length_col: str | None = None) -> DataFrame:
    """One row per key with its longest label (characters, spaces counted).

    A NULL label ranks below any text. Among equally long labels the
    greatest text wins, so the answer does not depend on input order or
    on repeated rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    best = F.max(F.struct(label_length(label).alias("len"), F.col(label).alias("label")))
    out = df.groupBy(*keys).agg(best.alias("_best"))
    cols = [*keys, F.col("_best.label").alias(label)]
    if length_col:
        cols.append(F.col("_best.len").alias(length_col))
    return out.select(*cols)


def longest_labels_row(df: DataFrame, keys: Sequence[str], labels: Sequence[str],
                       length_cols: Sequence[str] | None = None) -> DataFrame:
    """One whole row per key: longest first label, then longest second label, ...

    The labels come from a single input row; they are not maximised
    separately.
    """
    parts = [label_length(l).alias(f"_len{i}") for i, l in enumerate(labels)]
    parts += [F.col(l).alias(f"_lab{i}") for i, l in enumerate(labels)]
    out = df.groupBy(*keys).agg(F.max(F.struct(*parts)).alias("_best"))
    cols = [F.col(k) for k in keys]
    cols += [F.col(f"_best._lab{i}").alias(l) for i, l in enumerate(labels)]
    if length_cols:
        cols += [F.col(f"_best._len{i}").alias(n) for i, n in enumerate(length_cols)]
    return out.select(*cols)


# Up to so many keys are sent to every task; more are joined in a shuffle.
SMALL_KEYS = 200_000


def latest_where_repeated(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The rows of :func:`latest_per_key`, for a frame that is cheap to read again (cached or stored).

    Most keys come once. The keys alone are counted first, so that only rows of
    repeated keys are moved between tasks.
    """
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(F.col(key).alias("_key"))
    found = repeated.limit(SMALL_KEYS + 1).collect()
    if not found:
        return df
    if len(found) > SMALL_KEYS:
        return latest_per_key(df, key, order)
    few = F.broadcast(df.sparkSession.createDataFrame(found, repeated.schema))
    same = F.col(key).eqNullSafe(F.col("_key"))
    return df.join(few, same, "left_anti").unionByName(latest_per_key(df.join(few, same, "left_semi"), key, order))


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """Newest version per key: greatest ``order`` columns, NULLs lowest.

    The remaining columns break ties, so equal-stamp copies give one
    deterministic row. Aggregated map-side, so a key with many versions
    never lands whole in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    out = df.groupBy(*keys).agg(F.max(packed).alias("_v"))
    return out.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in df.columns if c not in keys]) \
        .select(*df.columns)
