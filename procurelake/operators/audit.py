"""Audits of the load: what waits, what can never load, what the masters hide."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cursor import Cursor, after, ntz_literal, parse_cursor_text
from ..functions.text import label_length, parse_landed_timestamp, trim_spaces
from .survivorship import conform, key_not_null

PAGE_SIZE = 5000


def pending_summary(source: DataFrame, cursor: Cursor, domain: str,
                    page_size: int = PAGE_SIZE) -> DataFrame:
    """One row: rows waiting after the cursor, their stamp range, pages needed.

    The cursor test is a literal predicate, pushed to the scan.
    """
    waiting = source.where(after(cursor)).select("last_updated")
    return waiting.agg(
        F.count(F.lit(1)).alias("pending_rows"),
        F.min("last_updated").alias("oldest_pending"),
        F.max("last_updated").alias("newest_pending"),
    ).select(F.lit(domain).alias("domain"), "*",
             F.ceil(F.col("pending_rows") / F.lit(page_size)).cast("bigint").alias("pages_needed"))


def unextractable(source: DataFrame, domain: str) -> DataFrame:
    """Rows no cursor run can pick up: NULL stamps and stamps before 1970."""
    reason = (F.when(F.col("last_updated").isNull(), F.lit("null_stamp"))
              .when(F.col("last_updated") < ntz_literal("1970-01-01 00:00:00"), F.lit("before_start")))
    return (source.where(F.col("last_updated").isNull()
                         | (F.col("last_updated") < ntz_literal("1970-01-01 00:00:00")))
            .select(F.lit(domain).alias("domain"), "id", reason.alias("reason"), "last_updated"))


def name_conflicts(frames: Sequence[tuple[DataFrame, str]], kind: str, code: str,
                   name: str) -> DataFrame:
    """(kind, code) pairs with two or more distinct non-null names.

    Distinct (code, name) pairs are formed first (combined map-side), so
    a hot code is reduced to its few names before it is counted.
    """
    out = None
    for df, dom in frames:
        part = key_not_null(conform(df, dom, (code, name)), [code]).where(F.col(name).isNotNull())
        out = part if out is None else out.unionByName(part)
    distinct = out.distinct()
    return (distinct.groupBy(code).agg(F.count(F.lit(1)).alias("names_seen"),
                                       F.max(label_length(name)).alias("longest_length"))
            .where(F.col("names_seen") >= 2)
            .select(F.lit(kind).alias("kind"), F.col(code).alias("code"), "names_seen",
                    "longest_length"))


def whitespace_variants(values: DataFrame, kind: str) -> DataFrame:
    """Trimmed values with two or more distinct untrimmed spellings.

    Input: one ``value`` column, one row per source row. Counted per exact
    spelling first, then per trimmed value, both map-side combined.
    """
    per_spelling = values.where(F.col("value").isNotNull()).groupBy("value") \
        .agg(F.count(F.lit(1)).alias("n"))
    return (per_spelling.groupBy(trim_spaces("value").alias("trimmed_value"))
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"))
            .where(F.col("variants") >= 2)
            .select(F.lit(kind).alias("kind"), "trimmed_value", "variants",
                    F.col("rows").cast("bigint").alias("rows")))


def ledger_file_audit(ledger: DataFrame, landed: DataFrame, domain: str = "ISSUE") -> DataFrame:
    """Landed files against ledger records: counts, cursors, files without a record.

    ``landed`` has one row per landed line with ``dump_key``, ``id`` and
    ``last_updated`` as text. A backfill leaves several files under one
    record, whose key is their common pattern; they count as one landed unit.
    """
    files = (landed.groupBy(F.col("dump_key").alias("file"))
             .agg(F.count(F.lit(1)).alias("landed_rows"),
                  F.max(F.struct(parse_landed_timestamp("last_updated").alias("t"),
                                 F.trim(F.col("id")).try_cast("bigint").alias("i"))).alias("m")))
    recs = (ledger.where(F.col("id") == domain)
            .groupBy(F.col("s3_key").alias("file"))
            .agg(F.max(F.struct(parse_cursor_text("date").alias("t"), F.col("last_id").alias("i"),
                                F.col("record_count").alias("n"))).alias("r")))
    patterns = recs.where(F.col("file").endswith("_*.csv")).select(F.col("file").alias("unit"))
    files = (files.withColumn("_pattern", F.regexp_replace("file", r"_\d{5,}\.csv$", "_*.csv"))
             .join(patterns, F.col("_pattern") == F.col("unit"), "left")
             .groupBy(F.coalesce("unit", "file").alias("file"))
             .agg(F.sum("landed_rows").alias("landed_rows"), F.max("m").alias("m")))
    j = files.join(recs, "file", "full_outer")
    status = (F.when(F.col("r").isNull(), F.lit("no_record"))
              .when(F.col("m").isNull(), F.lit("no_file"))
              .when(F.col("landed_rows") != F.col("r.n"), F.lit("count_mismatch"))
              .otherwise(F.lit("ok")))
    cursor_ok = F.when(F.col("r").isNotNull() & F.col("m").isNotNull(),
                       F.coalesce((F.col("r.t") == F.col("m.t")) & (F.col("r.i") == F.col("m.i")),
                                  F.lit(False)))
    return j.select("file", "landed_rows", F.col("r.n").alias("record_count"),
                    status.alias("status"), cursor_ok.alias("cursor_ok"))


def compare_states(source: DataFrame, silver_state: DataFrame) -> DataFrame:
    """Id-by-id comparison of the source with the current silver state."""
    s = source.select("id", F.col("last_updated").alias("source_last_updated"), F.lit(True).alias("_src"))
    v = silver_state.select("id", F.col("last_updated").alias("silver_last_updated"),
                            F.lit(True).alias("_slv"))
    j = s.join(v, "id", "full_outer")
    src, slv = F.col("source_last_updated"), F.col("silver_last_updated")
    status = (F.when(F.col("_slv").isNull(), F.lit("missing_in_silver"))
              .when(F.col("_src").isNull(), F.lit("missing_in_source"))
              .when(src.isNull(), F.lit("stale"))
              .when(slv.isNull(), F.lit("stale"))
              .when(src == slv, F.lit("in_sync"))
              .when(slv < src, F.lit("stale"))
              .otherwise(F.lit("newer_in_silver")))
    return j.select("id", status.alias("status"), "source_last_updated", "silver_last_updated")


def freshness(source: DataFrame, cursor_row, domain: str) -> DataFrame:
    """One row: the domain's cursor, its newest source stamp and the gap in whole seconds."""
    newest = source.agg(F.max("last_updated").alias("newest_source_ts"))
    cur = ntz_literal(cursor_row["last_updated"].isoformat(sep=" "))
    # Difference of the zone-less values themselves, independent of the session zone.
    gap = F.timestamp_diff("MICROSECOND", cur, F.col("newest_source_ts"))
    return newest.select(F.lit(domain).alias("domain"), cur.alias("cursor_ts"), "newest_source_ts",
                         F.floor(gap / F.lit(1000000)).cast("bigint").alias("lag_seconds"))
