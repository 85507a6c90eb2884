"""The cursor ledger: one record per exported batch, append-only Parquet.

Record columns: ``id`` (domain), ``date`` (cursor time as ISO text),
``last_id``, ``s3_key`` (landing file of the batch) and ``record_count``.
Every batch keeps its record; the current cursor of a domain is its
greatest (time, id) record, so two batches ending on one stamp both stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cursor import START_ID, START_TEXT, Cursor, ntz_literal, parse_cursor_text
from .domains import DOMAIN_NAMES

LEDGER_DDL = "id string, date string, last_id bigint, s3_key string, record_count bigint"


def domain_list(spark: SparkSession) -> DataFrame:
    """The known domains as a three-row frame."""
    return spark.createDataFrame([(n,) for n in DOMAIN_NAMES], "domain string")


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEDGER_DDL).parquet(path)


def init_ledger(records: DataFrame, path: str) -> None:
    """Create a ledger at ``path`` holding ``records`` (for example an earlier ledger)."""
    records.select(*[F.col(c) for c in ("id", "date", "last_id", "s3_key", "record_count")]) \
        .coalesce(1).write.mode("errorifexists").parquet(path)


def latest_cursors(ledger: DataFrame) -> DataFrame:
    """One row per domain with its newest cursor, or the start cursor.

    Columns: domain, last_updated (timestamp_ntz), last_id, s3_key, date.
    The newest record has the greatest date read as a timestamp, ties
    broken by the greater last_id. Ledger ids other than the domains are
    ignored.
    """
    spark = ledger.sparkSession
    best = (ledger.where(F.col("id").isin(*DOMAIN_NAMES))
            .groupBy(F.col("id").alias("domain"))
            .agg(F.max(F.struct(parse_cursor_text("date").alias("ts"), F.col("last_id"),
                                F.col("s3_key"), F.col("date"))).alias("m")))
    # At most one row per known domain, so the broadcast is bounded.
    return (domain_list(spark).join(F.broadcast(best), "domain", "left")
            .select("domain",
                    F.coalesce(F.col("m.ts"), ntz_literal(START_TEXT)).alias("last_updated"),
                    F.coalesce(F.col("m.last_id"), F.lit(START_ID).cast("bigint")).alias("last_id"),
                    F.col("m.s3_key").alias("s3_key"),
                    F.col("m.date").alias("date")))


def cursor_for(ledger: DataFrame, domain: str) -> Cursor:
    """A domain's newest cursor, fetched to the driver (one row)."""
    newest = F.max(F.struct(parse_cursor_text("date").alias("ts"), F.col("last_id"), F.col("s3_key"), F.col("date")))
    m = ledger.where(F.col("id") == domain).agg(newest.alias("m")).first()["m"]
    if m is None:
        return Cursor.start()
    return Cursor.of(START_TEXT if m["ts"] is None else m["ts"], START_ID if m["last_id"] is None else m["last_id"])


def ledger_record(spark: SparkSession, domain: str, cursor: Cursor, s3_key: str,
                  record_count: int) -> DataFrame:
    """One ledger record; the date is printed in ledger ISO form."""
    from ..functions.cursor import cursor_text
    return spark.range(0, 1, 1, 1).select(
        F.lit(domain).alias("id"), cursor_text(cursor.ts_column()).alias("date"), F.lit(cursor.last_id).cast("bigint").alias("last_id"),
        F.lit(s3_key).alias("s3_key"), F.lit(record_count).cast("bigint").alias("record_count"))


def append_record(spark: SparkSession, path: str, domain: str, cursor: Cursor, s3_key: str,
                  record_count: int) -> None:
    """Append one record; earlier records are never rewritten."""
    ledger_record(spark, domain, cursor, s3_key, record_count).write.mode("append").parquet(path)
