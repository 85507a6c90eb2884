"""Silver tables: typed, partitioned by year/month of the change stamp, append-only.

A silver table is a Parquet catalog table at a fixed location. Every
write first runs ``CREATE TABLE IF NOT EXISTS ... LOCATION`` and
recovers partitions, so a session that has never seen the table appends
to it instead of replacing its files. Appends skip rows whose (id,
change stamp) the table already holds, which makes a replayed run safe.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.text import month_key, parse_landed_timestamp, year_key
from ..operators.survivorship import SMALL_KEYS
from . import fs
from .domains import Domain

PARTITIONS = ("year", "month")


def typed(landed: DataFrame, domain: Domain, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Landed text to the domain's types, plus ``year`` and ``month``.

    ``id`` becomes bigint and the two stamps timestamp_ntz; text that does
    not parse becomes NULL instead of failing. Other columns stay text.
    """
    cols = []
    for name, typ in domain.types.items():
        c = F.col(name)
        if typ == "bigint":
            c = F.trim(c).try_cast("bigint")
        elif typ == "timestamp_ntz":
            c = parse_landed_timestamp(c)
        cols.append(c.alias(name))
    cols += [F.col(c) for c in extra_columns]
    out = landed.select(*cols)
    return out.withColumns({"year": year_key("last_updated"), "month": month_key("last_updated")})


def qualified(database: str, table: str) -> str:
    return f"{database}.{table.lower()}"


def live_location(spark: SparkSession, location: str) -> str:
    """Where the table first kept at ``location`` is now, after any compactions."""
    while fs.exists(spark, f"{location}/_moved/_SUCCESS"):
        location = spark.read.text(f"{location}/_moved").first()[0]
    return location


def _stored_columns(spark: SparkSession, location: str) -> list[tuple[str, str]]:
    """Columns of the newest file at ``location``; columns are only ever added, so it has them all."""
    newest = fs.newest_file(spark, location, ".parquet")
    return [] if newest is None else [(c, t) for c, t in spark.read.parquet(newest).dtypes if c not in PARTITIONS]


def _folder(year: str | None, month: str | None) -> str:
    none = "__HIVE_DEFAULT_PARTITION__"
    return f"year={year or none}/month={month or none}"


def _point(spark: SparkSession, name: str, rewrite: str, partitions: list[tuple[str | None, str | None]]) -> None:
    """Let the table read these partitions from a finished rewrite."""
    for year, month in partitions:
        path = f"{rewrite}/rows/{_folder(year, month)}"
        fs.mkdirs(spark, path)  # a partition that lost all its rows has no files
        spec = ", ".join(f"{k} = " + (f"'{v}'" if v else "null") for k, v in (("year", year), ("month", month)))
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({spec})")
        spark.sql(f"ALTER TABLE {name} PARTITION ({spec}) SET LOCATION '{path}'")


def rewrite(spark: SparkSession, name: str, rows: DataFrame, partitions: list[tuple[str | None, str | None]]) -> None:
    """Give the (year, month) ``partitions`` of a silver table new contents; the others stay.

    ``rows`` has all columns of the table. It is written beside the old files, which
    stay for their owner to remove. The list of partitions is written last
    and makes the rewrite count: a stop before that leaves the old table, and a later
    application that registers the table follows the list.
    """
    location = _registered_location(spark, name)
    folder = f"{location}/_rewritten/{len(fs.list_dirs(spark, f'{location}/_rewritten')) + 1:06d}-{uuid.uuid4().hex[:8]}"
    (rows.select(*spark.table(name).columns).hint("rebalance", *PARTITIONS)
     .write.mode("errorifexists").partitionBy(*PARTITIONS).parquet(f"{folder}/rows"))
    spark.createDataFrame(partitions, "year string, month string").coalesce(1).write.parquet(f"{folder}/partitions")
    _point(spark, name, folder, partitions)
    spark.catalog.refreshTable(name)


def _follow_rewrites(spark: SparkSession, name: str, location: str) -> None:
    """Point a newly registered table to the last finished rewrite of each partition."""
    latest = {}
    for folder in sorted(fs.list_dirs(spark, f"{location}/_rewritten")):
        if fs.exists(spark, f"{folder}/partitions/_SUCCESS"):
            latest |= {tuple(r): folder for r in spark.read.parquet(f"{folder}/partitions").collect()}
    for folder in sorted(set(latest.values())):
        _point(spark, name, folder, [p for p, f in latest.items() if f == folder])


def in_partitions(partitions: list[tuple[str | None, str | None]]) -> Column:
    """True for rows of these (year, month) partitions; the scan skips all others."""
    out = F.lit(False)
    for year, month in partitions:
        out = out | (F.col("year").eqNullSafe(F.lit(year)) & F.col("month").eqNullSafe(F.lit(month)))
    return out


def remove(spark: SparkSession, name: str, ids: DataFrame, key: str = "id") -> int:
    """Remove every version of the lines in ``ids``; return the number of rows removed.

    Only the months that hold such rows are rewritten.
    """
    held = (spark.table(name).join(ids.select(key), key, "left_semi").groupBy(*PARTITIONS)
            .agg(F.count(F.lit(1)).alias("rows")).collect())
    if held:
        months = [(r["year"], r["month"]) for r in held]
        rewrite(spark, name, spark.table(name).where(in_partitions(months)).join(ids.select(key), key, "left_anti"), months)
    return sum(r["rows"] for r in held)


def _register(spark: SparkSession, name: str, columns: list[tuple[str, str]], location: str) -> None:
    ddl = ", ".join(f"`{c}` {t}" for c, t in columns if c not in PARTITIONS)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}, year string, month string) "
              f"USING parquet PARTITIONED BY (year, month) LOCATION '{location}'")
    spark.catalog.recoverPartitions(name)
    _follow_rewrites(spark, name, location)


def _registered_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'")
    return rows.first()["data_type"]


def ensure_table(spark: SparkSession, database: str, table: str, df: DataFrame,
                 location: str) -> str:
    """Create the table at ``location`` if missing and register its partitions.

    Returns the lower-case qualified name. Columns of ``df`` the table lacks
    are added, so a column new at the source reaches silver; rows written
    before read NULL in it.
    """
    name = qualified(database, table)
    data_cols = [(c, t) for c, t in df.dtypes if c not in PARTITIONS]
    live = live_location(spark, location)
    if live != location and spark.catalog.tableExists(name) \
            and fs.qualify(spark, _registered_location(spark, name)) != fs.qualify(spark, live):
        # A compaction stopped before the catalog followed it.
        spark.sql(f"DROP TABLE {name}")
    location = live
    if not spark.catalog.tableExists(name):
        # A session that has not seen the table registers the files already at
        # the location instead of treating the table as new.
        fs.mkdirs(spark, location)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        held = _stored_columns(spark, location)
        _register(spark, name, held + [(c, t) for c, t in data_cols if c not in dict(held)], location)
    have = set(spark.table(name).columns)
    new = [(c, t) for c, t in data_cols if c not in have]
    if new:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(f'`{c}` {t}' for c, t in new)})")
        spark.catalog.refreshTable(name)
    return name


def append(spark: SparkSession, name: str, df: DataFrame, key: str = "id",
           stamp: str = "last_updated", replay_safe: bool = True) -> int:
    """Append ``df`` to silver table ``name``; return the rows written.

    With ``replay_safe`` the rows whose (key, stamp) the table already
    holds are skipped (NULL-safe), so running the same files twice adds
    nothing. The check joins on the partition columns too, so only the
    partitions the batch touches are read. Output is rebalanced by
    partition, letting adaptive execution split a hot month into several
    files rather than one task; rows that already lie together by month, as
    exports in cursor order do, are written where they are.
    """
    table_cols = spark.table(name).columns
    out = df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in table_cols])
    together = False
    if replay_safe:
        # The months a batch touches are few (bounded by the calendar), so they
        # are listed once and the stored rows are read from those partitions only.
        # Only equal stamps can match, so the scan also skips stamps outside the batch's range.
        touched = (out.groupBy(*PARTITIONS, F.spark_partition_id().alias("_task"))
                   .agg(F.min(stamp).alias("least"), F.max(stamp).alias("most"),
                        F.max(F.col(stamp).isNull()).alias("unstamped"))
                   .groupBy(*PARTITIONS).agg(F.min("least").alias("least"), F.max("most").alias("most"),
                                             F.max("unstamped").alias("unstamped"), F.count(F.lit(1)).alias("tasks"),
                                             F.collect_set("_task").alias("_tasks")).collect())
        if not touched:
            return 0
        # Every task writes a file for each of its months.
        together = sum(r["tasks"] for r in touched) <= len(touched) + len({t for r in touched for t in r["_tasks"]})
        prune = F.lit(False)
        for r in touched:
            stamps = F.col(stamp).between(F.lit(r["least"]), F.lit(r["most"])) if r["most"] else F.lit(False)
            if r["unstamped"]:
                stamps = stamps | F.col(stamp).isNull()
            prune = prune | (F.col("year").eqNullSafe(F.lit(r["year"]))
                             & F.col("month").eqNullSafe(F.lit(r["month"])) & stamps)
        out = _unless_stored(out, spark.table(name).where(prune).select(key, stamp, *PARTITIONS))
    obs = Observation(f"silver_append_{uuid.uuid4().hex}")
    out = out.observe(obs, F.count(F.lit(1)).alias("rows"))
    (out if together else out.hint("rebalance", *PARTITIONS)).write.mode("append").insertInto(name)
    spark.catalog.refreshTable(name)
    return observed_rows(obs)


def _unless_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``rows`` without those whose values in the columns of ``stored`` are stored (NULL-safe).

    The columns compared are matched first: usually nothing or little is found, and whole rows stay in place.
    """
    keys = stored.columns
    if not stored.inputFiles():
        return rows
    match = lambda a, b: [a[k].eqNullSafe(b[k]) for k in keys]
    offered = rows.select(*keys)
    found = offered.join(stored, match(offered, stored), "left_semi").distinct().limit(SMALL_KEYS + 1).collect()
    if not found:
        return rows
    if len(found) > SMALL_KEYS:
        return rows.join(stored, match(rows, stored), "left_anti")
    few = rows.sparkSession.createDataFrame(found, offered.schema)
    return rows.join(F.broadcast(few), match(rows, few), "left_anti")


def observed_rows(obs: Observation) -> int:
    """The ``rows`` metric of an observation, 0 when nothing reached it.

    When a plan's result is known to be empty at run time, adaptive
    execution replaces it with an empty relation and the metrics node goes
    with it; the observation then holds no row.
    """
    try:
        return int(obs.get.get("rows", 0))
    except (Py4JJavaError, PySparkException):
        return 0


def compact(spark: SparkSession, name: str, location: str, key: str = "id",
            stamp: str = "last_updated") -> int:
    """Rewrite silver table ``name`` to its newest version per ``key`` at a new location.

    The newest versions are written (partitioned by year and month, hot
    months rebalanced) to ``location``, which must not exist yet. Once they are
    complete, a note at the old location names the new one, and the table is
    registered there. Loads keep passing the first location and follow the
    notes, so a stop at any step leaves the old or the new table whole. The files at the old
    location are left in place for their owner to remove. Returns the
    rows of the compacted table.
    """
    from ..operators.survivorship import latest_per_key

    table = spark.table(name)
    columns = table.columns
    current = latest_per_key(table, key, [stamp]).select(*columns)
    obs = Observation(f"silver_compact_{uuid.uuid4().hex}")
    (current.observe(obs, F.count(F.lit(1)).alias("rows")).hint("rebalance", *PARTITIONS)
     .write.mode("errorifexists").partitionBy(*PARTITIONS).parquet(location))
    kinds, old = table.dtypes, _registered_location(spark, name)
    spark.createDataFrame([(location,)], "path string").coalesce(1).write.text(f"{old}/_moved")
    spark.sql(f"DROP TABLE {name}")
    _register(spark, name, kinds, location)
    return observed_rows(obs)
