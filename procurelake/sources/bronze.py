"""Landing ("bronze") CSV files: naming, writing and reading.

Each export is one CSV file with a header, filed under
``<root>/<DOMAIN>/year=YYYY/month=MM/dump_<yyyyMMddTHHmmss>.csv`` by the
UTC export time. The CSV dialect below round-trips every value exactly:
NULL versus empty text, leading and trailing spaces, quotes, commas,
line breaks, non-ASCII text and six-digit timestamp fractions.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.cursor import export_stamp
from ..functions.text import month_key, year_key
from . import fs

DEFAULT_ROOT = "elt_rds_dumps"

# Writer settings: keep spaces, double quotes inside quoted fields, print
# zone-less timestamps with all six fraction digits.
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "lineSep": "\n",
}

# Reader settings. An unquoted empty field is NULL and a quoted empty
# field ("") is empty text; quoted fields may span lines, so a file is
# read whole (exports are capped in size, so this stays bounded).
NULL_TOKEN = "\u0000null\u0000"
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_TOKEN,
    "emptyValue": "",
    "mode": "PERMISSIVE",
}


def layout_path(root: str, domain: str, export_time: _dt.datetime) -> str:
    """Landing file path of an export made at ``export_time`` (UTC)."""
    t = export_time
    return (f"{root}/{domain}/year={t:%Y}/month={t:%m}/dump_{t:%Y%m%dT%H%M%S}.csv")


def layout_column(root: Column, domain: Column, export_time: Column) -> Column:
    """Column form of :func:`layout_path`."""
    return F.concat(root, F.lit("/"), domain, F.lit("/year="), year_key(export_time),
                    F.lit("/month="), month_key(export_time), F.lit("/dump_"),
                    export_stamp(export_time), F.lit(".csv"))


def free_path(spark: SparkSession, path: str) -> str:
    """``path``, or ``path`` with a numeric suffix when two exports share a second."""
    if not fs.exists(spark, path):
        return path
    stem = path[:-4] if path.endswith(".csv") else path
    n = 2
    while fs.exists(spark, f"{stem}-{n}.csv"):
        n += 1
    return f"{stem}-{n}.csv"


# Landing files are read whole by one task (quoted fields may span lines), so
# multi-file exports cap the rows per file.
MAX_ROWS_PER_FILE = 1_000_000


def stage_csv(df: DataFrame, staging: str, single_file: bool = True,
              max_rows_per_file: int = MAX_ROWS_PER_FILE) -> list[tuple[str, int]]:
    """Write ``df`` as CSV into a new staging folder; return (file, bytes) of its parts.

    ``single_file`` writes one file (a page, bounded by its row limit);
    otherwise every task writes files of at most ``max_rows_per_file`` rows.
    Part names sort in partition order, then in write order within a task.
    """
    w = (df.coalesce(1) if single_file else df).write.options(**WRITE_OPTIONS)
    # One file means one file whatever the session's own per-file cap is.
    w = w.option("maxRecordsPerFile", "0" if single_file else str(max_rows_per_file))
    w.mode("errorifexists").csv(staging)
    return fs.list_files(df.sparkSession, staging, ".csv")


def write_batch(df: DataFrame, path: str, staging_root: str) -> tuple[str, int]:
    """Write one batch as exactly one CSV file at ``path``; return (path, bytes).

    The file is written to a staging folder outside the landing folders
    and moved into place, so readers of the landing zone never see a
    half-written export.
    """
    spark = df.sparkSession
    staging = f"{staging_root}/{uuid.uuid4().hex}"
    parts = stage_csv(df, staging)
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part, found {len(parts)}")
    fs.rename(spark, parts[0][0], path)
    fs.delete_own(spark, staging)
    return path, parts[0][1]


def land_rows(df: DataFrame, base: str, key_col: str, staging_root: str) -> int:
    """Write a table of exported rows back as landing files, one file per key.

    ``key_col`` holds each row's file path relative to ``base``; the other
    columns become the CSV columns, in order. Rows are routed to one task
    per key (each export is capped in size), written in parallel, and the
    part files are then moved to their keys. Returns the number of files.
    """
    spark = df.sparkSession
    staging = f"{staging_root}/{uuid.uuid4().hex}"
    fs.mkdirs(spark, base)
    (df.repartition(key_col).write.options(**WRITE_OPTIONS).option("maxRecordsPerFile", "0")
     .partitionBy(key_col).mode("errorifexists").csv(staging))
    moves = []
    for folder, parts in fs.files_by_folder(spark, staging, ".csv").items():
        key = unquote(folder.rsplit("/", 1)[-1].split("=", 1)[1])
        if len(parts) != 1:
            raise RuntimeError(f"expected one CSV part for {key}, found {len(parts)}")
        moves.append((parts[0], f"{base}/{key}"))
    fs.rename_all(spark, moves)
    fs.delete_own(spark, staging)
    return len(moves)


def landing_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def read_landing(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Read every landing CSV below ``folder`` as text, with ``file_path``.

    Columns are applied by position; ``year=``/``month=`` folder names do
    not become columns.
    """
    return (spark.read.schema(landing_schema(columns)).options(**READ_OPTIONS)
            .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
            .csv(folder)
            .withColumn("file_path", F.col("_metadata.file_path")))


# The file source ignores files older than this, measured from the newest
# file it has seen. A century keeps every file: an old export copied in late
# must load too. The progress log keeps entries for as long.
MAX_FILE_AGE = "36500d"


def stream_landing(spark: SparkSession, folder: str, columns: list[str],
                   max_files_per_trigger: int | None = None,
                   archive_dir: str | None = None) -> DataFrame:
    """Streaming form of :func:`read_landing`: each run sees only new files.

    A landing folder that does not exist yet is created: no export has
    landed, so the run finds nothing to do. With ``archive_dir``, files
    are moved there once consumed, so the landing folder (listed on every
    run) stays small however long the load runs.
    """
    fs.mkdirs(spark, folder)
    r = (spark.readStream.schema(landing_schema(columns)).options(**READ_OPTIONS)
         .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
         .option("maxFileAge", MAX_FILE_AGE))
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if archive_dir:
        r = r.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return r.csv(folder).withColumn("file_path", F.col("_metadata.file_path"))


def relative_key(file_path: Column, base: str) -> Column:
    """File path relative to ``base`` (scheme and slashes normalised)."""
    norm = F.regexp_replace(file_path, r"^file:/+", "/")
    b = base.rstrip("/")
    b = "/" + b.split(":", 1)[1].lstrip("/") if b.startswith("file:") else b
    return F.when(norm.startswith(b + "/"), F.substring(norm, len(b) + 2, 1 << 30)).otherwise(norm)


def header_columns(spark: SparkSession, file: str) -> list[str]:
    """Column names in the header line of one landing file."""
    return spark.read.options(**READ_OPTIONS).csv(file).columns
