"""Multi-domain loads: run requested extractions and transforms, report each request.

Requests are a small control table (one row per scheduled or manual
run). They are run in (requested_at, request_id) order because each one
moves its domain's cursor; the work inside each request is distributed.
A failing request is reported and does not stop later ones; failures
are also appended to an alerts table.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cursor import Cursor
from ..sources import ledger, silver
from ..sources.domains import DOMAINS, is_known, resolve
from . import extract as ex
from . import gold
from . import transform as tr

DEFAULT_ROW_LIMIT = 100

REPORT_DDL = ("request_id bigint, process string, status string, has_new_data boolean, "
              "rows_extracted bigint, rows_written bigint, last_updated timestamp_ntz, "
              "last_id bigint, error string")


def validate_requests(requests: DataFrame, default_limit: int = DEFAULT_ROW_LIMIT) -> DataFrame:
    """Per request: is the domain known exactly, and which page size applies."""
    eff = F.coalesce(F.col("row_limit"), F.lit(default_limit).cast("bigint"))
    return requests.select("request_id", "process", is_known("process").alias("valid"),
                           eff.alias("effective_limit"), (eff >= 0).alias("limit_ok"))


@dataclass
class LoadLayout:
    """Where one deployment keeps its state."""

    ledger: str
    landing: str
    silver: str
    checkpoints: str
    alerts: str
    database: str = "silver"

    def landing_dir(self, domain: str) -> str:
        return f"{self.landing}/{domain}"


def run_requests(spark: SparkSession, requests: DataFrame, sources: dict[str, DataFrame],
                 layout: LoadLayout, default_limit: int = DEFAULT_ROW_LIMIT,
                 publish: bool = False) -> DataFrame:
    """Run every request in order and return the run report (one row per request).

    With ``publish``, the silver aliases and gold views are registered again
    at the end, once all three silver tables exist, so SQL clients see the
    loaded rows.
    """
    checked = validate_requests(requests, default_limit).join(
        requests.select("request_id", "requested_at"), "request_id")
    # The request list is a small control table; each entry starts a distributed job.
    todo = checked.orderBy("requested_at", "request_id").collect()
    report = []
    # The current cursors, read once; each export moves its domain's cursor here too.
    cursors = {r["domain"]: Cursor.of(r["last_updated"], r["last_id"])
               for r in ledger.latest_cursors(ledger.read_ledger(spark, layout.ledger)).collect()}
    for req in todo:
        rid, proc = req["request_id"], req["process"]
        try:
            if not req["valid"]:
                raise ValueError(f"invalid or missing process {proc!r}")
            if not req["limit_ok"]:
                raise ValueError(f"negative row_limit {req['effective_limit']}")
            d = resolve(proc)
            res = ex.extract(spark, sources[d.name], d.name, layout.ledger, layout.landing,
                             int(req["effective_limit"]), export_time=req["requested_at"],
                             cursor=cursors[d.name])
            cursors[d.name] = res.cursor
            written = 0
            if res.has_new_data:
                t = tr.load_landing(spark, layout.landing_dir(d.name), d.name, layout.database,
                                    f"{layout.silver}/{d.silver_table}",
                                    f"{layout.checkpoints}/{d.name}",
                                    extra_columns=[c for c in sources[d.name].columns if c not in d.columns])
                written = t.rows_written
            report.append((rid, proc, "loaded" if res.has_new_data else "no_new_data",
                           res.has_new_data, res.rows, written,
                           _dt.datetime.fromisoformat(res.cursor.ts), res.cursor.last_id, None))
        except Exception as err:  # reported per request; later requests still run
            cur_ts = cur_id = None
            if proc in DOMAINS:
                cur_ts = _dt.datetime.fromisoformat(cursors[proc].ts)
                cur_id = cursors[proc].last_id
            report.append((rid, proc, "failed", False, 0, 0, cur_ts, cur_id,
                           f"{type(err).__name__}: {err}"))
    out = spark.createDataFrame(report, REPORT_DDL)
    alerts(out).write.mode("append").parquet(layout.alerts)
    if publish:
        names = {d.silver_table: silver.qualified(layout.database, d.silver_table)
                 for d in DOMAINS.values()}
        if all(spark.catalog.tableExists(n) for n in names.values()):
            gold.register_aliases(spark, names)
            gold.publish_views(spark)
    return out


def alerts(report: DataFrame) -> DataFrame:
    """Alert records for the failed requests of a run report."""
    dom = F.coalesce(F.col("process"), F.lit("null"))
    subject = F.concat(F.lit("Domain "), dom, F.lit(" failed"))
    return (report.where(F.col("status") == "failed")
            .select("request_id", F.col("process").alias("domain"), subject.alias("subject"),
                    F.concat(subject, F.lit(": "), F.coalesce(F.col("error"), F.lit("unknown cause")))
                    .alias("message")))
