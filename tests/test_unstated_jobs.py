"""Jobs whose output SQL cannot state exactly, checked against brute-force Python."""

import json
import os

import duckdb

from procurelake import jobs
from tests.compare import duck


def _ledger_rows(data_dir):
    return duckdb.sql(f"SELECT * FROM '{os.path.join(data_dir, 'watermark_ledger.parquet')}'").fetchall()


def _newest(data_dir, domain):
    """(date text, last_id, s3_key) of the domain's newest record, by brute force."""
    import datetime as dt
    recs = [r for r in _ledger_rows(data_dir) if r[0] == domain]
    if not recs:
        return None
    return max(recs, key=lambda r: (dt.datetime.fromisoformat(r[1]), r[2]))


def test_failure_report_lists_failed_requests(spark, sf_small):
    got = {r.request_id: r for r in jobs.failure_report(spark, sf_small).collect()}
    reqs = duck(sf_small, "SELECT request_id, process, row_limit FROM load_requests")[1]
    failed = {rid for rid, proc, lim in reqs
              if proc not in ("PUR", "GRN", "ISSUE") or (lim is not None and lim < 0)}
    assert set(got) == failed
    for rid in failed:
        r = got[rid]
        name = "null" if r.domain is None else r.domain
        assert r.subject == f"Domain {name} failed" and r.message.startswith(r.subject + ": ")


def test_load_publishes_gold_views_over_its_silver_tables(spark, sf_small):
    from procurelake.plans.gold import PUR_GRN_COLUMNS
    report = {r.status for r in jobs.multi_domain_load(spark, sf_small).collect()}
    assert "loaded" in report
    view = spark.table("pur_grn")
    assert view.columns == PUR_GRN_COLUMNS
    loaded = spark.table("pur_order_daily_main").count()
    assert loaded > 0 and view.count() >= loaded
