"""Scheduled loads from kept state, deletion from silver and permanent views."""

import json
import subprocess
import sys

import pytest
from pyspark.sql import functions as F
from procurelake.plans import gold, repair
from procurelake.sources import silver
from procurelake.sources.domains import DOMAINS, PUR
from tests.rows import grn, issue, pur, ts

#: One scheduled run, or a look at the views, as an application of its own.
APPLICATION = """
import json, sys
from pyspark.sql import SparkSession
from procurelake.plans import sync
from procurelake.session import configure
from procurelake.sources.domains import DOMAINS, read_source
folder, tables, action = sys.argv[1:]
spark = configure(SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                  .config("spark.sql.shuffle.partitions", "2").config("spark.sql.warehouse.dir", f"{folder}/warehouse").getOrCreate())
if action == "views":
    sync.open_state(spark, f"{folder}/state")
    print(json.dumps([[r[0], r[1]] for r in spark.sql("SELECT * FROM gold.supplier_master_main").collect()]))
else:
    report = sync.sync(spark, f"{folder}/state", {d: read_source(spark, d, tables) for d in DOMAINS}, 2)
    print(json.dumps([[r["domain"], r["status"], r["rows_loaded"]] for r in report.collect()]))
"""


def frames(spark):
    orders = pur(spark, [{"id": i, "order_number": "P1", "item_code": "A", "order_value": "5", "supplier_code": f"S{i}",
                          "supplier_name": f"Firm {i}", "last_updated": f"2024-0{i}-01T00:00:00"} for i in range(1, 5)])
    receipts = grn(spark, [{"id": 1, "purchase_order_number": "P1 ", "item_code": "A", "grn_number": "G1", "supplier_code": "S1",
                            "supplier_name": "Firm One", "last_updated": "2024-01-01T00:00:00"}])
    return {"PUR": orders, "GRN": receipts, "ISSUE": issue(spark, [])}


def test_separate_applications_go_on_from_the_state(spark, tmp_path):
    for name, df in frames(spark).items():
        df.write.parquet(f"{tmp_path}/tables/{DOMAINS[name].table}.parquet")

    def application(action):
        done = subprocess.run([sys.executable, "-c", APPLICATION, str(tmp_path), f"{tmp_path}/tables", action],
                              capture_output=True, text=True, timeout=300)
        assert done.returncode == 0, done.stderr[-3000:]
        return json.loads(done.stdout.splitlines()[-1])

    assert application("run") == [["PUR", "loaded", 2], ["GRN", "loaded", 1], ["ISSUE", "no_new_data", 0]]
    assert application("run") == [["PUR", "loaded", 2], ["GRN", "no_new_data", 0], ["ISSUE", "no_new_data", 0]]
    assert application("views") == [["S1", "Firm One"], ["S2", "Firm 2"], ["S3", "Firm 3"], ["S4", "Firm 4"]]


def _files(folder):
    return {str(p) for part in ("ledger", "landing", "silver") for p in (folder / part).rglob("*") if p.is_file()}


def silver_table(spark, rows, database, folder):
    kept = silver.typed(rows.select([F.col(c).cast("string") for c in PUR.columns]), PUR)
    name = silver.ensure_table(spark, database, "pur", kept, folder)
    silver.append(spark, name, kept)
    return name


def test_repair_adds_replaces_and_removes(spark, tmp_path):
    day = lambda m: f"2024-{m:02}-01T00:00:00"
    old = pur(spark, [{"id": i, "um": "KG", "last_updated": day(i)} for i in range(1, 5)])
    name = silver_table(spark, old, "silver_repair_test", f"{tmp_path}/pur")
    source = pur(spark, [{"id": 1, "um": "KG", "last_updated": day(1)}, {"id": 2, "um": "", "last_updated": day(2)},
                         {"id": 3, "um": "KG", "last_updated": "2023-12-01T00:00:00"}, {"id": 9}])
    assert sorted(map(tuple, repair.repair(spark, name, source).collect())) == [
        (2, "replaced", ts(day(2)), ts(day(2))), (3, "replaced", ts(day(3)), ts("2023-12-01T00:00:00")),
        (4, "removed", ts(day(4)), None), (9, "added", None, None)]
    now = spark.table(name).select(*PUR.columns)
    assert now.exceptAll(source).isEmpty() and source.exceptAll(now).isEmpty()
    assert repair.repair(spark, name, source).count() == 0
