"""Hand-derived cases for extraction paging, silver versions, CSV fidelity and loads."""

import datetime as dt
import os

from pyspark.sql import functions as F
from procurelake.plans import load as ld
from procurelake.sources import bronze, ledger, silver
from procurelake.sources.domains import ISSUE, PUR
from tests.rows import grn, issue, pur, ts

T0, T1, T2 = "2024-01-01 10:00:00", "2024-01-02 10:00:00.5", "2024-01-03 10:00:00"


def _empty_ledger(spark, path):
    ledger.init_ledger(spark.createDataFrame([], ledger.LEDGER_DDL), path)


def _source(spark, updated_2=None):
    rows = [{"id": 1, "last_updated": T0}, {"id": 2, "last_updated": updated_2 or T0},
            {"id": 3, "last_updated": T0}, {"id": 4, "last_updated": T1},
            {"id": 5, "last_updated": None}, {"id": 6, "last_updated": "1969-12-31 00:00:00"}]
    return pur(spark, rows)


def test_load_reports_every_request(spark, tmp_path):
    led = str(tmp_path / "ledger")
    _empty_ledger(spark, led)
    layout = ld.LoadLayout(led, str(tmp_path / "landing"), str(tmp_path / "silver"),
                           str(tmp_path / "ck"), str(tmp_path / "alerts"), "silver_load_test")
    from tests.rows import grn
    broken = issue(spark, [{"id": 1, "last_updated": T0}]).withColumn(
        "item_code", F.raise_error(F.lit("unreadable source")).cast("string"))
    sources = {"PUR": _source(spark), "GRN": grn(spark, []), "ISSUE": broken}
    req = spark.createDataFrame(
        [(1, ts(T0), "PUR", None), (2, ts(T1), "GRN", 10), (3, ts(T2), "ISSUE", 5),
         (4, ts("2024-01-04 00:00:00"), "SALES", 5)],
        "request_id bigint, requested_at timestamp_ntz, process string, row_limit bigint")
    rep = {r.request_id: r for r in ld.run_requests(spark, req, sources, layout, publish=True).collect()}
    assert [rep[i].status for i in (1, 2, 3, 4)] == ["loaded", "no_new_data", "failed", "failed"]
    assert rep[1].rows_extracted == 4 and rep[1].rows_written == 4
    assert (rep[1].last_updated, rep[1].last_id) == (ts(T1), 4)
    assert rep[2].last_id == 0 and rep[4].last_id is None
    alerts = spark.read.parquet(layout.alerts).orderBy("request_id").collect()
    assert [a.subject for a in alerts] == ["Domain ISSUE failed", "Domain SALES failed"]
    assert alerts[1].message.startswith("Domain SALES failed: ")
    assert [r.id for r in ledger.read_ledger(spark, led).collect()] == ["PUR"]
    # only PUR was loaded, so the views are not republished over missing tables
    assert not spark.catalog.tableExists("silver_load_test.grn")


def test_compaction_keeps_the_newest_version_and_old_files(spark, tmp_path):
    import glob
    from procurelake.sources import silver as sv

    typed = sv.typed(spark.createDataFrame(
        [("1", T0, "a"), ("1", T1, "b"), ("2", T0, "c"), ("2", T0, "c")],
        "id string, last_updated string, value string").select(
        *[F.col(c) if c in ("id", "last_updated", "value") else F.lit(None).cast("string").alias(c)
          for c in ISSUE.columns]), ISSUE)
    old = str(tmp_path / "silver")
    name = sv.ensure_table(spark, "silver_compact_test", "issue", typed, old)
    assert sv.append(spark, name, typed, replay_safe=False) == 4
    old_files = sorted(glob.glob(f"{old}/**/*.parquet", recursive=True))
    assert sv.compact(spark, name, str(tmp_path / "compacted")) == 2
    assert sorted((r.id, r.value) for r in spark.table(name).collect()) == [(1, "b"), (2, "c")]
    assert sorted(glob.glob(f"{old}/**/*.parquet", recursive=True)) == old_files
    more = typed.where(F.col("value") == "a").withColumn("last_updated", F.lit(T2).cast("timestamp_ntz"))
    assert sv.append(spark, name, more) == 1
    assert spark.table(name).count() == 3


def test_compacted_table_survives_a_lost_catalog_entry(spark, tmp_path):
    from procurelake.sources import silver as sv
    first = str(tmp_path / "issue")

    def rows(*values):
        return sv.typed(spark.createDataFrame(values, "id string, last_updated string, value string").select(
            *[F.col(c) if c in ("id", "last_updated", "value") else F.lit(None).cast("string").alias(c)
              for c in ISSUE.columns]), ISSUE)

    name = sv.ensure_table(spark, "silver_moved_test", "issue", rows(("1", T0, "a")), first)
    sv.append(spark, name, rows(("1", T0, "a"), ("1", T1, "b")))
    sv.compact(spark, name, str(tmp_path / "compacted"))
    sv.append(spark, name, rows(("2", T2, "c")))
    spark.sql(f"DROP TABLE {name}")
    sv.ensure_table(spark, "silver_moved_test", "issue", rows(("1", T0, "a")), first)
    assert sorted((r["id"], r["value"]) for r in spark.table(name).collect()) == [(1, "b"), (2, "c")]


def test_landing_files_of_any_age_are_read(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for n, age in (("old", 11 * 365 * 86400), ("new", 0)):
        f = landing / f"{n}.csv"
        f.write_text(f"id\n{n}\n")
        os.utime(f, (f.stat().st_mtime - age,) * 2)
    q = (bronze.stream_landing(spark, str(landing), ["id"]).writeStream.format("memory").queryName("landed_ages")
         .option("checkpointLocation", str(tmp_path / "progress")).trigger(availableNow=True).start())
    q.awaitTermination()
    assert sorted(r["id"] for r in spark.table("landed_ages").collect()) == ["new", "old"]


def test_a_column_added_at_the_source_reaches_silver(spark, tmp_path):
    layout = ld.LoadLayout(*(str(tmp_path / x) for x in ("ledger", "landing", "silver", "progress", "alerts")),
                             database="silver_added_column_test")
    _empty_ledger(spark, layout.ledger)
    request = lambda i: spark.createDataFrame([(i, dt.datetime(2024, 5, i), "ISSUE", 10)],
                                              "request_id bigint, requested_at timestamp_ntz, process string, row_limit bigint")
    source = issue(spark, [{"id": 1, "last_updated": T0}])
    others = {"PUR": pur(spark, []), "GRN": grn(spark, [])}
    ld.run_requests(spark, request(1), others | {"ISSUE": source}, layout)
    gained = issue(spark, [{"id": 2, "last_updated": T1}]).withColumn("remark", F.lit("checked"))
    ld.run_requests(spark, request(2), others | {"ISSUE": gained}, layout)
    rows = spark.table("silver_added_column_test.issue").select("id", "remark").collect()
    assert sorted(map(tuple, rows)) == [(1, None), (2, "checked")]


def test_audit_takes_the_files_of_a_backfill_as_one_unit(spark):
    from procurelake.operators.audit import ledger_file_audit
    records = spark.createDataFrame(
        [("ISSUE", "2024-01-03T00:00:00", 3, "ISSUE/dump_a_*.csv", 3), ("ISSUE", "2024-01-04T00:00:00", 4, "ISSUE/b.csv", 2)],
        ledger.LEDGER_DDL)
    landed = spark.createDataFrame(
        [("ISSUE/dump_a_00000.csv", "1", "2024-01-01 00:00:00"), ("ISSUE/dump_a_00000.csv", "2", "2024-01-02 00:00:00"),
         ("ISSUE/dump_a_00001.csv", "3", "2024-01-03 00:00:00"), ("ISSUE/b.csv", "4", "2024-01-04 00:00:00"),
         ("ISSUE/c_00001.csv", "5", "2024-01-05 00:00:00")], "dump_key string, id string, last_updated string")
    assert sorted(map(tuple, ledger_file_audit(records, landed).collect())) == [
        ("ISSUE/b.csv", 1, 2, "count_mismatch", True), ("ISSUE/c_00001.csv", 1, None, "no_record", None),
        ("ISSUE/dump_a_*.csv", 3, 3, "ok", True)]
