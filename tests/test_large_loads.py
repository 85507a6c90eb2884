"""Loads move few rows between tasks and keep their steps few, whatever they find."""

from pyspark.sql import functions as F
from procurelake.operators import survivorship as sv
from procurelake.plans import gold
from procurelake.sources import bronze, silver
from procurelake.sources.domains import ISSUE
from tests.rows import frame, grn, issue, pur


def landed(spark, files, rows_each=3):
    """Invented export files; neighbouring files share an id."""
    day = F.date_format(F.expr("date_add(DATE'2024-01-01', cast(f as int))"), "yyyy-MM-dd 00:00:00")
    rows = spark.range(files).withColumnRenamed("id", "f").withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(rows_each))))
    own = {"id": (F.col("f") * rows_each + F.col("n")).cast("string"), "last_updated": day}
    return rows.select(*[own.get(c, F.lit(None).cast("string")).alias(c) for c in ISSUE.columns],
                       F.format_string("ISSUE/dump_%04d.csv", "f").alias("dump_key"))


def test_newest_versions_are_the_same_however_many_ids_repeat(spark, monkeypatch):
    rows = spark.createDataFrame([("1", 1, "a"), ("1", 2, "b"), ("2", None, "c"), (None, 1, "d"), (None, 3, "e"), ("3", 5, "f"), ("3", 5, "f")],
                                 "id string, t int, v string")
    want = [(None, 3, "e"), ("1", 2, "b"), ("2", None, "c"), ("3", 5, "f")]
    for most in (100, 1):
        monkeypatch.setattr(sv, "SMALL_KEYS", most)
        got = sv.latest_where_repeated(rows, "id", ["t"])
        assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    once = rows.where("id = '2'")
    assert sv.latest_where_repeated(once, "id", ["t"]) is once


def test_stored_versions_are_skipped_however_many_there_are(spark, tmp_path, monkeypatch):
    rows = frame(spark, ISSUE, [{"id": i, "last_updated": f"2024-0{i}-01T00:00:00"} for i in range(1, 6)] + [{"id": 9}])
    typed = silver.typed(rows.select([F.col(c).cast("string") for c in ISSUE.columns]), ISSUE)
    name = silver.ensure_table(spark, "silver_large_test", "issue", typed, f"{tmp_path}/issue")
    assert silver.append(spark, name, typed.where("id < 4")) == 3
    assert silver.append(spark, name, typed.where("id < 5")) == 1
    monkeypatch.setattr(silver, "SMALL_KEYS", 1)
    assert silver.append(spark, name, typed) == 2
    assert silver.append(spark, name, typed) == 0
    assert sorted(r["id"] for r in spark.table(name).collect()) == [1, 2, 3, 4, 5, 9]


def test_many_landing_files_are_moved_by_one_listing(spark, tmp_path, monkeypatch):
    def listed(*_):
        raise AssertionError("a folder was listed on its own")

    monkeypatch.setattr(bronze.fs, "list_files", listed)
    assert bronze.land_rows(landed(spark, 5), f"{tmp_path}/landing", "dump_key", f"{tmp_path}/staging") == 5
    assert len(list(tmp_path.glob("landing/ISSUE/dump_*.csv"))) == 5


def test_published_views_read_only_their_columns(spark):
    for alias, df in zip(gold.ALIASES.values(), (pur(spark, [{"id": 1}]), grn(spark, []), issue(spark, []))):
        df.createOrReplaceTempView(alias)
    gold.publish_views(spark)
    plan = spark.table("pur_grn")._jdf.queryExecution().optimizedPlan().toString()
    assert "order_value" in plan and "entered_by_name" not in plan.split("Aggregate", 1)[1].split("LogicalRDD")[0]
