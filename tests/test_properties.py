"""Property tests against brute-force Python versions."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from procurelake.operators.numbering import global_row_number
from procurelake.operators.survivorship import longest_label
from procurelake.sources import ledger
from tests.compare import multiset

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
STAMPS = [None, dt.datetime(1969, 12, 31), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 0, 0, 5),
          dt.datetime(2024, 3, 1)]


@SETTINGS
@given(keys=st.lists(st.tuples(st.integers(0, 50), st.integers(0, 3)), min_size=1, max_size=60, unique=True))
def test_global_row_number_is_consecutive_in_order(spark, keys):
    df = spark.createDataFrame(keys, "a int, b int").repartition(5)
    got = sorted((r.row_no, r.a, r.b) for r in global_row_number(df, [F.col("a"), F.col("b")]).collect())
    want = [(i + 1, a, b) for i, (a, b) in enumerate(sorted(keys))]
    assert got == want


@SETTINGS
@given(pairs=st.lists(st.tuples(st.sampled_from(["A", "A ", "b", ""]),
                                st.one_of(st.none(), st.text(alphabet="xyé ", max_size=4))),
                      min_size=1, max_size=30))
def test_longest_label_matches_brute_force(spark, pairs):
    df = spark.createDataFrame(pairs, "code string, name string").repartition(3)
    got = {r.code: r.name for r in longest_label(df, "code", "name").collect()}
    want = {}
    for code in {c for c, _ in pairs}:
        names = [n for c, n in pairs if c == code and n is not None]
        want[code] = max(names, key=lambda n: (len(n), n.encode("utf-8"))) if names else None
    assert got == want


def test_masters_do_not_depend_on_partitioning(spark, sf_small):
    from procurelake.jobs import read_input
    from procurelake.plans import gold

    def load(parts):
        return [read_input(spark, sf_small, t).repartition(parts)
                for t in ("pur_order_daily_main", "grn_daily_main", "issue_daily_main")]

    results = []
    for parts in (1, 7):
        p, g, i = load(parts)
        out = [gold.cost_master(p, g, i), gold.department_master(p, g, i),
               gold.supplier_master(p, g), gold.item_master(i, p, g), gold.pur_grn(p, g)]
        results.append([multiset(df.collect()) for df in out])
        for df, keys in zip(out[:4], (["cost_code"], ["department_code"], ["supplier_code"],
                                       ["item_category_code", "item_code"])):
            assert df.count() == df.select(*keys).distinct().count()
    assert results[0] == results[1]


def test_newest_silver_versions_equal_the_source_after_a_full_load(spark, sf_small):
    from procurelake import jobs
    from procurelake.operators.survivorship import latest_per_key
    from procurelake.sources.domains import DOMAINS

    run = jobs.run_folder(spark, "full-load-test")
    names = jobs._load_all_to_silver(spark, sf_small, run)
    for d in DOMAINS.values():
        src = jobs.read_input(spark, sf_small, d.table).select(*d.columns)
        latest = latest_per_key(spark.table(names[d.silver_table]), "id", ["last_updated"]).select(*d.columns)
        assert multiset(latest.collect()) == multiset(src.collect())
