"""Hand-derived cases for the master lists and the reconciliation."""

from pyspark.sql import functions as F

from procurelake.plans import gold
from tests.rows import grn, issue, pur


def test_longest_name_per_supplier(spark):
    p = pur(spark, [
        {"id": 1, "supplier_code": "S1", "supplier_name": "Acme"},
        {"id": 2, "supplier_code": "S1 ", "supplier_name": "Acme"},
        {"id": 3, "supplier_code": "S2", "supplier_name": "Beta"},
        {"id": 4, "supplier_code": "S3", "supplier_name": None},
        {"id": 5, "supplier_code": "S4", "supplier_name": None},
        {"id": 6, "supplier_code": "", "supplier_name": "Blank"},
        {"id": 7, "supplier_code": None, "supplier_name": "Ghost"},
        {"id": 8, "supplier_code": "S1", "supplier_name": "Acme"},
    ])
    g = grn(spark, [
        {"id": 1, "supplier_code": "S1", "supplier_name": "Acme Ltd"},
        {"id": 2, "supplier_code": "S2", "supplier_name": "Alfa"},
        {"id": 3, "supplier_code": "S3", "supplier_name": "Gamma"},
    ])
    got = [tuple(r) for r in gold.supplier_master(p, g).collect()]
    # equally long 'Alfa' and 'Beta': the greater text is kept
    assert got == [("", "Blank"), ("S1", "Acme Ltd"), ("S1 ", "Acme"), ("S2", "Beta"),
                   ("S3", "Gamma"), ("S4", None)]


def test_cost_codes_share_issue_cost_centres(spark):
    p = pur(spark, [{"id": 1, "cost_project": "CP1", "cost_project_name": "Plant"}])
    g = grn(spark, [{"id": 1, "cost_project": "CP1", "cost_project_name": "Plant A"}])
    i = issue(spark, [{"id": 1, "cost_centre_code": "CP1", "cost_name": "Plant AB"},
                      {"id": 2, "cost_centre_code": "CC9", "cost_name": "Stores"}])
    got = [tuple(r) for r in gold.cost_master(p, g, i).collect()]
    assert got == [("CC9", "Stores"), ("CP1", "Plant AB")]


def test_item_master_keeps_one_whole_row(spark):
    p = pur(spark, [
        {"id": 1, "item_category_code": "K1", "item_category_name": "Steel", "item_code": "I1",
         "item_name": "Hex bolt M12"},
        {"id": 2, "item_category_code": "K1", "item_category_name": "Steel parts", "item_code": "I1",
         "item_name": "Bolt"},
        {"id": 3, "item_category_code": "K2", "item_category_name": "Misc", "item_code": "I1",
         "item_name": "Bolt"},
        {"id": 4, "item_category_code": None, "item_category_name": "X", "item_code": "I1",
         "item_name": "Nothing"},
    ])
    empty_g, empty_i = grn(spark, []), issue(spark, [])
    got = [tuple(r) for r in gold.item_master(empty_i, p, empty_g).collect()]
    assert got == [("K1", "Steel parts", "I1", "Bolt"), ("K2", "Misc", "I1", "Bolt")]


def test_reconciliation_counts_each_order_value_once(spark):
    p = pur(spark, [
        {"id": 1, "order_number": "PO1", "item_code": "I1", "order_value": "100"},
        {"id": 2, "order_number": "PO2", "item_code": "I1", "order_value": "50"},
        {"id": 3, "order_number": "PO3", "item_code": "I2", "order_value": "70"},
        {"id": 4, "order_number": "PO3", "item_code": "I2", "order_value": "30"},
        {"id": 5, "order_number": "PO1 ", "item_code": "I1", "order_value": "9"},
        {"id": 6, "order_number": None, "item_code": "I1", "order_value": "5"},
    ])
    g = grn(spark, [
        {"id": 1, "purchase_order_number": " PO1", "item_code": "I1", "grn_date": "2024-01-01 00:00:00"},
        {"id": 2, "purchase_order_number": "PO1", "item_code": "I1 ", "grn_date": None},
        {"id": 3, "purchase_order_number": "PO3", "item_code": "I2", "grn_date": "2024-02-01 00:00:00"},
        {"id": 4, "purchase_order_number": "PO9", "item_code": "I1", "grn_date": "2024-01-01 00:00:00"},
        {"id": 5, "purchase_order_number": None, "item_code": "I1", "grn_date": "2024-01-01 00:00:00"},
    ])
    out = gold.pur_grn(p, g)
    assert out.columns == gold.PUR_GRN_COLUMNS
    from procurelake.operators.reconcile import reconcile
    got = sorted((r.order_id, r.receipt_id, r.allocated)
                 for r in reconcile(p, g, [], []).collect())
    assert got == sorted([(1, 1, "100"), (1, 2, "0"), (2, None, "50"), (3, 3, "70"), (4, 3, "0"),
                          (5, 1, "9"), (5, 2, "0"), (6, None, "5")])
    assert out.count() == 8
    assert out.where(F.col("pur_order_value") != "0").count() == 5


def test_views_published_for_other_sessions(spark):
    p = pur(spark, [{"id": 1, "supplier_code": "S1", "supplier_name": "Acme", "order_number": "PO1",
                     "item_code": "I1", "order_value": "5"}])
    g = grn(spark, [{"id": 1, "supplier_code": "S1", "supplier_name": "Acme Ltd",
                     "purchase_order_number": "PO1", "item_code": "I1"}])
    i = issue(spark, [{"id": 1, "cost_centre_code": "CC1", "cost_name": "Stores"}])
    for df, alias in ((p, "pur_order_daily_main"), (g, "grn_daily_main"), (i, "issue_daily_main")):
        df.createOrReplaceTempView(alias)
    names = gold.publish_views(spark, shared=True)
    other = spark.newSession()
    counts = {n: other.table(n).count() for n in names}
    assert counts == {"global_temp.cost_master_main": 1, "global_temp.department_master_main": 0,
                      "global_temp.item_master_main": 0, "global_temp.pur_grn": 1,
                      "global_temp.supplier_master_main": 1}
    assert other.sql("SELECT supplier_name FROM global_temp.supplier_master_main").first()[0] == "Acme Ltd"


def test_aliases_can_show_only_the_newest_version(spark):
    import datetime as dt
    db = "alias_versions_test"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    rows = [{"id": 1, "order_number": "PO1", "item_code": "I1", "order_value": "5",
             "last_updated": dt.datetime(2024, 1, 1)},
            {"id": 1, "order_number": "PO1", "item_code": "I1", "order_value": "7",
             "last_updated": dt.datetime(2024, 2, 1)}]
    pur(spark, rows).write.mode("overwrite").saveAsTable(f"{db}.pur")
    grn(spark, []).write.mode("overwrite").saveAsTable(f"{db}.grn")
    issue(spark, []).write.mode("overwrite").saveAsTable(f"{db}.issue")
    names = {"pur": f"{db}.pur", "grn": f"{db}.grn", "issue": f"{db}.issue"}
    gold.register_aliases(spark, names)
    assert spark.table("pur_order_daily_main").count() == 2
    gold.register_aliases(spark, names, versions="latest")
    gold.publish_views(spark)
    got = [(r.pur_order_number, r.pur_order_value) for r in spark.table("pur_grn").collect()]
    assert got == [("PO1", "7")]


def test_lines_and_receipts_without_a_partner(spark):
    from procurelake.operators import reconcile as rc
    p = pur(spark, [
        {"id": 1, "order_number": "PO1 ", "item_code": "I1", "order_date": "2024-01-01 09:00:00"},
        {"id": 2, "order_number": "PO2", "item_code": "I1", "order_date": "2024-01-01 00:00:00"},
        {"id": 3, "order_number": None, "item_code": "I1"},
        {"id": 4, "order_number": "PO4", "item_code": "I1", "order_date": "2024-01-05 00:00:00"},
    ])
    g = grn(spark, [
        {"id": 1, "purchase_order_number": "PO1", "item_code": " I1", "grn_date": "2024-01-03 01:00:00"},
        {"id": 2, "purchase_order_number": "PO1", "item_code": "I1", "grn_date": "2024-01-09 00:00:00"},
        {"id": 3, "purchase_order_number": "PO2", "item_code": "I2"},
        {"id": 4, "purchase_order_number": None, "item_code": "I1"},
        {"id": 5, "purchase_order_number": "PO4", "item_code": "I1", "grn_date": None},
    ])
    for salt_rows in (1, 1000):
        assert sorted(r.id for r in rc.orphan_receipts(g, p, salt_rows).collect()) == [3, 4]
        assert sorted(r.id for r in rc.unmatched_order_lines(p, g, salt_rows).collect()) == [2, 3]
        lead = rc.receipt_lead_time(p, g, salt_rows).select("id", "receipts", "lead_days").collect()
        assert sorted(map(tuple, lead)) == [(1, 2, 2), (4, 1, None)]
