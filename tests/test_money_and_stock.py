"""Hand-derived cases of the money, stock, history and supplier reports.

Amounts, names and codes are made up for the tests.
"""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from procurelake.functions.text import amount
from procurelake.operators import history, reconcile, running, spend, suppliers
from tests.rows import grn, issue, pur, ts

APRIL, MAY, JULY = dt.date(2024, 4, 1), dt.date(2024, 5, 1), dt.date(2024, 7, 1)


def test_amounts_are_read_by_one_rule(spark):
    texts = {"1234.50": D("1234.5"), " -12 ": D(-12), "0.000001": D("0.000001"), "999999999999999": D(999999999999999),
             "": None, " ": None, None: None, "1,5": None, "1e3": None, ".5": None, "5.": None, "+1": None, "1.1234567": None,
             "1234567890123456": None, "12\n": None, "\t1": None, "- 1": None, "١٢": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", amount("t").alias("a"), amount("t", signed=False).alias("u")).collect()
    assert {r["t"]: r["a"] for r in got} == texts
    assert {r["t"]: r["u"] for r in got} == {**texts, " -12 ": None}


def test_received_values_count_for_every_line_that_shares_them(spark):
    orders = pur(spark, [
        {"id": 1, "order_number": "P1", "item_code": "A", "order_value": "100"},
        {"id": 2, "order_number": "P1 ", "item_code": "A", "order_value": "n/a"},
        {"id": 3, "order_number": "P1", "item_code": None, "order_value": "7"},
        {"id": 4, "order_number": "p1", "item_code": "A", "order_value": None}])
    receipts = grn(spark, [
        {"id": 1, "purchase_order_number": " P1", "item_code": "A ", "net_amount": "60.25"},
        {"id": 2, "purchase_order_number": "P1", "item_code": "A", "net_amount": "50"},
        {"id": 3, "purchase_order_number": "P1", "item_code": "A", "net_amount": ""},
        {"id": 4, "purchase_order_number": None, "item_code": "A", "net_amount": "9"}])
    for salt_rows in (1_000_000, 1):  # the second splits every key that has more than one line
        got = sorted(map(tuple, reconcile.received_values(orders, receipts, salt_rows).collect()))
        assert got == [
            (1, "P1", "A", D(100), 3, D("110.25"), 1, D("-10.25"), 2),
            (2, "P1 ", "A", None, 3, D("110.25"), 1, None, 2),
            (3, "P1", None, D(7), 0, D(0), 0, D(7), 1),
            (4, "p1", "A", None, 0, D(0), 0, None, 1)]


def test_cost_codes_by_month(spark):
    orders = pur(spark, [
        {"id": 1, "cost_project": "CP1", "cost_project_name": "Hall", "order_date": "2024-04-30T23:59:59", "order_value": "10",
         "exchange_rate": "2.5"},
        {"id": 2, "cost_project": "CP1", "order_date": "2024-04-01", "order_value": "10", "exchange_rate": None},
        {"id": 3, "cost_project": None, "order_date": "2024-04-01", "order_value": "10", "exchange_rate": "1"}])
    receipts = grn(spark, [{"id": 1, "cost_project": "CP1", "cost_project_name": "Hall 2", "net_amount": "4", "exchange_rate": "2"}])
    issues = issue(spark, [{"id": 1, "cost_centre_code": "CP1", "issue_date": "2024-04-02", "value": "3"},
                           {"id": 2, "cost_centre_code": "CC 1", "issue_date": "2024-05-02", "value": "x"}])
    got = spend.cost_code_ledger(orders, receipts, issues).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([
        ("CP1", APRIL, "Hall 2", 25.0, 0.0, 3.0, 1), ("CP1", None, "Hall 2", 0.0, 8.0, 0.0, 0),
        ("CC 1", MAY, None, 0.0, 0.0, 0.0, 1)], key=repr)


def test_spend_cube_tells_missing_codes_from_subtotals(spark):
    line = {"supplier_code": "S", "item_category_code": "C", "order_date": "2024-04-02", "order_value": "5", "exchange_rate": "2"}
    orders = pur(spark, [{**line, "id": 1, "order_number": "P1"}, {**line, "id": 2, "order_number": "P1"},
                         {**line, "id": 3, "order_number": None, "supplier_code": None, "order_value": "?"}])
    got = {tuple(r)[:6]: tuple(r)[6:] for r in spend.spend_cube(orders).collect()}
    assert len(got) == 12
    assert got[None, None, None, True, True, True] == (3, 1, 20.0)
    assert got[None, "C", APRIL, True, False, False] == (3, 1, 20.0)
    assert got[None, "C", APRIL, False, False, False] == (1, 0, 0.0)
    assert got["S", None, None, False, True, True] == (2, 1, 20.0)
    assert spend.spend_cube(orders.limit(0)).count() == 0


def test_stock_runs_on_over_empty_months(spark):
    receipts = grn(spark, [
        {"id": 1, "item_code": " A", "um": "KG", "grn_date": "2024-04-30", "challan_qty": "10.5"},
        {"id": 2, "item_code": "A", "um": "KG", "grn_date": "2024-07-01", "challan_qty": "bad"},
        {"id": 3, "item_code": "A", "um": "KG", "grn_date": None, "challan_qty": "100"},
        {"id": 4, "item_code": None, "um": "KG", "grn_date": "2024-07-01", "challan_qty": "1"}])
    issues = issue(spark, [{"id": 1, "item_code": "A ", "um": "KG", "issue_date": "2024-05-31", "quantity": "12"},
                           {"id": 2, "item_code": "A", "um": None, "issue_date": "2024-05-31", "quantity": "1"}])
    got = sorted(map(tuple, spend.item_stock_movement(receipts, issues).collect()), key=repr)
    assert got == sorted([
        ("A", "KG", APRIL, D("10.5"), D(0), D("10.5"), 0), ("A", "KG", MAY, D(0), D(12), D("-1.5"), 0),
        ("A", "KG", JULY, D(0), D(0), D("-1.5"), 1), ("A", "KG", None, D(100), D(0), None, 0),
        ("A", None, MAY, D(0), D(1), D(-1), 0)], key=repr)


def test_a_late_version_splits_its_period(spark):
    rows = [("f1", " 7", "2024-01-01 10:00:00", "1"), ("f1", "7", "2024-03-01 10:00:00.0", "3"), ("f0", "7", "2024-03-01 10:00:00", "old"),
            ("f1", "x", "2024-01-01 10:00:00", "1"), ("f1", "8", "soon", "1"), ("f2", "8", "2024-01-01 10:00:00", "")]
    day = lambda text: ts(text + "T10:00:00")

    def periods(rows):
        landed = spark.createDataFrame(rows, "dump_key string, id string, last_updated string, quantity string")
        return history.validity(history.landed_versions(landed, ["quantity"]))

    before, after = periods(rows), periods([("f9", "7", "2024-02-01 10:00:00", "2"), *rows])
    columns = ["id", "valid_from", "valid_to", "is_current", "quantity"]
    assert sorted(map(tuple, before.select(columns).collect())) == [
        (7, day("2024-01-01"), day("2024-03-01"), False, "1"), (7, day("2024-03-01"), None, True, "3"),
        (8, day("2024-01-01"), None, True, "")]
    assert [tuple(r) for r in after.where("id = 7").orderBy("valid_from").select(columns[1:]).collect()] == [
        (day("2024-01-01"), day("2024-02-01"), False, "1"), (day("2024-02-01"), day("2024-03-01"), False, "2"),
        (day("2024-03-01"), None, True, "3")]
    seen = history.as_of(after, day("2024-02-15")).select("id", "quantity").collect()
    assert sorted(map(tuple, seen)) == [(7, "2"), (8, "")]


def test_suppliers_are_grouped_over_long_chains(spark):
    # Code i shares one name with i - 1 and another with i + 1.
    rows = [(f"S{i:03}", f"{' ' * (i % 2)}Firm  {j} Ltd".upper() if i % 3 else f"firm {j} ltd") for i in range(60) for j in (i, i + 1)]
    rows += [("lone", "Own Name"), ("lone", "own-name"), ("blank", "  "), ("blank2", None), ("accent", "Fírm 5 Ltd"), (None, "firm 5 ltd")]
    orders = pur(spark, [{"id": i, "supplier_code": c, "supplier_name": n} for i, (c, n) in enumerate(rows)])
    got = {r["supplier_code"]: tuple(r)[1:] for r in suppliers.duplicate_groups(orders, grn(spark, [])).collect()}
    assert got.pop("S000") == got.pop("S059") == ("S000", 60, 1)
    for alone in ("lone", "blank", "blank2", "accent"):
        assert got.pop(alone) == (alone, 1, 0)
    assert set(got.values()) == {("S000", 60, 2)} and len(got) == 58
    assert suppliers.duplicate_groups(orders.limit(0), grn(spark, [])).select(F.count("*")).first()[0] == 0


def test_running_values_cross_the_ranges_of_a_long_group(spark):
    rows = [("hot" if i % 3 else None, i * 7 % 300, i % 5, i if i % 10 == 0 else None) for i in range(300)] + [("few", 1, 2, None)]
    df = spark.createDataFrame(rows, "g string, o int, n long, v long").repartition(5)
    got = running.before_each(df, ["g"], [F.col("o")], sums=["n"], lasts=["v"]).collect()
    assert len(got) == len(rows)
    for r in got:
        before = sorted(((o, n, v) for g, o, n, v in rows if g == r["g"] and o < r["o"]), key=lambda x: x[0])
        assert r["n_before"] == sum(n for _, n, _ in before)
        assert r["v_before"] == next((v for *_, v in reversed(before) if v is not None), None)


def test_prices_are_compared_with_the_last_agreed_one(spark):
    line = {"item_code": "A", "um": "KG", "exchange_rate": "2"}
    orders = pur(spark, [
        {**line, "id": 1, "order_date": "2024-01-02", "rate": "5", "supplier_code": "S1"},
        {**line, "id": 2, "order_date": "2024-01-02", "rate": "0", "supplier_code": "S2"},
        {**line, "id": 3, "order_date": "2024-01-03", "rate": "6", "item_code": " A"},
        {**line, "id": 4, "order_date": None, "rate": "6"}, {**line, "id": 5, "order_date": "2024-01-09", "rate": "-1"}])
    got = sorted(map(tuple, spend.price_changes(orders).collect()))
    assert got == [(1, "A", "S1", 10.0, None, None, None, None), (2, "A", "S2", 0.0, 1, "S1", 10.0, 0.0),
                   (3, " A", None, 12.0, 1, "S1", 10.0, 1.2), (4, "A", None, 12.0, None, None, None, None),
                   (5, "A", None, None, 3, None, 12.0, None)]


def test_stock_consists_of_the_last_receipts(spark):
    line = {"item_code": "A", "um": None, "rate": "3", "exchange_rate": "1"}
    receipts = grn(spark, [{**line, "id": 1, "grn_date": None, "challan_qty": "4"}, {**line, "id": 2, "grn_date": "2024-01-01", "challan_qty": "10"},
                           {**line, "id": 3, "grn_date": "2024-02-01", "challan_qty": "10", "rate": "?"},
                           {**line, "id": 4, "item_code": "B", "grn_date": "2024-02-01", "challan_qty": "1"}])
    issues = issue(spark, [{"id": 1, "item_code": "A ", "quantity": "7"}, {"id": 2, "item_code": "A", "quantity": "6.5"},
                           {"id": 3, "item_code": "B", "quantity": "1"}])
    got = sorted((r["grn_id"], r["remaining_qty"], r["stock_value"]) for r in spend.stock_valuation(receipts, issues).collect())
    assert got == [(1, D(4), 12.0), (3, D("6.5"), None)]


def test_receipts_fill_the_oldest_order_line_first(spark):
    line = {"order_number": "P1", "item_code": "A"}
    orders = pur(spark, [
        {**line, "id": 1, "order_date": None, "order_quantity": "5"}, {**line, "id": 2, "order_date": "2024-01-02", "order_quantity": "4"},
        {**line, "id": 3, "order_date": "2024-01-01", "order_quantity": "6", "item_code": "A "},
        {**line, "id": 4, "order_date": "2024-01-01", "order_quantity": "?"}, {"id": 5, "item_code": "A", "order_quantity": "1"},
        {**line, "id": 6, "order_number": "P2", "order_quantity": "2"}])
    line = {"purchase_order_number": " P1", "item_code": "A"}
    receipts = grn(spark, [
        {**line, "id": 1, "grn_date": "2024-02-02", "challan_qty": "4"}, {**line, "id": 2, "grn_date": "2024-02-01", "challan_qty": "2"},
        {**line, "id": 3, "grn_date": "2024-02-03", "challan_qty": "0"}, {**line, "id": 4, "grn_date": "2024-02-04", "challan_qty": "4.5"},
        {"id": 5, "item_code": "A", "challan_qty": "9"}, {**line, "id": 6, "purchase_order_number": "P2", "challan_qty": "7"}])
    got = {r["order_id"]: (r["received_qty"], r["open_qty"], r["completed_on"] and str(r["completed_on"])[:10])
           for r in spend.order_fulfilment(orders, receipts).collect()}
    assert got == {3: (6, 0, "2024-02-02"), 4: (0, 0, None), 2: (4, 0, "2024-02-04"), 1: (D("0.5"), D("4.5"), None),
                   5: (0, 1, None), 6: (2, 0, None)}
