"""Money and stock by month: what was ordered, received and issued.

Amounts are text at the source. Each report reads them with one rule
(:func:`procurelake.functions.text.amount`) and counts what it can't read, so
that a wrong sum shows. All reports are grouped sums, combined before the
shuffle; windows run over the months of one item, and longer orders are cut into ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import amount, month_start, product, trim_spaces
from .running import before_each
from .survivorship import key_not_null, longest_label, pairs

CUBE_KEYS = ("supplier_code", "item_category_code", "month")


def spend_cube(orders: DataFrame) -> DataFrame:
    """Order lines, distinct orders and spend by supplier, category and month, with every subtotal.

    Lines of one order in one group are added up first. Distinct orders are
    counted after a shuffle by order number, so no subtotal, the grand total
    included, passes through one task.
    """
    spend = product(amount("order_value"), amount("exchange_rate"))
    lines = orders.select("supplier_code", "item_category_code", month_start("order_date").alias("month"),
                          "order_number", spend.alias("spend"))
    once = lines.groupBy(*CUBE_KEYS, "order_number").agg(F.count(F.lit(1)).alias("lines"), F.sum("spend").alias("spend"))
    all_of = {"supplier_code": "all_suppliers", "item_category_code": "all_categories", "month": "all_months"}
    return (once.cube(*CUBE_KEYS)
            .agg(*[(F.grouping(k) == 1).alias(name) for k, name in all_of.items()],
                 F.sum("lines").alias("lines"), F.count_distinct("order_number").alias("orders"),
                 F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend")))


def item_stock_movement(receipts: DataFrame, issues: DataFrame) -> DataFrame:
    """Quantity received and issued per item, unit and month, and the balance after each month.

    Undated lines form a row without month and without balance. The running
    balance needs all months of one item together; there are never more of
    them than the calendar has.
    """
    def moved(df: DataFrame, day: str, quantity: str, name: str, other: str) -> DataFrame:
        return df.where(F.col("item_code").isNotNull()).select(
            trim_spaces("item_code").alias("item_code"), "um", month_start(day).alias("month"),
            amount(quantity).alias(name), F.lit(None).cast("decimal(21,6)").alias(other),
            amount(quantity).isNull().alias("unreadable"))

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast("decimal(38,6)").alias(name)

    months = (moved(receipts, "grn_date", "challan_qty", "received_qty", "issued_qty")
              .unionByName(moved(issues, "issue_date", "quantity", "issued_qty", "received_qty"))
              .groupBy("item_code", "um", "month")
              .agg(total("received_qty"), total("issued_qty"), F.count_if("unreadable").alias("unreadable_lines")))
    so_far = (Window.partitionBy("item_code", "um", F.col("month").isNull()).orderBy("month")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    balance = (F.sum("received_qty").over(so_far) - F.sum("issued_qty").over(so_far)).cast("decimal(38,6)")
    return months.select("item_code", "um", "month", "received_qty", "issued_qty",
                         F.when(F.col("month").isNotNull(), balance).alias("balance"), "unreadable_lines")


def cost_code_ledger(orders: DataFrame, receipts: DataFrame, issues: DataFrame) -> DataFrame:
    """Value ordered, received and issued per cost code and month, with the code's longest name."""
    names = ("ordered_value", "received_value", "issued_value")

    def facts(df: DataFrame, code: str, day: str, name: str, value: Column) -> DataFrame:
        zero = [(value if n == name else F.lit(None).cast("double")).alias(n) for n in names]
        return key_not_null(df, [code]).select(F.col(code).alias("cost_code"), month_start(day).alias("month"), *zero,
                                               value.isNull().alias("unreadable"))

    rate = amount("exchange_rate")
    lines = (facts(orders, "cost_project", "order_date", names[0], product(amount("order_value"), rate))
             .unionByName(facts(receipts, "cost_project", "grn_date", names[1], product(amount("net_amount"), rate)))
             .unionByName(facts(issues, "cost_centre_code", "issue_date", names[2], product(amount("value")))))
    months = lines.groupBy("cost_code", "month").agg(
        *[F.coalesce(F.sum(n), F.lit(0.0)).alias(n) for n in names], F.count_if("unreadable").alias("unreadable_lines"))
    labels = longest_label(pairs([(orders, "PUR"), (receipts, "GRN"), (issues, "ISSUE")], "cost_code", "cost_name"),
                           "cost_code", "cost_name")
    return (months.join(labels, "cost_code")
            .select("cost_code", "month", F.col("cost_name").alias("cost_project_name"), *names, "unreadable_lines"))


def price_changes(orders: DataFrame) -> DataFrame:
    """Each order line's price beside the last one agreed before it for the same item, from any supplier."""
    price = product(amount("rate", signed=False), amount("exchange_rate", signed=False))
    lines = orders.select(F.col("id").alias("order_id"), "item_code", "supplier_code", price.alias("price"), "um", "order_date",
                          trim_spaces("item_code").alias("_item"))
    placed = F.col("_item").isNotNull() & F.col("order_date").isNotNull()
    agreed = F.when(placed & (F.col("price") > 0), F.struct("order_id", "supplier_code", "price"))
    found = before_each(lines.withColumn("agreed", agreed), ["_item", "um"], [F.col("order_date"), F.col("order_id")],
                        lasts=["agreed"]).withColumn("last", F.when(placed, F.col("agreed_before")))
    return found.select("order_id", "item_code", "supplier_code", "price", F.col("last.order_id").alias("previous_id"),
                        F.col("last.supplier_code").alias("previous_supplier"), F.col("last.price").alias("previous_price"),
                        (F.col("price") / F.col("last.price")).alias("price_ratio"))


def stock_valuation(receipts: DataFrame, issues: DataFrame) -> DataFrame:
    """Receipt lines that are still in stock, first in, first out, with quantity and value left.

    An item's issues stand before its receipts as one negative quantity. A
    receipt is left over as far as the running sum is above zero after it.
    """
    def quantity(col: str) -> Column:
        return F.coalesce(amount(col, signed=False), F.lit(0)).cast("decimal(38,6)")

    item = trim_spaces("item_code").alias("item_code")
    used = (key_not_null(issues, ["item_code"]).groupBy(item, "um").agg((-F.sum(quantity("quantity"))).cast("decimal(38,6)").alias("qty")))
    came = key_not_null(receipts, ["item_code"]).select(
        F.col("id").alias("grn_id"), item, "um", "grn_date", quantity("challan_qty").alias("qty"),
        product(amount("rate", signed=False), amount("exchange_rate", signed=False)).alias("price"))
    order = [F.col("grn_id").isNotNull(), F.col("grn_date").asc_nulls_last(), F.col("grn_id")]
    stock = before_each(came.unionByName(used, allowMissingColumns=True), ["item_code", "um"], order, sums=["qty"])
    left = F.least("qty", F.greatest(F.lit(0), F.col("qty_before") + F.col("qty"))).cast("decimal(38,6)")
    return (stock.where("grn_id is not null").withColumn("remaining_qty", left).where("remaining_qty > 0")
            .select("grn_id", "item_code", "um", "grn_date", "remaining_qty",
                    (F.col("remaining_qty").cast("double") * F.col("price")).alias("stock_value")))


def order_fulfilment(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """What each order line has received, the oldest line of an order number and item first, and when it was filled.

    All quantities of a key lie on one scale that ends at zero with its last
    receipt. A line is filled by the first receipt that ends at or after the
    line's own end. Lines without order number or item receive nothing.
    """
    def quantity(col: str) -> Column:
        return F.coalesce(amount(col, signed=False), F.lit(0)).cast("decimal(38,6)").alias("qty")

    keys = ["_number", "_item"]
    came = (receipts.select(trim_spaces("purchase_order_number").alias("_number"), trim_spaces("item_code").alias("_item"),
                            F.col("id").alias("grn_id"), "grn_date", quantity("challan_qty"))
            .where("_number is not null and _item is not null and qty > 0"))
    total = came.groupBy(*keys).agg((-F.sum("qty")).cast("decimal(38,6)").alias("qty"))
    lines = orders.select(F.col("id").alias("order_id"), "order_number", "item_code", "order_date", quantity("order_quantity"),
                          trim_spaces("order_number").alias("_number"), trim_spaces("item_code").alias("_item"))
    oldest = [F.col("order_id").isNotNull(), F.col("order_date").asc_nulls_last(), F.col("order_id")]
    placed = (before_each(lines.unionByName(total, allowMissingColumns=True), keys, oldest, sums=["qty"])
              .where("order_id is not null").withColumn("ends", F.col("qty_before") + F.col("qty")))
    newest = [F.col("grn_date").desc_nulls_first(), F.col("grn_id").desc()]
    ended = before_each(came, keys, newest, sums=["qty"]).select(
        *keys, "grn_id", (-F.col("qty_before")).alias("ends"), F.struct("grn_date").alias("receipt"))
    found = before_each(placed.unionByName(ended, allowMissingColumns=True), keys,
                        [F.col("ends").desc(), F.col("order_id").isNotNull(), F.col("order_id")], lasts=["receipt"])
    received = F.least("qty", F.greatest(F.lit(0), -F.col("qty_before"))).cast("decimal(38,6)")
    return (found.where("order_id is not null").withColumn("received_qty", received)
            .select("order_id", "order_number", "item_code", F.col("qty").alias("ordered_qty"), "received_qty",
                    (F.col("qty") - F.col("received_qty")).cast("decimal(38,6)").alias("open_qty"),
                    F.when(F.col("qty") > 0, F.col("receipt_before.grn_date")).alias("completed_on")))
