"""Order-to-receipt reconciliation.

Order lines and receipt lines are paired on the trimmed order number and
trimmed item code. Each order value must be counted once per untrimmed
(order number, item code) group even though the join fans out.

The plan avoids windows over the joined rows. All lines of one untrimmed
group share one trimmed key and hence one set of receipts, so the row
that keeps the value is fixed before the join: the group's lowest order
id paired with the key's earliest receipt (NULL dates last, then lowest
receipt id). Both are grouped minima, combined map-side, so a hot order
or item never collects in one task. The choice is attached to the order
lines through one join on their unique id.

The many-to-many pairing is one left join on the trimmed keys plus a salt:
a key holding more than ``SALT_ROWS`` rows on either side is split over
several tasks (that side's rows spread by a hash of their id, the other
side's rows copied to each part), so a key holding a third of a table does
not land in one task. Joins of rows with a one-row-per-key table are split
the same way (:func:`join_per_key`). Rows without a full key match nothing
and are spread by their id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import amount, trim_spaces

ORDER_KEY, ITEM_KEY = "_order_key", "_item_key"


def with_trimmed_keys(df: DataFrame, order_col: str, item_col: str) -> DataFrame:
    return df.withColumns({ORDER_KEY: trim_spaces(order_col), ITEM_KEY: trim_spaces(item_col)})


# Rows of one trimmed key (per side) handled by one task in the pairing
# join; a side with more is split into ceil(n / SALT_ROWS) salts.
SALT_ROWS = 1_000_000
# Parts over which rows without a full key are spread.
KEYLESS_PARTS = 1 << 16


def own_part(id_col: str, parts: Column) -> Column:
    """A row's part by a hash of its id; rows without a full key spread widely."""
    keyed = F.col(ORDER_KEY).isNotNull() & F.col(ITEM_KEY).isNotNull()
    return F.pmod(F.xxhash64(id_col), F.when(keyed, parts).otherwise(F.lit(KEYLESS_PARTS))).cast("int")


def rows_per_key(rows: DataFrame, name: str) -> DataFrame:
    """Number of rows of each full trimmed key."""
    return (rows.where(F.col(ORDER_KEY).isNotNull() & F.col(ITEM_KEY).isNotNull())
            .groupBy(ORDER_KEY, ITEM_KEY).agg(F.count(F.lit(1)).alias(name)))


def join_per_key(rows: DataFrame, per_key: DataFrame, id_col: str, how: str,
                 salt_rows: int = SALT_ROWS) -> DataFrame:
    """Join rows to a table with one row per trimmed key, hot keys split over tasks.

    Rows of a key with more than ``salt_rows`` of them are spread by their
    id, and the key's one row is copied to each part. The broadcast table
    holds at most one key per ``salt_rows`` rows.
    """
    keys = [ORDER_KEY, ITEM_KEY]
    hot = F.broadcast(rows_per_key(rows, "_n").where(F.col("_n") > salt_rows)
                      .select(*keys, F.ceil(F.col("_n") / F.lit(salt_rows)).cast("int").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    spread = rows.join(hot, keys, "left").withColumn("_part", own_part(id_col, parts)).drop("_parts")
    copies = (per_key.join(hot, keys, "left")
              .withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts"))
    return spread.join(copies, [*keys, "_part"], how).drop("_part")


def receipt_key_summary(receipts: DataFrame) -> DataFrame:
    """One row per trimmed receipt key: its earliest receipt.

    Input needs ``_order_key``, ``_item_key``, ``receipt_id``, ``grn_date``.
    """
    first = F.min(F.struct(F.col("grn_date").isNull().alias("undated"),
                           F.col("grn_date"), F.col("receipt_id")))
    return (receipts.where(F.col(ORDER_KEY).isNotNull() & F.col(ITEM_KEY).isNotNull())
            .groupBy(ORDER_KEY, ITEM_KEY)
            .agg(first.alias("_first"))
            .select(ORDER_KEY, ITEM_KEY, F.col("_first.receipt_id").alias("first_receipt_id")))


def hot_keys(order_counts: DataFrame, receipt_counts: DataFrame,
             salt_rows: int = SALT_ROWS) -> DataFrame:
    """Trimmed keys with more than ``salt_rows`` order lines or receipts, with salt counts.

    ``_order_salts`` and ``_receipt_salts`` are ceil(rows / ``salt_rows``)
    for each side (1 when that side is not hot). There are at most
    (order lines + receipt lines) / ``salt_rows`` such keys, which is the
    size bound that lets this table be broadcast.
    """
    def salts(counts, n, name):
        return (counts.where(F.col(n) > salt_rows)
                .select(ORDER_KEY, ITEM_KEY, F.ceil(F.col(n) / F.lit(salt_rows)).cast("int").alias(name)))

    o = salts(order_counts, "order_lines", "_order_salts")
    r = salts(receipt_counts, "receipts", "_receipt_salts")
    return (o.join(r, [ORDER_KEY, ITEM_KEY], "full_outer")
            .select(ORDER_KEY, ITEM_KEY, F.coalesce("_order_salts", F.lit(1)).alias("_order_salts"),
                    F.coalesce("_receipt_salts", F.lit(1)).alias("_receipt_salts")))


# Salt count column of each side, and the grid coordinate it gives.
CELL = {"_order_salts": "_order_cell", "_receipt_salts": "_receipt_cell"}


def _salted(df: DataFrame, hot: DataFrame, id_col: str, own: str, other: str) -> DataFrame:
    """Give each row its own salt (a hash of its id) and copy it once per salt of the other side."""
    j = df.join(F.broadcast(hot), [ORDER_KEY, ITEM_KEY], "left")
    other_n = F.coalesce(F.col(other), F.lit(1))
    return (j.withColumn(CELL[own], own_part(id_col, F.coalesce(F.col(own), F.lit(1))))
            .withColumn("_copied", other_n > 1)
            .withColumn(CELL[other], F.explode(F.sequence(F.lit(0), other_n - 1)))
            .drop(own, other))


def salt_receipts(receipts: DataFrame, hot: DataFrame) -> DataFrame:
    """Receipts with their grid cell: own salt by receipt id, copied over the order salts."""
    return _salted(receipts, hot, "receipt_id", "_receipt_salts", "_order_salts").drop("_copied")


def salt_orders(orders: DataFrame, hot: DataFrame) -> DataFrame:
    """Order lines with their grid cell: own salt by order id, copied over the receipt salts.

    ``_copied`` marks lines that stand in several cells.
    """
    return _salted(orders, hot, "order_id", "_order_salts", "_receipt_salts")


def value_keepers(orders: DataFrame, summary: DataFrame) -> DataFrame:
    """The (order line, receipt) that keeps the order value of each untrimmed group.

    One row per (order_number, item_code) group, NULL codes forming their own
    groups: its lowest order id and its key's earliest receipt (NULL without any).
    """
    firsts = orders.groupBy("order_number", "item_code").agg(F.min("order_id").alias("order_id"))
    return (with_trimmed_keys(firsts, "order_number", "item_code")
            .join(summary, [ORDER_KEY, ITEM_KEY], "left")
            .select("order_id", F.lit(True).alias("_first_line"), F.col("first_receipt_id").alias("_keeper")))


def prepare_orders(orders: DataFrame, columns: list[str]) -> DataFrame:
    """Order lines with ``order_id`` and trimmed keys."""
    keep = ["id", "order_number", "item_code", *[c for c in columns
                                                 if c not in ("id", "order_number", "item_code")]]
    o = orders.select(*keep).withColumnRenamed("id", "order_id")
    return with_trimmed_keys(o, "order_number", "item_code")


def prepare_receipts(receipts: DataFrame, columns: list[str]) -> DataFrame:
    """Receipt lines with ``receipt_id`` and trimmed keys."""
    keep = ["id", "purchase_order_number", "item_code", "grn_date",
            *[c for c in columns if c not in ("id", "purchase_order_number", "item_code", "grn_date")]]
    r = receipts.select(*keep).withColumnRenamed("id", "receipt_id") \
        .withColumnRenamed("item_code", "receipt_item_code")
    return with_trimmed_keys(r, "purchase_order_number", "receipt_item_code")


def reconcile(orders: DataFrame, receipts: DataFrame,
              order_columns: list[str], receipt_columns: list[str],
              salt_rows: int = SALT_ROWS) -> DataFrame:
    """Trimmed left join of order lines to receipts with the order value kept once.

    Returns the order columns asked for, the receipt columns asked for
    (``receipt_id`` and ``grn_date`` always), plus ``order_value`` as the
    allocated value: the line's own value on its group's chosen row,
    ``'0'`` on every other row.

    No task pairs more than about ``salt_rows`` rows of one key on each side.
    """
    o = prepare_orders(orders, [*order_columns, "order_value"])
    r = prepare_receipts(receipts, receipt_columns)
    r = r.where(F.col(ORDER_KEY).isNotNull() & F.col(ITEM_KEY).isNotNull())
    keepers = value_keepers(o, receipt_key_summary(r))
    paired = pair_on_keys(o.join(keepers, "order_id", "left"), r, rows_per_key(o, "order_lines"), salt_rows)
    keeps = F.col("_first_line") & F.col("receipt_id").eqNullSafe(F.col("_keeper"))
    order_out = [c for c in o.columns if c not in (ORDER_KEY, ITEM_KEY, "order_value")]
    receipt_out = [c for c in r.columns if c not in (ORDER_KEY, ITEM_KEY)]
    return paired.select(*order_out, *receipt_out, "order_value",
                         F.when(keeps, F.col("order_value")).otherwise(F.lit("0")).alias("allocated"))


def pair_on_keys(orders: DataFrame, receipts: DataFrame, order_counts: DataFrame,
                 salt_rows: int = SALT_ROWS) -> DataFrame:
    """Left join of order lines to receipts on the trimmed keys, hot keys salted.

    Receipts must have full keys; ``order_counts`` has the ``order_lines`` of
    each key. A key hot on either side is split into a grid of (order salt,
    receipt salt) cells; each order line sits in one order salt and is copied
    to every receipt salt, and the other way round, so every pair meets in
    exactly one cell. A line is copied only if its key has receipts, so a
    copy that finds none in its cell is dropped.
    """
    hot = hot_keys(order_counts, rows_per_key(receipts, "receipts"), salt_rows)
    cell = [ORDER_KEY, ITEM_KEY, *CELL.values()]
    return (salt_orders(orders, hot).join(salt_receipts(receipts, hot), cell, "left")
            .where(F.col("receipt_id").isNotNull() | ~F.col("_copied")).drop("_copied", *CELL.values()))


def trimmed_pairs(orders: DataFrame, receipts: DataFrame, salt_rows: int = SALT_ROWS) -> DataFrame:
    """(order_id, receipt_id) of the trimmed left join; NULL receipt for unmatched lines."""
    o = with_trimmed_keys(orders.select(F.col("id").alias("order_id"), "order_number", "item_code"),
                          "order_number", "item_code").select("order_id", ORDER_KEY, ITEM_KEY)
    r = with_trimmed_keys(receipts.select(F.col("id").alias("receipt_id"),
                                          "purchase_order_number", "item_code"),
                          "purchase_order_number", "item_code") \
        .where(F.col(ORDER_KEY).isNotNull() & F.col(ITEM_KEY).isNotNull()) \
        .select("receipt_id", ORDER_KEY, ITEM_KEY)
    return pair_on_keys(o, r, rows_per_key(o, "order_lines"), salt_rows).select("order_id", "receipt_id")


def orphan_receipts(receipts: DataFrame, orders: DataFrame, salt_rows: int = SALT_ROWS) -> DataFrame:
    """Receipt lines no order line matches under the trimmed keys (dropped by the join)."""
    okeys = with_trimmed_keys(orders.select("order_number", "item_code"), "order_number", "item_code") \
        .select(ORDER_KEY, ITEM_KEY).where(F.col(ORDER_KEY).isNotNull() & F.col(ITEM_KEY).isNotNull()) \
        .distinct()
    r = with_trimmed_keys(receipts, "purchase_order_number", "item_code")
    return join_per_key(r, okeys, "id", "left_anti", salt_rows).drop(ORDER_KEY, ITEM_KEY)


def unmatched_order_lines(orders: DataFrame, receipts: DataFrame, salt_rows: int = SALT_ROWS) -> DataFrame:
    """Order lines without any receipt under the trimmed keys (the open lines)."""
    rkeys = with_trimmed_keys(receipts.select("purchase_order_number", "item_code"),
                              "purchase_order_number", "item_code") \
        .select(ORDER_KEY, ITEM_KEY).where(F.col(ORDER_KEY).isNotNull() & F.col(ITEM_KEY).isNotNull()) \
        .distinct()
    o = with_trimmed_keys(orders, "order_number", "item_code")
    return join_per_key(o, rkeys, "id", "left_anti", salt_rows).drop(ORDER_KEY, ITEM_KEY)


def receipt_lead_time(orders: DataFrame, receipts: DataFrame, salt_rows: int = SALT_ROWS) -> DataFrame:
    """Per order line with receipts: how many, the first dated one, and days to it.

    Receipts are summarised per trimmed key first (map-side combined), so the
    join is one summary row per key and never fans out.
    """
    r = with_trimmed_keys(receipts.select("purchase_order_number", "item_code", "grn_date"),
                          "purchase_order_number", "item_code") \
        .where(F.col(ORDER_KEY).isNotNull() & F.col(ITEM_KEY).isNotNull())
    summary = r.groupBy(ORDER_KEY, ITEM_KEY).agg(F.count(F.lit(1)).alias("receipts"),
                                                 F.min("grn_date").alias("first_grn_date"))
    o = with_trimmed_keys(orders.select("id", "order_number", "item_code", "order_date"),
                          "order_number", "item_code")
    return (join_per_key(o, summary, "id", "inner", salt_rows)
            .select("id", "order_number", "item_code", "order_date", "receipts", "first_grn_date",
                    F.datediff(F.to_date("first_grn_date"), F.to_date("order_date")).alias("lead_days")))


def received_values(orders: DataFrame, receipts: DataFrame, salt_rows: int = SALT_ROWS) -> DataFrame:
    """Each order line's value beside the sum of the net amounts received on its trimmed keys.

    Receipts and order lines are summed up per key first, so the join adds no
    rows. ``sharing_lines`` tells how many lines the same receipts count for.
    """
    keyed = F.col(ORDER_KEY).isNotNull() & F.col(ITEM_KEY).isNotNull()
    received = (with_trimmed_keys(receipts.select("purchase_order_number", "item_code", amount("net_amount").alias("_net")),
                                  "purchase_order_number", "item_code").where(keyed)
                .groupBy(ORDER_KEY, ITEM_KEY)
                .agg(F.count(F.lit(1)).alias("receipts"), F.sum("_net").alias("received_value"),
                     F.count_if(F.col("_net").isNull()).alias("unreadable_receipts")))
    lines = with_trimmed_keys(orders.select("id", "order_number", "item_code", amount("order_value").alias("order_value")),
                              "order_number", "item_code")
    per_key = rows_per_key(lines, "sharing_lines").join(received, [ORDER_KEY, ITEM_KEY], "left")
    exact = "decimal(38,6)"
    value, got = F.col("order_value").cast(exact), F.coalesce("received_value", F.lit(0)).cast(exact)
    return join_per_key(lines, per_key, "id", "left", salt_rows).select(
        F.col("id").alias("order_id"), "order_number", "item_code", value.alias("order_value"),
        F.coalesce("receipts", F.lit(0)).cast("bigint").alias("receipts"), got.alias("received_value"),
        F.coalesce("unreadable_receipts", F.lit(0)).cast("bigint").alias("unreadable_receipts"),
        (value - got).cast(exact).alias("difference"),
        F.coalesce("sharing_lines", F.lit(1)).cast("bigint").alias("sharing_lines"))
