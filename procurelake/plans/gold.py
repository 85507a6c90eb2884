"""Gold layer: four master lists and the order-to-receipt reconciliation.

Each builder takes the three domain frames (source tables, or the silver
aliases) and returns a DataFrame; :func:`publish_views` registers them as
SQL views for clients.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reconcile as rc
from ..operators.survivorship import (COLUMN_MAP, conform, key_not_null, latest_per_key, longest_label,
                                      longest_labels_row, pairs)

PUR_GRN_ORDER_COLUMNS = [
    "order_date", "item_category_code", "supplier_code", "supplier_name", "department",
    "department_name", "cost_project", "cost_project_name", "rate",
]
PUR_GRN_COLUMNS = [
    "pur_order_date", "item_category_code", "pur_item_code", "pur_order_number", "supplier_code",
    "supplier_name", "department", "department_name", "cost_project", "cost_project_name", "rate",
    "pur_order_value", "grn_date", "grn_number", "grn_net_amount",
]

ALIASES = {"pur": "pur_order_daily_main", "grn": "grn_daily_main", "issue": "issue_daily_main"}
VIEWS = ("cost_master_main", "department_master_main", "item_master_main", "pur_grn",
         "supplier_master_main")


def _master(frames, code: str, name: str, out_code: str, out_name: str) -> DataFrame:
    p = pairs(frames, code, name)
    return (longest_label(p, code, name)
            .select(F.col(code).alias(out_code), F.col(name).alias(out_name))
            .orderBy(out_code))


def cost_master(pur: DataFrame, grn: DataFrame, issue: DataFrame) -> DataFrame:
    """One row per cost code (order and receipt cost projects, issue cost
    centres) with its longest name, sorted by code."""
    return _master([(pur, "PUR"), (grn, "GRN"), (issue, "ISSUE")], "cost_code", "cost_name",
                   "cost_code", "cost_project_name")


def department_master(pur: DataFrame, grn: DataFrame, issue: DataFrame) -> DataFrame:
    """One row per department code with its longest name, sorted by code."""
    return _master([(pur, "PUR"), (grn, "GRN"), (issue, "ISSUE")], "department_code",
                   "department_name", "department_code", "department_name")


def supplier_master(pur: DataFrame, grn: DataFrame) -> DataFrame:
    """One row per supplier code of orders and receipts with its longest name."""
    return _master([(pur, "PUR"), (grn, "GRN")], "supplier_code", "supplier_name",
                   "supplier_code", "supplier_name")


def item_rows(issue: DataFrame, pur: DataFrame, grn: DataFrame) -> DataFrame:
    """Item rows of all three domains, NULL category or item codes dropped, repeats kept."""
    names = ("category_code", "category_name", "item_code", "item_name")
    out = None
    for df, dom in ((issue, "ISSUE"), (pur, "PUR"), (grn, "GRN")):
        part = key_not_null(conform(df, dom, names), ["category_code", "item_code"])
        out = part if out is None else out.unionByName(part)
    return out.select(F.col("category_code").alias("item_category_code"),
                      F.col("category_name").alias("item_category_name"), "item_code", "item_name")


def item_master(issue: DataFrame, pur: DataFrame, grn: DataFrame,
                with_lengths: bool = False) -> DataFrame:
    """One whole row per (category code, item code): longest category name,
    then longest item name, sorted by the two codes."""
    rows = item_rows(issue, pur, grn)
    out = longest_labels_row(rows, ["item_category_code", "item_code"],
                             ["item_category_name", "item_name"],
                             ["category_name_length", "item_name_length"] if with_lengths else None)
    cols = ["item_category_code", "item_category_name", "item_code", "item_name"]
    if with_lengths:
        cols += ["category_name_length", "item_name_length"]
    return out.select(*cols).orderBy("item_category_code", "item_code")


def pur_grn(pur: DataFrame, grn: DataFrame) -> DataFrame:
    """Order lines with their receipts; each order value counted once per
    untrimmed (order number, item code) group, other rows carry '0'."""
    rec = rc.reconcile(pur, grn, PUR_GRN_ORDER_COLUMNS, ["grn_number", "net_amount"])
    return rec.select(
        F.col("order_date").alias("pur_order_date"), "item_category_code",
        F.col("item_code").alias("pur_item_code"), F.col("order_number").alias("pur_order_number"),
        "supplier_code", "supplier_name", "department", "department_name", "cost_project",
        "cost_project_name", "rate", F.col("allocated").alias("pur_order_value"), "grn_date",
        "grn_number", F.col("net_amount").alias("grn_net_amount"))


def register_aliases(spark: SparkSession, silver: dict[str, str], versions: str = "all") -> None:
    """Expose silver tables under the source table names.

    ``silver`` maps ``pur``/``grn``/``issue`` to qualified table names.
    ``versions="all"`` passes every stored row through, so a row changed
    between loads appears once per version. ``versions="latest"`` keeps
    only the newest version of each id, for totals that must not count a
    changed row twice.
    """
    if versions not in ("all", "latest"):
        raise ValueError(f"versions must be 'all' or 'latest', not {versions!r}")
    for short, alias in ALIASES.items():
        table = spark.table(silver[short])
        if versions == "latest":
            table = latest_per_key(table, "id", ["last_updated"])
        table.createOrReplaceTempView(alias)


def _view_columns(domain: str) -> list[str]:
    """The columns of a domain that the views read, one list for all so that they share its newest versions."""
    own = {"PUR": ["order_value", *PUR_GRN_ORDER_COLUMNS], "GRN": ["grn_date", "grn_number", "net_amount"], "ISSUE": []}
    return list(dict.fromkeys([c for c in COLUMN_MAP[domain].values() if c] + own[domain]))


def publish_views(spark: SparkSession, shared: bool = False) -> list[str]:
    """Define or replace the five gold views over the aliases; run again after each load.

    The views read the newest version of each id, so a line that changed
    between loads counts once, as it does in the source table.

    With ``shared`` the views are global temporary views, which every
    session of the application can query as ``global_temp.<name>``.
    Returns the names to query them by.
    """
    pur, grn, issue = (latest_per_key(spark.table(ALIASES[k]).select("id", "last_updated", *_view_columns(k.upper())),
                                      "id", ["last_updated"]) for k in ("pur", "grn", "issue"))
    views = {
        "cost_master_main": cost_master(pur, grn, issue),
        "department_master_main": department_master(pur, grn, issue),
        "item_master_main": item_master(issue, pur, grn),
        "pur_grn": pur_grn(pur, grn),
        "supplier_master_main": supplier_master(pur, grn),
    }
    for name, df in views.items():
        if shared:
            df.createOrReplaceGlobalTempView(name)
        else:
            df.createOrReplaceTempView(name)
    prefix = f"{spark.conf.get('spark.sql.globalTempDatabase', 'global_temp')}." if shared else ""
    return [prefix + v for v in VIEWS]


def row_counts(spark: SparkSession, names: list[str], label: str) -> DataFrame:
    """(name, rows) of each view or table queried by name, in one job."""
    out = None
    for n in names:
        part = spark.table(n).groupBy().count().select(F.lit(n).alias(label),
                                                       F.col("count").alias("rows"))
        out = part if out is None else out.unionByName(part)
    return out
