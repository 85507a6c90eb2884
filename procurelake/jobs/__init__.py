"""Runnable jobs: each takes a Spark session and the folder holding the tables.

Tables are read as ``<data_dir>/<name>.parquet``. Jobs that keep state
(landing files, the ledger, silver tables, stream checkpoints) work in a
fresh folder below the session's shared state folder (see
:func:`procurelake.session.new_run_dir`), starting from the given ledger,
and return what they wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.cursor import Cursor, after, cursor_text, export_stamp, parse_cursor_text
from ..functions import text as tx
from ..functions.text import month_key, parse_landed_timestamp, trim_spaces, year_key
from ..operators import audit, history, spend, suppliers
from ..operators import reconcile as rc
from ..operators.numbering import global_row_number
from ..operators import survivorship as sv
from ..operators.survivorship import conform, longest_label, pairs
from ..plans import gold
from ..plans import load as ld
from ..plans import repair as rp
from ..session import configure, new_run_dir, saved
from ..sources import bronze, fs, ledger, silver
from ..sources.domains import DOMAINS, GRN, ISSUE, PUR, read_table, scan_domain

# Change stamp given to edited and inserted order lines by the jobs below;
# later than every stamp in the source tables.
DEFAULT_RUN_TS = "2026-07-01 00:00:00"
SCHEDULED_PAGE = 5000
BACKLOG_BATCHES = 50


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of ``data_dir``."""
    return read_table(spark, data_dir, name)


def _sources(spark, data_dir):
    return {d.name: read_input(spark, data_dir, d.table) for d in DOMAINS.values()}


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one stateful job run, below the shared state folder."""
    configure(spark)
    return new_run_dir(spark, name)


def ledger_copy(spark, data_dir, run) -> str:
    """Start the run's ledger from the given ledger table; return its path."""
    path = f"{run}/ledger"
    ledger.init_ledger(read_input(spark, data_dir, "watermark_ledger"), path)
    return path


def _cursor(spark, data_dir, domain) -> Cursor:
    return ledger.cursor_for(read_input(spark, data_dir, "watermark_ledger"), domain)


def silver_database() -> str:
    """A database name of its own for one run's silver tables."""
    return f"silver_{uuid.uuid4().hex[:10]}"


# ---------------------------------------------------------------- gold ----

def cost_master(spark, data_dir):
    """One row per cost code of orders, receipts and issues with the longest name seen for it."""
    s = _sources(spark, data_dir)
    return gold.cost_master(s["PUR"], s["GRN"], s["ISSUE"])


def department_master(spark, data_dir):
    """One row per department code of all three domains with the longest name seen for it."""
    s = _sources(spark, data_dir)
    return gold.department_master(s["PUR"], s["GRN"], s["ISSUE"])


def supplier_master(spark, data_dir):
    """One row per supplier code of orders and receipts with the longest name seen for it."""
    s = _sources(spark, data_dir)
    return gold.supplier_master(s["PUR"], s["GRN"])


def item_master(spark, data_dir):
    """One whole row per (category code, item code): longest category name, then longest item name."""
    s = _sources(spark, data_dir)
    return gold.item_master(s["ISSUE"], s["PUR"], s["GRN"])


def pur_grn(spark, data_dir):
    """Order lines with their receipts; each order value counted once per order number and item."""
    s = _sources(spark, data_dir)
    return gold.pur_grn(s["PUR"], s["GRN"])


def ordered_output(spark, data_dir):
    """Supplier master list numbered in code order (code-point order)."""
    m = supplier_master(spark, data_dir)
    return global_row_number(m.select("supplier_code"), [F.col("supplier_code").asc()], "pos") \
        .select("pos", "supplier_code")


def conform_columns(spark, data_dir):
    """Every source row of the three domains under the shared column names."""
    s = _sources(spark, data_dir)
    out = None
    for name, df in s.items():
        part = conform(df, name, keep=["id"]).select(F.lit(name).alias("domain"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def key_not_null(spark, data_dir):
    """Item rows of all three domains whose category code and item code are both present."""
    s = _sources(spark, data_dir)
    out = None
    for name, df in s.items():
        part = sv.key_not_null(conform(df, name, ("category_code", "item_code"), keep=["id"]),
                            ["category_code", "item_code"])
        part = part.select(F.lit(name).alias("domain"), "id", "category_code", "item_code")
        out = part if out is None else out.unionByName(part)
    return out


def union_distinct(spark, data_dir):
    """Distinct supplier (code, name) pairs of orders and receipts."""
    s = _sources(spark, data_dir)
    p = [pairs([(s[d], d)], "supplier_code", "supplier_name") for d in ("PUR", "GRN")]
    return sv.union_distinct(p)


def union_all(spark, data_dir):
    """Item rows of issues, orders and receipts stacked with every repeat kept."""
    s = _sources(spark, data_dir)
    return gold.item_rows(s["ISSUE"], s["PUR"], s["GRN"])


def longest_label_per_key(spark, data_dir):
    """Longest cost name per issue cost centre, with its length in characters."""
    issue = read_input(spark, data_dir, ISSUE.table)
    p = sv.key_not_null(issue.select("cost_centre_code", "cost_name"), ["cost_centre_code"])
    return longest_label(p, "cost_centre_code", "cost_name", "name_length")


def longest_labels_composite_key(spark, data_dir):
    """The item master choice with the two label lengths that decided it."""
    s = _sources(spark, data_dir)
    return gold.item_master(s["ISSUE"], s["PUR"], s["GRN"], with_lengths=True).select(
        "item_category_code", "item_code", "item_category_name", "item_name",
        "category_name_length", "item_name_length")


def label_length(spark, data_dir):
    """Supplier name length in characters for every receipt line."""
    grn = read_input(spark, data_dir, GRN.table)
    return grn.select("id", tx.label_length("supplier_name").alias("name_length"))


def trim_keys(spark, data_dir):
    """Receipt join keys with leading and trailing spaces removed."""
    grn = read_input(spark, data_dir, GRN.table)
    return grn.select("id", trim_spaces("purchase_order_number").alias("order_key"),
                      trim_spaces("item_code").alias("item_key"))


def trimmed_left_join(spark, data_dir):
    """(order line, receipt) pairs on trimmed keys, unmatched order lines kept."""
    s = _sources(spark, data_dir)
    return rc.trimmed_pairs(s["PUR"], s["GRN"])


def allocate_once(spark, data_dir):
    """The allocated order value of every (order line, receipt) pair of the reconciliation."""
    s = _sources(spark, data_dir)
    rec = rc.reconcile(s["PUR"], s["GRN"], [], [])
    return rec.select("order_id", "receipt_id", F.col("allocated").alias("pur_order_value"))


def receipt_lead_time(spark, data_dir):
    """Order lines with receipts: receipt count, first dated receipt, days from order to it."""
    s = _sources(spark, data_dir)
    return rc.receipt_lead_time(s["PUR"], s["GRN"])


def orphan_receipts(spark, data_dir):
    """Receipt lines that match no order line, which the reconciliation drops."""
    s = _sources(spark, data_dir)
    return rc.orphan_receipts(s["GRN"], s["PUR"]).select(
        "id", "purchase_order_number", "item_code", "grn_date")


def unmatched_order_lines(spark, data_dir):
    """Order lines without any receipt yet: the open lines of the reconciliation."""
    s = _sources(spark, data_dir)
    return rc.unmatched_order_lines(s["PUR"], s["GRN"]).select(
        "id", "order_number", "item_code", "order_date", "order_value")


def receipt_value_reconciliation(spark, data_dir):
    """Each order line's value against the net amounts received for it: short, missing and excess receipts."""
    s = _sources(spark, data_dir)
    return rc.received_values(s["PUR"], s["GRN"])


def cost_code_ledger(spark, data_dir):
    """Value ordered, received and issued per cost code and month, from commitment to consumption."""
    s = _sources(spark, data_dir)
    return spend.cost_code_ledger(s["PUR"], s["GRN"], s["ISSUE"])


def spend_cube(spark, data_dir):
    """Order spend by supplier, item category and month, with every subtotal."""
    return spend.spend_cube(read_input(spark, data_dir, PUR.table))


def item_stock_movement(spark, data_dir):
    """Quantity received, quantity issued and running balance of each item by month."""
    s = _sources(spark, data_dir)
    return spend.item_stock_movement(s["GRN"], s["ISSUE"])


def purchase_price_changes(spark, data_dir):
    """Each order line's price against the last one agreed for the same item."""
    return spend.price_changes(read_input(spark, data_dir, PUR.table))


def stock_valuation(spark, data_dir):
    """Receipts still in stock by first in, first out, with their value."""
    s = _sources(spark, data_dir)
    return spend.stock_valuation(s["GRN"], s["ISSUE"])


def order_fulfilment(spark, data_dir):
    """Order lines with the quantity received, still open, and the day they were filled."""
    s = _sources(spark, data_dir)
    return spend.order_fulfilment(s["PUR"], s["GRN"])


def supplier_duplicate_groups(spark, data_dir):
    """Supplier codes grouped by the names they share, directly or through other codes."""
    s = _sources(spark, data_dir)
    return suppliers.duplicate_groups(s["PUR"], s["GRN"])


def code_name_conflicts(spark, data_dir):
    """Master-list codes that carry two or more distinct names."""
    s = _sources(spark, data_dir)
    all3 = [(s["PUR"], "PUR"), (s["GRN"], "GRN"), (s["ISSUE"], "ISSUE")]
    parts = [
        audit.name_conflicts(all3[:2], "supplier", "supplier_code", "supplier_name"),
        audit.name_conflicts(all3, "department", "department_code", "department_name"),
        audit.name_conflicts(all3, "cost", "cost_code", "cost_name"),
        audit.name_conflicts(all3, "item", "item_code", "item_name"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def whitespace_key_variants(spark, data_dir):
    """Codes and order numbers that differ only by leading or trailing spaces."""
    s = _sources(spark, data_dir)
    sup = s["PUR"].select(F.col("supplier_code").alias("value")).unionByName(
        s["GRN"].select(F.col("supplier_code").alias("value")))
    item = s["PUR"].select(F.col("item_code").alias("value")).unionByName(
        s["GRN"].select(F.col("item_code").alias("value"))).unionByName(
        s["ISSUE"].select(F.col("item_code").alias("value")))
    order = s["PUR"].select(F.col("order_number").alias("value")).unionByName(
        s["GRN"].select(F.col("purchase_order_number").alias("value")))
    return (audit.whitespace_variants(sup, "supplier_code")
            .unionByName(audit.whitespace_variants(item, "item_code"))
            .unionByName(audit.whitespace_variants(order, "order_number")))


def _load_all_to_silver(spark, data_dir, run):
    """Load every source row once into three silver tables; return their names."""
    db = silver_database()
    names = {}
    for d in DOMAINS.values():
        src = read_input(spark, data_dir, d.table).select(*d.columns)
        rows = src.withColumns({"year": year_key("last_updated"), "month": month_key("last_updated")})
        name = silver.ensure_table(spark, db, d.silver_table, rows, f"{run}/silver/{d.silver_table}")
        silver.append(spark, name, rows, replay_safe=False)
        names[d.silver_table] = name
    return names


def compat_views(spark, data_dir):
    """Load every source row once into silver and count the rows read through each alias."""
    run = run_folder(spark, "compat-views")
    names = _load_all_to_silver(spark, data_dir, run)
    gold.register_aliases(spark, names)
    return gold.row_counts(spark, list(gold.ALIASES.values()), "alias")


def gold_views_publish(spark, data_dir):
    """Load silver, register aliases, publish the five gold views twice, count each view."""
    run = run_folder(spark, "gold-views")
    names = _load_all_to_silver(spark, data_dir, run)
    gold.register_aliases(spark, names)
    gold.publish_views(spark)
    views = gold.publish_views(spark)  # publishing again replaces the views
    return gold.row_counts(spark, views, "view_name")


DELETE_LOGS = {"PUR": "pur_order_deletes", "GRN": "grn_deletes", "ISSUE": "issue_deletes"}


# ------------------------------------------------------ cursor & paging ----

def _lead(df: DataFrame, first: list[str]) -> DataFrame:
    """Put ``first`` columns in front, the rest after them in their own order."""
    return df.select(*first, *[c for c in df.columns if c not in first])


def domain_scan(spark, data_dir, domain: str = "PUR"):
    """Every row and column of one domain's source table, with the domain name."""
    return _lead(scan_domain(spark, domain, data_dir), ["domain", "id", "last_updated"])


def keyset_filter(spark, data_dir):
    """Issue rows strictly after the newest ISSUE cursor of the ledger."""
    issue = read_input(spark, data_dir, ISSUE.table)
    return issue.where(after(_cursor(spark, data_dir, "ISSUE"))).select("id", "last_updated")


def _pending(spark, data_dir):
    src = _sources(spark, data_dir)
    wm = read_input(spark, data_dir, "watermark_ledger")
    # Three cursors, one per domain: each becomes a literal predicate at its scan.
    curs = {r["domain"]: Cursor.of(r["last_updated"], r["last_id"])
            for r in ledger.latest_cursors(wm).collect()}
    out = None
    for name in DOMAINS:
        part = audit.pending_summary(src[name], curs[name], name)
        out = part if out is None else out.unionByName(part)
    return out


def empty_batch_guard(spark, data_dir):
    """Per domain: whether anything waits after its cursor, and how many rows."""
    return _pending(spark, data_dir).select(
        "domain", (F.col("pending_rows") > 0).alias("has_new_data"), "pending_rows")


def extraction_backlog(spark, data_dir):
    """Per domain: rows waiting after its cursor, their stamp range and pages needed."""
    return _pending(spark, data_dir)


def domain_freshness(spark, data_dir):
    """Per domain: its export cursor, its newest source change stamp and the gap in seconds."""
    src = _sources(spark, data_dir)
    curs = {r["domain"]: r for r in ledger.latest_cursors(read_input(spark, data_dir, "watermark_ledger")).collect()}
    out = None
    for name in DOMAINS:
        part = audit.freshness(src[name], curs[name], name)
        out = part if out is None else out.unionByName(part)
    return out


def unextractable_rows(spark, data_dir):
    """Source rows no cursor run can pick up: NULL stamps and stamps before 1970."""
    src = _sources(spark, data_dir)
    out = None
    for name in DOMAINS:
        part = audit.unextractable(src[name], name)
        out = part if out is None else out.unionByName(part)
    return out


def watermark_latest(spark, data_dir):
    """Each domain's newest cursor, or the start cursor when it has none."""
    return ledger.latest_cursors(read_input(spark, data_dir, "watermark_ledger")).select(
        "domain", "last_updated", "last_id", "s3_key")


def cursor_text_format(spark, data_dir):
    """Ledger cursor text parsed and printed back in ISO form and as an export stamp."""
    wm = read_input(spark, data_dir, "watermark_ledger")
    ts = parse_cursor_text("date")
    return wm.select("id", "date", "last_id", ts.alias("cursor_ts"),
                     cursor_text(ts).alias("cursor_text"), export_stamp(ts).alias("export_stamp"))


def load_request_validation(spark, data_dir):
    """Per load request: is the domain name known exactly, and which page size applies."""
    return ld.validate_requests(read_input(spark, data_dir, "load_requests"))


def bronze_layout(spark, data_dir, root: str = bronze.DEFAULT_ROOT):
    """The landing file path each valid load request would write."""
    req = read_input(spark, data_dir, "load_requests")
    return (req.where(F.col("process").isin(*DOMAINS))
            .select("request_id", bronze.layout_column(F.lit(root), F.col("process"),
                                                       F.col("requested_at")).alias("path")))


# ----------------------------------------------------------- extraction ----


def _run_load(spark, data_dir, name):
    run = run_folder(spark, name)
    layout = ld.LoadLayout(ledger=ledger_copy(spark, data_dir, run), landing=f"{run}/landing",
                           silver=f"{run}/silver", checkpoints=f"{run}/checkpoints",
                           alerts=f"{run}/alerts", database=silver_database())
    report = ld.run_requests(spark, read_input(spark, data_dir, "load_requests"),
                             _sources(spark, data_dir), layout, publish=True)
    return layout, report


def multi_domain_load(spark, data_dir):
    """Run every load request in order and return the run report."""
    return _run_load(spark, data_dir, "load")[1]


def failure_report(spark, data_dir):
    """Run every load request and return the alert records of the failed ones."""
    layout, _ = _run_load(spark, data_dir, "load-failures")
    return spark.read.parquet(layout.alerts)


# --------------------------------------------------------- change sets ----


def year_month_keys(spark, data_dir):
    """Silver partition keys of every order line, from its change stamp."""
    pur = read_input(spark, data_dir, PUR.table)
    return pur.select("id", year_key("last_updated").alias("year"),
                      month_key("last_updated").alias("month"))


# ------------------------------------------------------- landing files ----

def _landed(spark, data_dir, run, with_count: bool = False):
    """Write the exported issue rows as landing files below ``run``; return the folder."""
    base = f"{run}/landing"
    n = bronze.land_rows(read_input(spark, data_dir, "issue_bronze_rows"), base, "dump_key",
                         f"{run}/_staging")
    return (base, n) if with_count else base


def bronze_csv_scan(spark, data_dir):
    """Land the exported issue rows as files and read every line back as text."""
    run = run_folder(spark, "csv-scan")
    base = _landed(spark, data_dir, run)
    rows = bronze.read_landing(spark, base, ISSUE.columns)
    keyed = rows.select(bronze.relative_key(F.col("file_path"), fs.qualify(spark, base))
                        .alias("dump_key"), *ISSUE.columns)
    return _lead(keyed, ["dump_key", "id", "issue_date", "item_name", "last_updated"])


def parse_timestamp(spark, data_dir):
    """Landed issue timestamps parsed without zone; bad text gives NULL."""
    rows = read_input(spark, data_dir, "issue_bronze_rows")
    return rows.select("dump_key", "id",
                       parse_landed_timestamp("issue_date").alias("issue_date_ts"),
                       parse_landed_timestamp("last_updated").alias("last_updated_ts"))


def issue_version_history(spark, data_dir):
    """Validity periods of each stock issue's landed versions."""
    versions = history.landed_versions(read_input(spark, data_dir, "issue_bronze_rows"), ["quantity", "value"])
    return history.validity(versions).select("id", "valid_from", "valid_to", "is_current", "quantity", "value")


def ledger_bronze_audit(spark, data_dir):
    """Landed issue files against the ISSUE ledger records."""
    return audit.ledger_file_audit(read_input(spark, data_dir, "watermark_ledger"),
                                   read_input(spark, data_dir, "issue_bronze_rows"))


# ------------------------------------------------------- result SQL ----

def result_sql() -> dict[str, str]:
    """DuckDB SQL stating the result of each job that SQL can state.

    Keys are the ``.sql`` file names beside this module; the SQL reads the
    tables as views under their own names.
    """
    import importlib.resources as res

    out = {}
    for f in res.files(__package__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return out
