"""The three load domains and their source tables.

A domain names one source table, its cursor in the ledger, its landing
folder and its silver table. Column names differ per domain; the gold
layer maps them to shared names (see ``operators.survivorship.conform``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _cols(ddl: str) -> list[tuple[str, str]]:
    out = []
    for part in ddl.split(","):
        name, typ = part.split()
        out.append((name, typ))
    return out


# Source schemas, in source column order. Amounts, quantities and rates are
# text at the source and stay text everywhere.
PUR_DDL = (
    "id bigint, order_date timestamp_ntz, supplier_code string, supplier_name string, "
    "item_category_code string, item_category_name string, item_code string, item_name string, "
    "um string, order_number string, entered_by_name string, indent_number string, "
    "department string, department_name string, cost_project string, cost_project_name string, "
    "currency_code string, currency_name string, exchange_rate string, stock_type_name string, "
    "order_value string, order_quantity string, bal_qty string, rate string, "
    "last_updated timestamp_ntz"
)
GRN_DDL = (
    "id bigint, grn_date timestamp_ntz, supplier_code string, supplier_name string, "
    "item_ctag_code string, item_ctag_name string, item_code string, item_name string, "
    "um string, stock_type_name string, grn_number string, purchase_order_number string, "
    "department string, department_name string, indent_number string, currency_code string, "
    "exchange_rate string, cost_project string, cost_project_name string, currency_name string, "
    "challan_qty string, rate string, net_amount string, last_updated timestamp_ntz"
)
ISSUE_DDL = (
    "id bigint, issue_date timestamp_ntz, item_category_code string, item_category_name string, "
    "department_code string, department_name string, item_code string, cost_centre_code string, "
    "cost_name string, item_name string, um string, quantity string, rate string, value string, "
    "last_updated timestamp_ntz"
)


@dataclass(frozen=True)
class Domain:
    name: str
    table: str
    silver_table: str
    ddl: str
    date_column: str
    natural_key: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [c for c, _ in _cols(self.ddl)]

    @property
    def types(self) -> dict[str, str]:
        return dict(_cols(self.ddl))

    @property
    def schema(self) -> T.StructType:
        kinds = {"bigint": T.LongType(), "timestamp_ntz": T.TimestampNTZType(), "string": T.StringType()}
        return T.StructType([T.StructField(c, kinds[t]) for c, t in _cols(self.ddl)])

    @property
    def text_schema(self) -> T.StructType:
        """The landing-file schema: every source column as text."""
        return T.StructType([T.StructField(c, T.StringType()) for c in self.columns])


PUR = Domain(
    "PUR", "pur_order_daily_main", "pur", PUR_DDL, "order_date",
    ("order_date", "item_code", "order_number", "department", "cost_project"),
)
GRN = Domain(
    "GRN", "grn_daily_main", "grn", GRN_DDL, "grn_date",
    ("grn_date", "item_code", "grn_number", "purchase_order_number", "department", "cost_project"),
)
ISSUE = Domain(
    "ISSUE", "issue_daily_main", "issue", ISSUE_DDL, "issue_date",
    ("issue_date", "item_code", "cost_centre_code", "department_code"),
)

DOMAINS: dict[str, Domain] = {d.name: d for d in (PUR, GRN, ISSUE)}
DOMAIN_NAMES = tuple(DOMAINS)


class UnknownDomain(ValueError):
    """Raised for a domain name that is not exactly one of the known names."""


def resolve(name: str | None) -> Domain:
    """Map a domain name to its domain. Case and spaces matter."""
    if name is None or name not in DOMAINS:
        raise UnknownDomain(f"invalid or missing domain {name!r}")
    return DOMAINS[name]


def is_known(col: str) -> F.Column:
    """Column expression: the text names a domain exactly (NULL is not a name)."""
    return F.coalesce(F.col(col).isin(*DOMAIN_NAMES), F.lit(False))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one named table stored as Parquet below ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def read_source(spark: SparkSession, domain: Domain | str, data_dir: str) -> DataFrame:
    """Read a domain's source table."""
    d = resolve(domain) if isinstance(domain, str) else domain
    return read_table(spark, data_dir, d.table)


def scan_domain(spark: SparkSession, name: str | None, data_dir: str) -> DataFrame:
    """Resolve ``name`` and read every column of the domain's source table.

    The name is checked before anything is read; the result carries the
    name in a leading ``domain`` column.
    """
    d = resolve(name)
    src = read_source(spark, d, data_dir)
    return src.select(F.lit(d.name).alias("domain"), *src.columns)


def read_source_jdbc(spark: SparkSession, domain: Domain | str, url: str,
                     properties: dict[str, str] | None = None, num_partitions: int = 8,
                     table: str | None = None) -> DataFrame:
    """Read a domain's source table from a database over JDBC, in parallel.

    The table is split into ``num_partitions`` id ranges between its
    smallest and largest id (one small bounds query), so each task reads
    one range. Filters applied afterwards, such as the cursor predicate,
    are pushed into the database query. Columns come back with the
    domain's names, order and types; zone-less timestamps stay zone-less.
    The bounds query quotes ``id`` because the source tables use lower-case
    column names.
    """
    d = resolve(domain) if isinstance(domain, str) else domain
    table = table or d.table
    opts = {"url": url, **(properties or {})}
    bounds = (spark.read.format("jdbc").options(**opts)
              .option("query", f'SELECT MIN("id") AS lo, MAX("id") AS hi FROM {table}').load().first())
    reader = spark.read.format("jdbc").options(**opts).option("dbtable", table) \
        .option("preferTimestampNTZ", "true")
    if bounds is not None and bounds[0] is not None:
        reader = (reader.option("partitionColumn", "id").option("lowerBound", str(bounds[0]))
                  .option("upperBound", str(int(bounds[1]) + 1))
                  .option("numPartitions", str(max(1, num_partitions))))
    df = reader.load()
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in d.types.items()])
