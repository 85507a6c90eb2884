"""Suppliers registered under several codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import trim_spaces
from ..session import saved
from .components import components
from .survivorship import pairs


def compared_name(col: Column | str) -> Column:
    """A name without outer spaces, inner runs of spaces as one, in lower case; NULL if nothing is left."""
    name = F.lower(F.regexp_replace(trim_spaces(col), " +", " "))
    return F.when(name != "", name)


def duplicate_groups(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Group supplier codes that share a name, directly or through other codes.

    Links run between codes and names, so a name that many codes carry costs
    one link for each of them. Lines are reduced to distinct pairs first: a
    supplier with a tenth of all lines counts like any other.
    """
    named = saved(pairs([(orders, "PUR"), (receipts, "GRN")], "supplier_code", "supplier_name")
                  .select("supplier_code", compared_name("supplier_name").alias("name")).distinct(), "supplier-names")
    code = F.concat(F.lit("c"), F.col("supplier_code"))
    links = named.where("name is not null").select(code.alias("a"), F.concat(F.lit("n"), F.col("name")).alias("b"))
    roots = components(links).toDF("node", "root")
    codes = (named.select("supplier_code").distinct().withColumn("node", code).join(roots, "node", "left")
             .select("supplier_code", F.coalesce("root", "node").alias("root")))
    groups = codes.groupBy("root").agg(F.min("supplier_code").alias("group_code"), F.count(F.lit(1)).alias("group_size"))
    common = named.where("name is not null").groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = named.join(common, "name").groupBy("supplier_code").agg(F.count(F.lit(1)).alias("shared_names"))
    return (codes.join(groups, "root").join(shared, "supplier_code", "left")
            .select("supplier_code", "group_code", "group_size", F.coalesce("shared_names", F.lit(0)).cast("bigint")
                    .alias("shared_names")))
