"""Place rows in shards by a hierarchical weighted hash tree.

DataFrame functions only. A row descends region, rack and shard. At each level
every child draws ``-ln(u) / weight`` with ``u`` from a hash of the row's key
and the child's name, and the least draw wins. A child's draw depends on
nothing but the key, its name and its own weight, so a changed weight moves
rows only between that subtree and its siblings. A shard that opens a region
of its own takes rows only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import saved

#: {region: {rack: {shard number: weight}}}
Tree = dict[str, dict[str, dict[int, float]]]
RANGE_BITS = 12


def shard_tree(shards: int, per_rack: int = 2, racks: int = 2) -> Tree:
    """Equal shards, filling racks and regions in order of their number."""
    tree: Tree = {}
    for i in range(shards):
        rack = i // per_rack
        tree.setdefault(f"region{rack // racks}", {}).setdefault(f"rack{rack}", {})[i] = 1.0
    return tree


def with_new_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own."""
    number = 1 + max((i for racks in tree.values() for shards in racks.values() for i in shards), default=-1)
    return tree | {f"region-of-{number}": {f"rack-of-{number}": {number: weight}}}


def _draw(key: Column, weights: dict[str, float]) -> Column:
    """Name of the child with the least weighted draw."""
    def draw(name: str, weight: float) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(F.lit(name), key), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
        return F.struct((-F.log(u) / F.lit(float(weight))).alias("draw"), F.lit(name).alias("name"))
    drawn = [draw(n, w) for n, w in weights.items() if w > 0]
    return (F.array_min(F.array(*drawn)) if len(drawn) > 1 else drawn[0])["name"]


def _among(parent: Column, draws: dict[str, Column]) -> Column:
    out = F.lit(None).cast("string")
    for name, drawn in draws.items():
        out = F.when(parent == name, drawn).otherwise(out)
    return out


def place(df: DataFrame, key_col: str, tree: Tree, col: str = "shard") -> DataFrame:
    """Add the shard number of each row; equal keys (null is one) share a shard.

    An input column named ``col`` is replaced. An empty table stays empty.
    The tree is part of the plan: meant for up to some thousand shards. Shards
    of weight 0 get no rows, and one shard at least must have weight.
    """
    weight = {g: {r: sum(s.values()) for r, s in racks.items()} for g, racks in tree.items()}
    key = F.col(key_col)
    region, rack = f"_{col}_region", f"_{col}_rack"
    return (df.withColumn(region, _draw(key, {g: sum(r.values()) for g, r in weight.items()}))
            .withColumn(rack, _among(F.col(region), {g: _draw(key, r) for g, r in weight.items() if sum(r.values())}))
            .withColumn(col, _among(F.col(rack), {r: _draw(key, {str(i): w for i, w in shards.items()})
                                                  for racks in tree.values() for r, shards in racks.items()
                                                  if sum(shards.values())}).cast("int"))
            .drop(region, rack))


def numbered(df: DataFrame, shard_col: str, order: list[str], col: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in a hash order of ``order``.

    Rows are counted by 4096 ranges of the hash and numbered inside a range,
    so no task holds a whole shard. Equal rows get numbers in any order. An
    input column named ``col`` is replaced; an empty table stays empty.
    """
    keyed = saved(df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), F.col(shard_col).alias("shard"),
                            F.xxhash64(*order).alias("key"))
                  .withColumn("range", F.shiftright("key", 64 - RANGE_BITS)), "shards")
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (keyed.groupBy("shard", "range").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"))
    inside = Window.partitionBy("shard", "range").orderBy("key", *[F.col("row")[c] for c in order])
    return (keyed.withColumn("place", F.row_number().over(inside) - 1).join(starts, ["shard", "range"])
            .select(*[F.col("row")[c].alias(c) for c in df.columns if c != col],
                    (F.col("start") + F.col("place")).cast("bigint").alias(col)))


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 8) -> DataFrame:
    """Every document's shard among eight, its slot there, and its shard among nine."""
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(content) + 1).cast("bigint").alias("size"),
        F.crc32(content).alias("text_crc32"), F.lit("key").alias("law"))
    tree = shard_tree(shards)
    placed = place(place(docs, "doc_id", tree), "doc_id", with_new_shard(tree), "grown_shard")
    return (numbered(placed, "shard", ["doc_id", "size", "text_crc32"])
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))
