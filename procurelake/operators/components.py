"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import saved


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), one root to a component.

    Each round points every node at the neighbour with the least hash (itself
    included) and redraws the links between those. Hashing the order removes
    a constant share of the nodes of any component in a round, long chains
    included. Only grouped minima and joins are used, so a node with very
    many links is never gathered in one place.
    """
    rank = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("id"))
    links = saved(links.where("a <> b").distinct(), "links")
    labels, turn = None, 0
    while not links.isEmpty():
        both = links.union(links.select("b", "a")).toDF("a", "b")
        heads = saved(both.groupBy("a").agg(F.min(rank("b")).alias("m"))
                      .select(F.col("a").alias("node"), F.least("m", rank("a"))["id"].alias("head")), "heads")
        if labels is None:
            labels = heads.withColumnRenamed("head", "root")
        else:
            moved = heads.toDF("root", "head")
            labels = saved(labels.join(moved, "root", "left")
                           .select("node", F.coalesce("head", "root").alias("root")), "labels")
        left, right = heads.toDF("a", "x"), heads.toDF("b", "y")
        links = saved(links.join(left, "a").join(right, "b")
                      .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                      .distinct(), f"links-{turn}")
        turn += 1
    if labels is None:
        return links.toDF("node", "root")
    return labels
