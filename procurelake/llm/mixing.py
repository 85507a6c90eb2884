"""Mix sources to target shares by cutting a hash-random order at each budget.

DataFrame functions only. Every document gets a random but repeatable key
from a hash of its id and size. Within a source, documents are taken in key
order until the source's word budget is spent; a budget above the source's
own size takes whole epochs first. The cut is found by prefix sums in two
steps: over 4096 key ranges of each source, then inside the one range where
the budget ends. No source passes through one task, however large it is, and
texts are never shuffled: the cut is a few numbers for each source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import saved

WORD = r"[^\x20\x09-\x0D]+"
RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def cyclic_weights(sources: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weight the sources in turn, in code point order with null last.

    ``sources`` has one row for each source, so one sort of it is small.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int"))
    return sources.select("source", weight.cast("double").alias("weight"))


def targets(sizes: DataFrame, max_epochs: int = 3) -> DataFrame:
    """Share the total size by weight, no source above ``max_epochs`` times its own.

    ``sizes`` has (source, source_size, weight). What a full source leaves over
    goes to the others by weight: with sources in order of their limit per
    weight, the first ones are full, and the rest share what remains.
    """
    sizes = (sizes.withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)))
             .withColumn("most", F.lit(float(max_epochs)) * F.col("source_size"))
             .withColumn("fills_at", F.when(F.col("weight") > 0, F.col("most") / F.col("weight"))))
    order = Window.orderBy(F.col("fills_at").asc_nulls_last(), F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = F.when(F.col("weight") > 0,
                   (F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
    return (sizes.withColumn("total", F.sum("source_size").over(everything).cast("double"))
            .withColumns({"level": level, "place": F.row_number().over(order)})
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("fills_at"),
                                              F.struct("place", "level"))).over(everything)["level"])
            .withColumn("target", F.when(F.col("weight") == 0, 0.0)
                        .otherwise(F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most")))))
            .select("source", "source_size", "target"))


def _cuts(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Where each source's last epoch ends: key, rows with that key and words left for them."""
    ranged = sized.withColumn("range", F.shiftright("key", 64 - RANGE_BITS))
    up_to = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = (ranged.groupBy("source", "range").agg(F.sum("size").alias("words"))
            .withColumn("before", F.coalesce(F.sum("words").over(up_to), F.lit(0)))
            .join(budgets.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s")))
            .where("before <= rest and rest < before + words")
            .select("s", F.col("range").alias("r"), "before", "rest"))
    inside = (ranged.join(sums, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
              .groupBy("source", "key", "before", "rest").agg(F.sum("size").alias("words"),
                                                               F.count(F.lit(1)).alias("rows")))
    earlier = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    return (inside.withColumn("before", F.col("before") + F.coalesce(F.sum("words").over(earlier), F.lit(0)))
            .where("before <= rest and rest < before + words")
            .select(F.col("source").alias("cut_source"), F.col("key").alias("cut_key"),
                    F.expr("(rest - before) div rows").alias("cut_words")))


def mix(docs: DataFrame, weights: DataFrame | None = None, max_epochs: int = 3, id_col: str = "doc_id",
        source_col: str = "source", text_col: str = "text", size_col: str | None = None) -> DataFrame:
    """Say how many words of each document the mix takes.

    Returns the input columns and a struct ``mix`` of ``size`` (words, or
    ``size_col``), ``source_size``, ``target`` and ``taken``: whole epochs
    times the size, plus once more the size before the cut, or part of it at
    the cut. ``weights`` has (source, weight); without it the weights 1, 2
    and 3 take turns. A source without weight gets nothing. Null is a source
    of its own, a null text has size 0, and repeated rows share the cut
    between them evenly. An empty table gives an empty result. An input column
    named ``mix`` is replaced.
    """
    size = word_count(F.col(text_col)) if size_col is None else F.coalesce(F.col(size_col), F.lit(0)).cast("bigint")
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.col(source_col).alias("source"), size.alias("size"),
                        F.xxhash64(F.lit("mix"), F.col(id_col), size).alias("key"))
    sized = saved(keyed.select("source", "size", "key"), "sizes")
    sizes = saved(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    weights = (cyclic_weights(sizes) if weights is None else weights).select(F.col("source").alias("s"), "weight")
    shares = (targets(sizes.join(weights, F.col("source").eqNullSafe(F.col("s")), "left").drop("s"), max_epochs)
              .withColumn("epochs", F.when(F.col("source_size") > 0,
                                           F.floor(F.floor("target") / F.col("source_size"))).otherwise(0))
              .withColumn("rest", F.floor("target") - F.col("epochs") * F.col("source_size")))
    shares = saved(shares, "shares")
    plan = saved(shares.join(_cuts(sized, shares), F.col("source").eqNullSafe(F.col("cut_source")), "left")
                 .select(F.col("source").alias("s"), "source_size", "target", "epochs", "cut_key", "cut_words"), "plan")
    extra = (F.when(F.col("key") < F.col("cut_key"), F.col("size"))
             .when(F.col("key") == F.col("cut_key"), F.col("cut_words")).otherwise(0))
    return (keyed.join(plan, F.col("source").eqNullSafe(F.col("s")))
            .select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "mix"], F.struct("size", "source_size", "target",
                                      (F.col("epochs") * F.col("size") + extra).cast("bigint").alias("taken"))
                    .alias("mix")))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                    **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, the last one cut to its share.

    Has the columns of ``docs``, whatever their names. Documents of size 0 carry no words and are left out.
    """
    own = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    text = own[text_col]
    if options.get("size_col"):
        options["size_col"] = own[options["size_col"]]
    taken = mix(docs.toDF(*own.values()), id_col=own[id_col], source_col=own[source_col], text_col=text,
                **options).where("mix.taken > 0")
    parts = taken.withColumn("mix", F.explode(F.expr(
        "transform(sequence(1, int((mix.taken + mix.size - 1) div mix.size)), "
        "i -> least(mix.size, mix.taken - (i - 1) * mix.size))"
        )))
    whole = F.col("mix") >= word_count(F.col(text))
    start = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)),
                                 F.lit(1), F.col("mix").cast("int")), "")
    return parts.withColumn(text, F.when(whole, F.col(text)).otherwise(start)).select(*own.values()).toDF(*own)


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights 1, 2, 3 takes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return (mix(docs.select("doc_id", "source", "text"))
            .select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken"))
