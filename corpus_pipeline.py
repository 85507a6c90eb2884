"""Prepare a training corpus: filter, deduplicate, mix and pack documents.

Each stage takes the documents that the one before it kept, as a stored table.
All but the last return the columns of the documents table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm import language, mixing, near_duplicates, packing, quality
from procurelake.llm.samples import fold
from procurelake.session import configure, saved

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the fixed rules and the trained classifier."""
    configure(spark)
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.assess(F.col("text"), model)["kept"])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text is surely in one of the languages of the corpus."""
    configure(spark)
    model = language.train(docs.where(fold("doc_id") != 0))
    return docs.where(language.identify(F.col("text"), model)["sure"])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles.

    An id may be missing or stand for several texts, so rows are told apart by
    id and text. Of rows that repeat both, one is kept at most.
    """
    configure(spark)
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = near_duplicates.near_duplicates(keyed, id_col="_row", width=5, percent=80)
    marked = saved(groups.groupBy(F.col("doc_id").alias("_row")).agg(F.first("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
                   .where("not kept or n > 1"), "dropped")
    out = keyed.join(marked.select("_row"), "_row", "left_anti")
    repeated = marked.where("kept").select("_row")
    if not repeated.isEmpty():
        out = out.union(keyed.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]))
    return out.select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by source weight, repeated where a source is short."""
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut documents into pieces and place them in sequences of 2048 tokens."""
    configure(spark)
    return packing.packed_documents(docs, packing.tokenizer_definition())


STAGES: list[tuple[str, Stage]] = [
    ("quality", good_quality),
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
