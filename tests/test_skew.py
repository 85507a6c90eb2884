"""A key holding a third of all receipts is paired in several tasks, with the same result."""

from pyspark.sql import functions as F

from procurelake.operators.reconcile import receipt_lead_time, reconcile, trimmed_pairs, unmatched_order_lines
from procurelake.sources.domains import GRN, PUR


def _full(df, domain):
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c)
                       for c, t in domain.types.items()])


def test_hot_key_is_salted_across_tasks(spark):
    orders = spark.range(300).select(
        F.col("id"), F.concat(F.lit("PO"), (F.col("id") % 100).cast("string")).alias("order_number"),
        F.concat(F.lit("I"), (F.col("id") % 7).cast("string")).alias("item_code"),
        F.concat(F.lit("v"), F.col("id").cast("string")).alias("order_value"))
    hot = F.col("id") % 3 == 0
    receipts = spark.range(30000).select(
        (F.col("id") + 1).alias("id"),
        F.when(hot, F.lit(" PO0")).otherwise(F.concat(F.lit("PO"), (F.col("id") % 100).cast("string")))
        .alias("purchase_order_number"),
        F.when(hot, F.lit("I0")).otherwise(F.concat(F.lit("I"), (F.col("id") % 7).cast("string")))
        .alias("item_code"),
        F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise(
            F.timestamp_seconds(F.col("id") % 1000)).cast("timestamp_ntz").alias("grn_date"))
    o, r = _full(orders, PUR), _full(receipts, GRN)
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.coalescePartitions.enabled",)}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        salted = reconcile(o, r, [], [], salt_rows=1000)
        plain = reconcile(o, r, [], [], salt_rows=10 ** 9)
        cols = ["order_id", "receipt_id", "allocated"]
        assert sorted(salted.select(*cols).collect()) == sorted(plain.select(*cols).collect())
        def on_hot_key(df):
            return df.where(F.trim("order_number") == "PO0").where(F.col("item_code") == "I0")

        hot_rows = on_hot_key(salted)
        assert hot_rows.count() == on_hot_key(plain).count() > 10000
        tasks = hot_rows.select(F.spark_partition_id().alias("p")).distinct().count()
        assert tasks > 1
        assert hot_rows.where(F.col("allocated") != "0").count() == 1
        pairs = trimmed_pairs(o, r, salt_rows=1000)
        assert sorted(pairs.collect()) == sorted(trimmed_pairs(o, r, salt_rows=10 ** 9).collect())
        hot_pairs = pairs.where(F.col("order_id") == 0)
        assert hot_pairs.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_key_hot_on_both_sides_pairs_every_combination_once(spark):
    # made-up keys: one (order, item) key carries many order lines and many receipts
    orders = spark.range(400).select(
        F.col("id"), F.when(F.col("id") < 150, F.lit("PO1")).otherwise(F.lit("PO2")).alias("order_number"),
        F.lit("I1").alias("item_code"), F.concat(F.lit("v"), F.col("id").cast("string")).alias("order_value"))
    receipts = spark.range(1000).select(
        (F.col("id") + 1).alias("id"),
        F.when(F.col("id") < 40, F.lit("PO1 ")).otherwise(F.lit("PO3")).alias("purchase_order_number"),
        F.lit("I1").alias("item_code"), F.lit(None).cast("timestamp_ntz").alias("grn_date"))
    o, r = _full(orders, PUR), _full(receipts, GRN)
    salted = trimmed_pairs(o, r, salt_rows=16)
    plain = trimmed_pairs(o, r, salt_rows=10 ** 9)
    got = sorted(salted.collect())
    assert got == sorted(plain.collect())
    assert len([p for p in got if p.receipt_id is not None]) == 150 * 40
    rec = reconcile(o, r, [], [], salt_rows=16)
    assert sorted(rec.select("order_id", "receipt_id", "allocated").collect()) == sorted(
        reconcile(o, r, [], [], salt_rows=10 ** 9).select("order_id", "receipt_id", "allocated").collect())


def test_rows_of_a_hot_key_meet_its_summary_in_several_tasks(spark):
    # made-up keys: a third of the lines carry one key, a sixth have none
    number = F.when(F.col("id") % 3 == 0, F.lit("PO0")).when(F.col("id") % 6 == 1, F.lit(None)).otherwise(
        F.concat(F.lit("PO"), (F.col("id") % 500).cast("string")))
    o = _full(spark.range(6000).select("id", number.alias("order_number"), F.lit("I").alias("item_code")), PUR)
    r = _full(spark.range(250).select("id", F.concat(F.lit("PO"), F.col("id").cast("string")).alias("purchase_order_number"),
                                      F.lit("I").alias("item_code")), GRN)
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        def tasks(df):
            return df.select(F.spark_partition_id()).distinct().count()

        lead = receipt_lead_time(o, r, salt_rows=100)
        assert tasks(lead.where("order_number = 'PO0'")) > 1
        assert sorted(lead.collect()) == sorted(receipt_lead_time(o, r).collect())
        open_lines = unmatched_order_lines(o, r, salt_rows=100)
        assert tasks(open_lines.where("order_number is null")) > 1
        assert tasks(unmatched_order_lines(o, r.where("id > 0"), salt_rows=100).where("order_number = 'PO0'")) > 1
        assert sorted(x.id for x in open_lines.collect()) == sorted(x.id for x in unmatched_order_lines(o, r).collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
