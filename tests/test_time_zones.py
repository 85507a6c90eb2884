"""Zone-less timestamps give the same answers whatever the session time zone."""

import pytest
from tests.compare import diff

NAMES = ["domain_freshness", "cursor_text_format", "year_month_keys", "bronze_layout",
         "receipt_lead_time", "parse_timestamp", "keyset_filter"]


def test_formatting_keeps_times_in_a_daylight_saving_gap(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from procurelake.functions.cursor import cursor_text, export_stamp
    from procurelake.functions.text import month_key, year_key

    # 02:30 on 2024-03-10 does not exist in New York; 01:30 on 2024-11-03 exists twice
    times = [dt.datetime(2024, 3, 10, 2, 30, 0, 120000), dt.datetime(2024, 11, 3, 1, 30),
             dt.datetime(1900, 1, 1), dt.datetime(2024, 12, 31, 23, 59, 59, 999999), None]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
        got = df.select("t", cursor_text("t").alias("c"), export_stamp("t").alias("e"),
                        year_key("t").alias("y"), month_key("t").alias("m")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for r in got:
        if r.t is None:
            assert (r.c, r.e, r.y, r.m) == (None, None, None, None)
            continue
        assert r.c == r.t.isoformat()
        assert r.e == r.t.strftime("%Y%m%dT%H%M%S")
        assert (r.y, r.m) == (f"{r.t.year:04d}", f"{r.t.month:02d}")
