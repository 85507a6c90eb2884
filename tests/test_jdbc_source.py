"""Reading a domain table over JDBC from an in-process (embedded, in-memory) Derby database."""

import uuid

from procurelake.functions.cursor import Cursor, after
from procurelake.sources.domains import PUR, read_source_jdbc
from tests.rows import pur, ts

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_partitioned_read_returns_the_table(spark):
    url = f"jdbc:derby:memory:procure_{uuid.uuid4().hex[:8]};create=true"
    rows = [{"id": i, "item_name": f"item {i}", "order_value": "1.50" if i % 2 else "",
             "last_updated": ts(f"2024-01-0{1 + i % 5} 10:00:00.{i:06d}")} for i in range(1, 40)]
    rows.append({"id": 40, "item_name": None, "last_updated": None})
    src = pur(spark, rows)
    src.write.jdbc(url, PUR.table, mode="overwrite", properties=DRIVER)
    back = read_source_jdbc(spark, "PUR", url, DRIVER, num_partitions=4)
    assert back.dtypes == src.dtypes
    assert back.rdd.getNumPartitions() == 4
    assert sorted(back.collect()) == sorted(src.collect())
    cur = Cursor("2024-01-03 10:00:00", 0)
    picked = back.where(after(cur))
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "LAST_UPDATED" in plan.upper()
    assert sorted(r.id for r in picked.collect()) == sorted(
        r["id"] for r in rows if r["last_updated"] is not None and r["last_updated"] > ts("2024-01-03 10:00:00"))
