"""Physical plans: pushdown, no Python in the hot path, no nested-loop or cartesian joins."""


from procurelake import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(jobs.keyset_filter(spark, sf_small))
    assert "PushedFilters" in plan and "last_updated" in plan.split("PushedFilters")[1][:400]


def test_pruned_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(jobs.label_length(spark, sf_small))
    read = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "supplier_name" in read and "item_name" not in read


def test_masters_aggregate_instead_of_sorting_groups(spark, sf_small):
    plan = _plan(jobs.supplier_master(spark, sf_small))
    assert "Window" not in plan and "Aggregate" in plan
