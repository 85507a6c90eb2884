"""The command line runs a job by name and writes its result."""

import pytest

from procurelake.__main__ import main


def test_runs_a_job_into_parquet(spark, sf_small, tmp_path):
    out = str(tmp_path / "supplier_master")
    assert main(["supplier_master", sf_small, "--out", out]) == 0
    from procurelake import jobs
    assert spark.read.parquet(out).count() == jobs.supplier_master(spark, sf_small).count()


def test_unknown_job_is_refused(sf_small):
    with pytest.raises(SystemExit):
        main(["no_such_job", sf_small])
