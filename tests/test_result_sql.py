"""Every job with result SQL returns exactly what the SQL returns (as multisets)."""

import pytest

from procurelake import jobs
from tests.compare import diff

SQL = jobs.result_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, sf_small, name):
    assert diff(getattr(jobs, name)(spark, sf_small), sf_small, SQL[name]) is None


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    """Tables with NULLs, repeated rows and repeated keys."""
    assert diff(getattr(jobs, name)(spark, odd_dir), odd_dir, SQL[name]) is None
