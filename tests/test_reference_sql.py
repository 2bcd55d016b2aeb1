"""Every job that has reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from flowforge.plans.reference import reference_sql
from tests.compare import frames_equal, run_duckdb

JOBS = sorted(reference_sql())


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, sf001, name):
    job, sql = reference_sql()[name]
    got = job(spark, sf001).toPandas()
    want = run_duckdb(sf001, sql)
    assert frames_equal(got, want) is None, frames_equal(got, want)
