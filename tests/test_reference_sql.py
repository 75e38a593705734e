"""Each job equals its reference SQL run by DuckDB over the same tables."""

import pytest

from voltstar.plans import jobs
from voltstar.plans.sql import reference_names, reference_sql

from tests.compare import assert_same_rows, duckdb_rows

# Columns whose values the jobs leave open (load times).
IGNORED = {}


@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference_sql(spark, sf001, name):
    names, rows = duckdb_rows(sf001, reference_sql(name))
    result = getattr(jobs, name)(spark, sf001)
    assert_same_rows(result, names, rows, IGNORED.get(name, ()))
