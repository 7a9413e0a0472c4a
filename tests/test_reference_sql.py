"""Each job against the reference SQL that states its result."""

import pytest

from oracle import compare
from vigia.catalog import JOBS
from vigia.plans.sql import REFERENCE_SQL


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    assert compare(JOBS[name](spark, sf001), sf001, REFERENCE_SQL[name]) == []


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert compare(JOBS[name](spark, odd), odd, REFERENCE_SQL[name]) == []
