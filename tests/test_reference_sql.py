"""Every job that has reference SQL returns the same rows as DuckDB running that
SQL over the same raw feeds, on the regular tables and on the odd ones (nulls,
repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from loanbook import jobs
from loanbook.plans.reference import reference_jobs, reference_sql

from conftest import assert_same_rows, duck

JOBS = reference_jobs()


@pytest.mark.parametrize("job", JOBS)
def test_matches_reference_sf001(spark, sf001, job):
    expected = duck(sf001).execute(reference_sql(job)).fetchall()
    actual = getattr(jobs, job)(spark, sf001).collect()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("job", JOBS)
def test_matches_reference_odd(spark, odd, job):
    expected = duck(odd).execute(reference_sql(job)).fetchall()
    actual = getattr(jobs, job)(spark, odd).collect()
    assert_same_rows(actual, expected)
