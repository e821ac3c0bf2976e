"""Constraint checks and delete rules against their reference SQL."""

import pytest

from airtrail.plans import quality as Q
from airtrail.plans.sql import reference_sql
from tests.compare import assert_same

JOBS = {
    "check_columns": Q.check_columns,
    "check_unique_keys": Q.check_unique_keys,
    "find_orphans": Q.find_orphans,
    "restrict_delete": Q.restrict_delete,
    "delete_request_outcomes": Q.delete_request_outcomes,
    "cascade_delete": Q.cascade_delete,
    "repair_duplicate_aircraft": Q.repair_duplicate_aircraft,
}


@pytest.mark.parametrize("job", sorted(JOBS))
def test_matches_reference(spark, sf_dir, duck, job):
    assert_same(JOBS[job](spark, sf_dir), duck, reference_sql(job))


@pytest.mark.parametrize("job", sorted(JOBS))
def test_matches_reference_on_odd_rows(spark, odd_dir, duck_odd, job):
    assert_same(JOBS[job](spark, odd_dir), duck_odd, reference_sql(job))
