"""Check that every job with a reference SQL query returns the same rows as that query."""

import pytest

from firmlake import specs
from firmlake.catalog import JOBS
from tests.support import assert_same_rows, run_reference_query


@pytest.mark.parametrize("name", [name for name in JOBS if specs.has_statement(name)])
def test_job_matches_reference_query(spark, snapshot, name):
    assert_same_rows(JOBS[name](spark, snapshot), run_reference_query(snapshot, name))
