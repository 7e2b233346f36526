"""Test that every job with a SQL definition matches it on both the edge-case and sample tables."""

import pytest

from closecast import definitions
from closecast.catalog import jobs
from closecast.runtime import run_in_parallel
from tests.support import SMALL, assert_same_rows, expected


@pytest.mark.parametrize(
    "name", [name for name in jobs() if name in definitions.names()]
)
def test_job_matches_sql_definition(spark, awkward, name):
    job = jobs()[name]
    edge_case_actual, edge_case_expected, sample_actual, sample_expected = (
        run_in_parallel(
            spark,
            lambda: job(spark, awkward).toArrow(),
            lambda: expected(name, awkward),
            lambda: job(spark, SMALL).toArrow(),
            lambda: expected(name, SMALL),
        )
    )
    assert edge_case_expected.num_rows and sample_expected.num_rows
    assert_same_rows(edge_case_actual, edge_case_expected)
    assert_same_rows(sample_actual, sample_expected)
