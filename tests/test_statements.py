"""Tests that every job with a reference SQL statement returns the same result as that statement."""

import pytest

from riskframe.catalog import jobs
from riskframe.statements import statement, get_statement_names
from tests.comparing import assert_matches_sql

JOBS_WITH_STATEMENTS = {
    name: job for name, job in jobs().items() if name in get_statement_names()
}


@pytest.mark.parametrize("name", JOBS_WITH_STATEMENTS)
def test_job_matches_reference_sql_on_edge_cases(spark, awkward, awkward_output, name):
    assert_matches_sql(
        JOBS_WITH_STATEMENTS[name](spark, awkward, output_dir=awkward_output),
        statement(name),
        awkward,
    )


@pytest.mark.parametrize(
    "name", [name for name in JOBS_WITH_STATEMENTS if not name.startswith("stream_")]
)
def test_job_matches_reference_sql_on_sample_data(spark, sample, sample_output, name):
    assert_matches_sql(
        JOBS_WITH_STATEMENTS[name](spark, sample, output_dir=sample_output),
        statement(name),
        sample,
    )
