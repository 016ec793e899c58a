"""Tests that every job with a reference SQL query exactly matches its result in DuckDB."""

import pytest

from martwright.catalog import JOB_GROUPS, JOBS
from martwright.plain_sql import build_query, find_statement_files
from tests.support import assert_same_table, run_sql

JOBS_WITH_SQL = sorted(JOBS.keys() & find_statement_files().keys())
REPORTS = [name for name in JOBS_WITH_SQL if name in JOB_GROUPS["reports"]] + [
    "fact_order_item"
]

CASES = [(JOBS[name], "awkward_dir") for name in JOBS_WITH_SQL]
CASES += [
    (JOBS[name], data) for name in REPORTS for data in ("sample_dir", "empty_dir")
]


@pytest.mark.parametrize(("job", "data"), CASES)
def test_job_matches_reference_sql(request, results, job, data):
    actual = results[job, data].result()
    if "fact_key" in actual.column_names:
        keys = actual["fact_key"].to_pylist()
        assert len(set(keys)) == len(keys) and all(key > 0 for key in keys)
        actual = actual.drop_columns("fact_key")
    assert_same_table(
        actual, run_sql(request.getfixturevalue(data), build_query(job.__name__))
    )
