"""Compare each job that has a SQL equivalent with its reference query, run on DuckDB."""

import re

import pytest
from tests.stores import generate_dirty_store, write_store
from tillroll.registry import JOBS, get_job_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_job_sql(job)]
UNSCALABLE_OPERATORS = re.compile("CartesianProduct|BroadcastNestedLoopJoin|EvalPython")


@pytest.fixture(scope="module")
def mostly_null(tmp_path_factory):
    return write_store(
        tmp_path_factory.mktemp("nulls"), **generate_dirty_store(seed=3, nulls=0.25)
    )


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_jobs_without_reference_sql_handle_empty_store(spark, empty, name):
    rows = JOBS[name](spark, empty).collect()
    if name == "store_analysis_run":
        assert [row.row_count for row in rows] == [0] * 22
    else:
        assert rows == []
