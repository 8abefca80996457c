"""Test that retrying a task after a partial failure neither drops nor duplicates rows."""

from contextlib import contextmanager
from itertools import islice
from pathlib import Path
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from tillroll.llm import queries


@contextmanager
def losing_first_attempts(marker_dir: Path):
    """Fail each ``mapInArrow`` task once after its first output batch, writing a marker file."""
    original_map_in_arrow = DataFrame.mapInArrow

    def map_with_failure(df, func, schema):
        def fail_first_attempt(batches):
            task_context = TaskContext.get()
            output_batches = func(batches)
            if task_context.attemptNumber() == 0:
                yield from islice(output_batches, 1)
                (marker_dir / str(task_context.taskAttemptId())).touch()
                raise ConnectionError("a loss made up for the test")
            yield from output_batches

        return original_map_in_arrow(df, fail_first_attempt, schema)

    with mock.patch.object(DataFrame, "mapInArrow", map_with_failure):
        yield


@pytest.mark.parametrize(
    "query",
    [
        queries.suffix_array_dedup,
        queries.mixture_packing,
        queries.line_dedup,
        queries.simhash_dedup,
        queries.quality_classifier,
    ],
)
def test_shuffle_operators_return_same_rows_after_task_retries(
    spark, samples, tmp_path, query
):
    data_dir = str(samples / "sf0.001")
    expected = sorted(query(spark, data_dir).collect())

    with losing_first_attempts(tmp_path):
        actual = sorted(query(spark, data_dir).collect())

    assert any(tmp_path.iterdir())
    assert actual == expected
