"""Helpers for comparing Spark results with DuckDB, overriding config and simulating crashes."""

import itertools
import re
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType
from tillroll.registry import get_job_sql
from tillroll.sources import stored_table
from tillroll.sources.files import StoragePath
from tillroll.sources.schemas import SCHEMAS


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(table)
    return connection


def create_df(spark, rows, schema: str):
    columns = [pa.array(column) for column in zip(*rows)]
    return spark.createDataFrame(
        pa.table(columns, names=StructType.fromDDL(schema).names), schema
    )


def collect_rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def in_any_order(rows) -> list[tuple]:
    """Sort rows by their non-float values, since floats may differ by rounding error."""
    return sorted(
        rows, key=lambda row: [repr(v) for v in row if not isinstance(v, float)]
    )


def assert_rows_equal(actual, expected) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        approx_values = (
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == tuple(approx_values)


def assert_matches_sql(result_df, job, data_dir: Path, ordered: bool = True) -> None:
    """Assert that the schema and rows match the job's reference SQL run in DuckDB.

    Row order is checked only if ``ordered`` is set and the SQL has a top-level ORDER BY.
    """
    sql = get_job_sql(job)
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]
    normalize = (
        list if ordered and re.search(r"^ORDER BY", sql, re.MULTILINE) else in_any_order
    )
    expected_rows = [tuple(row.values()) for row in expected.to_pylist()]
    assert_rows_equal(normalize(collect_rows(result_df)), normalize(expected_rows))


@contextmanager
def settings(spark, overrides: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def small_buckets():
    """Patch the bucketing constants so that even a tiny stored table has several partitions."""
    return mock.patch.multiple(stored_table, IDS_PER_RANGE=16, BUCKETS=4)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def inspecting_writes(callback):
    """Call ``callback`` with the DataFrame's physical plan before each Parquet write."""
    original_write = DataFrameWriter.parquet

    def inspect_and_write(writer, *args, **kwargs):
        callback(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", inspect_and_write):
        yield


class SimulatedCrash(Exception):
    """Simulates a job failure after files are written but before they are committed."""


@contextmanager
def _crash_when(should_crash):
    original_publish = StoragePath.publish_text

    def publish_or_crash(commit_path, text):
        if should_crash(commit_path.uri):
            raise SimulatedCrash
        original_publish(commit_path, text)

    with mock.patch.object(StoragePath, "publish_text", publish_or_crash):
        yield


def crash_after_commits(commits: int):
    """Allow the given number of commits to succeed and fail all subsequent ones."""
    attempts = itertools.count()
    return _crash_when(lambda _: next(attempts) >= commits)


def run_with_crashes(job, max_version: int = 4) -> int:
    """Crash a job once at each table commit up to ``max_version``, restarting until it completes.

    Returns the number of simulated crashes.
    """
    crashed_commits = set()

    def should_crash(commit_uri: str) -> bool:
        version = Path(commit_uri).stem
        if commit_uri in crashed_commits or (
            version.isdigit() and int(version) > max_version
        ):
            return False
        crashed_commits.add(commit_uri)
        return True

    with _crash_when(should_crash):
        while True:
            crash_count = len(crashed_commits)
            try:
                job()
                return crash_count
            except (SimulatedCrash, StreamingQueryException):
                if len(crashed_commits) == crash_count:
                    raise
