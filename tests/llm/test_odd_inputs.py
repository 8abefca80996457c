"""Test every query on nulls, duplicates, very long texts, column name conflicts and empty input."""

import functools
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest

from tests.helpers import in_any_order, collect_rows
from tests.llm.helpers import generate_text, table, with_clashing_columns
from tillroll.llm import queries
from tillroll.registry import get_job_sql

QUERIES = [
    queries.suffix_array_dedup,
    queries.mixture_packing,
    queries.license_scan,
    queries.html_extraction,
    queries.line_dedup,
    queries.warc_archive,
    queries.exact_dedup,
    queries.decontamination,
    queries.simhash_dedup,
    queries.quality_classifier,
]
SCHEMAS = {
    "documents": "doc_id long, text string, source string",
    "pages": "page_id long, html string, url string",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
}
TEXTS = [
    None,
    "",
    " \n",
    "\0",
    "x" * 70_000,
    generate_text(1, 200_000),
    *[generate_text(2, 300)] * 2,
    generate_text(3, 50),
]
ROWS = [
    (doc_id, text, "a" if doc_id % 2 else None) for doc_id, text in enumerate(TEXTS)
]
AUXILIARY_TABLES = {
    "labels": [(0, 0), (4, 0), (6, 1), (8, 1), (7, None), (None, 1)],
    "benchmark": [(1, generate_text(3, 12)), (2, None)],
}


def write(spark, data_dir: Path, transform=lambda df: df, **tables) -> str:
    for name, schema in SCHEMAS.items():
        transform(table(spark, tables.get(name, []), schema)).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def tidy(spark, tmp_path_factory):
    return write(
        spark,
        tmp_path_factory.mktemp("tidy"),
        documents=ROWS,
        pages=ROWS,
        **AUXILIARY_TABLES,
    )


@pytest.fixture(scope="module")
def untidy(spark, tmp_path_factory):
    """The ``tidy`` data plus null IDs, duplicate rows and lower-sorting texts for one ID."""
    rows = [*ROWS, *ROWS[6:], (None, TEXTS[6], "a"), (None, None, None)]
    rows += [(8, None, "b"), (8, "", "b")]
    auxiliary_tables = {
        name: table_rows * 2 for name, table_rows in AUXILIARY_TABLES.items()
    }
    data_dir = tmp_path_factory.mktemp("untidy")
    return write(
        spark,
        data_dir,
        with_clashing_columns,
        documents=rows,
        pages=rows,
        **auxiliary_tables,
    )


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("nothing"))


@pytest.fixture(scope="module")
def run(spark):
    """Return a function that gets a query's sorted rows for a data directory.

    All queries run concurrently to keep the cores busy, and results are cached per directory.
    """

    @functools.cache
    def run_all(data_dir: str) -> dict:
        with ThreadPoolExecutor(5) as pool:
            return {
                q: pool.submit(lambda q=q: collect_rows(q(spark, data_dir)))
                for q in QUERIES
            }

    return lambda query, data_dir: in_any_order(run_all(data_dir)[query].result())


@pytest.mark.parametrize("query", QUERIES)
def test_dirty_rows_and_extra_columns_do_not_affect_results(run, tidy, untidy, query):
    expected = run(query, tidy)

    assert {row[0] for row in expected} == set(range(len(TEXTS)))
    assert run(query, untidy) == [pytest.approx(row, abs=1e-6) for row in expected]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(run, nothing, query):
    assert run(query, nothing) == []


@pytest.mark.parametrize("query", [query for query in QUERIES if get_job_sql(query)])
def test_queries_match_reference_sql(spark, run, tidy, sample, query):
    sample_rows = in_any_order(collect_rows(query(spark, str(sample))))
    for data_dir, rows in (Path(tidy), run(query, tidy)), (sample, sample_rows):
        connection = duckdb.connect()
        for name in SCHEMAS:
            path = data_dir / f"{name}.parquet"
            parquet_glob = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(parquet_glob)).to_view(name)

        assert rows == in_any_order(connection.sql(get_job_sql(query)).fetchall())


def test_queries_preserve_session_config(spark, run, nothing):
    run(queries.line_dedup, nothing)
    assert spark.conf.get("spark.sql.parquet.compression.codec") == "snappy"
