"""Input handling shared by all operators.

* Rows with a null id are dropped, since results cannot reference them.
* Rows are deduplicated by id, keeping the one with the lexicographically greatest text.
* Null text is treated as an empty string.
* Columns that an operator does not need are ignored, regardless of their names.
"""

import functools
import string
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    length,
    lit,
    lower,
    octet_length,
    row_number,
    struct,
    to_json,
    translate,
    when,
)

from tillroll.llm.tasks import Batches, Columns, map_batches, iter_chunks


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


@functools.lru_cache(maxsize=8)
def one_row_per_id(
    df: DataFrame, key: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Drop null keys and deduplicate by ``key``, preserving all columns.

    Texts are shuffled only if there are duplicate keys.
    """
    valid_df = df.filter(col(key).isNotNull())
    row_count, distinct_count = valid_df.agg(count(key), count_distinct(key)).first()
    if row_count == distinct_count:
        return valid_df
    window = Window.partitionBy(key).orderBy(
        desc(text_column), to_json(struct("*")).desc()
    )
    ranked = valid_df.select(
        struct("*").alias("row"), row_number().over(window).alias("rank")
    )
    return ranked.filter(col("rank") == 1).select("row.*")


def select_document_bytes(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select each document's ``doc_id``, its UTF-8 text as ``data``, and any ``extra_columns``."""
    return one_row_per_id(docs).select(
        col("doc_id").cast("long"),
        text_or_empty("text").cast("binary").alias("data"),
        *extra_columns,
    )


def text_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    # lower() is much faster than translate(), but also changes non-ASCII letters such as U+00C9.
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to a narrow table of per-document results on ``doc_id``.

    The results compress so well that Spark would broadcast them, even though they grow with the
    corpus. A shuffle hash join prevents that and also avoids sorting the texts.
    """
    return docs.join(results.hint("shuffle_hash"), "doc_id", how)


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``rejected``, preserving all columns."""
    return join_document_results(
        one_row_per_id(docs), rejected.select("doc_id"), "anti"
    ).to(docs.schema)


def filter_by_text(
    docs: DataFrame, predicate: Callable[[list[bytes]], Sequence[bool]]
) -> DataFrame:
    """Filter documents with a batch ``predicate`` on text. Keeps all columns and needs no join."""

    def filter_batches(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, "text"):
            texts = chunk["text"].cast("large_binary").fill_null(b"").to_pylist()
            yield chunk.filter(predicate(texts)).columns

    return map_batches(one_row_per_id(docs), filter_batches, docs.schema)
