"""Publish a cleaned copy of the store with referential integrity enforced."""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    when,
)

from tillroll.concurrency import map_concurrently
from tillroll.functions.money import to_cents, line_total_cents, cents_to_decimal
from tillroll.operators.joins import lookup_join
from tillroll.operators.quality import any_null
from tillroll.operators.sets import union_all
from tillroll.reports.audit.checks import REFERENCES
from tillroll.sources.files import ScratchFolder
from tillroll.sources.folders import Folder, get_table_path
from tillroll.sources.scratch import OutputPath, resolve_output_folder, scratch_tables
from tillroll.sources.store import Source, Store, open_store
from tillroll.sources.stored_table import StoredTable

OUTCOME_KEPT = "kept"

# Topological order: each table is in a later level than the tables it references.
_TABLES_BY_DEPENDENCY_LEVEL = (
    ("store_customer", "artist", "genre"),
    ("invoice", "album"),
    ("track",),
    ("invoice_line",),
)
# Columns that must be non-null, in addition to each table's first (ID) column.
_REQUIRED_COLUMNS = {
    "invoice": ("invoice_date", "total"),
    "invoice_line": ("track_id", "unit_price", "quantity"),
}

PersistFn = Callable[[DataFrame], DataFrame]


def clean_store_publish(
    spark: SparkSession, source: Source, *, output: OutputPath = None
) -> DataFrame:
    """Publish valid rows as a new store, quarantine the rest, and reconcile row counts.

    Rows are quarantined as ``copy`` (duplicate track), ``missing_value``, ``orphan`` (parent does
    not exist) or ``parent_rejected``. All tables are written to a new snapshot folder. Once the
    row counts reconcile, a single commit to ``<output>/summary`` makes that snapshot current;
    :func:`clean_store` returns its path.
    """
    store = open_store(spark, source)
    folder = resolve_output_folder(spark, output, "clean_store")
    snapshot = ScratchFolder(spark, folder, "store-")
    summary_table = StoredTable(spark, f"{folder}/summary")
    with scratch_tables(spark) as persist:
        try:
            counts = persist(_write_tables(spark, store, snapshot.path, persist))
            _reconcile_row_counts(store, counts)
        except BaseException:
            snapshot.remove()
            raise
        return summary_table.replace(counts, progress=snapshot.name).read()


def clean_store(spark: SparkSession, output: Folder) -> str:
    """Return the path of the most recently published store.

    The folder is a valid source for any job and contains a ``quarantine`` subfolder.
    """
    snapshot_name = StoredTable(spark, f"{os.fspath(output)}/summary").progress
    if snapshot_name is None:
        raise FileNotFoundError(f"no store has been published under {output}")
    return f"{os.fspath(output)}/{snapshot_name}"


def _write_tables(
    spark: SparkSession, store: Store, folder: str, persist: PersistFn
) -> DataFrame:
    """Write each table's valid and quarantined rows, then read them back and summarise them."""
    classified_tables = {}

    def write_table(table: str) -> DataFrame:
        df = classified_tables[table] = persist(
            _classify_rows(store, table, classified_tables, persist)
        )
        is_valid = col("outcome") == OUTCOME_KEPT
        valid_path = get_table_path(folder, table)
        quarantine_path = get_table_path(f"{folder}/quarantine", table)
        df.filter(is_valid).drop("outcome").write.parquet(valid_path)
        df.filter(~is_valid).write.parquet(quarantine_path)
        # Valid rows are written without the outcome column, so it reads back as null.
        written_df = (
            spark.read.schema(df.schema)
            .parquet(valid_path, quarantine_path)
            .fillna({"outcome": OUTCOME_KEPT})
        )
        return written_df.groupBy(lit(table).alias("table_name"), "outcome").agg(
            count("*").alias("row_count"),
            count_distinct(df.columns[0]).alias("distinct_ids"),
            cents_to_decimal(F.sum(_get_amount_column(table))).alias("amount"),
        )

    return union_all(
        summary
        for level in _TABLES_BY_DEPENDENCY_LEVEL
        for summary in map_concurrently(spark, write_table, level)
    )


def _classify_rows(
    store: Store,
    table: str,
    classified_tables: dict[str, DataFrame],
    persist: PersistFn,
) -> DataFrame:
    """Add an ``outcome`` column to the table. Its parent tables must already be classified."""
    raw_df = store[table]
    df = (
        _flag_duplicate_tracks(raw_df, persist)
        if table == "track"
        else raw_df.withColumn("is_copy", lit(False))
    )
    is_orphan = is_parent_rejected = lit(False)
    for child, foreign_key, parent in REFERENCES:
        if child == table:
            has_valid_row = bool_or(col("outcome") == OUTCOME_KEPT).alias(
                f"{parent}_kept"
            )
            parent_status_df = (
                classified_tables[parent].groupBy(foreign_key).agg(has_valid_row)
            )
            df = lookup_join(
                df, parent_status_df, foreign_key, "left", keys_from=raw_df
            )
            is_orphan |= col(foreign_key).isNotNull() & col(f"{parent}_kept").isNull()
            is_parent_rejected |= ~col(f"{parent}_kept")
    outcome = (
        when(col("is_copy"), "copy")
        .when(
            any_null([raw_df.columns[0], *_REQUIRED_COLUMNS.get(table, ())]),
            "missing_value",
        )
        .when(is_orphan, "orphan")
        .when(is_parent_rejected, "parent_rejected")
        .otherwise(OUTCOME_KEPT)
    )
    return df.select(*raw_df.columns, outcome.alias("outcome"))


def _flag_duplicate_tracks(tracks: DataFrame, persist: PersistFn) -> DataFrame:
    indexed_df = persist(tracks.withColumn("number", monotonically_increasing_id()))
    first_occurrences = indexed_df.groupBy("track_id").agg(
        F.min("number").alias("original")
    )
    joined_df = lookup_join(indexed_df, first_occurrences, "track_id", "left")
    return joined_df.withColumn("is_copy", col("number") != col("original"))


def _get_amount_column(table: str) -> Column:
    amounts = {"invoice": to_cents("total"), "invoice_line": line_total_cents()}
    return amounts.get(table, lit(None).cast("long"))


def _reconcile_row_counts(store: Store, counts: DataFrame) -> None:
    negated_input_counts = (
        store[table].agg(lit(table), -count("*"))
        for level in _TABLES_BY_DEPENDENCY_LEVEL
        for table in level
    )
    output_counts = counts.select("table_name", "row_count")
    signed_counts = union_all(
        [
            output_counts,
            *(df.toDF(*output_counts.columns) for df in negated_input_counts),
        ]
    )
    for table, count_diff in signed_counts.groupBy("table_name").sum().collect():
        if count_diff:
            raise RuntimeError(
                f"the rows written for {table} differ from the input by {count_diff}"
            )
