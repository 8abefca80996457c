"""Quarantine invalid input rows for manual review."""

from pyspark.sql import DataFrame

from tillroll.sources.stored_table import StoredTable


def quarantine_rows(df: DataFrame, folder: str) -> None:
    """Add the rows of ``df`` to ``<folder>/quarantine``, deduplicating redelivered rows."""
    table = StoredTable(df.sparkSession, f"{folder}/quarantine", df.schema)
    table.replace(table.read().unionByName(df).distinct())
