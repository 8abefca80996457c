"""Helpers for saving model outputs."""

import logging

from pyspark.sql import DataFrame

from tillroll.sources.stored_table import StoredTable

log = logging.getLogger(__name__)


def save(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the table ``<folder>/<name>`` with ``rows``, and read it back."""
    return StoredTable(rows.sparkSession, f"{folder}/{name}").replace(rows).read()


def save_and_log_summary(summary_df: DataFrame, folder: str, name: str) -> None:
    """Save a small summary DataFrame and log its rows."""
    saved_df = save(summary_df, folder, name)
    if log.isEnabledFor(logging.INFO):
        for row in saved_df.collect():
            log.info("%s/%s: %s", folder, name, row.asDict())
