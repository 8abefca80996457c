"""Apply the invoice change log (CDC feed) to build an invoice ledger.

The ledger has one row per invoice with the last ``change_id`` applied to it. A voided invoice is
kept as a tombstone marked ``voided``, so that a late-arriving older change cannot restore it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tillroll.operators.reductions import Reduction, highest

ACCEPTED = "accepted"
LATEST_CHANGE = Reduction.of(highest, by="change_id")


def classify_change() -> Column:
    """Return ``accepted`` for a valid change, or its rejection reason otherwise."""
    return (
        when(col("invoice_id").isNull(), "no_invoice_id")
        .when(col("change_type").isin("upsert", "void"), ACCEPTED)
        .otherwise("bad_type")
    )


def build_initial_ledger(invoices: DataFrame) -> DataFrame:
    """Convert invoices to ledger rows with no changes applied."""
    return invoices.withColumns(
        {"change_id": lit(None).cast("long"), "voided": lit(False)}
    )


def get_latest_ledger_entries(change_feed: DataFrame) -> DataFrame:
    """Return the latest valid change for each invoice in ``change_feed`` as ledger rows."""
    invoice_columns = change_feed.drop(
        "change_id", "committed_at", "change_type"
    ).columns
    is_voided = (col("change_type") == "void").alias("voided")
    valid_changes = change_feed.filter(classify_change() == ACCEPTED).select(
        *invoice_columns, "change_id", is_voided
    )
    return LATEST_CHANGE(valid_changes, "invoice_id")


def apply_ledger_entries(invoices: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert ``entries`` into the initial ledger built from ``invoices``."""
    return (
        build_initial_ledger(invoices)
        .join(entries, "invoice_id", "anti")
        .unionByName(entries)
    )


def filter_newer_entries(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the entries that would change ``ledger``, dropping already applied and stale ones."""
    current_versions = ledger.select("invoice_id", col("change_id").alias("held"))
    is_newer = col("held").isNull() | (col("change_id") > col("held"))
    return (
        entries.join(current_versions, "invoice_id", "left")
        .filter(is_newer)
        .drop("held")
    )
