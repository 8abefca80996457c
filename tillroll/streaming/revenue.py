"""Streaming revenue aggregations and invoice change feed ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date, when

from tillroll.functions.money import to_cents, cents_to_decimal
from tillroll.operators.merging import accumulate_by, upsert_by
from tillroll.plans.changes import (
    ACCEPTED,
    LATEST_CHANGE,
    classify_change,
    get_latest_ledger_entries,
    filter_newer_entries,
    build_initial_ledger,
)
from tillroll.sources.folders import Folder
from tillroll.sources.scratch import OutputPath, resolve_output_folder, scratch_tables
from tillroll.sources.store import open_store
from tillroll.sources.stored_table import StoredTable
from tillroll.streaming.runner import CATCH_UP, Pace, read_stream, run_stream


def stream_daily_revenue(
    spark: SparkSession,
    source: Folder,
    *,
    output: OutputPath = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain invoice count and revenue per day and billing country in ``<output>/daily_revenue``.

    Running totals are kept in Spark's state store, with one row per day and country regardless
    of invoice volume. A late invoice updates the totals for its invoice date.
    """
    folder = resolve_output_folder(spark, output, "daily_revenue")
    daily_revenue_df = (
        read_stream(spark, source, "invoice", pace)
        .filter(col("invoice_date").isNotNull())
        .groupBy(to_date("invoice_date").alias("invoice_day"), "billing_country")
        .agg(
            count("*").alias("total_invoices"),
            cents_to_decimal(F.sum(to_cents("total"))).alias("total_revenue"),
        )
    )
    table = StoredTable(spark, f"{folder}/daily_revenue", daily_revenue_df.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            batch_df, upsert_by("invoice_day", "billing_country"), step=batch_id
        )

    run_stream(daily_revenue_df, process_batch, folder, pace)
    return table.read()


def stream_feed_ingest(
    spark: SparkSession,
    source: Folder,
    *,
    output: OutputPath = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Write each invoice change exactly once to ``<output>/accepted`` or ``<output>/quarantine``.

    Each batch is deduplicated against the stored ``change_id`` buckets it touches, so duplicates
    are detected however late they arrive. Returns the outcome of every change.
    """
    folder = resolve_output_folder(spark, output, "feed_ingest")
    feed_df = read_stream(spark, source, "invoice_feed", pace).withColumn(
        "outcome", classify_change()
    )
    accepted_table, quarantine_table = (
        StoredTable(spark, f"{folder}/{name}", feed_df.schema, bucket_by="change_id")
        for name in ("accepted", "quarantine")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = col("outcome") == ACCEPTED
        for table, df in (
            (accepted_table, batch_df.filter(is_valid)),
            (quarantine_table, batch_df.filter(~is_valid)),
        ):
            existing_df = table.read(table.partitions_of(df))
            table.append(
                df.distinct().join(existing_df, "change_id", "anti"), step=batch_id
            )

    run_stream(feed_df, process_batch, folder, pace)
    return (
        accepted_table.read()
        .unionByName(quarantine_table.read())
        .select(
            "change_id", "outcome", "committed_at", "change_type", "invoice_id", "total"
        )
    )


def stream_net_revenue(
    spark: SparkSession,
    source: Folder,
    *,
    output: OutputPath = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain net revenue per billing country as invoices are added, corrected and voided.

    State is initialized from the invoice table. ``<output>/ledger`` stores each invoice's current
    contribution, so that it can be retracted from ``<output>/totals`` when the invoice changes.
    """
    folder = resolve_output_folder(spark, output, "net_revenue")
    ledger_table = StoredTable(
        spark, f"{folder}/ledger", bucket_by="invoice_id", reduction=LATEST_CHANGE
    )
    totals_table = StoredTable(spark, f"{folder}/totals")
    invoice_columns = ("invoice_id", "billing_country", "total")
    if not ledger_table.exists:
        ledger_table.replace(
            build_initial_ledger(
                open_store(spark, source)["invoice"].select(*invoice_columns)
            )
        )
    if not totals_table.exists:
        totals_table.replace(_compute_revenue_deltas(ledger_table.read(), +1))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(spark) as checkpoint:
            entries_df = checkpoint(get_latest_ledger_entries(batch_df))
            existing_df = checkpoint(ledger_table.read_matching(entries_df))
            updates_df = filter_newer_entries(entries_df, existing_df)
            superseded_df = existing_df.join(updates_df, "invoice_id", "semi")
            deltas_df = _compute_revenue_deltas(updates_df, +1).unionByName(
                _compute_revenue_deltas(superseded_df, -1)
            )
            totals_table.merge(
                deltas_df, accumulate_by("billing_country"), step=batch_id
            )
            ledger_table.append(updates_df, step=batch_id)

    feed_df = read_stream(spark, source, "invoice_feed", pace)
    run_stream(
        feed_df.select("change_id", "change_type", *invoice_columns),
        process_batch,
        folder,
        pace,
    )
    return (
        totals_table.read()
        .filter(col("total_invoices") > 0)
        .withColumn(
            "total_revenue", when(col("priced_invoices") > 0, col("total_revenue"))
        )
        .drop("priced_invoices")
    )


def _compute_revenue_deltas(ledger_df: DataFrame, sign: int) -> DataFrame:
    return (
        ledger_df.filter(~col("voided"))
        .groupBy("billing_country")
        .agg(
            (sign * count("*")).alias("total_invoices"),
            (sign * count("total")).alias("priced_invoices"),
            cents_to_decimal(sign * F.sum(to_cents("total"))).alias("total_revenue"),
        )
    )
