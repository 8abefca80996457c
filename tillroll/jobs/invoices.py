"""Incremental jobs that update the invoice tables without reprocessing unchanged data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tillroll.functions.dates import trunc_to_month
from tillroll.functions.money import to_cents, cents_to_decimal
from tillroll.jobs.quarantine import quarantine_rows
from tillroll.plans.changes import (
    ACCEPTED,
    LATEST_CHANGE,
    classify_change,
    apply_ledger_entries,
    get_latest_ledger_entries,
    filter_newer_entries,
)
from tillroll.sources.scratch import OutputPath, resolve_output_folder, scratch_tables
from tillroll.sources.store import Source, open_store
from tillroll.sources.stored_table import StoredTable


def invoice_merge(
    spark: SparkSession, source: Source, *, output: OutputPath = None
) -> DataFrame:
    """Merge the change feed of new, corrected and voided invoices into ``<output>/invoice``.

    The first run writes the full table once, with the feed applied. Later runs append only the
    changes newer than the stored rows, in a single commit. Invalid changes are written to
    ``<output>/quarantine``.
    """
    store = open_store(spark, source)
    folder = resolve_output_folder(spark, output, "invoice_merge")
    feed = store["invoice_feed"]
    invalid_df = feed.withColumn("outcome", classify_change()).filter(
        col("outcome") != ACCEPTED
    )
    quarantine_rows(invalid_df, folder)

    ledger = StoredTable(
        spark, f"{folder}/invoice", bucket_by="invoice_id", reduction=LATEST_CHANGE
    )
    with scratch_tables(spark) as stage:
        entries = stage(get_latest_ledger_entries(feed))
        if ledger.exists:
            ledger.append(filter_newer_entries(entries, ledger.read_matching(entries)))
        else:
            ledger.replace(apply_ledger_entries(store["invoice"], entries))
    return ledger.read().filter(~col("voided")).drop("voided")


class MonthlyRevenue:
    """Incrementally aggregate invoices, buyers and revenue by month and billing country.

    Distinct buyer counts are not additive, so ``<folder>/buyers`` stores per-customer aggregates
    for each load. The month partitions affected by a load are recomputed from that table and
    overwritten in ``<folder>/totals``. Previously loaded invoices are never reread.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._buyers = StoredTable(
            spark, f"{folder}/buyers", partition_by="invoice_month"
        )
        self.totals = StoredTable(
            spark,
            f"{folder}/totals",
            "invoice_month date, billing_country string, total_invoices bigint, buyers bigint, "
            "total_revenue decimal(20,2)",
            partition_by="invoice_month",
        )

    def load(self, invoices: DataFrame, through: int) -> None:
        """Load the invoices after the last completed load, up to and including id ``through``."""
        # First complete any load interrupted between the two commits, using its original bound.
        if self._buyers.progress not in (self.totals.progress, through):
            self.load(invoices, self._buyers.progress)
        if self.totals.has_applied(through):
            return
        customer_totals = (
            _filter_invoices_after(invoices, self.totals.progress)
            .filter((col("invoice_id") <= through) & col("invoice_date").isNotNull())
            .withColumn("invoice_month", trunc_to_month("invoice_date"))
            .groupBy("invoice_month", "billing_country", "customer_id")
            .agg(
                count("*").alias("invoices"), F.sum(to_cents("total")).alias("revenue")
            )
        )
        self._buyers.append(customer_totals, step=through)

        affected_months = self._buyers.last_touched
        monthly_totals = (
            self._buyers.read(affected_months)
            .groupBy("invoice_month", "billing_country")
            .agg(
                F.sum("invoices").alias("total_invoices"),
                count_distinct("customer_id").alias("buyers"),
                cents_to_decimal(F.sum("revenue")).alias("total_revenue"),
            )
        )
        self.totals.replace(monthly_totals, affected_months, progress=through)


def monthly_revenue_refresh(
    spark: SparkSession, source: Source, *, loads: int = 3, output: OutputPath = None
) -> DataFrame:
    """Update the stored monthly revenue with invoices that have not been processed yet.

    Invoices are processed in ``loads`` batches of ascending id. Each batch is committed separately,
    so an interruption loses at most one. A late-arriving invoice causes its month to be recomputed.
    """
    invoices = open_store(spark, source)["invoice"]
    revenue = MonthlyRevenue(
        spark, resolve_output_folder(spark, output, "monthly_revenue")
    )
    pending_df = _filter_invoices_after(invoices, revenue.totals.progress)
    min_id, max_id = pending_df.agg(F.min("invoice_id"), F.max("invoice_id")).first()
    if min_id is not None:
        for load_number in range(1, loads + 1):
            revenue.load(
                invoices, through=min_id + (max_id - min_id) * load_number // loads
            )
    return revenue.totals.read()


def _filter_invoices_after(invoices: DataFrame, invoice_id: int | None) -> DataFrame:
    return (
        invoices
        if invoice_id is None
        else invoices.filter(col("invoice_id") > invoice_id)
    )
