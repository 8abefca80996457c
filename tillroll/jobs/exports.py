"""Export tables for downstream reports and campaigns.

Each export is one plain Parquet folder; get its path from ``StoredTable.location`` or
``tillroll where``. A rerun with the same input files and options skips the write.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.functions.dates import trunc_to_month
from tillroll.functions.money import line_total_cents, cents_to_decimal
from tillroll.jobs.provenance import made_from, refresh
from tillroll.operators.joins import lookup_join
from tillroll.plans.campaigns import build_campaign_members
from tillroll.plans.catalogue import denormalize_catalogue
from tillroll.policy import (
    CHURN_MONTHS,
    VALUE_BAND_EDGES,
    VIP_MIN_PURCHASES,
    VIP_MIN_SPEND,
)
from tillroll.sources.schemas import STORE_SCHEMAS
from tillroll.sources.scratch import OutputPath, resolve_output_folder
from tillroll.sources.store import Source, Store, open_store
from tillroll.sources.stored_table import StoredTable


def sales_fact_build(
    spark: SparkSession, source: Source, *, output: OutputPath = None
) -> DataFrame:
    """Write a fact table of order lines with their invoice, customer country and catalogue names.

    Each order line appears exactly once, with nulls for unmatched dimensions. The table is
    partitioned by ``invoice_month``, so filters on the month benefit from partition pruning.
    """
    input_tables = STORE_SCHEMAS.keys() - {"playlist"}
    folder = resolve_output_folder(spark, output, "sales_fact")
    sort_columns = ("track_id", "invoice_id")
    return refresh(
        StoredTable(spark, folder, partition_by="invoice_month", sort_by=sort_columns),
        made_from(spark, source, sorted(input_tables)),
        lambda: _build_sales_facts(open_store(spark, source)),
    )


def _build_sales_facts(store: Store) -> DataFrame:
    lines = store["invoice_line"]
    customer_countries = store["store_customer"].select("customer_id", "country")
    invoices = store["invoice"].select(
        "invoice_id",
        "customer_id",
        "billing_country",
        trunc_to_month("invoice_date").alias("invoice_month"),
    )
    # Join the catalogue last to avoid shuffling its wide name columns with the order lines.
    invoices = lookup_join(
        invoices, customer_countries, "customer_id", "left", keys_from=store["invoice"]
    )
    lines_with_invoices = lookup_join(lines, invoices, "invoice_id", "left")
    catalogue = denormalize_catalogue(store, "track_name")
    return lookup_join(
        lines_with_invoices, catalogue, "track_id", "left", keys_from=lines
    ).select(
        *lines.columns,
        cents_to_decimal(line_total_cents()).alias("amount"),
        "customer_id",
        "billing_country",
        col("country").alias("customer_country"),
        "track_name",
        "album_id",
        "album_title",
        "artist_id",
        "artist_name",
        "genre_id",
        "genre_name",
        "invoice_month",
    )


def campaign_audiences(
    spark: SparkSession,
    source: Source,
    *,
    min_spend: float = VIP_MIN_SPEND,
    min_purchases: int = VIP_MIN_PURCHASES,
    edges: tuple[float, float] = VALUE_BAND_EDGES,
    months: int = CHURN_MONTHS,
    output: OutputPath = None,
) -> DataFrame:
    """Write one customer list per campaign. A rerun replaces all three lists atomically.

    ``vip`` contains customers who meet a VIP threshold, ``retention`` those in the middle lifetime
    value band, and ``win_back`` those who have churned. A customer can appear on several lists.
    """
    thresholds = dict(
        min_spend=min_spend, min_purchases=min_purchases, edges=edges, months=months
    )
    return refresh(
        StoredTable(
            spark,
            resolve_output_folder(spark, output, "campaigns"),
            partition_by="campaign",
        ),
        made_from(
            spark, source, ("store_customer", "invoice", "invoice_line"), **thresholds
        ),
        lambda: build_campaign_members(open_store(spark, source), **thresholds),
    )
