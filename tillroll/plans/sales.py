"""Joins and aggregations of invoice lines with invoices, customers and the catalogue.

*Sales* are price times quantity summed over invoice lines. *Revenue* is the sum of invoice totals.
The two differ by tax, vouchers and missing lines, so neither is ever derived from the other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillroll.functions.money import line_total_cents
from tillroll.operators.joins import join_one_to_one, lookup_join
from tillroll.operators.shuffles import sum_by
from tillroll.plans.catalogue import CatalogueLevel, map_tracks_to_items
from tillroll.sources.store import SharingStore, Store, shared_view

MEASURES = ("units", "sales")

_CUSTOMER_COLUMNS = ("customer_id", "billing_country")

InvoiceFilter = Callable[[DataFrame], DataFrame]


def get_invoice_lines(store: Store, invoices: DataFrame, *measures: str) -> DataFrame:
    """Return the lines of ``invoices`` with ``track_id``, measures and non-key invoice columns.

    Supported measures are ``units`` and ``sales`` (in cents).
    """
    lines = store["invoice_line"].withColumns(
        {"units": col("quantity"), "sales": line_total_cents()}
    )
    lines = lines.select("invoice_id", "track_id", *measures)
    return lookup_join(
        lines, invoices, "invoice_id", keys_from=store["invoice_line"]
    ).drop("invoice_id")


def aggregate_by_track(
    lines: DataFrame, *group_columns: str, keys_from: DataFrame | None = None
) -> DataFrame:
    """Sum ``units`` and ``sales`` per track, so that hot tracks do not skew the catalogue join.

    Hot keys found in ``keys_from`` are aggregated through partial sums. Omit it when
    ``group_columns`` already spreads those keys over many groups.
    """
    return sum_by(lines, [*group_columns, "track_id"], MEASURES, keys_from=keys_from)


@shared_view
def purchases(store: Store) -> DataFrame:
    """Return totals per customer id, billing country and track, excluding orphaned lines."""
    invoices = store["invoice"].select("invoice_id", *_CUSTOMER_COLUMNS)
    return aggregate_by_track(
        get_invoice_lines(store, invoices, *MEASURES), *_CUSTOMER_COLUMNS
    )


def get_track_sales(
    store: Store,
    invoice_filter: InvoiceFilter,
    group_columns: Sequence[str],
    *measures: str
) -> DataFrame:
    """Return ``group_columns``, ``track_id`` and additive measures for the selected invoices.

    ``invoice_filter`` filters rows on ``customer_id`` and ``billing_country``, and may add columns.
    A single report applies it to the invoices before joining their lines. A multi-report run
    applies it to the shared :func:`purchases` view. Either way, callers must still sum the rows.
    """
    if isinstance(store, SharingStore):
        return invoice_filter(purchases(store)).select(
            *group_columns, "track_id", *measures
        )
    invoices = invoice_filter(store["invoice"].select("invoice_id", *_CUSTOMER_COLUMNS))
    return get_invoice_lines(
        store, invoices.select("invoice_id", *group_columns), *measures
    )


def get_customer_track_sales(store: Store, *measures: str) -> DataFrame:
    """Return :func:`get_track_sales` rows for every non-null ``customer_id``, even unknown ones."""
    return get_track_sales(
        store, lambda df: df.dropna(subset="customer_id"), ["customer_id"], *measures
    )


def make_customer_filter(store: Store, condition: Column) -> InvoiceFilter:
    """Build a filter that keeps customers matching ``condition`` and adds their ``country``."""
    customers = (
        store["store_customer"].filter(condition).select("customer_id", "country")
    )
    return lambda df: lookup_join(
        df, customers, "customer_id", keys_from=store["invoice"]
    )


@shared_view
def tracks_billed_to(store: Store, country: str) -> DataFrame:
    """Return totals per track for invoices with the given billing country."""
    matches_country = col("billing_country") == country
    lines = get_track_sales(store, lambda df: df.filter(matches_country), [], *MEASURES)
    return aggregate_by_track(lines, keys_from=store["invoice_line"])


@shared_view
def tracks_sold_to_residents(store: Store, country: str) -> DataFrame:
    """Return totals per track for customers with the given home country."""
    lines = get_track_sales(
        store, make_customer_filter(store, col("country") == country), [], *MEASURES
    )
    return aggregate_by_track(lines, keys_from=store["invoice_line"])


def roll_up_to_level(
    store: Store, track_totals: DataFrame, level: CatalogueLevel, measure: str
) -> DataFrame:
    """Roll up per-track totals by genre, album or artist, dropping ids not in the catalogue."""
    mapped_totals = join_one_to_one(
        track_totals, map_tracks_to_items(store, level), "track_id"
    )
    return mapped_totals.groupBy(level.key).agg(F.sum(measure).alias(measure))


def map_lines_to_items(
    store: Store, lines: DataFrame, level: CatalogueLevel, *, listed: bool = True
) -> DataFrame:
    """Replace ``track_id`` with its genre, album or artist id, dropping unmatched lines."""
    track_mapping = map_tracks_to_items(store, level, listed=listed)
    return lookup_join(
        lines, track_mapping, "track_id", keys_from=store["invoice_line"]
    ).drop("track_id")


def get_customer_items(
    store: Store, level: CatalogueLevel, *invoice_columns: Column
) -> DataFrame:
    """Return the ``customer_id`` and item id of each line, including unknown customer ids."""
    invoices = store["invoice"].filter(col("customer_id").isNotNull())
    invoices = invoices.select("invoice_id", "customer_id", *invoice_columns)
    return map_lines_to_items(store, get_invoice_lines(store, invoices), level)


@shared_view
def line_totals(store: Store) -> DataFrame:
    """Aggregate invoice lines to one row per invoice id. Spark prunes the unused measures."""
    return (
        store["invoice_line"]
        .groupBy("invoice_id")
        .agg(
            count("*").alias("lines"),
            count("track_id").alias("track_lines"),
            count(line_total_cents()).alias("priced_lines"),
            F.sum("quantity").alias("units"),
            F.sum(line_total_cents()).alias("sales"),
        )
    )
