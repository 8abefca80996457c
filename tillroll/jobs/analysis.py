"""The whole store analysis from one entry point."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillroll.concurrency import map_concurrently
from tillroll.jobs.load import add_column, checked_store
from tillroll.jobs.provenance import made_from, refresh
from tillroll.operators.sets import union_all
from tillroll.policy import HOME_MARKET
from tillroll.reports.affinity import pairs
from tillroll.reports.audit import checks
from tillroll.reports.customers import habits, population
from tillroll.reports.retention import churn, cohorts, value
from tillroll.reports.sales import home_market, markets, revenue
from tillroll.sources.schemas import STORE_SCHEMAS
from tillroll.sources.scratch import OutputPath, resolve_output_folder
from tillroll.sources.store import SharingStore, Source
from tillroll.sources.stored_table import StoredTable

Report = Callable[..., DataFrame]

AUDITS = (checks.duplicate_keys, checks.null_rows)

# Reports that take the home market as their ``country``.
MARKET_REPORTS = (
    home_market.market_leaders,
    home_market.genre_sales_share,
    home_market.top_artists_by_sales,
    home_market.genre_sales_rank,
    home_market.albums_to_promote,
    markets.top_genre_per_country,
)

# Slowest first, so that the run does not end waiting for one of them.
STORE_REPORTS = (
    pairs.affinity_report,
    habits.top_track_per_customer,
    habits.multi_genre_customers,
    value.lifetime_value,
    value.churn_risk_profile,
    cohorts.cohort_comparison,
    population.country_averages,
    habits.top_customers_per_country,
    habits.purchase_profile,
    churn.churn_rate,
    churn.inactive_customers,
    revenue.revenue_by_location,
    population.customer_breakdown,
    add_column,
)


def store_analysis_run(
    spark: SparkSession,
    source: Source,
    *,
    country: str = HOME_MARKET,
    output: OutputPath = None,
) -> DataFrame:
    """Run the audits and then the twenty standard reports, saving each under ``output``.

    Returns the number of rows saved per report. Findings of the audits do not stop the run.
    The order lines are read three times in all: per invoice, per purchase and per basket.

    Each saved report records the input files and home market that it was made from. A run over
    the same ones only makes the reports that are missing; any other run replaces them all,
    as does any run over a ``Store``, whose changes cannot be seen.
    """
    store = SharingStore(checked_store(spark, source))
    folder = resolve_output_folder(spark, output, "store_analysis")
    origin = made_from(spark, source, STORE_SCHEMAS, country=country)
    options = {report: {"country": country} for report in MARKET_REPORTS}
    options[add_column] = {"output": f"{folder}/add_column/catalog"}

    def save(report: Report) -> DataFrame:
        name = report.__name__
        build = partial(report, spark, store, **options.get(report, {}))
        saved = refresh(StoredTable(spark, f"{folder}/{name}"), origin, build)
        return saved.agg(lit(name).alias("report"), count("*").alias("row_count"))

    audits = map_concurrently(spark, save, AUDITS)
    return union_all(
        audits + map_concurrently(spark, save, STORE_REPORTS + MARKET_REPORTS)
    )
