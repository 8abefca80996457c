"""Enrich stored tables with columns that the source database lacks.

Each job initialises its table from the source on the first run. Later runs update the stored
table, so a job can be rerun whenever new release notices or profile updates arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, regexp_extract, when

from tillroll.jobs.quarantine import quarantine_rows
from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import first_per_group
from tillroll.plans.profiles import get_latest_profiles
from tillroll.sources.scratch import OutputPath, resolve_output_folder, scratch_tables
from tillroll.sources.store import Source, open_store
from tillroll.sources.stored_table import StoredTable

EARLIEST_RELEASE_YEAR = 1900


def release_year_backfill(
    spark: SparkSession, source: Source, *, output: OutputPath = None
) -> DataFrame:
    """Backfill each album's ``ReleaseYear`` from its record label's latest valid notice.

    The table is stored in ``<output>/album``. Invalid notices go to ``<output>/quarantine``.
    """
    store = open_store(spark, source)
    folder = resolve_output_folder(spark, output, "release_years")
    album_table = _get_or_create_table(spark, f"{folder}/album", store["album"])
    # Record which notice was applied so that an older, late-arriving one cannot overwrite it.
    album_table.add_columns(
        ReleaseYear="int", sent_at="timestamp_ntz", notice_id="bigint"
    )
    release_columns = ["ReleaseYear", "sent_at", "notice_id"]
    albums = album_table.read()

    with scratch_tables(spark) as persist:
        notices = persist(validate_notices(store["album_release"], albums))
        quarantine_rows(
            notices.filter(col("reason").isNotNull()).drop("ReleaseYear"), folder
        )
        valid_notices = notices.filter(col("reason").isNull()).select(
            "album_id", *release_columns
        )
        latest_notices = first_per_group(
            valid_notices.unionByName(
                albums.select("album_id", *release_columns).dropna()
            ),
            ["album_id"],
            [desc("sent_at"), desc("notice_id")],
        )
        album_table.replace(
            albums.drop(*release_columns).join(latest_notices, "album_id", "left")
        )
    return album_table.read().drop("sent_at", "notice_id")


def validate_notices(notices: DataFrame, albums: DataFrame) -> DataFrame:
    """Deduplicate notices, parse ``ReleaseYear`` and add a rejection ``reason`` (null if valid)."""
    year_digits = regexp_extract("year_text", r"\A *([0-9]{4}) *\z", 1)
    year = col("ReleaseYear")
    reason = (
        when(col("listed").isNull(), "unknown_album")
        .when(year.isNull(), "unreadable_year")
        .when(
            ~year.between(EARLIEST_RELEASE_YEAR, F.year("sent_at")), "implausible_year"
        )
    )
    known_albums = albums.select("album_id", lit(True).alias("listed"))
    return (
        lookup_join(
            notices.distinct(), known_albums, "album_id", "left", keys_from=notices
        )
        .withColumn("ReleaseYear", year_digits.try_cast("int"))
        .select(*notices.columns, "ReleaseYear", reason.alias("reason"))
    )


def customer_profile_upsert(
    spark: SparkSession, source: Source, *, output: OutputPath = None
) -> DataFrame:
    """Upsert each customer's latest profile, with birth date and gender, into the customer table.

    The table is stored in ``<output>/store_customer``, and new customers are inserted.
    Updates with a null customer ID go to ``<output>/quarantine``.
    """
    store = open_store(spark, source)
    folder = resolve_output_folder(spark, output, "customer_profiles")
    updates = store["profile_update"]
    quarantine_rows(updates.filter(col("customer_id").isNull()), folder)

    customer_table = _get_or_create_table(
        spark, f"{folder}/store_customer", store["store_customer"]
    )
    customer_table.add_columns(
        birth_date="date",
        gender="string",
        update_id="bigint",
        updated_at="timestamp_ntz",
    )
    # Existing rows are ranked with the updates. Never-updated rows have no timestamp and rank last.
    customer_table.replace(
        get_latest_profiles(customer_table.read().unionByName(updates))
    )
    return customer_table.read().drop("updated_at")


def _get_or_create_table(
    spark: SparkSession, folder: str, initial_df: DataFrame
) -> StoredTable:
    table = StoredTable(spark, folder)
    return table if table.exists else table.replace(initial_df)
