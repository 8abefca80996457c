"""Self-reported customer profiles and demographic segmentation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import coalesce, col, desc, lit, when

from tillroll.functions.dates import full_years_between
from tillroll.operators.ranking import first_per_group
from tillroll.sources.store import Store

# Inclusive minimum and maximum age of each band. Any other age is treated as a data entry error.
AGE_BANDS = ((0, 24), (25, 39), (40, 59), (60, 110))


def get_latest_profiles(updates: DataFrame) -> DataFrame:
    """Return the latest profile for each customer, breaking ties by highest ``update_id``."""
    return first_per_group(
        updates.filter(col("customer_id").isNotNull()),
        ["customer_id"],
        [desc("updated_at"), desc("update_id")],
    )


def add_demographics(store: Store, customers: DataFrame) -> DataFrame:
    """Add ``gender`` and ``age_band`` (as of the store's latest invoice) to per-customer rows."""
    profiles = get_latest_profiles(store["profile_update"]).select(
        "customer_id",
        "gender",
        full_years_between(col("birth_date"), store.now).alias("age"),
    )
    bands = [
        when(col("age").between(low, high), f"{low}-{high}") for low, high in AGE_BANDS
    ]
    return (
        customers.join(profiles, "customer_id", "left")
        .withColumn("age_band", coalesce(*bands, lit("unknown")))
        .drop("age")
    )


def group_by_segment(
    store: Store,
    customers: DataFrame,
    measures: Sequence[str],
    *,
    also: Sequence[str] = (),
    within: Sequence[str] = (),
) -> GroupedData:
    """Group customers by ``dimension`` and ``segment``, counting each once per dimension.

    The dimensions are country, gender, age band and any extra customer columns in ``also``.
    Columns in ``within`` are used as additional grouping keys.
    """
    dimensions = ["country", "gender", "age_band", *also]
    return (
        add_demographics(store, customers)
        .unpivot([*within, *measures], dimensions, "dimension", "segment")
        .groupBy(*within, "dimension", "segment")
    )
