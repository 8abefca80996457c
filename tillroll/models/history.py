"""Training data built from a time-based split.

Labels come from the last ``days`` of invoices. All features come from earlier invoices, which
prevents target leakage.
"""

from collections.abc import Callable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count_if,
    greatest,
    lit,
    log1p,
    when,
    zeroifnull,
)

from tillroll.functions.money import to_cents, cents_to_decimal
from tillroll.plans.buyers import get_dated_invoices, days_since, join_customer_details
from tillroll.sources.scratch import materialize
from tillroll.sources.store import Store

# One in this many customers is held out of training for evaluation.
HOLDOUT_MODULUS = 5

# A fitted model, as a function that adds prediction columns to customer histories.
Scorer = Callable[[DataFrame], DataFrame]


def build_customer_histories(
    store: Store, days: int, *, up_to_now: bool = False
) -> DataFrame:
    """Build one row of features and labels per known customer with a purchase before the split.

    With ``up_to_now`` the split date is tomorrow, so features cover all invoices and the labels are
    not yet known.
    """
    split_days_ago = -1 if up_to_now else days
    is_before_split = col("days_to_split") > 0
    days_to_split = when(is_before_split, col("days_to_split"))
    amount_cents = zeroifnull(to_cents("total"))
    customers_df = (
        get_dated_invoices(store)
        .withColumn("days_to_split", days_since(store, "invoice_date") - split_days_ago)
        .groupBy("customer_id")
        .agg(
            F.min(days_to_split).alias("idle_days"),
            (F.max(days_to_split) - F.min(days_to_split)).alias("tenure_days"),
            count_if(is_before_split).alias("purchases"),
            count_if(days_to_split <= days).alias("recent_purchases"),
            (greatest(F.sum(when(is_before_split, amount_cents)), lit(0)) / 100).alias(
                "revenue"
            ),
            bool_and(is_before_split).alias("churned"),
            cents_to_decimal(
                F.sum(when(is_before_split, 0).otherwise(amount_cents))
            ).alias("actual_revenue"),
        )
        .filter(col("purchases") > 0)
    )
    held_out = (col("customer_id") % HOLDOUT_MODULUS == 0).alias("held_out")
    return materialize(
        join_customer_details(store, customers_df).select(
            *customers_df.columns, held_out
        )
    )


def build_behaviour_features() -> list[Column]:
    """Build feature columns, log-transformed so that an outlier account cannot dominate the fit."""
    idle_days = col("idle_days")
    tenure_days = col("tenure_days")
    purchases = col("purchases")
    # Expected purchases during the idle period, at the customer's historical purchase rate.
    missed_purchases = idle_days * purchases / (tenure_days + 30)
    avg_order_value = col("revenue") / purchases
    features = (
        idle_days,
        tenure_days,
        idle_days + tenure_days,
        purchases,
        "recent_purchases",
        missed_purchases,
        avg_order_value,
    )
    return [log1p(feature) for feature in features]


def assemble_features(df: DataFrame, feature_columns: Sequence[Column]) -> DataFrame:
    """Assemble ``feature_columns`` into the ``features`` vector that Spark ML estimators expect."""
    return df.withColumn("features", array_to_vector(array(*feature_columns)))
