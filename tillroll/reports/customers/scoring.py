"""Recency, frequency and monetary (RFM) scores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, zeroifnull

from tillroll.functions.money import cents_to_decimal
from tillroll.operators.ranking import compute_value_ranks
from tillroll.plans.buyers import (
    get_dated_invoices,
    days_since,
    summarize_invoices,
    join_customer_details,
)
from tillroll.sources.scratch import materialize
from tillroll.sources.store import Source, open_store


def rfm_scores(spark: SparkSession, source: Source, *, levels: int = 5) -> DataFrame:
    """Score each buyer from 1 to ``levels`` on recency, frequency and monetary value.

    A score is the buyer's quantile bucket, based on how many buyers rank strictly lower, so ties
    get the same score. To avoid a global sort of buyers, exact score boundaries are computed from
    counts per value, and each buyer is compared with those few boundaries.
    """
    store = open_store(spark, source)
    buyers = materialize(
        join_customer_details(
            store, summarize_invoices(get_dated_invoices(store))
        ).select(
            "customer_id",
            days_since(store, "last_purchase").alias("idle_days"),
            "purchases",
            zeroifnull("revenue").alias("revenue"),
        )
    )
    metrics = {
        "recency_score": -col("idle_days"),
        "frequency_score": col("purchases"),
        "monetary_score": col("revenue"),
    }
    boundaries = _compute_score_boundaries(buyers, metrics, levels)
    scores = {
        name: sum(
            ((metric > boundary).cast("int") for boundary in boundaries[name]), lit(1)
        )
        for name, metric in metrics.items()
    }
    return buyers.withColumns(scores).withColumn("revenue", cents_to_decimal("revenue"))


def _compute_score_boundaries(
    buyers: DataFrame, metrics: dict[str, Column], levels: int
) -> dict[str, list[int]]:
    """Return the ``levels - 1`` boundaries per metric. Each one exceeded adds 1 to the score."""
    metric_values = buyers.withColumns(metrics).unpivot(
        [], list(metrics), "merit", "value"
    )
    scaled_target_rank = col("step") * col("among")
    boundary_rows = (
        compute_value_ranks(metric_values, "value", ["merit"])
        .withColumn("step", explode(lit(list(range(1, levels))).cast("array<int>")))
        .filter(col("below") * levels < scaled_target_rank)
        .filter((col("below") + col("at")) * levels >= scaled_target_rank)
        .collect()
    )
    return {
        name: [row.value for row in boundary_rows if row.merit == name]
        for name in metrics
    }
