"""Approximate audience sizes and spend quantiles using mergeable sketches.

Each task aggregates its rows into fixed-size sketches, so only sketches are shuffled and a
skewed country or genre costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    month,
    percentile_approx,
    posexplode,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    year,
)

from tillroll.functions.dates import trunc_to_month
from tillroll.functions.money import cents_to_decimal
from tillroll.operators.pairs import pairs_of
from tillroll.plans.buyers import summarize_invoices, join_customer_details
from tillroll.plans.catalogue import GENRE
from tillroll.plans.sales import get_customer_items
from tillroll.sources.store import Source, open_store

# 2**14 buckets give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000


def approx_monthly_buyers(
    spark: SparkSession, source: Source, *, months: int = 6
) -> DataFrame:
    """Estimate distinct buyers per billing country, by month and over a trailing window."""
    month_index = year("invoice_month") * 12 + month("invoice_month")
    country_window = Window.partitionBy("billing_country").orderBy(month_index)
    trailing_sketch = hll_union_agg("sketch").over(
        country_window.rangeBetween(1 - months, 0)
    )
    return (
        open_store(spark, source)["invoice"]
        .filter(col("invoice_date").isNotNull() & col("customer_id").isNotNull())
        .groupBy(
            "billing_country", trunc_to_month("invoice_date").alias("invoice_month")
        )
        .agg(
            count("*").alias("total_invoices"),
            hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"),
        )
        .withColumn("buyers", hll_sketch_estimate("sketch"))
        .withColumn(f"buyers_{months}m", hll_sketch_estimate(trailing_sketch))
        .drop("sketch")
    )


def approx_spend_quantiles(
    spark: SparkSession,
    source: Source,
    *,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of customer revenue per home country, to set loyalty thresholds."""
    store = open_store(spark, source)
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        join_customer_details(store, summarize_invoices(store["invoice"]))
        .filter(col("revenue").isNotNull())
        .groupBy("country")
        .agg(
            count("*").alias("customers"),
            percentile_approx("revenue", probabilities, _RANK_ACCURACY).alias("levels"),
        )
        .select("country", "customers", posexplode("levels").alias("index", "revenue"))
        .select(
            "country",
            get(lit(list(percentiles)), "index").alias("percentile"),
            "customers",
            cents_to_decimal("revenue").alias("spend"),
        )
    )


def approx_genre_audience_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate, for each pair of genres, how many customers bought either or both.

    One Theta sketch per genre is built from the invoice lines, then the sketches are paired.
    """
    genre_sketches = (
        get_customer_items(open_store(spark, source), GENRE)
        .groupBy(col("genre_id").alias("item"))
        .agg(theta_sketch_agg("customer_id", _SKETCH_BITS).alias("buyers"))
        .agg(collect_list(struct("item", "buyers")).alias("genres"))
    )
    union_size = theta_sketch_estimate(
        theta_union("first.buyers", "second.buyers", _SKETCH_BITS)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("first.buyers", "second.buyers")
    )
    return pairs_of(genre_sketches, "genres", "genres").select(
        col("first.item").alias("genre_1"),
        col("second.item").alias("genre_2"),
        union_size.alias("either_buyers"),
        least(intersection_size, union_size).alias("both_buyers"),
    )
