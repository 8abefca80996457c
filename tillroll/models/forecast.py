"""Revenue forecasts per customer segment that can be summed for budgeting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log2,
    try_divide,
    when,
)

from tillroll.functions.money import MONEY_TYPE
from tillroll.models.history import Scorer, build_customer_histories
from tillroll.models.outputs import save_and_log_summary, save
from tillroll.operators.joins import lookup_join
from tillroll.operators.sets import stack
from tillroll.plans.buyers import is_vip, join_customer_details
from tillroll.plans.profiles import group_by_segment
from tillroll.policy import IDLE_DAYS, VIP_MIN_PURCHASES, VIP_MIN_SPEND
from tillroll.sources.scratch import OutputPath, materialize, resolve_output_folder
from tillroll.sources.store import Source, open_store

# Group size at which the group's own rate and the overall rate are weighted equally.
CREDIBILITY_CUSTOMER_COUNT = 10


def segment_value_forecast(
    spark: SparkSession,
    source: Source,
    *,
    days: int = IDLE_DAYS,
    output: OutputPath = None
) -> DataFrame:
    """Forecast revenue from each segment's buyers over the next ``days``, with a backtest.

    The ``backtest`` forecasts the last ``days`` for held-out customers from their earlier history.
    Writes the result to ``<output>/segments`` and the backtest totals to ``<output>/quality``.
    """
    store = open_store(spark, source)
    folder = resolve_output_folder(spark, output, "segment_forecast")
    histories_df = build_customer_histories(store, days)
    full_histories_df = build_customer_histories(store, days, up_to_now=True)
    period_dfs = {
        "backtest": histories_df.filter("held_out"),
        "forecast": full_histories_df.withColumn(
            "actual_revenue", lit(None).cast(MONEY_TYPE)
        ),
    }
    score = fit_expected_revenue(histories_df.filter(~col("held_out")), days)
    vip_condition = is_vip(
        col("revenue"), col("purchases"), VIP_MIN_SPEND, VIP_MIN_PURCHASES
    )
    customers_df = join_customer_details(store, score(stack("period", period_dfs)))
    customers_df = customers_df.withColumn(
        "loyalty", when(vip_condition, "vip").otherwise("other")
    )

    revenue_columns = ["actual_revenue", "expected_revenue"]
    actual = F.sum("actual_revenue").cast(MONEY_TYPE)
    expected = F.sum("expected_revenue")
    revenue_aggs = actual.alias("actual_revenue"), expected.alias("expected_revenue")
    grouped = group_by_segment(
        store, customers_df, revenue_columns, also=["loyalty"], within=["period"]
    )
    segments_df = save(
        grouped.agg(count("*").alias("customers"), *revenue_aggs), folder, "segments"
    )
    backtest_df = segments_df.filter(
        (col("period") == "backtest") & (col("dimension") == "loyalty")
    )
    relative_error = (try_divide(expected, actual) - 1).alias("relative_error")
    save_and_log_summary(
        backtest_df.agg(*revenue_aggs, relative_error), folder, "quality"
    )
    return segments_df


def fit_expected_revenue(train_df: DataFrame, days: int) -> Scorer:
    """Fit a model for ``expected_revenue``. It predicts the mean, so predictions can be summed.

    Customers are grouped by recency and frequency, and the model estimates each group's revenue
    retention: actual revenue as a fraction of its historical run rate. Applying that fraction to
    each customer's own run rate keeps the forecast valid even for an outlier account.
    """
    account_age_days = col("idle_days") + col("tenure_days")
    run_rate = (col("revenue") + 1) * days / (account_age_days + days)
    retention = greatest(F.sum("actual_revenue") / F.sum(run_rate), lit(0.0))
    overall_retention = train_df.agg(retention).first()[0]
    credibility = count("*") / (count("*") + CREDIBILITY_CUSTOMER_COUNT)
    smoothed_rate = (
        credibility * retention + (1 - credibility) * overall_retention
    ).alias("rate")
    rates_df = materialize(
        train_df.groupBy(_recency_frequency_group()).agg(smoothed_rate)
    )

    def score(df: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            df.select("*", _recency_frequency_group()), rates_df, "group", "left"
        )
        expected = run_rate * coalesce("rate", lit(overall_retention))
        return joined_df.select(*df.columns, expected.alias("expected_revenue"))

    return score


def _recency_frequency_group() -> Column:
    missed_purchases = col("idle_days") * col("purchases") / (col("tenure_days") + 30)
    recency_bucket = floor(2 * log2(1 + missed_purchases))
    frequency_bucket = floor(log2("purchases"))
    return (100 * recency_bucket + least(frequency_bucket, lit(5))).alias("group")
