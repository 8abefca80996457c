"""Period-over-period changes in customer spending. Null invoice totals are treated as 0."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    datediff,
    inline,
    lag,
    lead,
    lit,
    nullifzero,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from tillroll.functions.money import to_cents, cents_to_decimal
from tillroll.plans.buyers import get_dated_invoices, join_customer_details
from tillroll.plans.profiles import group_by_segment
from tillroll.policy import IDLE_DAYS
from tillroll.sources.scratch import materialize
from tillroll.sources.store import Source, Store, open_store


def spending_decline(
    spark: SparkSession,
    source: Source,
    *,
    days: int = IDLE_DAYS,
    threshold: float = 0.5,
) -> DataFrame:
    """Find active customers who spent much less in the latest period than in the previous one.

    ``threshold`` is the highest ratio of recent to earlier revenue that counts as a decline.
    """
    return (
        _compute_period_revenues(open_store(spark, source), days)
        .filter(_revenue_retention_ratio() <= threshold)
        .select("customer_id", "country", *_build_revenue_decline_columns())
    )


def segment_spending_decline(
    spark: SparkSession,
    source: Source,
    *,
    days: int = IDLE_DAYS,
    threshold: float = 0.5,
) -> DataFrame:
    """Summarize customers who stopped or reduced spending, by country, gender and age band.

    A ``relative_risk`` above 1 means the segment's at-risk share exceeds the overall share.
    """
    at_risk_count = col("stopped") + col("declining")
    dimension_window = Window.partitionBy("dimension")
    overall_share = F.sum(at_risk_count).over(dimension_window) / F.sum(
        "customers"
    ).over(dimension_window)
    store = open_store(spark, source)
    return (
        group_by_segment(
            store, _compute_period_revenues(store, days), ["earlier", "recent"]
        )
        .agg(
            count("*").alias("customers"),
            count_if(col("recent").isNull()).alias("stopped"),
            count_if(_revenue_retention_ratio() <= threshold).alias("declining"),
            F.sum("earlier").alias("earlier"),
            zeroifnull(F.sum("recent")).alias("recent"),
        )
        .select(
            "*",
            *_build_revenue_decline_columns(),
            (at_risk_count / col("customers")).alias("risk_share"),
            try_divide(at_risk_count / col("customers"), overall_share).alias(
                "relative_risk"
            ),
        )
        .drop("earlier", "recent")
    )


def revenue_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Break down the quarter-over-quarter change in revenue by customer movement.

    Each customer is classified as ``new``, ``returning`` (after a gap), ``lapsed``, ``growing``,
    ``shrinking`` or ``steady``. A quarter's movements sum to its total change in revenue.
    """
    store = open_store(spark, source)
    quarter = col("quarter_start")
    quarterly_revenue = materialize(
        get_dated_invoices(store)
        .withColumn("quarter_start", trunc(to_date("invoice_date"), "quarter"))
        .groupBy("customer_id", quarter)
        .agg(F.sum(zeroifnull(to_cents("total"))).alias("now"))
        .join(store["store_customer"], "customer_id", "semi")
    )
    customer_window = Window.partitionBy("customer_id").orderBy(quarter)
    last_active_quarter = lag(quarter).over(customer_window)
    next_quarter = add_months(quarter, 3)
    current_revenue = col("now")
    previous_revenue = col("before")
    movement = (
        when(last_active_quarter.isNull(), "new")
        .when(previous_revenue.isNull(), "returning")
        .when(current_revenue > previous_revenue, "growing")
        .when(current_revenue < previous_revenue, "shrinking")
        .otherwise("steady")
    )
    active_row = struct(quarter, "movement", "before", "now")
    lapsed_row = struct(
        next_quarter.alias("quarter_start"),
        lit("lapsed").alias("movement"),
        current_revenue.alias("before"),
        lit(0).alias("now"),
    )
    previous_total = zeroifnull(F.sum("before"))
    return (
        quarterly_revenue.withColumn(
            "before", lag(current_revenue).over(customer_window)
        )
        .withColumn(
            "before",
            when(add_months(last_active_quarter, 3) == quarter, previous_revenue),
        )
        .withColumn("movement", movement)
        .withColumn(
            "lapses", ~lead(quarter).over(customer_window).eqNullSafe(next_quarter)
        )
        .select(inline(array(active_row, when(col("lapses"), lapsed_row))))
        .filter(quarter <= quarterly_revenue.agg(F.max(quarter)).scalar())
        .groupBy(quarter, "movement")
        .agg(
            count("*").alias("customers"),
            cents_to_decimal(previous_total).alias("previous_revenue"),
            cents_to_decimal(F.sum(current_revenue)).alias("revenue"),
            cents_to_decimal(F.sum(current_revenue) - previous_total).alias(
                "revenue_change"
            ),
        )
    )


def _compute_period_revenues(store: Store, days: int) -> DataFrame:
    """Return customers with positive ``earlier`` revenue; ``recent`` is null if they lapsed."""
    amount_cents = zeroifnull(to_cents("total"))
    start = store.midnight(2 * days - 1)
    period_revenues = (
        store["invoice"]
        .filter(col("invoice_date") >= start)
        .withColumn("is_recent", datediff("invoice_date", start) >= days)
        .groupBy("customer_id")
        .agg(
            F.sum(when(~col("is_recent"), amount_cents)).alias("earlier"),
            F.sum(when(col("is_recent"), amount_cents)).alias("recent"),
        )
    )
    return join_customer_details(store, period_revenues.filter(col("earlier") > 0))


def _revenue_retention_ratio() -> Column:
    return col("recent") / nullifzero("earlier")


def _build_revenue_decline_columns() -> list[Column]:
    revenue_columns = [
        cents_to_decimal(period).alias(f"{period}_revenue")
        for period in ("earlier", "recent")
    ]
    return [*revenue_columns, (1 - _revenue_retention_ratio()).alias("decline")]
