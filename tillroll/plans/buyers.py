"""Customer-level aggregations and churn rules.

Invoices are always aggregated per customer before being joined to the customer table, so a hot
key, such as a shared account with a third of all invoices, is a single row in that join.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, datediff, lit, when

from tillroll.functions.dates import full_months_between, subtract_months
from tillroll.functions.money import (
    MONEY_TYPE,
    to_cents,
    cents_to_decimal,
    percent,
    safe_divide,
)
from tillroll.plans.sales import line_totals
from tillroll.sources.store import Store

Grain = Literal["line", "invoice"]


def days_since(store: Store, timestamp: Column | str) -> Column:
    """Return the calendar days from ``timestamp`` to the reference time, ``store.now``."""
    return datediff(store.now, timestamp).cast("long")


def is_inactive_over_days(store: Store, days: int) -> Column:
    """Check whether ``last_purchase`` is over ``days`` calendar days ago; false if null."""
    return coalesce(days_since(store, "last_purchase") > days, lit(False))


def is_inactive_over_months(store: Store, months: int) -> Column:
    """Check whether ``last_purchase`` is over ``months`` calendar months ago; false if null."""
    cutoff = subtract_months(store.now, months)
    return coalesce(col("last_purchase") < cutoff, lit(False))


def churn_status(is_churned: Column) -> Column:
    return when(is_churned, "churned").otherwise("active")


def build_churn_aggregates() -> list[Column]:
    """Return aggregate expressions for customer count, churned count and churn rate in percent."""
    return [
        count("*").alias("customers"),
        count_if("churned").alias("churned"),
        percent(count_if("churned"), count("*")).alias("churn_rate_percent"),
    ]


def is_vip(
    spend: Column, purchases: Column, min_spend: float, min_purchases: int
) -> Column:
    """Check whether either VIP threshold is met. A null value never meets its threshold."""
    return coalesce((spend >= min_spend) | (purchases >= min_purchases), lit(False))


def value_band(edges: tuple[float, float]) -> Column:
    """Bucket ``estimated_ltv`` into low, mid or high; ``edges`` are the mid and high minimums."""
    ltv = col("estimated_ltv")
    mid_threshold, high_threshold = edges
    return (
        when(ltv.isNull(), "unknown")
        .when(ltv < mid_threshold, "low")
        .when(ltv < high_threshold, "mid")
        .otherwise("high")
    )


def get_dated_invoices(store: Store) -> DataFrame:
    return store["invoice"].filter(col("invoice_date").isNotNull())


def join_customer_details(store: Store, customer_totals: DataFrame) -> DataFrame:
    """Join customer attributes to per-customer aggregates, dropping unmatched customer ids."""
    return customer_totals.join(store["store_customer"], "customer_id")


def summarize_invoices(invoices: DataFrame) -> DataFrame:
    """Aggregate invoice counts, revenue in cents and first and last purchase per customer id."""
    return invoices.groupBy("customer_id").agg(
        count("*").alias("purchases"),
        count("total").alias("priced_purchases"),
        F.sum(to_cents("total")).alias("revenue"),
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
    )


def summarize_baskets(store: Store, grain: Grain) -> DataFrame:
    """Aggregate purchases, revenue in cents, track lines and units per customer id with lines.

    At ``invoice`` grain, each invoice with lines is counted once. At ``line`` grain, the invoice
    and its full total are counted once per line, matching the fan-out of a plain join of the two
    tables. ``first_purchase`` also includes invoices without lines.
    """
    weight = {"line": col("lines"), "invoice": when(col("lines") > 0, 1)}[grain]
    return (
        store["invoice"]
        .filter(col("customer_id").isNotNull())
        .join(line_totals(store), "invoice_id", "left")
        .groupBy("customer_id")
        .agg(
            F.min("invoice_date").alias("first_purchase"),
            F.sum(weight).alias("purchases"),
            F.sum(when(col("total").isNotNull(), weight)).alias("priced_purchases"),
            F.sum(to_cents("total") * weight).alias("revenue"),
            F.sum("track_lines").alias("track_lines"),
            F.sum("units").alias("units"),
        )
        .filter(col("purchases").isNotNull())
    )


def compute_customer_values(store: Store, idle_days: int) -> DataFrame:
    """Compute sales, tenure, estimated lifetime value (LTV) and churn per known customer.

    Only invoices with lines are included.
    """
    customer_totals = (
        store["invoice"]
        .join(line_totals(store), "invoice_id")
        .groupBy("customer_id")
        .agg(
            F.min("invoice_date").alias("first_purchase"),
            F.max("invoice_date").alias("last_purchase"),
            count("*").alias("total_purchases"),
            cents_to_decimal(F.sum("sales")).alias("total_spent"),
        )
    )
    monthly_value = col("avg_order_value") * col("purchase_frequency")
    return (
        join_customer_details(store, customer_totals)
        .withColumn(
            "tenure_months",
            full_months_between(col("first_purchase"), col("last_purchase")),
        )
        .withColumn("avg_order_value", safe_divide("total_spent", "total_purchases"))
        .withColumn(
            "purchase_frequency", safe_divide("total_purchases", "tenure_months")
        )
        .withColumn(
            "estimated_ltv", (monthly_value * col("tenure_months")).cast(MONEY_TYPE)
        )
        .withColumn("churned", is_inactive_over_days(store, idle_days))
    )
