"""Campaign targeting and response reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lit,
    median,
    zeroifnull,
)

from tillroll.functions.money import to_cents, cents_to_decimal
from tillroll.operators.ranking import add_running_totals
from tillroll.plans.buyers import compute_customer_values, summarize_invoices
from tillroll.plans.campaigns import build_campaign_members
from tillroll.plans.changes import get_latest_ledger_entries
from tillroll.policy import IDLE_DAYS
from tillroll.sources.scratch import materialize
from tillroll.sources.store import Source, open_store


def campaign_followup(spark: SparkSession, source: Source) -> DataFrame:
    """Report post-launch response rate, days to purchase and revenue per campaign and country.

    Audiences match ``campaign_audiences``, and the launch time is that of the latest invoice.
    Later purchases come from the change log, with corrections applied. Customers who are not in
    any audience are reported under the campaign ``none``.
    """
    store = open_store(spark, source)
    # Post-launch invoices can only come from the change log, so skip merging the invoice table.
    latest_changes = get_latest_ledger_entries(store["invoice_feed"])
    post_launch_invoices = latest_changes.filter(
        ~col("voided") & (col("invoice_date") > store.now)
    )
    responses = summarize_invoices(post_launch_invoices).withColumn(
        "days", datediff("first_purchase", store.now)
    )
    return (
        store["store_customer"]
        .join(
            build_campaign_members(store).select("customer_id", "campaign"),
            "customer_id",
            "left",
        )
        .join(responses, "customer_id", "left")
        .fillna({"campaign": "none"})
        .groupBy("campaign", "country")
        .agg(
            count("*").alias("customers"),
            count("days").alias("responders"),
            (count("days") / count("*")).alias("response_share"),
            cents_to_decimal(zeroifnull(F.sum("revenue"))).alias("revenue"),
            # Spark's median keeps one count per distinct value, so the date range bounds its state.
            median("days").alias("median_days"),
        )
    )


def vip_threshold_search(
    spark: SparkSession,
    source: Source,
    *,
    tolerated_churn: float = 0,
    days: int = IDLE_DAYS,
) -> DataFrame:
    """Report the number and churn of buyers at or above each observed spend and purchase count.

    For each measure, the lowest threshold with a churn rate of at most ``tolerated_churn`` is
    flagged as ``recommended``.
    """
    measures = {
        "spend": to_cents("total_spent"),
        "purchases": col("total_purchases") * 100,
    }
    value_counts = materialize(
        compute_customer_values(open_store(spark, source), days)
        .withColumns(measures)
        .unpivot("churned", list(measures), "measure", "value")
        .dropna(subset="value")
        .groupBy("measure", "value")
        .agg(count("*").alias("buyers"), count_if("churned").alias("lost"))
    )
    customer_count, churned_count = (
        col(f"all_{name}") - col(f"{name}_below") for name in ("buyers", "lost")
    )
    thresholds = materialize(
        add_running_totals(
            value_counts, "value", ["measure"], ["buyers", "lost"]
        ).select(
            "measure",
            cents_to_decimal("value").alias("threshold"),
            customer_count.alias("customers"),
            churned_count.alias("churned"),
            (customer_count / col("all_buyers")).alias("customer_share"),
            (churned_count / customer_count).alias("churn_share"),
        )
    )
    candidates = thresholds.filter(col("churn_share") <= tolerated_churn)
    recommended = candidates.groupBy("measure").agg(
        F.min("threshold").alias("threshold")
    )
    recommended = recommended.withColumn("recommended", lit(True))
    return thresholds.join(recommended, ["measure", "threshold"], "left").fillna(
        {"recommended": False}
    )
