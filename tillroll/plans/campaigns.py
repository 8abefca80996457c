"""Audience selection for marketing campaigns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from tillroll.functions.text import customer_name
from tillroll.plans.buyers import (
    compute_customer_values,
    is_inactive_over_months,
    summarize_invoices,
    is_vip,
    value_band,
    join_customer_details,
)
from tillroll.policy import (
    CHURN_MONTHS,
    IDLE_DAYS,
    VALUE_BAND_EDGES,
    VIP_MIN_PURCHASES,
    VIP_MIN_SPEND,
)
from tillroll.sources.store import Store


def build_campaign_members(
    store: Store,
    min_spend: float = VIP_MIN_SPEND,
    min_purchases: int = VIP_MIN_PURCHASES,
    edges: tuple[float, float] = VALUE_BAND_EDGES,
    months: int = CHURN_MONTHS,
) -> DataFrame:
    """Return one row per ``campaign`` and eligible customer, with their name and country."""
    vip_condition = is_vip(
        col("total_spent"), col("total_purchases"), min_spend, min_purchases
    )
    campaigns = array(
        when(vip_condition, "vip"), when(value_band(edges) == "mid", "retention")
    )
    contact_columns = ("customer_id", customer_name(), "country")
    value_members = compute_customer_values(store, IDLE_DAYS).select(
        explode(campaigns).alias("campaign"), *contact_columns
    )
    win_back_members = (
        join_customer_details(store, summarize_invoices(store["invoice"]))
        .filter(is_inactive_over_months(store, months))
        .select(lit("win_back").alias("campaign"), *contact_columns)
    )
    return value_members.dropna(subset="campaign").unionByName(win_back_members)
