"""Churn, retention and customer lifetime value reports."""

from tillroll.reports.retention.campaigns import campaign_followup, vip_threshold_search
from tillroll.reports.retention.spending import (
    revenue_bridge,
    segment_spending_decline,
    spending_decline,
)

__all__ = [
    "campaign_followup",
    "revenue_bridge",
    "segment_spending_decline",
    "spending_decline",
    "vip_threshold_search",
]
