"""Customer segmentation and purchasing behaviour reports."""

from tillroll.reports.customers.estimates import (
    approx_genre_audience_overlap,
    approx_monthly_buyers,
    approx_spend_quantiles,
)
from tillroll.reports.customers.scoring import rfm_scores

__all__ = [
    "approx_genre_audience_overlap",
    "approx_monthly_buyers",
    "approx_spend_quantiles",
    "rfm_scores",
]
