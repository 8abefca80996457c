"""Machine learning jobs. Each saves its output with a short summary report, and logs the report."""

from tillroll.models.churn import churn_drivers, churn_prediction
from tillroll.models.forecast import segment_value_forecast
from tillroll.models.recommendations import artist_recommendations
from tillroll.models.taste import taste_segments
from tillroll.models.value import customer_outlook, future_value_prediction

__all__ = [
    "artist_recommendations",
    "churn_drivers",
    "churn_prediction",
    "customer_outlook",
    "future_value_prediction",
    "segment_value_forecast",
    "taste_segments",
]
