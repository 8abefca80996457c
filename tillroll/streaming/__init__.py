"""Structured Streaming jobs that incrementally update stored tables.

Late data is never dropped, so there are no watermarks. Unbounded state is kept in stored tables
rather than on the executors. Each table commits the batch id together with its rows, which makes
replays idempotent. When a batch updates several tables, those that the update is computed from
are committed last, so a replay reads their pre-batch state.
"""

from tillroll.streaming.baskets import stream_genre_pairs
from tillroll.streaming.charts import stream_weekly_top_tracks
from tillroll.streaming.customers import (
    stream_activity_spells,
    stream_customer_status,
    stream_vip_alerts,
)
from tillroll.streaming.revenue import (
    stream_daily_revenue,
    stream_feed_ingest,
    stream_net_revenue,
)

__all__ = [
    "stream_activity_spells",
    "stream_customer_status",
    "stream_daily_revenue",
    "stream_feed_ingest",
    "stream_genre_pairs",
    "stream_net_revenue",
    "stream_vip_alerts",
    "stream_weekly_top_tracks",
]
