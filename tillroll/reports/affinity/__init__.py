"""Market basket analysis and co-purchase reports."""

from tillroll.reports.affinity.artists import artist_affinity_groups, artist_centrality
from tillroll.reports.affinity.bundles import frequent_genre_sets, genre_bundle_rules

__all__ = [
    "artist_affinity_groups",
    "artist_centrality",
    "frequent_genre_sets",
    "genre_bundle_rules",
]
