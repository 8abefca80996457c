"""Reports on the artist co-purchase graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count

from tillroll.operators.bulk import edges_and_bulk
from tillroll.operators.graph import connected_components, pagerank
from tillroll.operators.joins import lookup_join
from tillroll.operators.similarity import find_similar_items
from tillroll.plans.baskets import basket_members
from tillroll.plans.catalogue import ARTIST
from tillroll.sources.scratch import materialize
from tillroll.sources.store import Source, open_store


def artist_affinity_groups(
    spark: SparkSession, source: Source, *, threshold: float = 0.05, min_shared: int = 3
) -> DataFrame:
    """Cluster artists for joint promotions, identifying each group by its lowest artist id.

    Two artists are linked if their shared invoice count meets ``min_shared`` and their Jaccard
    similarity meets ``threshold``. Each group is a connected component; an artist with sales but
    no links forms a singleton group.
    """
    basket_items = materialize(
        basket_members(open_store(spark, source), ARTIST).drop("lines")
    )
    components = connected_components(
        find_similar_items(basket_items, threshold, min_shared)
    )
    artist_groups = materialize(
        basket_items.select(col("item").alias("node"))
        .distinct()
        .join(components, "node", "left")
        .select(
            col("node").alias("artist_id"), coalesce("root", "node").alias("group_id")
        )
    )
    group_sizes = artist_groups.groupBy("group_id").agg(count("*").alias("group_size"))
    return lookup_join(artist_groups, group_sizes, "group_id").select(
        "artist_id", "group_id", "group_size"
    )


def artist_centrality(
    spark: SparkSession,
    source: Source,
    *,
    damping: float = 0.85,
    tolerance: float = 0.001
) -> DataFrame:
    """Compute artist PageRank, weighted by shared invoices, to find cross-selling anchors."""
    basket_items = materialize(
        basket_members(open_store(spark, source), ARTIST).drop("lines")
    )
    edges, bulk_baskets = edges_and_bulk(basket_items)
    return pagerank(edges, damping, tolerance, bulk_baskets).withColumnRenamed(
        "node", "artist_id"
    )
