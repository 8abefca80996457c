"""Popularity baseline that recommends the items owned by the most customers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
)

from tillroll.operators.joins import lookup_join
from tillroll.operators.neighbours import best_offers
from tillroll.operators.ranking import compute_value_ranks
from tillroll.sources.scratch import materialize

# Equally popular items are hashed into this many buckets, which are ranked separately.
_TIE_BUCKETS = 1024
# Each customer's range of candidate ranks is split into blocks of this size.
_RANK_BLOCK_SIZE = 1024
# Nearly every customer has enough unowned items in this many top ranks. Does not affect results.
HEAD_PLACES = 64


def recommend_popular_items(owned: DataFrame, k: int) -> DataFrame:
    """Return up to ``k`` of the most popular items that each customer does not own.

    ``owned`` has one row per ``customer_id`` and ``item``. For a customer who owns ``n`` items, the
    top ``n + k`` include at least ``k`` unowned ones, so no other candidates are considered. The
    ``score`` is negative and increases with the number of buyers.
    """
    ranking = _chart(owned)
    candidates = lookup_join(
        _places_up_to(_compute_search_depths(owned, ranking, k)), ranking, "place"
    ).drop("place")
    return best_offers(candidates.join(owned, ["customer_id", "item"], "anti"), k)


def _compute_search_depths(owned: DataFrame, ranking: DataFrame, k: int) -> DataFrame:
    """Compute how many top-ranked items must be searched for each customer.

    If a customer owns ``m`` of the top ``HEAD_PLACES`` items and ``m + k`` is within that range,
    the top ``m + k`` include at least ``k`` unowned items. The search can then stop at the last
    item tied with rank ``m + k``.
    """
    last_rank_by_score = ranking.groupBy("score").agg(F.max("place").alias("last_tied"))
    top_items = materialize(
        ranking.filter(col("place") <= HEAD_PLACES).join(last_rank_by_score, "score")
    )
    counts = materialize(
        lookup_join(owned, top_items.select("item", "place"), "item", "left")
        .groupBy("customer_id")
        .agg((count("*") + k).alias("depth"), (count("place") + k).alias("place"))
    )
    bounds = lookup_join(
        counts, top_items.select("place", "last_tied"), "place", "left"
    )
    return bounds.select("customer_id", least("depth", "last_tied").alias("depth"))


def _chart(owned: DataFrame) -> DataFrame:
    """Rank all items from 1 by descending popularity, without a single-partition sort."""
    sort_key = pmod(F.hash("item"), _TIE_BUCKETS) - col("count") * _TIE_BUCKETS
    items = materialize(owned.groupBy("item").count().withColumn("order", sort_key))
    rank = col("below") + row_number().over(Window.partitionBy("order").orderBy("item"))
    return materialize(
        items.join(compute_value_ranks(items, "order"), "order").select(
            "item", rank.alias("place"), (-1 / col("count")).alias("score")
        )
    )


def _places_up_to(depths: DataFrame) -> DataFrame:
    """Explode each customer into ranks 1 to ``depth``, splitting large ranges across tasks."""
    block_end = least("depth", col("first") + _RANK_BLOCK_SIZE - 1)
    return (
        depths.withColumn(
            "first", explode(sequence(lit(1), "depth", lit(_RANK_BLOCK_SIZE)))
        )
        .repartition("customer_id", "first")
        .select("customer_id", explode(sequence("first", block_end)).alias("place"))
    )
