"""Exact all-pairs Jaccard similarity search over the sets of baskets that contain each item.

The cost of pairing all items in every basket would be dominated by the largest baskets, such as a
shared account that has bought nearly everything, although they say least about similarity. Prefix
filtering avoids them, following Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search"
(2007):

1. Each item needs a known minimum overlap with any match. It can defer one basket fewer than that
   minimum, largest first, and still co-occur with every match in the remaining baskets.
2. Candidate pairs are generated from the remaining baskets only. A pair is pruned if it could not
   reach the threshold even by sharing every deferred basket.
3. The few remaining candidates are verified by looking up their deferred baskets.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, least, zeroifnull

from tillroll.operators.joins import lookup_join
from tillroll.operators.pairs import basket_pairs
from tillroll.sources.scratch import materialize

# Prefix filtering is not worth its cost if the row-weighted mean basket size is at most this.
NARROW_BASKET = 16


@dataclass(frozen=True)
class _OverlapThreshold:
    """Minimum Jaccard similarity (``share``) and number of shared baskets (``count``) for a pair."""

    share: Fraction
    count: int

    def met_by(self, overlap: Column, union_size: Column) -> Column:
        meets_similarity = (
            overlap * self.share.denominator >= union_size * self.share.numerator
        )
        return meets_similarity & (overlap >= self.count)

    def met_in_pair(self, overlap: Column) -> Column:
        """Check the threshold for a pair whose ``sizes`` column is the sum of its basket counts."""
        return self.met_by(overlap, col("sizes") - overlap)


def find_similar_items(
    basket_items: DataFrame, threshold: float, min_shared: int = 1
) -> DataFrame:
    """Return all pairs ``item_1 < item_2`` with enough ``shared`` baskets and Jaccard ``similarity``.

    ``basket_items`` has one row per ``basket`` and ``item``. It is read several times, so it should
    be a stored or materialized table.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the similarity threshold must be above 0 and at most 1")
    min_overlap = _OverlapThreshold(Fraction(str(threshold)), min_shared)
    basket_items = basket_items.select("basket", "item")
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("breadth"))
    weighted_mean_size = basket_sizes.agg(
        F.sum(col("breadth") ** 2) / F.sum("breadth")
    ).first()[0]
    if weighted_mean_size is None or weighted_mean_size <= NARROW_BASKET:
        item_counts = basket_items.groupBy("item").agg(F.count("*").alias("size"))
        pairs = _count_cooccurrences(
            lookup_join(basket_items, item_counts, "item"),
            min_overlap,
            sizes_from=basket_items,
        )
        pairs = pairs.withColumnRenamed("seen", "shared")
    else:
        pairs = _compute_pair_overlaps(
            _add_basket_size_cutoffs(basket_items, basket_sizes, min_overlap),
            min_overlap,
        )
    return pairs.filter(min_overlap.met_in_pair(col("shared"))).select(
        least("item", "partner").alias("item_1"),
        greatest("item", "partner").alias("item_2"),
        "shared",
        (col("shared") / (col("sizes") - col("shared"))).alias("similarity"),
    )


def _count_cooccurrences(
    basket_items: DataFrame,
    min_overlap: _OverlapThreshold,
    *extra_cols: str,
    sizes_from: DataFrame | None = None
) -> DataFrame:
    """Count the baskets (``seen``) shared by each ``item`` and ``partner`` of comparable size.

    ``item`` is the side of the pair whose columns sort first, and ``extra_cols`` come from that side.
    """
    left = least("first", "second")
    right = greatest("first", "second")
    return (
        basket_pairs(basket_items, sizes_from=sizes_from)
        .withColumn("sizes", col("first.size") + col("second.size"))
        .filter(min_overlap.met_in_pair(least("first.size", "second.size")))
        .groupBy(
            *[left[name].alias(name) for name in ("item", *extra_cols)],
            right["item"].alias("partner"),
            "sizes",
        )
        .agg(F.count("*").alias("seen"))
    )


def _compute_pair_overlaps(
    basket_items: DataFrame, min_overlap: _OverlapThreshold
) -> DataFrame:
    # Every shared basket up to the lower of a pair's two cutoffs is counted. Any others were
    # deferred by the item with that cutoff, so the cutoff determines which side becomes ``item``.
    in_prefix = col("breadth") <= col("cutoff")
    prefix_rows = basket_items.filter(in_prefix).select(
        "basket", "cutoff", "aside", "item", "size"
    )
    overlap_upper_bound = col("seen") + col("aside")
    candidates = materialize(
        _count_cooccurrences(prefix_rows, min_overlap, "aside").filter(
            min_overlap.met_in_pair(overlap_upper_bound)
        )
    )

    deferred_rows = basket_items.filter(~in_prefix).select("item", "basket")
    deferred_overlaps = (
        lookup_join(deferred_rows, candidates.select("item", "partner"), "item")
        .join(
            basket_items.select("basket", col("item").alias("partner")),
            ["basket", "partner"],
        )
        .groupBy("item", "partner")
        .agg(F.count("*").alias("unseen"))
    )
    overlap = col("seen") + zeroifnull("unseen")
    return candidates.join(deferred_overlaps, ["item", "partner"], "left").withColumn(
        "shared", overlap
    )


def _add_basket_size_cutoffs(
    basket_items: DataFrame, basket_sizes: DataFrame, min_overlap: _OverlapThreshold
) -> DataFrame:
    """Add the basket size (``breadth``) and each item's ``size``, ``cutoff`` and ``aside`` count.

    ``size`` is the item's number of baskets, and ``aside`` is how many of them are deferred for
    being larger than its cutoff. The cutoff is derived from counts per basket size, so a best
    seller's baskets are never sorted in one task. Items in too few baskets to qualify are dropped.
    """
    with_basket_size = lookup_join(basket_items, basket_sizes, "basket")
    item_window = Window.partitionBy("item")
    cutoffs = (
        with_basket_size.groupBy("item", "breadth")
        .count()
        .withColumn("size", F.sum("count").over(item_window))
        .withColumn(
            "this_broad", F.sum("count").over(item_window.orderBy(desc("breadth")))
        )
        .filter(min_overlap.met_by(col("this_broad"), col("size")))
        .groupBy("item", "size")
        .agg(
            F.max("breadth").alias("cutoff"),
            F.min(col("this_broad") - col("count")).alias("aside"),
        )
    )
    return materialize(
        lookup_join(
            with_basket_size, materialize(cutoffs), "item", keys_from=basket_items
        )
    )
