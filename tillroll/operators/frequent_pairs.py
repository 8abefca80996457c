"""Single-pass frequent pair mining using lossy counting, with a bounded error.

As in Manku and Motwani (2002), insignificant counts are never stored. Each basket has an error
allowance: it may skip any pair that accounts for at most ``min_support / 2`` of *its own* pairs.
The allowances sum to at most ``min_support / 2`` of all pairs, so the total is not needed up front,
and a basket of any size emits at most ``2 / min_support`` pairs.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillroll.operators.joins import hot_keys, lookup_join
from tillroll.sources.scratch import materialize

# Up to this many lines, pairing a basket's lines directly is cheaper than aggregating by item first.
MAX_UNAGGREGATED_LINES = 24


def find_frequent_pairs(
    lines: DataFrame, min_support: Fraction, *, sizes_from: DataFrame | None = None
) -> DataFrame:
    """Return pairs ``item_1 < item_2`` with at least ``min_support`` of the total pair frequency.

    ``lines`` contains the ``basket`` and ``item`` of each line. ``frequency`` is never
    overestimated, and is underestimated by at most half the threshold. Pairs below half the
    threshold are never returned. ``sizes_from`` is a cheaper table for detecting oversized baskets,
    and must have at least as many rows per ``basket``.
    """
    bucket_width = math.ceil(2 / min_support)
    oversized_ids = list(hot_keys(sizes_from or lines, "basket"))
    is_oversized = col("basket").isin(oversized_ids)
    baskets = _build_regular_baskets(lines.filter(~is_oversized))
    if oversized_ids:
        baskets = baskets.unionByName(
            _build_oversized_baskets(lines.filter(is_oversized), bucket_width)
        )
    sums = [F.sum(name).alias(name) for name in ("paired", "allowance", "frequency")]
    counts = materialize(
        _generate_candidate_pairs(baskets, bucket_width)
        .groupBy("item_1", "item_2")
        .agg(*sums)
    )
    total_pairs, total_allowance = (
        total or 0 for total in counts.agg(*sums[:2]).collect()[0]
    )
    min_frequency = math.ceil(Fraction(total_pairs) * min_support) - total_allowance
    return counts.filter(col("frequency") >= min_frequency).select(
        "item_1", "item_2", "frequency"
    )


def _build_regular_baskets(lines: DataFrame) -> DataFrame:
    """Collect each basket's ``items``, aggregating baskets above ``MAX_UNAGGREGATED_LINES``.

    Aggregated baskets also get per-item line counts (``lines``) and a total pair count (``paired``).
    """
    should_aggregate = size("items") > MAX_UNAGGREGATED_LINES
    sorted_items = col("in_order")
    positions = sequence(lit(1), size(sorted_items))
    run_ends = F.filter(
        positions, lambda n: ~get(sorted_items, n).eqNullSafe(sorted_items[n - 1])
    )
    run_lengths = transform("ends", lambda end, i: end - zeroifnull(get("ends", i - 1)))
    sum_of_squares = aggregate(
        "lines", lit(0.0), lambda acc, count: acc + count * count
    )
    return (
        lines.groupBy("basket")
        .agg(collect_list("item").alias("items"))
        .withColumn("in_order", when(should_aggregate, sort_array("items")))
        .withColumn("ends", when(should_aggregate, run_ends))
        .withColumn("lines", run_lengths.cast("array<long>"))
        .select(
            coalesce(array_distinct(sorted_items), "items").alias("items"),
            "lines",
            ((size("items") ** 2 - sum_of_squares) / 2).alias("paired"),
        )
    )


def _build_oversized_baskets(lines: DataFrame, bucket_width: int) -> DataFrame:
    """Aggregate baskets too large for one task, pruning items that cannot form a candidate pair.

    The output has the same schema as :func:`_build_regular_baskets`.
    """
    item_counts = materialize(lines.groupBy("basket", "item").count())
    count = col("count").cast("double")
    pair_count = ((F.sum(count) ** 2 - F.sum(count * count)) / 2).alias("paired")
    basket_stats = item_counts.groupBy("basket").agg(
        pair_count, F.max(count).alias("peak")
    )
    return (
        lookup_join(item_counts, basket_stats.filter(col("paired") > 0), "basket")
        .filter(
            (count == col("peak"))
            | (count * col("peak") * bucket_width > col("paired"))
        )
        .groupBy("basket", "paired")
        .agg(collect_list(struct("item", "count")).alias("members"))
        .selectExpr("members.item AS items", "members.count AS lines", "paired")
    )


def _generate_candidate_pairs(baskets: DataFrame, bucket_width: int) -> DataFrame:
    """Emit each basket's pairs above its error allowance, with columns that sum to its totals.

    The more frequent item of such a pair must have a count above the square root of the allowance,
    so only those few items are paired with the rest. An aggregated basket's totals are stored on
    the row that pairs its first item with itself.
    """
    allowance = col("allowance")
    pair_count = col("paired")
    count_i, count_j = (
        coalesce(get("lines", col(index_col)), lit(1)) for index_col in ("i", "j")
    )
    is_ordered_pair = (count_i > count_j) | (
        (count_i == count_j) & (col("first") < col("second"))
    )
    is_totals_row = pair_count.isNotNull() & (col("i") == 0) & (col("j") == 0)
    return (
        baskets.withColumn("allowance", zeroifnull(floor(pair_count / bucket_width)))
        .select("*", posexplode_outer("items").alias("i", "first"))
        .filter((col("i") == 0) | (count_i * count_i > allowance))
        .select("*", posexplode_outer("items").alias("j", "second"))
        .filter(is_totals_row | (is_ordered_pair & (count_i * count_j > allowance)))
        .select(
            least("first", "second").alias("item_1"),
            greatest("first", "second").alias("item_2"),
            when(is_totals_row, pair_count)
            .when(pair_count.isNull(), 1)
            .alias("paired"),
            when(is_totals_row, allowance).alias("allowance"),
            when(~is_totals_row, count_i * count_j).alias("frequency"),
        )
    )
