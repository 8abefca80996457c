"""Association rules and frequent itemsets for genre bundles.

A basket is the set of genres on one invoice, excluding ids missing from the genre table.
"""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    size,
    sort_array,
    struct,
    transform,
)

from tillroll.operators.joins import get_shuffle_partitions
from tillroll.operators.pairs import both_directions, pairs_of
from tillroll.plans.baskets import basket_lines
from tillroll.plans.catalogue import GENRE
from tillroll.plans.sales import map_lines_to_items
from tillroll.sources.scratch import materialize
from tillroll.sources.store import Source, Store, open_store


def genre_bundle_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Compute support, confidence and lift for genre-pair association rules in both directions.

    A lift above 1 means the two genres co-occur more often than expected by chance. Identical
    baskets are counted first, so each genre combination is expanded into pairs only once.
    """
    basket_counts = materialize(
        _build_genre_baskets(open_store(spark, source)).groupBy("genres").count()
    )
    total_baskets = basket_counts.agg(F.sum("count")).scalar()
    genre_counts = (
        basket_counts.withColumn("genre", explode("genres"))
        .groupBy("genre")
        .sum("count")
    )
    weighted_items = transform(
        "genres", lambda genre: struct(genre.alias("item"), "count")
    )
    pair_counts = (
        pairs_of(
            basket_counts.withColumn("members", weighted_items), "members", "members"
        )
        .groupBy(col("first.item").alias("item_1"), col("second.item").alias("item_2"))
        .agg(F.sum("first.count").alias("shared_baskets"))
    )
    confidence = col("shared_baskets") / col("with_first")
    return (
        both_directions(pair_counts, "genre_id", "with_genre_id")
        .join(genre_counts.toDF("genre_id", "with_first"), "genre_id")
        .join(genre_counts.toDF("with_genre_id", "with_second"), "with_genre_id")
        .select(
            "genre_id",
            "with_genre_id",
            "shared_baskets",
            (col("shared_baskets") / total_baskets).alias("support"),
            confidence.alias("confidence"),
            (confidence * total_baskets / col("with_second")).alias("lift"),
        )
    )


def frequent_genre_sets(
    spark: SparkSession,
    source: Source,
    *,
    min_support: float = 0.005,
    min_baskets: int = 5
) -> DataFrame:
    """Find itemsets of two or more genres that meet both ``min_support`` and ``min_baskets``."""
    baskets = materialize(_build_genre_baskets(open_store(spark, source)))
    total_baskets = baskets.count()
    min_count = max(
        min_baskets, math.ceil(total_baskets * Fraction(str(min_support))), 1
    )
    # FPGrowth rounds minSupport up to a count. Subtract 0.5 so float error cannot overshoot it.
    fp_growth = FPGrowth(
        itemsCol="genres",
        minSupport=min(1.0, (min_count - 0.5) / max(total_baskets, 1)),
        numPartitions=get_shuffle_partitions(baskets),
    )
    return (
        fp_growth.fit(baskets)
        .freqItemsets.filter((size("items") > 1) & (col("freq") >= min_count))
        .select(
            sort_array("items").alias("genre_ids"),
            size("items").alias("set_size"),
            col("freq").alias("baskets"),
            (col("freq") / max(total_baskets, 1)).alias("support"),
        )
    )


def _build_genre_baskets(store: Store) -> DataFrame:
    """Return one sorted array of genre ids per basket, bounded by the size of the genre table."""
    genres = sort_array(collect_set("genre_id")).alias("genres")
    lines = map_lines_to_items(store, basket_lines(store["invoice_line"]), GENRE)
    return lines.groupBy("basket").agg(genres).drop("basket")
