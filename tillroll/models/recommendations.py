"""Artist recommendations using item-based collaborative filtering.

The model counts which artists co-occur with each invoice's main artist, and recommends the nearest
neighbours of a customer's most purchased artists, excluding any already bought. Training is linear
in the number of order lines, and no customer is ever scored against all artists.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    sqrt,
)

from tillroll.models.outputs import save_and_log_summary, save
from tillroll.operators.joins import lookup_join
from tillroll.operators.neighbours import best_offers, nearest_neighbours, score_unowned
from tillroll.operators.pairs import both_directions
from tillroll.operators.popularity import recommend_popular_items
from tillroll.operators.ranking import first_per_group
from tillroll.operators.sets import stack
from tillroll.operators.shuffles import repartition_if_large
from tillroll.plans.baskets import invoice_members
from tillroll.plans.buyers import get_dated_invoices, days_since
from tillroll.plans.catalogue import ARTIST
from tillroll.policy import IDLE_DAYS
from tillroll.sources.scratch import OutputPath, materialize, resolve_output_folder
from tillroll.sources.store import Source, Store, open_store

# Smoothing term added to each artist's invoice total, to down-weight rarely purchased artists.
_PRIOR_INVOICES = 5.0


def artist_recommendations(
    spark: SparkSession,
    source: Source,
    *,
    k: int = 5,
    neighbours: int = 10,
    days: int = IDLE_DAYS,
    output: OutputPath = None,
) -> DataFrame:
    """Recommend ``k`` new artists to each customer, training on all but the last ``days``.

    If the model has too few candidates, it falls back to the most popular artists, with negative
    scores. Writes recommendations to ``<output>/offers``. ``<output>/quality`` counts the customers
    who later bought a recommended artist, for both the model and a popularity baseline.
    """
    folder = resolve_output_folder(spark, output, "artist_recommendations")
    purchases_df = materialize(_get_artist_purchases(open_store(spark, source), days))
    train_df = purchases_df.filter(~col("later"))
    grouped = repartition_if_large(train_df, "customer_id", "item").groupBy(
        "customer_id", "item"
    )
    interactions_df = materialize(grouped.agg(sqrt(count("*")).alias("interest")))
    neighbours_df = _find_artist_neighbours(train_df, neighbours)
    personalised_df = best_offers(
        score_unowned(interactions_df, neighbours_df, divide_by="total"), k
    )
    popular_df = materialize(recommend_popular_items(interactions_df, k))

    candidates = personalised_df.unionByName(popular_df).groupBy("customer_id", "item")
    offers_df = best_offers(candidates.agg(F.max("score").alias("score")), k)
    offers_df = save(offers_df.withColumnRenamed("item", "artist_id"), folder, "offers")
    model_offers_df = offers_df.withColumnRenamed("artist_id", "item")
    save_and_log_summary(
        _hits(
            purchases_df.filter("later"), model=model_offers_df, most_popular=popular_df
        ),
        folder,
        "quality",
    )
    return offers_df


def _get_artist_purchases(store: Store, days: int) -> DataFrame:
    """Return one row per invoice and artist, for dated invoices of known customers."""
    in_test_period = (days_since(store, "invoice_date") <= days).alias("later")
    invoices_df = get_dated_invoices(store).select(
        "invoice_id", "customer_id", in_test_period
    )
    valid_invoices_df = lookup_join(
        invoices_df,
        store["store_customer"].select("customer_id"),
        "customer_id",
        "semi",
    )
    return invoice_members(store, ARTIST, valid_invoices_df)


def _find_artist_neighbours(purchases_df: DataFrame, k: int) -> DataFrame:
    """Find each artist's nearest neighbours by co-occurrence, and their smoothed ``total`` weight.

    Each invoice adds an edge from its main artist (the one with the most lines) to every other
    artist on it.
    """
    main_artist_df = first_per_group(
        purchases_df, ["basket"], [desc("lines"), F.hash("basket", "item"), "item"]
    )
    main_artist_df = materialize(
        main_artist_df.select("basket", col("item").alias("main"))
    )
    edge_key = least("item", "main").alias("item_1"), greatest("item", "main").alias(
        "item_2"
    )
    edges_df = (
        lookup_join(purchases_df.select("basket", "item"), main_artist_df, "basket")
        .filter(col("item") != col("main"))
        .groupBy(*edge_key)
        .agg(count("*").alias("weight"))
    )
    total_weight = aggregate(
        "neighbours.weight", lit(_PRIOR_INVOICES), lambda acc, x: acc + x
    )
    neighbours_df = nearest_neighbours(
        both_directions(edges_df, "item", "neighbour"), k
    )
    return neighbours_df.withColumn("total", total_weight)


def _hits(test_df: DataFrame, **offers_by_method: DataFrame) -> DataFrame:
    """Return one row counting, for each method, the customers who bought a recommended artist."""
    join_keys = ["customer_id", "item"]
    offers_df = stack(
        "method", {name: df.select(join_keys) for name, df in offers_by_method.items()}
    )
    hits_df = offers_df.join(test_df.select(join_keys).distinct(), join_keys).select(
        "method", "customer_id"
    )
    hit_counts = [
        count_if(col("method") == name).alias(f"{name}_hits")
        for name in offers_by_method
    ]
    return hits_df.distinct().agg(*hit_counts)
