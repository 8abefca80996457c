"""Streaming genre co-occurrence counts from invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillroll.operators.joins import lookup_join
from tillroll.operators.merging import accumulate_by
from tillroll.operators.pairs import basket_pairs
from tillroll.operators.shuffles import repartition_if_large
from tillroll.plans.baskets import as_members, basket_lines
from tillroll.plans.catalogue import GENRE, count_distinct_genres
from tillroll.sources.folders import Folder
from tillroll.sources.scratch import OutputPath, resolve_output_folder, scratch_tables
from tillroll.sources.store import open_store
from tillroll.sources.stored_table import StoredTable
from tillroll.streaming.runner import CATCH_UP, Pace, read_stream, run_stream


def stream_genre_pairs(
    spark: SparkSession,
    source: Folder,
    *,
    output: OutputPath = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Incrementally update the ``genre_pairs`` frequencies in ``<output>/pairs``.

    ``<output>/baskets`` stores the line counts per invoice and genre seen so far, so a late line
    is still paired with the earlier lines of its invoice, regardless of the delay.
    """
    folder = resolve_output_folder(spark, output, "genre_pairs")
    baskets_table = StoredTable(
        spark,
        f"{folder}/baskets",
        "basket bigint, item bigint, lines bigint",
        bucket_by="basket",
    )
    pairs_table = StoredTable(
        spark, f"{folder}/pairs", "genre_1 bigint, genre_2 bigint, frequency bigint"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = open_store(spark, source)
        with scratch_tables(spark) as checkpoint:
            new_df = checkpoint(as_members(store, batch_df, GENRE, listed=False))
            candidates_df = baskets_table.read(baskets_table.partitions_of(new_df))
            existing_df = checkpoint(
                lookup_join(
                    candidates_df, new_df.select("basket").distinct(), "basket", "semi"
                )
            )
            increments_df = _compute_pair_increments(
                existing_df, new_df, count_distinct_genres(store)
            )
            pairs_table.merge(
                increments_df, accumulate_by("genre_1", "genre_2"), step=batch_id
            )
            baskets_table.append(new_df, step=batch_id)

    lines_df = basket_lines(read_stream(spark, source, "invoice_line", pace))
    run_stream(lines_df, process_batch, folder, pace)
    return pairs_table.read()


def _compute_pair_increments(
    existing_df: DataFrame, new_df: DataFrame, num_genres: int
) -> DataFrame:
    """Compute each pair's frequency increase from adding ``new_df`` lines to existing baskets."""
    lines_df = existing_df.withColumn("before", col("lines")).unionByName(
        new_df.withColumn("before", lit(0))
    )
    grouped = repartition_if_large(lines_df, "basket").groupBy("basket", "item")
    item_counts_df = grouped.agg(
        F.sum("before").alias("before"), F.sum("lines").alias("after")
    )
    first, second = col("first"), col("second")
    increment = first["after"] * second["after"] - first["before"] * second["before"]
    return (
        basket_pairs(item_counts_df, max_items=num_genres)
        .groupBy(first["item"].alias("genre_1"), second["item"].alias("genre_2"))
        .agg(F.sum(increment).alias("frequency"))
    )
