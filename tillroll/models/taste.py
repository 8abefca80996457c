"""Customer segmentation by genre preference."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    arrays_zip,
    col,
    collect_list,
    explode,
    from_json,
    greatest,
    inline,
    lit,
    map_from_arrays,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import StructType

from tillroll.concurrency import map_concurrently
from tillroll.models.outputs import save_and_log_summary, save
from tillroll.operators.joins import lookup_join
from tillroll.plans.catalogue import GENRE
from tillroll.plans.sales import get_customer_items
from tillroll.sources.scratch import OutputPath, materialize, resolve_output_folder
from tillroll.sources.store import Source, open_store

_SPARSE_VECTOR_TYPE = 0


def taste_segments(
    spark: SparkSession,
    source: Source,
    *,
    k: int = 6,
    starts: int = 3,
    output: OutputPath = None
) -> DataFrame:
    """Cluster customers with k-means by the share of their order lines in each genre.

    K-means can converge to a poor local optimum, so the lowest-cost of ``starts`` runs is kept.
    ``distance`` is the Euclidean distance from a customer to their segment's centroid. Writes the
    result to ``<output>/customers``, and segment sizes and genre shares to ``<output>/segments``.
    """
    store = open_store(spark, source)
    folder = resolve_output_folder(spark, output, "taste_segments")
    genre_counts_df = (
        get_customer_items(store, GENRE).groupBy("customer_id", "genre_id").count()
    )
    genre_counts_df = materialize(
        genre_counts_df.join(store["store_customer"], "customer_id", "semi")
    )
    genre_index = (row_number().over(Window.orderBy("genre_id")) - 1).alias("index")
    genres_df = materialize(
        genre_counts_df.select("genre_id").distinct().select("genre_id", genre_index)
    )

    assignments_df = _assign_segments(
        materialize(_build_taste_vectors(genre_counts_df, genres_df)), k, starts
    )
    segments_df = materialize(_summarise_segments(assignments_df, genres_df, k))
    genre_shares = map_from_arrays("mean.genre_id", "mean.share").alias("genre_shares")
    save_and_log_summary(
        segments_df.select("segment", "customers", genre_shares), folder, "segments"
    )

    centroid = col("mean.share")
    centroids_df = segments_df.select(
        "segment",
        centroid.alias("mean"),
        _sum_of_squares(centroid).alias("norm"),
        size(array_remove(centroid, 0.0)).alias("genres"),
    )
    customers_df = lookup_join(assignments_df, centroids_df, "segment").select(
        "customer_id",
        "line_count",
        "segment",
        _distance_to_centroid().alias("distance"),
    )
    return save(customers_df, folder, "customers")


def _build_taste_vectors(genre_counts_df: DataFrame, genres_df: DataFrame) -> DataFrame:
    """Build each customer's genre ``indices``, ``shares`` and sparse ``features`` vector."""
    vector_struct = struct(
        lit(_SPARSE_VECTOR_TYPE).alias("type"),
        lit(genres_df.count()).alias("size"),
        "indices",
        col("shares").alias("values"),
    )
    # A JSON round trip is the only way to build a sparse vector without leaving the JVM.
    vector_json = to_json(struct(vector_struct.alias("features")))
    features = from_json(vector_json, StructType().add("features", VectorUDT()))[
        "features"
    ]
    counts = sort_array(collect_list(struct("index", "count"))).alias("counts")
    shares = transform("counts.count", lambda count: count / col("line_count"))
    return (
        lookup_join(genre_counts_df, genres_df, "genre_id")
        .groupBy("customer_id")
        .agg(F.sum("count").alias("line_count"), counts)
        .withColumns({"indices": col("counts.index"), "shares": shares})
        .select(
            "customer_id", "line_count", "indices", "shares", features.alias("features")
        )
    )


def _summarise_segments(
    assignments_df: DataFrame, genres_df: DataFrame, k: int
) -> DataFrame:
    """Compute each segment's ``customers`` count and ``mean`` share per genre, in index order."""
    exploded_df = assignments_df.select(
        "segment", inline(arrays_zip("indices", "shares"))
    )
    share_sums = exploded_df.groupBy("segment", col("indices").alias("index"))
    share_sums = share_sums.agg(F.sum("shares").alias("sum"))
    sizes_df = assignments_df.groupBy("segment").agg(F.count("*").alias("customers"))
    mean_share = (zeroifnull("sum") / col("customers")).alias("share")
    return (
        genres_df.withColumn("segment", explode(sequence(lit(0), lit(k - 1))))
        .join(sizes_df, "segment")
        .join(share_sums, ["segment", "index"], "left")
        .groupBy("segment", "customers")
        .agg(
            sort_array(collect_list(struct("index", "genre_id", mean_share))).alias(
                "mean"
            )
        )
    )


def _distance_to_centroid() -> Column:
    """Compute a sparse vector's distance to its centroid, in time linear in its nonzero entries."""
    centroid_values = transform("indices", lambda index: col("mean")[index])
    present_sq_dist = _sum_of_squares(
        zip_with("shares", centroid_values, lambda share, mean: share - mean)
    )
    absent_sq_dist = when(
        size("indices") < col("genres"), col("norm") - _sum_of_squares(centroid_values)
    )
    return sqrt(present_sq_dist + greatest(absent_sq_dist, lit(0.0)))


def _sum_of_squares(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x * x)


def _assign_segments(vectors_df: DataFrame, k: int, num_runs: int) -> DataFrame:
    if vectors_df.isEmpty():
        return vectors_df.withColumn("segment", lit(0))

    def fit(seed: int) -> KMeansModel:
        # Spark's block solver fails if there are fewer than k distinct points.
        kmeans = KMeans(
            k=k, seed=seed, solver="row", tol=5e-3, maxIter=50, predictionCol="segment"
        )
        return kmeans.fit(vectors_df)

    models = map_concurrently(vectors_df.sparkSession, fit, range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors_df).drop("features")
