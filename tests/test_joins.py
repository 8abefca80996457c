import pytest
from pyspark.sql.functions import col, count_if, lit, repeat, spark_partition_id, when

from tests.helpers import get_physical_plan, collect_rows, settings
from tillroll.operators import joins

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("hot", [7, None])
def test_duplicate_hot_key_rows_are_spread_across_partitions(spark, hot):
    key = when(col("id") % 3 == 0, hot).otherwise(col("id") % 1000 + 10)
    facts_df = spark.range(1_800_000, numPartitions=32).select(key.alias("key"))
    lookup_df = spark.range(2000).toDF("key")

    with settings(spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.lookup_join(facts_df, lookup_df, "key", "left")
        hot_row_count = count_if(col("key").eqNullSafe(hot))
        partition_counts = [
            row[1]
            for row in joined_df.groupBy(spark_partition_id())
            .agg(hot_row_count)
            .collect()
        ]

    assert sum(partition_counts) == 600_000
    assert max(partition_counts) < 300_000


def test_lookup_table_is_broadcast_only_within_threshold(spark):
    facts_df = spark.range(100).toDF("key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        assert joins.fits_broadcast(spark.range(600).join(spark.range(600), "id"))
        assert not joins.fits_broadcast(
            spark.range(1000).union(spark.range(1000, 2000))
        )
        assert not joins.fits_broadcast(
            spark.range(10_000).join(spark.range(10), "id", "left")
        )
    with settings(spark, NO_BROADCAST):
        assert "Broadcast" not in get_physical_plan(
            joins.lookup_join(facts_df, facts_df.distinct(), "key")
        )


def test_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        joins.lookup_join(spark.range(1), spark.range(1), "id", "full")


def test_lookup_table_with_long_compressible_strings_is_not_broadcast(spark, tmp_path):
    names_df = spark.range(2000).select(col("id").alias("key"), repeat(lit("la"), 5000))
    names_df.toDF("key", "name").write.parquet(str(tmp_path / "catalogue"))
    catalogue_df = spark.read.parquet(str(tmp_path / "catalogue"))
    facts_df = spark.range(5_000_000).toDF("key")

    assert "Broadcast" in get_physical_plan(facts_df.join(catalogue_df, "key"))
    assert "Broadcast" not in get_physical_plan(
        joins.lookup_join(facts_df, catalogue_df, "key")
    )
    assert "Broadcast" in get_physical_plan(
        joins.lookup_join(facts_df, catalogue_df.drop("name"), "key")
    )


def test_salt_count_scales_with_hot_key_row_count(spark):
    salt_count = joins._salt_count_expr(
        "id", {0: 900_000, 1: 35_000, 2: 11_000}, most=64
    )
    assert collect_rows(spark.range(4).select(salt_count)) == [(64,), (4,), (2,), (1,)]
