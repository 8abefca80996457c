"""Test that shuffle partition counts scale with input size without changing results."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    count,
    count_distinct,
    inline,
    spark_partition_id,
)

from tests.helpers import (
    assert_matches_sql,
    inspecting_writes,
    get_physical_plan,
    collect_rows,
    settings,
)
from tillroll.operators import joins, shuffles
from tillroll.plans.sales import purchases
from tillroll.registry import JOBS

NUM_TASKS = 11


@pytest.fixture
def plans(spark, monkeypatch):
    """Force every table to require ``NUM_TASKS`` tasks and capture the plan of each write."""
    monkeypatch.setattr(joins, "TASK_INPUT_BYTES", 1)
    monkeypatch.setattr(joins, "MAX_TASKS", NUM_TASKS)
    write_plans = []
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        inspecting_writes(write_plans.append),
    ):
        yield write_plans


def get_sized_shuffle_keys(*plans: str) -> set[str]:
    """Return the hash partitioning keys of shuffles with ``NUM_TASKS`` partitions."""
    normalized_plans = re.sub(r"#\d+L?", "", "\n".join(plans))
    return set(
        re.findall(rf"Exchange hashpartitioning\((.*), {NUM_TASKS}\)", normalized_plans)
    )


def test_lookup_join_partition_size_stays_stable_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_INPUT_BYTES", 16_000)

    def get_max_partition_size(num_rows: int) -> int:
        joined_df = joins.lookup_join(
            spark.range(num_rows), spark.range(num_rows), "id"
        )
        partition_sizes = dict(
            collect_rows(joined_df.groupBy(spark_partition_id()).count())
        )
        assert sum(partition_sizes.values()) == num_rows
        return max(partition_sizes.values())

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert get_max_partition_size(40_000) < 1.2 * get_max_partition_size(10_000)


def test_large_bucketed_tables_still_join_without_a_shuffle(spark, tmp_path, plans):
    spark.range(50).write.bucketBy(2, "id").saveAsTable(
        "in_buckets", path=str(tmp_path / "ids")
    )
    joined_df = joins.lookup_join(
        spark.table("in_buckets"), spark.table("in_buckets"), "id"
    )
    assert "Exchange" not in get_physical_plan(joined_df)


def test_repartition_skewed_splits_only_hot_keys_across_partitions(spark, plans):
    df = spark.range(100_000).selectExpr("if(id % 2 = 0, -1, id % 100) AS key", "id")

    repartitioned_df = shuffles.repartition_skewed(df, "key", "id").withColumn(
        "task", spark_partition_id()
    )

    partitions_per_key = dict(
        collect_rows(repartitioned_df.groupBy("key").agg(count_distinct("task")))
    )
    assert partitions_per_key == {-1: NUM_TASKS} | dict.fromkeys(range(1, 100, 2), 1)


def test_explode_and_aggregate_shuffles_once_and_is_exact_with_hot_key(spark):
    df = spark.range(100_000).selectExpr(
        "if(id % 2 = 0, -1, id % 100) AS key",
        "array(id % 7, id % 3) AS item",
        "array(id) AS value",
    )
    aggregates = F.sum("value"), count("*")

    aggregated_df = shuffles.explode_and_aggregate(
        df, "key", ["item", "value"], *aggregates, keys_from=df, fan_out=2
    )

    assert get_physical_plan(aggregated_df).count("Exchange") == 1
    expected_groups = df.select("key", inline(arrays_zip("item", "value"))).groupBy(
        "key", "item"
    )
    assert sorted(collect_rows(aggregated_df)) == sorted(
        collect_rows(expected_groups.agg(*aggregates))
    )


def test_invoice_lines_are_not_shuffled_after_catalogue_join(spark, messy, plans):
    facts_df = JOBS["sales_fact_build"](spark, messy)

    post_join_plan, _ = plans[-1].split("Join [track_id")
    assert "Exchange" not in post_join_plan
    assert_matches_sql(facts_df, JOBS["sales_fact_build"], messy)
