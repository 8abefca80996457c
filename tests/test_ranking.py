import random

from pyspark.sql.functions import col, desc

from tests.helpers import create_df, get_physical_plan, collect_rows
from tillroll.operators.ranking import top_k_per_group, compute_value_ranks


def test_value_ranks_are_correct_across_magnitudes_and_signs(spark):
    rng = random.Random(1)
    rows = [
        (group, rng.randint(-9, 9) ** rng.choice([1, 5, 9])) for group in "ab" * 150
    ]

    ranks_df = compute_value_ranks(
        create_df(spark, rows, "kind string, value long"), "value", ["kind"]
    )

    def count_smaller(kind, value):
        return sum(k == kind and v < value for k, v in rows)

    expected = {(*row, count_smaller(*row), rows.count(row), 150) for row in rows}
    assert sorted(collect_rows(ranks_df)) == sorted(expected)


def test_top_k_applies_group_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("kind", col("id") % 2)
    top_df = top_k_per_group(df, ["kind"], [desc("id")], 2)
    pre_shuffle_plan = get_physical_plan(top_df).split("Exchange")[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert sorted(collect_rows(top_df)) == [
        (96, 0, 2),
        (97, 1, 2),
        (98, 0, 1),
        (99, 1, 1),
    ]
