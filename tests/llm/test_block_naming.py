import random
from collections import defaultdict
from unittest import mock

import pytest
from pyspark.sql.functions import col, count, spark_partition_id, when

from tests.helpers import get_physical_plan, settings
from tests.llm.helpers import collect_by_id, create_documents_df, generate_text
from tillroll.llm import block_naming
from tillroll.llm.block_naming import find_exact_duplicates


def test_finds_exact_duplicates_ignoring_ascii_case(spark):
    texts = {
        1: "Éa B",
        2: "ÉA b",
        3: "éa b",
        4: None,
        5: "",
        6: " ",
        7: "K",
        8: "K",
        9: "k",
    }

    actual = collect_by_id(find_exact_duplicates(create_documents_df(spark, texts)))

    assert {doc_id: tuple(row[1:]) for doc_id, row in actual.items()} == {
        1: (2, 2, False),
        2: (2, 2, True),
        3: (3, 1, True),
        4: (5, 2, False),
        5: (5, 2, True),
        6: (6, 1, True),
        7: (9, 2, False),
        8: (8, 1, True),
        9: (9, 2, True),
    }


@pytest.mark.parametrize("buckets, frequent", [(1 << 20, 4096), (2, 3)])
def test_hash_collisions_do_not_merge_distinct_texts(spark, buckets, frequent):
    rng = random.Random(2)
    texts = ["".join(rng.choices("aaaaAb\0é", k=rng.randrange(9))) for _ in range(600)]
    texts += ["a" * length for length in range(40)] + ["A" * 33] * 200
    expected_groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        expected_groups[text.encode().lower()].append(doc_id)

    overrides = {
        "_SORT_BUCKETS": buckets,
        "MAX_FREQUENT_SYMBOLS": frequent,
        "PROBE_ONE_IN": 4,
    }
    with mock.patch.multiple(block_naming, **overrides):
        actual = collect_by_id(
            find_exact_duplicates(create_documents_df(spark, texts), block_bytes=3)
        )

    assert {doc_id: tuple(row[1:3]) for doc_id, row in actual.items()} == {
        doc_id: (max(group), len(group))
        for group in expected_groups.values()
        for doc_id in group
    }


def test_skewed_blocks_are_balanced_across_partitions_without_python_udfs(spark):
    text_col = when(col("id") % 3 == 0, generate_text(1, 5)).otherwise(
        col("id").cast("string")
    )
    docs = spark.range(9000).select(col("id").alias("doc_id"), text_col.alias("text"))

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        named_blocks_df = block_naming._assign_names(
            block_naming._split_into_blocks(docs, col("text"), 2048)
        )
        counts_df = named_blocks_df.groupBy(spark_partition_id()).agg(count("name"))
        partition_sizes = [row[1] for row in counts_df.collect()]

    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 1500
    assert "Window" in get_physical_plan(named_blocks_df)
    assert not any(
        keyword in get_physical_plan(named_blocks_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
