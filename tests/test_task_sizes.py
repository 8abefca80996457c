"""Task sizes must stay bounded as the number of tracks, baskets or pairs grows."""

import re

import pytest

from tests.helpers import get_physical_plan, collect_rows, settings
from tillroll.operators import joins
from tillroll.operators.shuffles import sum_by
from tillroll.plans.catalogue import get_tracks

NUM_TASKS = 11


@pytest.fixture
def large(spark, monkeypatch):
    """Simulate large tables: size each for ``NUM_TASKS`` tasks and disable auto-broadcast joins."""
    monkeypatch.setattr(joins, "TASK_INPUT_BYTES", 1)
    monkeypatch.setattr(joins, "MAX_TASKS", NUM_TASKS)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def hits(monkeypatch):
    """Lower the skew threshold so that a track with only a few order lines is a hot key."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    monkeypatch.setattr(joins, "PROBE_FRACTION", 0.5)


def get_unsized_shuffle_keys(df) -> set[str]:
    """Return the keys of shuffles whose partition count does not scale with the input size."""
    plan = re.sub(r"#\d+L?", "", get_physical_plan(df))
    shuffles = re.findall(r"Exchange hashpartitioning\((.*), (\d+)\), [A-Z]", plan)
    return {
        keys for keys, num_partitions in shuffles if int(num_partitions) != NUM_TASKS
    }


def test_sum_by_salts_hot_keys_and_matches_group_by(spark, large):
    df = spark.range(100_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 100 END AS key",
        "id AS value",
        "if(id % 3 = 1, 1, NULL) AS gaps",
    )

    actual_df = sum_by(df, ["key"], ["value", "gaps"], keys_from=df)

    assert re.search(r"hashpartitioning\(key#\d+L, _part", get_physical_plan(actual_df))
    assert get_unsized_shuffle_keys(actual_df) == set()
    expected_df = df.groupBy("key").sum("value", "gaps")
    assert sorted(collect_rows(actual_df), key=str) == sorted(
        collect_rows(expected_df), key=str
    )
