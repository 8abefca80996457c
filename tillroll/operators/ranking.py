"""Ranking operators that avoid sorting an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, expr, row_number

_VALUES_PER_RANGE = 2**14


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    *,
    position: str = "position",
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in the ``position`` column.

    With ``keep_ties``, return all rows with a dense rank of at most ``k``. Filtering directly on
    the rank lets Spark limit each group to ``k`` before the shuffle, so a skewed group is not
    concentrated in one task.
    """
    rank = dense_rank() if keep_ties else row_number()
    return (
        df.withColumn(
            position, rank.over(Window.partitionBy(*group_by).orderBy(*order_by))
        )
        .filter(col(position) <= k)
        .withColumn(position, col(position).cast("long"))
    )


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group according to ``order_by``."""
    return top_k_per_group(df, group_by, order_by, 1, position="_position").drop(
        "_position"
    )


def compute_value_ranks(
    df: DataFrame, value_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows ``below`` and ``at`` each distinct integer in ``value_col``, per group.

    ``among`` is the group's total row count.
    """
    counts = df.groupBy(*group_by, value_col).agg(count("*").alias("at"))
    return add_running_totals(counts, value_col, group_by, ["at"]).select(
        *group_by,
        value_col,
        col("at_below").alias("below"),
        "at",
        col("all_at").alias("among"),
    )


def add_running_totals(
    df: DataFrame, value_col: str, group_by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Add an exclusive running total ``<measure>_below`` and a group total ``all_<measure>``.

    ``df`` has one row per group and integer in ``value_col``. The running sum is computed at two
    levels, within each range of values and across the range totals, so no window partition holds
    the rows of more than one range.
    """
    with_range = df.withColumn("_range", expr(f"{value_col} div {_VALUES_PER_RANGE}"))
    group_window = Window.partitionBy(*group_by)
    range_window = Window.partitionBy(*group_by, "_range").orderBy(value_col)
    range_totals = with_range.groupBy(*group_by, "_range").agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    range_level_cols, running_total_cols = {}, {}
    for name in measures:
        range_level_cols[f"{name}_below"] = F.sum(name).over(
            group_window.orderBy("_range")
        ) - col(name)
        range_level_cols[f"all_{name}"] = F.sum(name).over(group_window)
        running_total_cols[f"{name}_below"] = (
            col(f"{name}_below") + F.sum(name).over(range_window) - col(name)
        )
    range_totals = range_totals.withColumns(range_level_cols).drop(*measures)
    return (
        with_range.join(range_totals, [*group_by, "_range"])
        .withColumns(running_total_cols)
        .drop("_range")
    )
