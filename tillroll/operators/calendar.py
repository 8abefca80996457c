"""Gap filling for monthly time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    lead,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tillroll.functions.dates import calendar_months_between


def fill_missing_months(
    df: DataFrame,
    month_col: str,
    group_cols: Sequence[str] = (),
    end_month: Column | None = None,
) -> DataFrame:
    """Add a zero-filled row for each month missing from a series with one row per month.

    Each group is filled from its first month to ``end_month``, which defaults to its last month.
    Null measures are also set to zero. Group size is bounded by the date range, not data volume.
    """
    next_month = lead(month_col).over(
        Window.partitionBy(*group_cols).orderBy(month_col)
    )
    span_end = coalesce(
        add_months(next_month, -1), col(month_col) if end_month is None else end_month
    )
    spans_df = df.withColumn(
        "_months", calendar_months_between(month_col, span_end).cast("int")
    )
    measure_cols = [
        name for name in df.columns if name != month_col and name not in group_cols
    ]
    return spans_df.withColumn("_step", explode(sequence(lit(0), "_months"))).select(
        *group_cols,
        add_months(month_col, "_step").alias(month_col),
        *[
            zeroifnull(when(col("_step") == 0, col(name))).alias(name)
            for name in measure_cols
        ],
    )
