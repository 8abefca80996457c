"""Skew-tolerant lookups of the previous or next value in a key's time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    last,
    max_by,
    min_by,
    struct,
    to_date,
    when,
)


def add_nearest_value(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    output_col: str,
    value: Column,
    later: bool = False,
) -> DataFrame:
    """Add the key's previous non-null ``value`` as ``output_col``, or the next one if ``later``.

    ``order_by`` must start with a timestamp. The search runs within each day and then across one
    summary row per day, so no window partition holds more than one day of a key's rows. ``df`` is
    read twice.
    """

    def nearest_non_null(
        partition_cols: list[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(desc if later else asc, order_cols)
        )
        return last("_value", True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    with_day = df.withColumns({"_day": to_date(order_by[0]), "_value": value})
    sort_key = when(col("_value").isNotNull(), struct(*order_by))
    boundary_value = (min_by if later else max_by)("_value", sort_key).alias("_value")
    daily_values = with_day.groupBy(key, "_day").agg(boundary_value)
    carried_values = daily_values.select(
        key, "_day", nearest_non_null([key], ["_day"]).alias("_carried")
    )
    nearest_value = coalesce(nearest_non_null([key, "_day"], order_by), "_carried")
    return with_day.join(carried_values, [key, "_day"]).select(
        *df.columns, nearest_value.alias(output_col)
    )
