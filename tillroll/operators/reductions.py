"""Associative per-key reductions that give the same result on raw or partially reduced rows.

A table that declares a reduction can append each batch and merge a key's rows on read. The
declaration is plain data, so it can be stored with the table and applied by every reader.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, datediff, desc

from tillroll.operators.ranking import top_k_per_group


def highest(rows: DataFrame, key: str, by: str, keep_ties: bool = False) -> DataFrame:
    """Return each key's row with the highest ``by``, optionally keeping ties. Nulls rank lowest."""
    return top_k_per_group(rows, [key], [desc(by)], 1, keep_ties=keep_ties).select(
        rows.columns
    )


def earliest(rows: DataFrame, key: str, by: Sequence[str], count: int) -> DataFrame:
    """Return the first ``count`` rows for each key, ordered by ``by``."""
    return top_k_per_group(rows, [key], by, count).select(rows.columns)


def totals(rows: DataFrame, key: str, maxima: Sequence[str] = ()) -> DataFrame:
    """Aggregate by key, taking the maximum of each ``maxima`` column and summing all others."""
    return rows.groupBy(key).agg(*_build_total_aggregates(rows.drop(key), maxima))


def spells(rows: DataFrame, key: str, start: str, end: str, days: int) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``days`` apart, summing other columns.

    Intervals with the same start are aggregated first, so each key's window has at most one row
    per date.
    """
    aggregates = _build_total_aggregates(rows.drop(key, start), [end])
    window = Window.partitionBy(key).orderBy(start)
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.groupBy(key, start)
        .agg(*aggregates)
        .withColumn("_returns", datediff(start, max_previous_end) > days)
        .withColumn("_spell", count_if("_returns").over(window))
        .groupBy(key, "_spell")
        .agg(F.min(start).alias(start), *aggregates)
        .select(rows.columns)
    )


_REDUCERS_BY_NAME = {
    reducer.__name__: reducer for reducer in (highest, earliest, totals, spells)
}


class Reduction(NamedTuple):
    """A serializable reference to one of this module's reducers and its arguments."""

    name: str
    options: dict

    @classmethod
    def of(cls, reducer: Callable[..., DataFrame], **options) -> "Reduction":
        return cls(reducer.__name__, options)

    def __call__(self, rows: DataFrame, key: str) -> DataFrame:
        return _REDUCERS_BY_NAME[self.name](rows, key, **self.options)


def _build_total_aggregates(rows: DataFrame, maxima: Sequence[str]) -> list[Column]:
    return [
        (F.max(name) if name in maxima else F.sum(name).cast(dtype)).alias(name)
        for name, dtype in rows.dtypes
    ]
