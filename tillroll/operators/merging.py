"""Strategies for merging a batch of changes into a table's existing rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]


def upsert_by(*keys: str) -> MergeFn:
    """Return a merge function that upserts changes by ``keys``, using null-safe equality."""

    def merge(existing: DataFrame, changes: DataFrame) -> DataFrame:
        join_condition = [existing[key].eqNullSafe(changes[key]) for key in keys]
        return existing.join(changes, join_condition, "anti").unionByName(changes)

    return merge


def accumulate_by(*keys: str) -> MergeFn:
    """Return a merge function that sums the non-key columns of existing rows and changes."""

    def merge(existing: DataFrame, changes: DataFrame) -> DataFrame:
        sums = [
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in existing.schema
            if field.name not in keys
        ]
        return existing.unionByName(changes).groupBy(*keys).agg(*sums)

    return merge
