"""Repartitioning helpers that keep task size stable as the input grows.

Use them before a grouping that gains little from map-side aggregation. By default, Spark would
hash or sort such rows on both sides of the shuffle, in tasks of many millions of rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    inline,
    lit,
    pmod,
    spark_partition_id,
    struct,
    transform,
    when,
)

from tillroll.operators.joins import hot_keys, estimate_shuffle_tasks

_HOT_KEY_SPLITS = 4096


def repartition_if_large(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a large ``df`` by ``keys`` according to its size. Return a small one unchanged."""
    num_tasks = estimate_shuffle_tasks(df)
    return df.repartition(num_tasks, *keys) if num_tasks else df


def repartition_by_keys(df: DataFrame, *keys: str, fan_out: int = 1) -> DataFrame:
    """Repartition like :func:`repartition_if_large`, but shuffle small inputs too."""
    num_tasks = estimate_shuffle_tasks(df, fan_out=fan_out)
    return df.repartition(num_tasks, *keys) if num_tasks else df.repartition(*keys)


def repartition_skewed(
    df: DataFrame,
    key: str,
    split_by: str,
    *,
    keys_from: DataFrame | None = None,
    fan_out: int = 1,
) -> DataFrame:
    """Repartition a large ``df`` by a non-null ``key``, splitting hot keys by ``split_by``."""
    num_tasks = estimate_shuffle_tasks(df, fan_out=fan_out)
    if not num_tasks:
        return df
    hot_values = _get_non_null_hot_keys(keys_from or df, key)
    split_cols = [when(col(key).isin(hot_values), col(split_by))] if hot_values else []
    return df.repartition(num_tasks, key, *split_cols)


def sum_by(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Sum the integer ``measures`` by ``keys``, scaling the task count to the input size.

    If the last key may be skewed, pass its source table as ``keys_from``. Rows with a hot or null
    value for that key are then pre-aggregated per input partition.
    """

    def aggregate(input_df: DataFrame, *group_keys: str) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in measures]
        return (
            repartition_if_large(input_df, *group_keys).groupBy(*group_keys).agg(*sums)
        )

    if keys_from and estimate_shuffle_tasks(df) and hot_keys(keys_from, keys[-1]):
        skewed_key = col(keys[-1])
        is_hot = skewed_key.isNull() | skewed_key.isin(
            _get_non_null_hot_keys(keys_from, keys[-1])
        )
        salted_df = df.withColumn("_part", when(is_hot, spark_partition_id()))
        df = aggregate(salted_df, *keys, "_part")
    return aggregate(df, *keys)


def explode_and_aggregate(
    df: DataFrame,
    key: str,
    array_cols: Sequence[str],
    *aggregates: Column,
    keys_from: DataFrame,
    fan_out: int,
) -> DataFrame:
    """Zip and explode ``array_cols``, then aggregate by ``key`` and element of the first array.

    Arrays are exploded after the shuffle, which transfers far fewer bytes than one row per element.
    Only the arrays of keys that are hot in ``keys_from`` are split beforehand and hash-partitioned
    by element. Shorter arrays are padded with nulls.
    """

    def to_singleton_chunk(entry: Column) -> Column:
        salt = pmod(F.hash(entry[array_cols[0]]), _HOT_KEY_SPLITS).alias("_part")
        return struct(salt, *[array(entry[name]).alias(name) for name in array_cols])

    other_cols = df.drop(*array_cols).columns
    zipped = arrays_zip(*array_cols)
    unsplit = array(struct(lit(0).alias("_part"), *array_cols))
    is_hot = col(key).isin(_get_non_null_hot_keys(keys_from, key))
    chunks = when(is_hot, transform(zipped, to_singleton_chunk)).otherwise(unsplit)
    return (
        repartition_by_keys(
            df.select(*other_cols, inline(chunks)), key, "_part", fan_out=fan_out
        )
        .select(*other_cols, "_part", inline(zipped))
        .groupBy(key, "_part", array_cols[0])
        .agg(*aggregates)
        .drop("_part")
    )


def _get_non_null_hot_keys(df: DataFrame, key: str) -> list:
    return [value for value in hot_keys(df, key) if value is not None]
