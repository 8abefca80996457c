"""Many-to-one joins that handle skewed join keys."""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

# A key with more rows than this is salted across several tasks.
HOT_KEY_ROWS = 10_000
# Sampling fraction for hot key detection. A missed key affects performance, not correctness.
PROBE_FRACTION = 0.002
# Any key outside this many top keys holds under 0.1% of the rows, and is joined unsalted.
MAX_HOT_KEYS = 1_000
# Target bytes of input files per task in a large shuffle.
TASK_INPUT_BYTES = 8 << 20
# Cap on the task count. Beyond it, each task processes more data instead.
MAX_TASKS = 20_000

_FIELD_BYTES = 8
# Spark reports a size above this when a table's size is unknown.
_UNKNOWN_BYTES = 1 << 62

Join = Callable[[DataFrame, DataFrame], DataFrame]
HotKeys = dict[Hashable, float]


def lookup_join(
    facts: DataFrame,
    parents: DataFrame,
    key: str,
    how: str = "inner",
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to the lookup table ``parents``, which has one or a few rows per ``key``.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. ``parents`` is broadcast if its measured
    size is within the session's broadcast threshold. Otherwise both sides are shuffled, with the
    task count scaled to the input size and each hot key salted according to its row count. If
    ``facts`` is expensive to compute, pass the source table of its keys as ``keys_from`` to detect
    hot keys there instead.
    """
    return choose_lookup(keys_from or facts, parents, key, how)(facts, parents)


def join_one_to_one(facts: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Run a :func:`lookup_join` without skew detection, for ``facts`` with one row per ``key``."""
    return choose_lookup(facts, parents, key, skewed=False)(facts, parents)


def choose_lookup(
    facts: DataFrame,
    parents: DataFrame,
    key: str,
    how: str = "inner",
    *,
    narrow: bool = True,
    skewed: bool = True,
) -> Join:
    """Choose a :func:`lookup_join` strategy and return a join function to reuse on similar tables.

    Pass ``narrow=False`` for wide rows, such as long arrays, where Spark's default task sizing is
    appropriate. Pass ``skewed=False`` to skip hot key detection when ``facts`` cannot be skewed.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if fits_broadcast(parents):
        return lambda left, right: left.join(broadcast(right), key, how)

    # Spark estimates from file sizes, and would broadcast a large table that compresses well.
    force_merge_join = _is_estimated_broadcastable(parents)
    hot = hot_keys(facts, key) if skewed else {}
    # Spark drops null keys before the shuffle, unless the join type has to preserve them.
    needs_salting = any(value is not None or how in ("left", "anti") for value in hot)
    num_tasks = estimate_shuffle_tasks(facts, parents) if narrow else None
    if num_tasks and _is_bucketed(facts, key):
        num_tasks = None

    def shuffle_join(left: DataFrame, right: DataFrame) -> DataFrame:
        join_keys = [key, "_salt"] if needs_salting else [key]
        left, right = (
            _salt_join_inputs(left, right, key, hot) if needs_salting else (left, right)
        )
        # Spark repartitions the other side of the join to match.
        right = right.repartition(num_tasks, *join_keys) if num_tasks else right
        joined = left.join(
            right.hint("merge") if force_merge_join else right, join_keys, how
        )
        return joined.drop("_salt") if needs_salting else joined

    return shuffle_join


def estimate_shuffle_tasks(*tables: DataFrame, fan_out: int = 1) -> int | None:
    """Estimate the task count for a shuffle of ``tables``, or return None if one per core is enough.

    Spark coalesces partitions by compressed size, but rows of a few ids take over ten times that
    space in a sort or a hash table. ``fan_out`` is the number of output rows per input row.
    """
    input_bytes = sum(
        size
        for df in tables
        for size, _ in _get_input_size_stats(df)
        if size < _UNKNOWN_BYTES
    )
    required_tasks = math.ceil(input_bytes * fan_out / TASK_INPUT_BYTES)
    default_tasks = get_shuffle_partitions(tables[0])
    if required_tasks <= min(
        default_tasks, tables[0].sparkSession.sparkContext.defaultParallelism
    ):
        return None
    return max(default_tasks, min(required_tasks, MAX_TASKS))


def _is_bucketed(rows: DataFrame, key: str) -> bool:
    plan = rows.groupBy(key).count()._jdf.queryExecution().executedPlan()
    return "Bucketed: true" in plan.toString()


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the uncompressed ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``.

    File sizes only ever rule a table out, which spares measuring one that is plainly large.
    """
    return _is_estimated_broadcastable(rows) and measure_size_bytes(
        rows
    ) <= _get_broadcast_threshold(rows)


def measure_size_bytes(rows: DataFrame) -> int:
    """Return the in-memory size of ``rows``, based on the row count and value lengths."""
    return _compute_size_bytes(_Derivation(rows))


class _Derivation:
    """Size cache key that is equal for DataFrames with equivalent plans and equal input sizes."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self._stamp = rows.semanticHash(), *(
            size for size, _ in _get_input_size_stats(rows)
        )

    def __hash__(self) -> int:
        return hash(self._stamp)

    def __eq__(self, other: "_Derivation") -> bool:
        return self._stamp == other._stamp and self.rows.sameSemantics(other.rows)


@lru_cache(maxsize=256)
def _compute_size_bytes(cache_key: _Derivation) -> int:
    rows = cache_key.rows
    row_bytes = lit(_FIELD_BYTES * (1 + len(rows.columns))).cast("long")
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += zeroifnull(octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            # Every element of a nested value takes at least one character when cast to a string.
            row_bytes += _FIELD_BYTES * zeroifnull(
                octet_length(col(field.name).cast("string"))
            )
    return rows.agg(F.sum(row_bytes)).collect()[0][0] or 0


def _is_estimated_broadcastable(rows: DataFrame) -> bool:
    """Return whether ``rows`` can be broadcast, given a row count estimated from input file sizes."""
    estimated_row_count = sum(
        size / row_bytes for size, row_bytes in _get_input_size_stats(rows)
    )
    return estimated_row_count * _estimate_row_bytes(
        rows._jdf
    ) <= _get_broadcast_threshold(rows)


def _get_input_size_stats(rows: DataFrame) -> list[tuple[int, int]]:
    """Return the total size and estimated row size, in bytes, of each source table of ``rows``."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    tables = [leaves.apply(index) for index in range(leaves.size())]
    return [
        (table.stats().sizeInBytes(), _estimate_row_bytes(table)) for table in tables
    ]


def _estimate_row_bytes(plan) -> int:
    return _FIELD_BYTES + plan.schema().defaultSize()


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


@lru_cache(maxsize=64)
def hot_keys(rows: DataFrame, key: str) -> HotKeys:
    """Return estimated row counts for the keys, including null, that are too large for one task."""
    counts = rows.select(key).sample(PROBE_FRACTION, seed=0).groupBy(key).count()
    hot_counts = counts.filter(col("count") > HOT_KEY_ROWS * PROBE_FRACTION).orderBy(
        desc("count")
    )
    return {
        value: count / PROBE_FRACTION for value, count in hot_counts.take(MAX_HOT_KEYS)
    }


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salt_join_inputs(
    facts: DataFrame, parents: DataFrame, key: str, hot: HotKeys
) -> tuple[DataFrame, DataFrame]:
    num_salts = _salt_count_expr(key, hot, most=8 * get_shuffle_partitions(facts))
    # Unlike a random salt, this one is deterministic across task retries. Including the partition
    # id separates exact duplicate rows.
    salt = pmod(F.hash(spark_partition_id(), *facts.columns), num_salts)
    replicated_parents = parents.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return facts.withColumn("_salt", salt), replicated_parents


def _salt_count_expr(key: str, hot: HotKeys, most: int) -> Column:
    """Return each key's salt count, rounded up to a power of two to limit the CASE branches."""
    keys_by_salt_count = defaultdict(list)
    for value, row_count in hot.items():
        keys_by_salt_count[
            min(2 ** math.ceil(math.log2(row_count / HOT_KEY_ROWS)), most)
        ].append(value)
    num_salts = lit(1)
    for count, values in keys_by_salt_count.items():
        matches_key = col(key).isin([value for value in values if value is not None])
        if None in values:
            matches_key |= col(key).isNull()
        num_salts = when(matches_key, count).otherwise(num_salts)
    return num_salts
