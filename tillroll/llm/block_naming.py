"""Exact deduplication by deterministic naming, using only DataFrame operations.

Based on Karp, Miller and Rosenberg (1972). Texts are split into blocks, which are sorted and given
an integer "name" based on their rank. Adjacent names are paired and named in the same way, level by
level, until each document is reduced to a single name. Names are equal only for equal content, so
hash collisions cannot cause false matches. The text is shuffled once, and each subsequent level
halves a table of integers.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    dense_rank,
    explode,
    floor,
    greatest,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tillroll.llm.corpus import lower_ascii, one_row_per_id, text_or_empty
from tillroll.llm.tasks import staging
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import materialize

# To avoid skew, frequent symbols are detected in a sample of one in this many documents and named
# before the sort. Any that the sample misses are named by the sort like other symbols.
PROBE_ONE_IN = 64
MIN_FREQUENT_SYMBOL_COUNT = 4
# A frequent symbol must make up at least one in this many sampled rows, bounding the broadcast.
MAX_FREQUENT_SYMBOLS = 32_768

_SORT_BUCKETS = 1 << 20
_MAX_LEVELS = 32


def normalised_text() -> Column:
    """Return the default deduplication key: the text with A-Z lowercased and null as empty."""
    return lower_ascii(text_or_empty("text"))


def find_exact_duplicates(
    docs: DataFrame, content: Column | None = None, block_bytes: int = 2048
) -> DataFrame:
    """Group documents with identical ``content``, keeping the highest ``doc_id`` in each group.

    Returns every ``doc_id`` with its group's ``keep_id`` and ``group_size``, and a ``kept`` flag.
    ``content`` defaults to :func:`normalised_text`.

    Null and empty texts form one group, and each doubling of a long text's length adds one level.
    Rows with a null id are dropped and the rest are deduplicated by id. Other columns are ignored.
    Empty input produces an empty result.
    """
    content_ids = assign_content_ids(docs, content, block_bytes)
    groups = content_ids.groupBy("identity").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    duplicate_groups = materialize(groups.filter(col("group_size") > 1))
    keep_id = coalesce("keep_id", "doc_id")
    return lookup_join(content_ids, duplicate_groups, "identity", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
    )


def assign_content_ids(
    docs: DataFrame, content: Column | None = None, block_bytes: int = 2048
) -> DataFrame:
    """Assign each ``doc_id`` an integer ``identity`` that uniquely identifies its ``content``."""
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    content = normalised_text() if content is None else content
    symbols = _split_into_blocks(one_row_per_id(docs), content, block_bytes)
    resolved_dfs = []
    with staging(docs.sparkSession) as stage:
        for level in count():
            named_df = stage(_assign_names(symbols))
            content_id = (col("name") * _MAX_LEVELS + level).alias("identity")
            resolved_dfs.append(
                named_df.filter(col("last") == 0).select("doc_id", content_id)
            )
            pending_df = named_df.filter(col("last") > 0)
            if pending_df.isEmpty():
                return materialize(reduce(DataFrame.unionByName, resolved_dfs))
            symbols = _pair_adjacent_names(pending_df)


def _split_into_blocks(docs: DataFrame, content: Column, size: int) -> DataFrame:
    """Return one ``symbol`` row per block, with ``position`` from 0 to the document's ``last``."""
    data = coalesce(content.cast("binary"), lit(b""))
    last_position = greatest(floor((length("data") - 1) / size), lit(0)).cast("int")
    return (
        docs.select(col("doc_id").cast("long"), data.alias("data"))
        .withColumn("last", last_position)
        .withColumn("position", explode(sequence(lit(0), "last")))
        .withColumn("symbol", substring("data", col("position") * size + 1, size))
        .drop("data")
    )


def _pair_adjacent_names(named_df: DataFrame) -> DataFrame:
    """Combine each pair of adjacent names into one symbol, padding an odd last name with null."""
    parent_columns = [shiftright(name, 1).alias(name) for name in ("last", "position")]
    left, right = (
        F.max(when(col("position") % 2 == side, col("name"))) for side in (0, 1)
    )
    pair = struct(left.alias("left"), right.alias("right"))
    return named_df.groupBy("doc_id", *parent_columns).agg(pair.alias("symbol"))


def _assign_names(symbols: DataFrame) -> DataFrame:
    """Replace each ``symbol`` with a ``name`` encoding its sort bucket and rank in that bucket."""
    is_frequent = col("frequent_name").isNotNull()
    bucket_hash = when(is_frequent, xxhash64("doc_id", "position")).otherwise(
        xxhash64("symbol")
    )
    rank = (
        dense_rank().over(Window.partitionBy("bucket").orderBy("symbol")).cast("long")
    )
    name = coalesce("frequent_name", rank * _SORT_BUCKETS + col("bucket"))
    return (
        symbols.join(broadcast(_name_frequent_symbols(symbols)), "symbol", "left")
        .withColumn("bucket", pmod(bucket_hash, _SORT_BUCKETS))
        .withColumn("symbol", when(~is_frequent, col("symbol")))
        .select("doc_id", "last", "position", name.alias("name"))
    )


def _name_frequent_symbols(symbols: DataFrame) -> DataFrame:
    """Find frequent symbols by sampling and name them -1, -2 and so on in sorted order."""
    sample_df = symbols.filter(pmod(xxhash64("doc_id"), PROBE_ONE_IN) == 0)
    counts = sample_df.groupBy("symbol").count()
    min_count = counts.agg(F.sum("count") / MAX_FREQUENT_SYMBOLS).scalar()
    return (
        counts.filter(
            col("count") >= greatest(min_count, lit(MIN_FREQUENT_SYMBOL_COUNT))
        )
        .agg(sort_array(collect_list("symbol")).alias("symbols"))
        .select(posexplode("symbols").alias("rank", "symbol"))
        .select("symbol", (-1 - col("rank")).cast("long").alias("frequent_name"))
    )
