"""Deduplicate lines across documents, keeping each line in the earliest document that has it.

Duplicates are found by shuffling hashes rather than text, and the result is one compressed bitmap
per document. Range partitioning on both hash and document id avoids skew: a line that occurs in a
third of the corpus is spread over a third of the tasks.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode

from tillroll.llm import arrays, tasks
from tillroll.llm.corpus import select_document_bytes, join_document_results
from tillroll.llm.tasks import Batches, Columns, map_batches
from tillroll.sources.scratch import materialize

_HASH_COLUMNS = ("hash_high", "hash_low")
_OCCURRENCES_SCHEMA = "hash_high long, hash_low long, doc_id long, line long"
_RAW_DEFLATE_WBITS = -15


def compute_keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and a ``keep_bitmap`` of the lines to keep.

    Lines are split on ``\\n`` and compared by a 128-bit hash, after stripping ASCII whitespace and
    lowercasing A-Z. A line of at least ``min_chars`` characters is kept only in the lowest
    ``doc_id`` that contains it, including any repeats within that document. Use
    :func:`decode_bitmap` to read a bitmap.

    A null or empty text counts as one empty line, and long texts are never truncated. Rows with a
    null id are dropped and the rest are deduplicated by id. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    texts_df = select_document_bytes(docs)
    with tasks.staging(docs.sparkSession) as stage:
        schema = "doc_id long, n_lines long, lines array<long>, hashes array<long>"
        hashed_df = stage(
            map_batches(texts_df, partial(_hash_lines, min_chars=min_chars), schema)
        )
        occurrences_df = hashed_df.select(
            "doc_id", "hashes", posexplode("lines").alias("i", "line")
        )
        hash_cols = [
            col("hashes")[2 * col("i") + half].alias(_HASH_COLUMNS[half])
            for half in (0, 1)
        ]
        sorted_df = (
            occurrences_df.select(*hash_cols, "doc_id", "line")
            .repartitionByRange(*_HASH_COLUMNS, "doc_id")
            .sortWithinPartitions(*_HASH_COLUMNS, "doc_id", "line")
        )
        candidates_df = stage(
            map_batches(
                sorted_df,
                _find_duplicate_lines,
                f"{_OCCURRENCES_SCHEMA}, at_edge boolean",
            )
        )
        duplicates = _resolve_partition_boundaries(candidates_df).groupBy("doc_id")
        duplicates = duplicates.agg(collect_list("line").alias("dropped"))
        joined_df = hashed_df.select("doc_id", "n_lines").join(
            duplicates, "doc_id", "left"
        )
        schema = "doc_id long, n_lines long, n_dropped long, keep_bitmap binary"
        return materialize(map_batches(joined_df, _encode_bitmap_batches, schema))


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and ``text`` without the dropped lines."""

    def filter_lines(data: bytes, n_dropped: int, bitmap: bytes) -> bytes:
        if not n_dropped:
            return data
        lines = data.split(b"\n")
        return b"\n".join(compress(lines, decode_bitmap(bitmap, len(lines)).tolist()))

    def filter_batches(batches: Batches) -> Iterator[Columns]:
        for chunk in tasks.iter_chunks(batches):
            inputs = (
                chunk[name].to_pylist() for name in ("data", "n_dropped", "keep_bitmap")
            )
            texts = list(map(filter_lines, *inputs))
            yield chunk["doc_id"], chunk["n_lines"], chunk["n_dropped"], texts

    joined_df = join_document_results(select_document_bytes(docs), bitmaps, "inner")
    filtered_df = map_batches(
        joined_df,
        filter_batches,
        "doc_id long, n_lines long, n_dropped long, text binary",
    )
    return filtered_df.withColumn("text", col("text").cast("string"))


def encode_bitmap(keep_mask: np.ndarray) -> bytes:
    """Pack one bit per line, most significant bit first, and compress with raw DEFLATE."""
    return zlib.compress(np.packbits(keep_mask).tobytes(), wbits=_RAW_DEFLATE_WBITS)


def decode_bitmap(bitmap: bytes, n_lines: int) -> np.ndarray:
    """Return a boolean mask of the lines to keep."""
    packed = np.frombuffer(zlib.decompress(bitmap, wbits=_RAW_DEFLATE_WBITS), np.uint8)
    return np.unpackbits(packed, count=n_lines).view(bool)


def _hash_lines(batches: Batches, min_chars: int) -> Iterator[Columns]:
    def hash_document(data: bytes) -> tuple:
        normalized_lines = [line.strip() for line in data.lower().split(b"\n")]
        line_indices = [
            index
            for index, line in enumerate(normalized_lines)
            if len(line) >= 4 * min_chars
            or len(line.decode(errors="replace")) >= min_chars
        ]
        digests = b"".join(
            [xxhash.xxh3_128_digest(normalized_lines[index]) for index in line_indices]
        )
        return len(normalized_lines), line_indices, np.frombuffer(digests, np.int64)

    for chunk in tasks.iter_chunks(batches):
        yield chunk["doc_id"], *tasks.rows_to_columns(
            map(hash_document, chunk["data"].to_pylist())
        )


def _find_duplicate_lines(batches: Batches) -> Iterator[Columns]:
    """Yield the occurrences in a sorted partition whose hash appears in an earlier document.

    The first and last hash of a partition may continue in adjacent partitions. For those hashes,
    the first document's occurrences are also yielded, flagged ``at_edge``.
    """
    carryover = np.empty(
        (4, 0), np.int64
    )  # The first document's occurrences of the latest hash.
    first_hash_emitted = False
    for batch in batches:
        rows = np.hstack([carryover, [column.to_numpy() for column in batch.columns]])
        hash_high, hash_low, doc_ids, _ = rows
        bounds = arrays.find_run_bounds(hash_high, hash_low)
        is_first_doc = doc_ids == np.repeat(doc_ids[bounds[:-1]], np.diff(bounds))
        yield _add_boundary_flag(rows[:, ~is_first_doc], at_edge=False)
        if len(bounds) > 2 and not first_hash_emitted:
            yield _add_boundary_flag(
                rows[:, np.flatnonzero(is_first_doc[: bounds[1]])], at_edge=True
            )
            first_hash_emitted = True
        carryover = rows[:, bounds[-2] + np.flatnonzero(is_first_doc[bounds[-2] :])]
    yield _add_boundary_flag(carryover, at_edge=True)


def _add_boundary_flag(rows: np.ndarray, at_edge: bool) -> Columns:
    return *rows, np.full(rows.shape[1], at_edge)


def _resolve_partition_boundaries(candidates_df: DataFrame) -> DataFrame:
    """Return all duplicate occurrences, including those that span partition boundaries.

    The window input is small: boundary rows come from at most two documents per partition.
    """
    first_doc_id = F.min("doc_id").over(Window.partitionBy(*_HASH_COLUMNS))
    boundary_df = candidates_df.filter("at_edge").withColumn("first", first_doc_id)
    boundary_duplicates_df = boundary_df.filter(col("doc_id") > col("first")).drop(
        "first"
    )
    return candidates_df.filter(~col("at_edge")).unionByName(boundary_duplicates_df)


def _encode_bitmap_batches(batches: Batches) -> Iterator[Columns]:
    def build_bitmap(
        n_lines: int, dropped_lines: list[int] | None
    ) -> tuple[int, bytes]:
        keep_mask = np.ones(n_lines, bool)
        keep_mask[dropped_lines or []] = False
        return len(dropped_lines or []), encode_bitmap(keep_mask)

    for batch in batches:
        bitmaps = map(
            build_bitmap, batch["n_lines"].to_pylist(), batch["dropped"].to_pylist()
        )
        yield batch["doc_id"], batch["n_lines"], *tasks.rows_to_columns(bitmaps)
