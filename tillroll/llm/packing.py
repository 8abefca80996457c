"""Pack documents into fixed-length training sequences that each match a target source mixture."""

import math
import os
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    concat,
    desc,
    lit,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from tillroll.llm import arrays, tasks
from tillroll.llm.corpus import select_document_bytes, text_or_empty
from tillroll.llm.mixture import Mixture
from tillroll.llm.tasks import Batches, Columns, map_batches
from tillroll.llm.tokens import encoder_for
from tillroll.sources.scratch import materialize

# The largest sources get dedicated queues. The rest are still packed, through one shared queue.
MAX_QUEUES = 256

_TOKENS_PER_SHARD = 1 << 24
_MIN_SHARD_BITS = 9
_PIECES_SCHEMA = (
    "doc_id long, source string, doc_tokens long, start long, length long,"
    " sequence_id long, offset long, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    *,
    end_id: int,
    sequence_length: int = 4096,
    weights: Mapping[str, float] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into pieces assigned to sequences.

    Each ``source`` is a queue of documents in a random order determined by ``seed``. Every sequence
    draws from the queues in proportion to ``weights`` (by default, their sizes), to within a few
    tokens. When a source is exhausted its share is redistributed, and unweighted sources are packed
    last. Only the last sequence can be incomplete. The result does not depend on partitioning.

    Returns one row per piece: ``doc_id``, ``source``, ``doc_tokens``, its ``start`` and ``length``
    in the document, its ``sequence_id`` and ``offset``, and its ``ids`` as little-endian 32-bit
    integers.

    A null or empty text produces only ``end_id``, a long text spans multiple sequences, and a null
    source is treated as ``""``. Rows with a null id are dropped and the rest are deduplicated by
    id. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if sequence_length < 1 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError(
            "sequence_length must be positive, and no weight may be negative"
        )
    with tasks.staging(docs.sparkSession):
        tokens_df = materialize(
            _tokenize(docs, Path(tokenizer_file).read_text("utf-8"), end_id)
        )

    sources, queue_sizes = _plan_queues(tokens_df, favoured=list(weights or {}))
    queue_weights = (
        queue_sizes
        if weights is None
        else [0, *(weights.get(source, 0) for source in sources)]
    )
    mixture = Mixture.of(queue_sizes, queue_weights, sequence_length)
    queued_df = _assign_queue_positions(tokens_df, sources, max(queue_sizes), seed)
    return map_batches(
        queued_df,
        partial(_split_into_pieces, mixture=mixture, window=sequence_length),
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Return each ``sequence_id`` with its ``input_ids`` and the start ``offsets`` of its pieces.

    A short sequence is padded to ``sequence_length``, unless its own length is a power of two.
    """

    def pad_sequence(data: bytes) -> np.ndarray:
        ids = np.frombuffer(data, "<i4")
        pad_length = 0 if len(ids).bit_count() == 1 else sequence_length - len(ids)
        return np.concatenate([ids, np.full(pad_length, pad_id, np.int32)])

    def pad_batches(batches: Batches) -> Iterator[Columns]:
        for chunk in tasks.iter_chunks(batches):
            input_ids = list(map(pad_sequence, chunk["data"].to_pylist()))
            yield chunk["sequence_id"], input_ids, chunk["offsets"]

    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences_df = (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "data"
            ),
            col("pieces.offset").alias("offsets"),
        )
    )
    return map_batches(
        sequences_df,
        pad_batches,
        "sequence_id long, input_ids array<int>, offsets array<long>",
    )


def _tokenize(docs: DataFrame, tokenizer_definition: str, end_id: int) -> DataFrame:
    if not 0 <= end_id < encoder_for(tokenizer_definition).vocabulary_size:
        raise ValueError(f"the vocabulary has no id {end_id}")
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(
        tokenizer_definition
    )

    def encode_batches(batches: Batches) -> Iterator[Columns]:
        encoder = encoder_for(broadcast_definition.value)
        end_id_bytes = np.array([end_id], encoder.id_type).tobytes()
        for chunk in tasks.iter_chunks(batches):
            encoded = encoder.encode(chunk["data"].to_pylist())
            rows = ((len(ids) + 1, ids.tobytes() + end_id_bytes) for ids in encoded)
            yield chunk["doc_id"], chunk["source"], *tasks.rows_to_columns(rows)

    texts_df = select_document_bytes(docs, text_or_empty("source").alias("source"))
    return map_batches(
        texts_df,
        encode_batches,
        "doc_id long, source string, doc_tokens long, data binary",
    )


def _plan_queues(
    tokens_df: DataFrame, favoured: list[str]
) -> tuple[list[str], list[int]]:
    """Return the sources with a dedicated queue, and all queue sizes (shared queue first)."""
    sizes_df = tokens_df.groupBy("source").agg(F.sum("doc_tokens").alias("size"))
    ranked_df = sizes_df.orderBy(
        col("source").isin(favoured).desc(), desc("size"), "source"
    )
    dedicated_sizes = dict(ranked_df.take(max(MAX_QUEUES, len(favoured))))
    total_tokens = tokens_df.agg(F.sum("doc_tokens")).first()[0] or 0
    return list(dedicated_sizes), [
        total_tokens - sum(dedicated_sizes.values()),
        *dedicated_sizes.values(),
    ]


def _assign_queue_positions(
    tokens_df: DataFrame, sources: list[str], max_queue_size: int, seed: int
) -> DataFrame:
    """Add each document's ``queue`` and the ``position`` of its first token in that queue.

    The cumulative sum has two levels: within shards, which are ranges of the random sort key, and
    across shard totals. This avoids skew by spreading even a very large source over many tasks.
    """
    shard_bits = max(
        _MIN_SHARD_BITS, math.ceil(math.log2(1 + max_queue_size / _TOKENS_PER_SHARD))
    )
    sort_key = xxhash64("doc_id", lit(seed))
    sharded_df = tokens_df.withColumns(
        {
            "queue": array_position(lit(sources).cast("array<string>"), col("source")),
            "shard": shiftright(sort_key, 64 - shard_bits),
        }
    )
    shard_totals_df = sharded_df.groupBy("queue", "shard").agg(
        F.sum("doc_tokens").alias("size")
    )
    cumulative_size = F.sum("size").over(Window.partitionBy("queue").orderBy("shard"))
    shard_offsets_df = shard_totals_df.select(
        "queue", "shard", (cumulative_size - col("size")).alias("before")
    )
    shard_window = Window.partitionBy("queue", "shard").orderBy(sort_key, "doc_id")
    position = (
        col("before") + F.sum("doc_tokens").over(shard_window) - col("doc_tokens")
    )
    return sharded_df.join(shard_offsets_df, ["queue", "shard"]).select(
        *tokens_df.columns, "queue", position.alias("position")
    )


def _split_into_pieces(
    batches: Batches, mixture: Mixture, window: int
) -> Iterator[Columns]:
    for chunk in tasks.iter_chunks(batches):
        doc_sizes, queues = chunk["doc_tokens"].to_numpy(), chunk["queue"].to_numpy()
        doc_bounds = np.concatenate([[0], np.cumsum(doc_sizes)])
        # Consecutive documents in a queue share a chunk-to-queue shift and are split together.
        shifts = chunk["position"].to_numpy() - doc_bounds[:-1]
        run_bounds = arrays.find_run_bounds(queues, shifts)
        starts, stream_offsets = np.hstack(
            [
                _find_piece_boundaries(
                    mixture,
                    window,
                    queues[first],
                    doc_bounds[first : last + 1],
                    shifts[first],
                )
                for first, last in zip(run_bounds, run_bounds[1:])
            ]
        )
        doc_indices = np.searchsorted(doc_bounds, starts, side="right") - 1
        piece_bounds = np.append(starts, doc_bounds[-1])
        data, _ = tasks.get_binary_buffer(chunk["data"])
        ids = data.view(f"<u{len(data) // doc_bounds[-1]}").astype("<u4")
        buffers = [None, pa.py_buffer(4 * piece_bounds), pa.py_buffer(ids)]
        yield (
            *chunk.select(["doc_id", "source", "doc_tokens"]).take(doc_indices).columns,
            starts - doc_bounds[doc_indices],
            np.diff(piece_bounds),
            *np.divmod(stream_offsets, window),
            pa.Array.from_buffers(pa.large_binary(), len(starts), buffers),
        )


def _find_piece_boundaries(
    mixture: Mixture, window: int, queue: int, doc_bounds: np.ndarray, shift: int
) -> np.ndarray:
    """Return each piece's start offset in the chunk and in the mixed stream.

    A new piece starts at every document, turn and sequence boundary.
    """
    doc_bounds = doc_bounds + shift
    turns = mixture.turns(queue, doc_bounds[0], doc_bounds[-1])
    remaining_capacity = -turns.in_stream % window
    sequence_starts = (turns.in_queue + remaining_capacity)[
        remaining_capacity < turns.tokens
    ]
    starts = np.unique(np.concatenate([doc_bounds, turns.in_queue, sequence_starts]))
    starts = starts[(doc_bounds[0] <= starts) & (starts < doc_bounds[-1])]
    turn_indices = np.searchsorted(turns.in_queue, starts, side="right") - 1
    return np.stack(
        [
            starts - shift,
            turns.in_stream[turn_indices] + starts - turns.in_queue[turn_indices],
        ]
    )
