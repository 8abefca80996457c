"""Learn word vectors with random indexing and pool them into document features.

Based on Kanerva, Kristofersson and Holst (2000). Each symbol has a fixed, sparse *index vector*
with a few +1 and -1 entries. Its *context vector* is the sum of its neighbours' index vectors over
the whole corpus. Each word maps to two symbols, its spelling and its shape (e.g. ``Aaa.`` or
``AA!!``), so out-of-vocabulary words still get a meaningful vector. Symbols are hashed into a
fixed-size table, which bounds the model size regardless of the corpus size.
"""

import functools
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from tillroll.llm import tasks
from tillroll.llm.tasks import Batches, Columns, map_batches
from tillroll.llm.words import WHITESPACE_TO_SPACE, Words

SPELLING_SLOTS = 1 << 15
SHAPE_SLOTS = 1 << 13
DIMENSIONS = 32
# Three pooled word vectors plus two document-level scalar features.
NUM_FEATURES = 3 * DIMENSIONS + 2

_TOTAL_SLOTS = SPELLING_SLOTS + SHAPE_SLOTS
_SIGNS = np.array([1, -1, 1, -1])
_TABLE_BLOCKS = 1024
_WORDS_PER_BATCH = 1 << 16


def learn_word_vectors(texts_df: DataFrame) -> np.ndarray:
    """Learn an L2-normalized context vector per slot from the ``data`` column of ``texts_df``.

    Each task accumulates a table of partial sums, which are reduced by block across the cluster.
    """
    schema = "block long, sums binary"
    partial_sums_df = map_batches(texts_df.select("data"), _sum_context_vectors, schema)
    blocks = map_batches(
        partial_sums_df.repartition("block"), _sum_blocks, schema
    ).collect()
    table = np.zeros((_TOTAL_SLOTS, DIMENSIONS))
    for block_id, sums in blocks:
        table.reshape(_TABLE_BLOCKS, -1)[block_id] = np.frombuffer(sums, np.int64)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)).astype(
        np.float32
    )


def compute_pooled_features(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """Return one row of ``NUM_FEATURES`` values per text, all zeros if the text has no words."""
    words = Words.of(texts, WHITESPACE_TO_SPACE)
    slots = _slots(words)
    features = np.zeros((len(texts), NUM_FEATURES))
    for row, start, end in zip(
        features, words.bounds.tolist(), words.bounds[1:].tolist()
    ):
        if start < end:
            row[:] = _pool_word_vectors(slots[:, start:end], vectors)
    return features


def _pool_word_vectors(slots: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Pool one text's word vectors into a feature vector.

    The features are the mean, standard deviation, mean absolute difference between adjacent words,
    ratio of distinct spelling slots to words, and log word count.
    """
    count = slots.shape[1]
    total, sum_squares, sum_abs_diffs = np.zeros((3, DIMENSIONS))
    for start in range(0, count, _WORDS_PER_BATCH):
        spelling_slots, shape_slots = slots[:, start : start + _WORDS_PER_BATCH]
        word_vectors = vectors.take(spelling_slots, axis=0) + vectors.take(
            shape_slots, axis=0
        )
        ones = np.ones(len(word_vectors), np.float32)
        total += ones @ word_vectors
        sum_squares += ones @ np.square(word_vectors)
        sum_abs_diffs += ones[1:] @ np.abs(word_vectors[1:] - word_vectors[:-1])
    mean = total / count
    std = np.sqrt(np.maximum(sum_squares / count - mean**2, 0))
    distinct_ratio = (1 + np.count_nonzero(np.diff(np.sort(slots[0])))) / count
    return np.concatenate(
        [
            mean,
            std,
            sum_abs_diffs / max(count - 1, 1),
            [distinct_ratio, np.log1p(count)],
        ]
    )


def _slots(words: Words) -> np.ndarray:
    """Return a two-row array with each word's spelling slot and shape slot."""
    spelling_slots = words.hashes() & np.uint64(SPELLING_SLOTS - 1)
    shape_slots = words.hashes(_build_shape_table()) & np.uint64(SHAPE_SLOTS - 1)
    return np.stack([spelling_slots, shape_slots + np.uint64(SPELLING_SLOTS)]).view(
        np.int64
    )


@functools.cache
def _build_shape_table() -> bytes:
    """Build a table that maps letters and digits to their character class and keeps punctuation."""

    def classify_byte(byte: bytes) -> bytes:
        if byte.islower() or not byte.isascii():
            return b"a"
        return b"A" if byte.isupper() else b"0" if byte.isdigit() else byte

    return b"".join(classify_byte(bytes([value])) for value in range(256))


@functools.cache
def _build_index_vectors() -> np.ndarray:
    """Return the dimension assigned to each entry of ``_SIGNS`` in each slot's index vector."""
    return np.random.default_rng(0).integers(
        DIMENSIONS, size=(len(_SIGNS), _TOTAL_SLOTS), dtype=np.uint8
    )


def _sum_context_vectors(batches: Batches) -> Iterator[Columns]:
    table = np.zeros(_TOTAL_SLOTS * DIMENSIONS, np.int64)
    for chunk in tasks.iter_chunks(batches):
        words = Words.of(chunk["data"].to_pylist(), WHITESPACE_TO_SPACE)
        has_left_neighbour = np.ones(len(words.starts) + 1, bool)
        has_left_neighbour[words.bounds] = False
        slots = _slots(words)
        positions = np.flatnonzero(has_left_neighbour)
        left = slots[:, positions - 1].ravel()
        right = slots[:, positions].ravel()
        for row_offsets, neighbours in (left * DIMENSIONS, right), (
            right * DIMENSIONS,
            left,
        ):
            for dimensions, sign in zip(_build_index_vectors(), _SIGNS):
                np.add.at(table, row_offsets + dimensions.take(neighbours), sign)
    yield _serialize_nonzero_blocks(table.reshape(_TABLE_BLOCKS, -1))


def _serialize_nonzero_blocks(table: np.ndarray) -> Columns:
    nonzero_block_ids = np.flatnonzero(table.any(axis=1))
    return nonzero_block_ids, [
        table[block_id].tobytes() for block_id in nonzero_block_ids
    ]


def _sum_blocks(batches: Batches) -> Iterator[Columns]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block_id, sums in zip(batch["block"].to_pylist(), batch["sums"]):
            totals[block_id] = totals.get(block_id, 0) + np.frombuffer(
                sums.as_buffer(), np.int64
            )
    yield list(totals), [sums.tobytes() for sums in totals.values()]
