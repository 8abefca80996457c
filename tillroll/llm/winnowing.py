"""Detect benchmark contamination in training documents using winnowing.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting"
(2003). Documents and benchmark items are both fingerprinted with the minimum k-gram hash of each
sliding window of words, so a shared window yields the same fingerprint at the same offset. Each
hit is then extended by comparing the actual words, which recovers the full matching passage.
"""

import functools
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, size, struct, xxhash64

from tillroll.llm import arrays, tasks
from tillroll.llm.corpus import (
    select_document_bytes,
    text_or_empty,
    filter_by_text,
    exclude_documents,
)
from tillroll.llm.tasks import Batches, Columns, map_batches
from tillroll.llm.words import LOWER_ALPHANUMERIC, Words
from tillroll.operators.joins import lookup_join, measure_size_bytes
from tillroll.sources.scratch import materialize

# For benchmarks up to this size, broadcast the fingerprints to avoid shuffling the corpus.
MAX_BROADCAST_BYTES = 16 << 20
# Longer n-grams produce fewer chance matches; shorter ones need fewer fingerprints.
NGRAM_SIZE = 7

_RESULT_SCHEMA = "doc_id long, n_words long, spans array<struct<start: long, end: long>>, item_ids array<string>"


def find_benchmark_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, min_words: int = 10
) -> DataFrame:
    """Find every run of at least ``min_words`` words that a document shares with a benchmark item.

    Shorter items must match in full. Words are runs of digits, a-z (case-insensitive) and non-ASCII
    characters. ``benchmark_df`` must have ``item_id`` and ``text`` columns. Returns one row per
    ``doc_id`` with ``n_words``, the maximal matching ``spans``, and ``item_ids`` as sorted strings.

    Null and empty texts have no words in either input, and long texts are never truncated. Item ids
    are deduplicated; an item with a null id contributes spans but is omitted from ``item_ids``.
    Documents with a null id are dropped, and documents that share an id count once. Other columns
    are ignored. An empty corpus yields no rows, and an empty benchmark yields no spans.
    """
    texts_df = select_document_bytes(docs_df)
    items_df = _select_benchmark_items(benchmark_df)
    if not (index := _broadcast_index(items_df, min_words)):
        return _search_with_shuffle_join(texts_df, items_df, min_words)

    def search_batches(batches: Batches) -> Iterator[Columns]:
        for chunk in tasks.iter_chunks(batches):
            results = index.value.search(chunk["data"].to_pylist())
            yield chunk["doc_id"], *tasks.rows_to_columns(results)

    return map_batches(texts_df, search_batches, _RESULT_SCHEMA)


def decontaminate(
    docs_df: DataFrame, benchmark_df: DataFrame, min_words: int = 10
) -> DataFrame:
    """Drop documents flagged by :func:`find_benchmark_overlaps`, preserving all columns."""
    if index := _broadcast_index(_select_benchmark_items(benchmark_df), min_words):
        return filter_by_text(
            docs_df,
            lambda texts: [not spans for _, spans, _ in index.value.search(texts)],
        )
    return exclude_documents(
        docs_df,
        find_benchmark_overlaps(docs_df, benchmark_df, min_words).filter(
            size("spans") > 0
        ),
    )


def winnow(word_hashes: np.ndarray, window_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprints covering every window of ``window_words`` words, and their positions."""
    ngram_size = min(NGRAM_SIZE, window_words)
    ngram_hashes = arrays.mix_hashes(
        arrays.hash_ngrams(word_hashes, ngram_size) + np.uint64(window_words)
    )
    min_positions = arrays.sliding_window_argmin(
        ngram_hashes, window_words - ngram_size + 1
    )
    positions = min_positions[np.diff(min_positions, prepend=-1) > 0]
    return ngram_hashes[positions].view(np.int64), positions


def _select_benchmark_items(benchmark_df: DataFrame) -> DataFrame:
    data = text_or_empty("text").cast("binary").alias("data")
    return benchmark_df.select(col("item_id").cast("string"), data)


def _broadcast_index(items_df: DataFrame, min_words: int) -> Broadcast | None:
    """Broadcast a fingerprint index of all items, or return None if they exceed the size limit."""
    if min_words < 1:
        raise ValueError("min_words must be positive")
    if measure_size_bytes(items_df) > MAX_BROADCAST_BYTES:
        return None
    return items_df.sparkSession.sparkContext.broadcast(
        _FingerprintIndex(items_df.collect(), min_words)
    )


def _fingerprint_items(texts: list[bytes], min_words: int) -> np.ndarray:
    """Return a four-row array: fingerprint, text index, position in the text, and window size."""
    words = Words.of(texts, LOWER_ALPHANUMERIC)
    hashes = words.hashes()
    windows = np.minimum(np.diff(words.bounds), min_words)
    tables = [np.empty((4, 0), np.int64)]
    for window in np.unique(windows[windows > 0]).tolist():
        fingerprints, positions = winnow(hashes, window)
        item_indices = words.text_of(positions)
        table = np.stack(
            [
                fingerprints,
                item_indices,
                positions - words.bounds[item_indices],
                windows[item_indices],
            ]
        )
        tables.append(table[:, windows[item_indices] == window])
    return np.hstack(tables)


class _FingerprintIndex:
    """A sorted index of benchmark item fingerprints."""

    def __init__(self, items: list[tuple[str | None, bytes]], min_words: int):
        self.ids = [item[0] for item in items]
        self.texts = [item[1] for item in items]
        table = _deduplicate_fingerprints(
            _fingerprint_items(self.texts, min_words), self.texts, min_words
        )
        self.prints, self.items, self.positions, windows = table.copy()
        self.windows = np.unique(windows).tolist()

    def search(
        self, texts: list[bytes]
    ) -> Iterator[tuple[int, list[tuple], list[str]]]:
        """Yield the word count, matching spans and matching item ids for each text."""
        words = Words.of(texts, LOWER_ALPHANUMERIC)
        hits = self._hits(words)
        for text_index, (start, end) in enumerate(pairwise(words.bounds.tolist())):
            spans, item_ids = [], set()
            text_words = words.spelled(start, end) if text_index in hits else []
            for item_index, window, position_pairs in hits.get(text_index, []):
                if item_spans := _extend_matches(
                    position_pairs,
                    text_words,
                    _split_words(self.texts[item_index]),
                    window,
                ):
                    spans += item_spans
                    item_ids.add(self.ids[item_index])
            yield end - start, arrays.merge_spans(spans), sorted(item_ids - {None})

    def _hits(self, words: Words) -> dict[int, list[tuple[int, int, np.ndarray]]]:
        """Map each text index to its fingerprint hits: (item index, window, position pairs)."""
        hashes, hits = words.hashes(), defaultdict(list)
        for window in self.windows:
            fingerprints, positions = winnow(hashes, window)
            starts = np.searchsorted(self.prints, fingerprints)
            if not len(
                matched := np.flatnonzero(
                    self.prints.take(starts, mode="clip") == fingerprints
                )
            ):
                continue
            counts = (
                np.searchsorted(self.prints, fingerprints[matched], side="right")
                - starts[matched]
            )
            entries = arrays.concat_ranges(starts[matched], counts)
            hit_positions = np.repeat(positions[matched], counts)
            item_order = np.argsort(self.items[entries], kind="stable")
            entries = entries[item_order]
            hit_positions = hit_positions[item_order]
            text_indices = words.text_of(hit_positions)
            item_indices = self.items[entries]
            position_pairs = np.column_stack(
                [hit_positions - words.bounds[text_indices], self.positions[entries]]
            )
            for start, end in pairwise(
                arrays.find_run_bounds(item_indices, text_indices)
            ):
                hits[text_indices[start]].append(
                    (item_indices[start], window, position_pairs[start:end])
                )
        return hits


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(LOWER_ALPHANUMERIC).split()


def _deduplicate_fingerprints(
    table: np.ndarray, texts: list[bytes], min_words: int
) -> np.ndarray:
    """Sort the table by fingerprint and drop duplicates with the same item and surrounding words.

    These duplicates find no new matches, but multiply the hits for a document that is also
    repetitive.
    """
    table = table[:, np.lexsort(table[1::-1])]
    fingerprints, item_indices, positions, _ = table
    bounds = arrays.find_run_bounds(fingerprints, item_indices)
    keep_mask = np.ones(len(fingerprints), bool)
    get_item_words = functools.cache(lambda item_index: _split_words(texts[item_index]))
    for run in np.flatnonzero(np.diff(bounds) > 1):
        words = get_item_words(item_indices[bounds[run]])
        seen = {}
        for entry in range(bounds[run], bounds[run + 1]):
            context = words[
                max(positions[entry] - min_words, 0) : positions[entry] + min_words
            ]
            key = min(positions[entry], min_words), *context
            keep_mask[entry] = seen.setdefault(key, entry) == entry
    return table[:, keep_mask]


def _extend_matches(
    position_pairs: np.ndarray,
    text_words: list[bytes],
    item_words: list[bytes],
    min_words: int,
) -> list[tuple[int, int]]:
    """Extend hits, given in text order, to maximal matching spans of at least ``min_words``."""
    # End of the last match at each alignment offset. Only the most recent offsets can be hit again,
    # so a ring buffer is enough.
    match_ends, spans = [0] * len(item_words), []
    for text_pos, item_pos in map(np.ndarray.tolist, position_pairs):
        offset = text_pos - item_pos
        if text_pos < match_ends[offset % len(item_words)]:
            continue
        start = end = text_pos
        min_start = max(offset, 0)
        max_end = min(len(text_words), len(item_words) + offset)
        while (
            start > min_start
            and text_words[start - 1] == item_words[start - 1 - offset]
        ):
            start -= 1
        while end < max_end and text_words[end] == item_words[end - offset]:
            end += 1
        match_ends[offset % len(item_words)] = end
        if end - start >= min_words:
            spans[-1:] = arrays.merge_spans([*spans[-1:], (start, end)])
    return spans


def _search_with_shuffle_join(
    texts_df: DataFrame, items_df: DataFrame, min_words: int
) -> DataFrame:
    """Join on fingerprint to find each document's candidate items, then verify the candidates."""

    def fingerprint_item_batches(batches: Batches) -> Iterator[Columns]:
        for chunk in tasks.iter_chunks(batches):
            fingerprints, item_indices, _, windows = _fingerprint_items(
                chunk["data"].to_pylist(), min_words
            )
            yield fingerprints, chunk["item"].take(item_indices), windows

    with tasks.staging(texts_df.sparkSession) as stage:
        items_df = stage(items_df.distinct().withColumn("item", xxhash64("data")))
        item_fingerprints_df = stage(
            map_batches(
                items_df, fingerprint_item_batches, "print long, item long, window long"
            ).distinct()
        )
        windows = [
            row.window
            for row in item_fingerprints_df.select("window").distinct().collect()
        ]
        fingerprint_docs = functools.partial(_fingerprint_documents, windows=windows)
        doc_fingerprints_df = stage(
            map_batches(texts_df, fingerprint_docs, "print long, doc_id long")
        )
        pairs_df = stage(
            lookup_join(doc_fingerprints_df, item_fingerprints_df, "print")
            .select("doc_id", "item")
            .distinct()
        )
        candidates = lookup_join(pairs_df, items_df, "item").groupBy("doc_id")
        candidates = candidates.agg(
            collect_list(struct("item_id", "data")).alias("items")
        )
        candidates = materialize(candidates)
    verify_candidates = functools.partial(_search_candidate_items, min_words=min_words)
    return map_batches(
        texts_df.join(candidates.hint("merge"), "doc_id", "left"),
        verify_candidates,
        _RESULT_SCHEMA,
    )


def _fingerprint_documents(batches: Batches, windows: list[int]) -> Iterator[Columns]:
    for chunk in tasks.iter_chunks(batches):
        words = Words.of(chunk["data"].to_pylist(), LOWER_ALPHANUMERIC)
        hashes = words.hashes()
        for window in windows:
            fingerprints, positions = winnow(hashes, window)
            yield fingerprints, chunk["doc_id"].take(words.text_of(positions))


def _search_candidate_items(batches: Batches, min_words: int) -> Iterator[Columns]:
    empty_index = _FingerprintIndex([], min_words)

    def search_document(text: bytes, items: list[dict] | None) -> tuple:
        index = (
            _FingerprintIndex([tuple(item.values()) for item in items], min_words)
            if items
            else empty_index
        )
        return next(index.search([text]))

    for chunk in tasks.iter_chunks(batches):
        results = map(
            search_document, chunk["data"].to_pylist(), chunk["items"].to_pylist()
        )
        yield chunk["doc_id"], *tasks.rows_to_columns(results)
