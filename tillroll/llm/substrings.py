"""Exact substring deduplication using a distributed suffix array.

A *window* is the first ``min_bytes`` bytes of a suffix, and its *anchor* is its minimizer: the
short substring with the smallest hash. Equal windows have the same anchor at the same offset, so
that pair is the suffix array's bucket key, like the two-character prefix in a single-machine bucket
sort. Adjacent windows usually share an anchor and are shuffled together as a *segment*, which keeps
the shuffle size close to the text size. A suffix is unique if it is the only one in its bucket,
which requires no text comparison, or if it ties with neither neighbour after sorting. A unique
suffix has exactly one position in the corpus, so results are joined back to their documents without
a join key that duplicates could skew.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    length,
    lit,
    sequence,
    shiftleft,
    substring,
    xxhash64,
)

from tillroll.llm import arrays, tasks
from tillroll.llm.corpus import select_document_bytes, join_document_results
from tillroll.llm.deep_shallow import sort_suffixes
from tillroll.llm.tasks import Batches, Columns, map_batches
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import materialize

# Buckets with more distinct segments than this are split before sorting.
MAX_BUCKET_SEGMENTS = 2_000

_SPLIT_FACTOR = 4
_SEGMENTS_PER_SORT = 1_000
_RUNS_SCHEMA = "doc_id long, start long, end long"
_SEGMENTS_SCHEMA = (
    "bucket long, lead int, data binary, copies long, doc_id long, start long"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


class _TextSlice(NamedTuple):
    doc_id: int
    start: int
    data: bytes


class _Segments(NamedTuple):
    """A columnar batch of segments.

    Each segment is a run of ``windows`` consecutive windows that starts at ``offset`` in ``text``,
    with its anchor at ``offset + lead``.
    """

    text: bytes
    offset: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that occurs more than once.

    All occurrences are removed, including overlapping ones and repeats within a document. Returns
    ``doc_id``, ``n_bytes``, the maximal removed byte ``spans`` and the ``kept`` bytes, which are
    binary because a span boundary may split a multi-byte character. The result is exact: hashes are
    only used to select candidates for comparison.

    Null and empty texts, and texts shorter than ``min_bytes``, are returned unchanged. Long texts
    are not truncated. Rows with a null id are dropped, and the rest are deduplicated by id, so a
    duplicate row does not count as a repeat. Other columns are ignored. Empty input produces an
    empty result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    texts_df = select_document_bytes(docs)
    with tasks.staging(docs.sparkSession) as stage:
        singletons_df = stage(
            _group_runs_by_document(_find_singleton_runs(texts_df, min_bytes))
        )
        candidates_df = join_document_results(texts_df, singletons_df)
        segments_df = map_batches(
            candidates_df,
            partial(_split_into_segments, window=min_bytes),
            _SEGMENTS_SCHEMA,
        )
        buckets_df = _split_oversized_buckets(
            stage(_deduplicate_segments(segments_df)), min_bytes, stage
        )
        buckets_df = buckets_df.repartition("bucket").sortWithinPartitions("bucket")
        untied_runs_df = map_batches(
            buckets_df, partial(_sort_buckets, window=min_bytes), _RUNS_SCHEMA
        )
        unique_runs = singletons_df.unionByName(
            _group_runs_by_document(untied_runs_df)
        ).groupBy("doc_id")
        unique_runs = materialize(
            unique_runs.agg(flatten(collect_list("unique")).alias("unique"))
        )
    annotated_df = join_document_results(texts_df, unique_runs)
    return map_batches(
        annotated_df, partial(_remove_spans, window=min_bytes), _RESULT_SCHEMA
    )


def _find_singleton_runs(texts_df: DataFrame, window: int) -> DataFrame:
    """Return the runs of suffixes whose anchor is not used by any other run."""

    def extract_anchors(batches: Batches) -> Iterator[Columns]:
        full_texts = (
            _TextSlice(doc_id, 0, data)
            for chunk in tasks.iter_chunks(batches)
            for doc_id, data in zip(
                chunk["doc_id"].to_pylist(), chunk["data"].to_pylist()
            )
        )
        for segments in _iter_segments(full_texts, window):
            yield segments.anchor, segments.doc_id, segments.start, segments.start + segments.windows

    position_aggs = [F.min(name).alias(name) for name in ("doc_id", "start", "end")]
    runs_by_anchor = map_batches(
        texts_df, extract_anchors, f"anchor long, {_RUNS_SCHEMA}"
    ).groupBy("anchor")
    return runs_by_anchor.agg(count("*").alias("uses"), *position_aggs).filter(
        col("uses") == 1
    )


def _group_runs_by_document(runs_df: DataFrame) -> DataFrame:
    """Collect each document's runs into ``unique``, packing each start and end into one long."""
    packed_df = runs_df.select(
        "doc_id", (shiftleft("start", 32) + col("end")).alias("run")
    )
    # A document's runs are spread across all tasks, so map-side aggregation would save nothing.
    return (
        packed_df.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("run").alias("unique"))
    )


def _deduplicate_segments(segments_df: DataFrame) -> DataFrame:
    """Merge identical segments. ``doc_id`` and ``start`` are only valid when ``copies`` is 1."""
    return segments_df.groupBy("bucket", "lead", "data").agg(
        F.sum("copies").alias("copies"),
        F.min("doc_id").alias("doc_id"),
        F.min("start").alias("start"),
    )


def _split_oversized_buckets(
    segments_df: DataFrame, window: int, stage: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Split oversized buckets iteratively, down to one deduplicated window per bucket if needed."""
    small_bucket_dfs, band_width = [], window
    while band_width > 1:
        sizes_df = segments_df.groupBy("bucket").count()
        oversized_df = stage(
            sizes_df.filter(col("count") > MAX_BUCKET_SEGMENTS).select("bucket")
        )
        if oversized_df.isEmpty():
            break
        small_bucket_dfs.append(
            lookup_join(segments_df, oversized_df, "bucket", "anti")
        )
        band_width = -(-band_width // _SPLIT_FACTOR)
        bands_df = _split_into_bands(
            lookup_join(segments_df, oversized_df, "bucket", "semi"), window, band_width
        )
        segments_df = stage(_deduplicate_segments(bands_df))
    return reduce(DataFrame.unionByName, small_bucket_dfs, segments_df)


def _split_into_bands(
    segments_df: DataFrame, window: int, band_width: int
) -> DataFrame:
    """Split segments into bands by anchor offset and rebucket each by its windows' shared bytes."""
    lead, band_start = col("lead"), col("floor")
    last_lead = lead - (length("data") - window)
    band_starts = sequence(last_lead - last_lead % band_width, lead, lit(band_width))
    max_lead = least(lead, band_start + band_width - 1)
    min_lead = greatest(last_lead, band_start)
    shared_bytes = substring("data", lead - band_start + 1, window - band_width + 1)
    return segments_df.withColumn("floor", explode(band_starts)).select(
        xxhash64("bucket", band_start, shared_bytes).alias("bucket"),
        max_lead.alias("lead"),
        substring("data", lead - max_lead + 1, max_lead - min_lead + window).alias(
            "data"
        ),
        "copies",
        "doc_id",
        (col("start") + lead - max_lead).alias("start"),
    )


def _iter_segments(
    text_slices: Iterable[_TextSlice], window: int
) -> Iterator[_Segments]:
    """Group all windows in ``text_slices`` into segments and yield them one batch at a time."""
    step = tasks.CHUNK_BYTES // 4
    anchor_words = min(max(window // 48, 1), 4)
    chunks = (
        _TextSlice(
            doc_id,
            start + chunk_start,
            data[chunk_start : chunk_start + step + window - 1],
        )
        for doc_id, start, data in text_slices
        for chunk_start in range(0, len(data) - window + 1, step)
    )
    for batch in tasks.batch_by_size(chunks, lambda chunk: len(chunk.data), step):
        doc_ids, starts, texts = zip(*batch)
        text = b"".join(texts)
        bounds = np.cumsum([0, *map(len, texts)])
        hashes = arrays.hash_ngrams(
            arrays.mix_hashes(arrays.sliding_uint64_view(text)), anchor_words, 8
        )
        anchors = arrays.sliding_window_argmin(hashes, window - 8 * anchor_words + 1)

        start_limits = bounds[1:] - window + 1
        split_points = np.unique(
            np.concatenate([arrays.find_run_bounds(anchors), bounds[:-1], start_limits])
        )
        chunk_indices = np.searchsorted(bounds, split_points[:-1], side="right") - 1
        in_bounds = split_points[:-1] < start_limits[chunk_indices]
        offsets = split_points[:-1][in_bounds]
        chunk_indices = chunk_indices[in_bounds]
        yield _Segments(
            text,
            offsets,
            windows=np.diff(split_points)[in_bounds],
            lead=anchors[offsets] - offsets,
            anchor=hashes[anchors[offsets]].view(np.int64),
            doc_id=np.array(doc_ids)[chunk_indices],
            start=np.array(starts)[chunk_indices] + offsets - bounds[chunk_indices],
        )


def _iter_candidate_spans(
    batches: Batches, window: int
) -> Iterator[tuple[int, bytes, list[tuple]]]:
    """Yield each document with the byte spans of the window runs not known to be unique."""
    for chunk in tasks.iter_chunks(batches):
        unique_runs = chunk["unique"]
        packed_runs = unique_runs.values.to_numpy()
        bounds = unique_runs.offsets.to_pylist()
        documents = zip(chunk["doc_id"].to_pylist(), chunk["data"].to_pylist())
        for (doc_id, data), runs_start, runs_end in zip(documents, bounds, bounds[1:]):
            spans, position = [], 0
            for run in [
                *sorted(packed_runs[runs_start:runs_end].tolist()),
                (len(data) - window + 1) << 32,
            ]:
                if run >> 32 > position:
                    spans.append((position, (run >> 32) + window - 1))
                position = run & 0xFFFFFFFF
            yield doc_id, data, spans


def _split_into_segments(batches: Batches, window: int) -> Iterator[Columns]:
    candidates = (
        _TextSlice(doc_id, start, data[start:end])
        for doc_id, data, spans in _iter_candidate_spans(batches, window)
        for start, end in spans
    )
    for segments in _iter_segments(candidates, window):
        ends = segments.offset + segments.windows + window - 1
        # Repetitive text produces many identical segments, so count them before the shuffle.
        seen: dict[bytes, int] = {}
        first_indices = [
            seen.setdefault(segments.text[start:end], index)
            for index, (start, end) in enumerate(
                zip(segments.offset.tolist(), ends.tolist())
            )
        ]
        indices, copies = np.unique(first_indices, return_counts=True)
        yield segments.anchor[indices], segments.lead[indices], [
            *seen
        ], copies, segments.doc_id[indices], segments.start[indices]


def _sort_buckets(batches: Batches, window: int) -> Iterator[Columns]:
    """Sort the suffixes in each complete bucket and yield the runs of unique suffixes."""
    for batch in tasks.rebatch_by_key(batches, "bucket", _SEGMENTS_PER_SORT):
        text, bounds = tasks.get_binary_buffer(batch["data"])
        window_counts = np.diff(bounds) - window + 1
        suffixes = arrays.concat_ranges(bounds[:-1], window_counts)
        _, bucket_indices = np.unique(batch["bucket"].to_numpy(), return_inverse=True)
        anchors = bounds[:-1] + batch["lead"].to_numpy()
        bucket_and_offset = (
            np.repeat(bucket_indices * window + anchors, window_counts) - suffixes
        )
        bucket_order = np.argsort(bucket_and_offset, kind="stable")
        bucket_sizes = np.diff(arrays.find_run_bounds(bucket_and_offset[bucket_order]))

        suffix_array, is_tied = sort_suffixes(
            text, suffixes[bucket_order], bucket_sizes, window
        )

        is_untied = np.zeros(len(text), bool)
        is_untied[suffix_array] = ~(is_tied | np.roll(is_tied, -1))
        starts, ends = arrays.find_true_runs(is_untied)
        segment_indices = np.searchsorted(bounds, starts, side="right") - 1
        is_unique = batch["copies"].to_numpy()[segment_indices] == 1
        shift = (batch["start"].to_numpy() - bounds[:-1])[segment_indices]
        doc_ids = batch["doc_id"].to_numpy()[segment_indices]
        yield doc_ids[is_unique], (starts + shift)[is_unique], (ends + shift)[is_unique]


def _remove_spans(batches: Batches, window: int) -> Iterator[Columns]:
    def remove_from_document(
        doc_id: int, data: bytes, repeated_spans: list[tuple]
    ) -> tuple:
        spans = arrays.merge_spans(repeated_spans)
        bounds = [0, *(bound for span in spans for bound in span), len(data)]
        kept_bytes = b"".join(
            data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        return doc_id, len(data), spans, kept_bytes

    documents = _iter_candidate_spans(batches, window)
    for batch in tasks.batch_by_size(
        documents, lambda row: len(row[1]) + 1, tasks.CHUNK_BYTES
    ):
        yield tasks.rows_to_columns(
            remove_from_document(*document) for document in batch
        )
