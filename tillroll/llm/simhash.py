"""Near-duplicate detection using 64-bit SimHash fingerprints and multi-index hashing.

Based on Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
Two fingerprints within distance ``r`` differ by at most ``r // m`` bits in at least one of their
``m`` segments. Each segment has a hash table whose buckets (*cells*) group fingerprints by that
segment's value. A fingerprint probes the cells in that small Hamming ball around each of its
segments, and the candidates are verified on all 64 bits. The search has no false negatives.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from tillroll.llm import arrays, tasks
from tillroll.llm.corpus import select_document_bytes
from tillroll.llm.tasks import Batches, Columns, map_batches
from tillroll.operators.graph import connected_components
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import materialize

# Cells with more entries or probes than this are tiled to spread verification across tasks.
TILE_SIZE = 512

_SEED = 42
_SHINGLES_PER_BATCH = (1 << 16) - 1


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each ``doc_id`` with its 64-bit SimHash ``fingerprint``, stored as a signed long.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64
    hash of more than half the shingles. A text with fewer than ``shingle_words`` words forms a
    single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batches(batches: Batches) -> Iterator[Columns]:
        for chunk in tasks.iter_chunks(batches):
            fingerprints = [
                _compute_simhash(text, shingle_words)
                for text in chunk["data"].to_pylist()
            ]
            yield chunk["doc_id"], np.frombuffer(b"".join(fingerprints), ">i8").astype(
                np.int64
            )

    return map_batches(
        select_document_bytes(docs),
        fingerprint_batches,
        "doc_id long, fingerprint long",
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster near-duplicate documents and return ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the minimum ``doc_id`` in the connected component.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Long texts are not
    truncated. Rows with a null id are dropped, and the rest are deduplicated by id. Other columns
    are ignored. Empty input produces an empty result.
    """
    return find_hamming_components(
        materialize(compute_fingerprints(docs, shingle_words)), max_distance
    )


def find_hamming_components(
    fingerprints_df: DataFrame, max_distance: int = 3, segments: int = 2
) -> DataFrame:
    """Add ``component_id`` to a DataFrame of unique ``doc_id`` values and their ``fingerprint``.

    The search is cheapest when a segment has about as many possible values as there are
    fingerprints, so the default of two 32-bit segments suits billions of documents.
    """
    if segments not in (2, 4, 8, 16) or max_distance < 0:
        raise ValueError("segments must be 2, 4, 8 or 16, and max_distance at least 0")
    with tasks.staging(fingerprints_df.sparkSession) as stage:
        nodes_df = stage(
            fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        tiles_df = _build_tiles(nodes_df, segments, max_distance // segments, stage)
        find_edges = partial(_find_spanning_edges, max_distance=max_distance)
        roots_df = connected_components(
            map_batches(tiles_df, find_edges, "item_1 long, item_2 long")
        )
        component_id = coalesce("root", "node").alias("component_id")
        components_df = materialize(
            nodes_df.join(roots_df, "node", "left").select("fingerprint", component_id)
        )
    return lookup_join(fingerprints_df, components_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digest_batch := b"".join(islice(digests, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digest_batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _build_tiles(
    nodes_df: DataFrame,
    segments: int,
    radius: int,
    stage: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Assign each cell's entries and probes to tiles, partitioned and sorted by ``tile``."""
    entries_df = nodes_df.withColumn("cell", explode(_compute_cell_keys(segments)))
    members_df = entries_df.withColumn("is_probe", explode(lit([False, True])))
    if radius:
        occupied_df = entries_df.select("cell").distinct()
        probes_df = lookup_join(
            _generate_hamming_probes(entries_df, 64 // segments, radius),
            occupied_df,
            "cell",
            "semi",
        )
        members_df = members_df.unionByName(
            stage(probes_df).withColumn("is_probe", lit(True))
        )

    num_probes = count_if("is_probe")
    num_entries = count_if(~col("is_probe"))
    cell_counts_df = members_df.groupBy("cell").agg(
        num_probes.alias("probes"), num_entries.alias("entries")
    )
    # Skip cells with a single probe: it can only be the cell's sole entry probing itself.
    members_df = lookup_join(
        members_df, stage(cell_counts_df.filter(col("probes") > 1)), "cell"
    )
    num_rows, num_cols = (ceil(col(name) / TILE_SIZE) for name in ("probes", "entries"))
    is_probe = col("is_probe")
    fingerprint_hash = xxhash64("fingerprint")
    replica_index = col("other")
    replica_indices = sequence(lit(0), when(is_probe, num_cols).otherwise(num_rows) - 1)
    tile_row = when(is_probe, pmod(fingerprint_hash, num_rows)).otherwise(replica_index)
    tile_col = when(is_probe, replica_index).otherwise(pmod(fingerprint_hash, num_cols))
    return (
        members_df.withColumn("other", explode(replica_indices))
        .select(
            xxhash64("cell", tile_row, tile_col).alias("tile"),
            "is_probe",
            "fingerprint",
            "node",
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "is_probe")
    )


def _compute_cell_keys(segments: int) -> Column:
    """Return one cell key per hash table: the segment's bits prefixed with the table index."""
    segment_bits = 64 // segments
    values = (
        shiftright("fingerprint", segment_bits * index) for index in range(segments)
    )
    return array(
        [
            value.bitwiseAND((1 << segment_bits) - 1) + (index << segment_bits)
            for index, value in enumerate(values)
        ]
    )


def _generate_hamming_probes(
    entries_df: DataFrame, segment_bits: int, radius: int
) -> DataFrame:
    """Generate each entry's probes of other cells within Hamming distance ``radius``.

    Distance is symmetric, so only the higher cell of each pair needs to probe the lower one.
    """
    flip_masks = [
        sum(1 << bit for bit in bit_positions)
        for distance in range(1, radius + 1)
        for bit_positions in combinations(range(segment_bits), distance)
    ]
    probed_cell = col("cell").bitwiseXOR(col("flip"))
    return (
        entries_df.withColumn("flip", explode(lit(np.array(flip_masks, np.int64))))
        .filter(probed_cell < col("cell"))
        .select("fingerprint", "node", probed_cell.alias("cell"))
    )


def _find_spanning_edges(batches: Batches, max_distance: int) -> Iterator[Columns]:
    """Compare each tile's probes with its entries and yield a spanning forest of the matches."""
    for batch in tasks.rebatch_by_key(batches, "tile", 2 * TILE_SIZE):
        tiles = batch["tile"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
        probes = np.flatnonzero(is_probe)
        entries = np.flatnonzero(~is_probe)
        entry_starts = np.searchsorted(tiles[entries], tiles[probes])
        entry_counts = (
            np.searchsorted(tiles[entries], tiles[probes], side="right") - entry_starts
        )
        left = np.repeat(probes, entry_counts)
        right = entries[arrays.concat_ranges(entry_starts, entry_counts)]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )

        nodes, node_indices = np.unique(batch["node"].to_numpy(), return_inverse=True)
        edges = node_indices[left[is_match]], node_indices[right[is_match]]
        roots = nodes[_find_component_roots(len(nodes), *edges)]
        yield nodes[roots < nodes], roots[roots < nodes]


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return roots
