"""Detect license notices anywhere in a document using MinHash LSH over sliding windows.

A template *matches* when a span 1.25 times its length contains enough of its word shingles.
Windows overlap so that every such span is fully contained in at least one window. This gives a
lower bound on the Jaccard similarity of window and template, which determines the number of bands.
Windows that collide with a template in any band are candidates, and are verified against the
actual words. The scan requires no shuffle.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_sort

from tillroll.llm import arrays, tasks
from tillroll.llm.corpus import select_document_bytes
from tillroll.llm.license_texts import TEMPLATES
from tillroll.llm.tasks import Batches, Columns, map_batches
from tillroll.llm.words import LOWER_ALPHANUMERIC, Words

ROWS_PER_BAND = 2
# Templates are broadcast to every executor, so cap their total size.
MAX_TEMPLATE_BYTES = 16 << 20

_TILE_SHINGLES = 2048
_FILTER_BITS = 18
_MATCH_SCHEMA = "struct<license: string, start: long, end: long, containment: double>"


class Match(NamedTuple):
    license: str
    start: int
    end: int
    containment: float


class WindowConfig(NamedTuple):
    """Sliding windows of ``blocks * stride`` shingles, each ``shingle_words`` words long."""

    shingle_words: int
    stride: int
    blocks: int


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    *,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    max_miss: float = 1e-6,
) -> DataFrame:
    """Return each ``doc_id`` with its sorted ``licenses`` and the supporting ``matches``.

    A match holds the license, its word span and its containment: the exact fraction of the
    template's shingles in that span, at least ``min_containment``. Matching ignores case and
    punctuation. Overlapping matches are resolved by highest containment, then longest span. The
    false negative probability is at most ``max_miss`` per match. A template with fewer than
    ``shingle_words`` words must appear in full.

    Null and empty texts have no matches, and long texts are never truncated. Rows with a null id
    are dropped and the rest are deduplicated by id. Other columns are ignored. Empty input returns
    an empty DataFrame.
    """
    if not (0 < min_containment <= 1 and 0 < max_miss < 1 and shingle_words > 0):
        raise ValueError(
            "min_containment and max_miss must be shares, and shingle_words positive"
        )
    variants = [
        (name, text.encode()) for name, texts in templates.items() for text in texts
    ]
    if sum(len(text) for _, text in variants) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_BYTES} bytes of templates at a time"
        )
    parsed_templates = [
        Template(name, text, shingle_words, min_containment) for name, text in variants
    ]
    broadcast_scanner = docs.sparkSession.sparkContext.broadcast(
        _LicenseScanner(parsed_templates, max_miss)
    )

    def scan_batches(batches: Batches) -> Iterator[Columns]:
        for chunk in tasks.iter_chunks(batches):
            yield chunk["doc_id"], broadcast_scanner.value.scan(
                chunk["data"].to_pylist()
            )

    matches_df = map_batches(
        select_document_bytes(docs),
        scan_batches,
        f"doc_id long, matches array<{_MATCH_SCHEMA}>",
    )
    licenses = array_sort(array_distinct("matches.license"))
    return matches_df.select("doc_id", licenses.alias("licenses"), "matches")


def compute_num_bands(similarity: float, max_miss: float) -> int:
    """Return the fewest bands with a false negative rate at most ``max_miss`` at ``similarity``."""
    collision_prob = similarity**ROWS_PER_BAND
    return (
        1
        if collision_prob >= 1
        else math.ceil(math.log(max_miss) / math.log1p(-collision_prob))
    )


class Template:
    """One variant of a license text, with a window configuration sized to its length."""

    def __init__(
        self, license: str, text: bytes, shingle_words: int, min_containment: float
    ):
        words = Words.of([text], LOWER_ALPHANUMERIC)
        shingle_size = min(shingle_words, len(words.starts))
        if not shingle_size:
            raise ValueError(f"a template of {license} has no words")
        self.license = license
        self.hashes = _hash_shingles(words.hashes(), shingle_size)
        self.shingles = set(
            _iter_shingles(words.spelled(0, len(words.starts)), shingle_size)
        )
        self.needed = math.ceil(round(min_containment * len(self.shingles), 9))
        self.reach = len(self.hashes) + len(self.hashes) // 4
        stride = 1 << max(self.reach.bit_length() - 2, 0)
        self.windowing = WindowConfig(
            shingle_size, stride, math.ceil((self.reach - 1) / stride) + 1
        )

    @property
    def least_similarity(self) -> float:
        """Lower bound on the Jaccard similarity to any window that contains a match."""
        window_size = self.windowing.stride * self.windowing.blocks
        return self.needed / (window_size + len(self.shingles) - self.needed)

    def verify(self, words: list[bytes], offset: int) -> Iterator[Match]:
        """Yield every match in ``words``, which start at word ``offset`` of their document."""
        shingle_size = self.windowing.shingle_words
        hits = [
            item
            for item in enumerate(_iter_shingles(words, shingle_size))
            if item[1] in self.shingles
        ]
        window_counts, left = Counter(), 0
        for position, shingle in hits:
            window_counts[shingle] += 1
            while (
                hits[left][0] <= position - self.reach
                or window_counts[hits[left][1]] > 1
            ):
                evicted = hits[left][1]
                window_counts[evicted] -= 1
                if not window_counts[evicted]:
                    del window_counts[evicted]
                left += 1
            if len(window_counts) >= self.needed:
                span = offset + hits[left][0], offset + position + shingle_size
                yield Match(
                    self.license, *span, len(window_counts) / len(self.shingles)
                )


class _BandTable:
    """LSH index of band keys for templates that share a window configuration."""

    def __init__(self, templates: list[Template], signatures: np.ndarray):
        self.templates = templates
        self.hash_count = signatures.shape[1]
        self.keys = _compute_band_keys(signatures)
        self.may_hold = np.zeros(1 << _FILTER_BITS, bool)
        self.may_hold[self.keys >> (32 - _FILTER_BITS)] = True

    def collisions(self, signatures: np.ndarray) -> Iterator[tuple[int, Template]]:
        """Yield ``(signature row, template)`` for each window and template sharing a band key."""
        keys = _compute_band_keys(signatures)
        candidates = np.flatnonzero(self.may_hold.take(keys >> (32 - _FILTER_BITS)))
        window_indices, band_indices = np.divmod(candidates, keys.shape[1])
        template_indices, hit_indices = np.nonzero(
            self.keys[:, band_indices] == keys[window_indices, band_indices]
        )
        for row, template_index in set(
            zip(window_indices[hit_indices].tolist(), template_indices.tolist())
        ):
            yield row, self.templates[template_index]


class _LicenseScanner:
    def __init__(self, templates: list[Template], max_miss: float):
        templates_by_config = defaultdict(list)
        hash_counts = Counter()
        for template in templates:
            templates_by_config[template.windowing].append(template)
            num_hashes = ROWS_PER_BAND * compute_num_bands(
                template.least_similarity, max_miss
            )
            hash_counts[template.windowing] = max(
                hash_counts[template.windowing], num_hashes
            )
        # Multiplying by an odd number permutes the 32-bit shingle hashes.
        max_hashes = max(hash_counts.values(), default=0)
        self.permutations = (
            np.random.default_rng(0).integers(1 << 32, size=max_hashes, dtype="u4") | 1
        )
        self.tables: dict[int, dict[WindowConfig, _BandTable]] = defaultdict(dict)
        for config, group in sorted(templates_by_config.items()):
            signatures = [
                self._permuted(t.hashes, hash_counts[config]).min(0) for t in group
            ]
            table = _BandTable(group, np.array(signatures))
            self.tables[config.shingle_words][config] = table

    def scan(self, texts: list[bytes]) -> list[list[Match]]:
        """Return the matches in each text.

        Windows may cross text boundaries. This only adds context, since verification is per text.
        """
        words = Words.of(texts, LOWER_ALPHANUMERIC)
        hashes = words.hashes()
        candidate_spans = defaultdict(list)
        for shingle_size, tables in self.tables.items():
            for template, start, end in self._retrieve(
                _hash_shingles(hashes, shingle_size), tables
            ):
                candidate_spans[template].append(
                    (start - template.reach, end + template.reach + shingle_size)
                )

        matches = [[] for _ in texts]
        for template, spans in candidate_spans.items():
            for start, end in arrays.merge_spans(spans):
                first_text, last_text = words.text_of(
                    np.clip([start, end], 0, len(hashes) - 1)
                ).tolist()
                for text_index in range(first_text, last_text + 1):
                    text_start, text_end = words.bounds[
                        text_index : text_index + 2
                    ].tolist()
                    span_words = words.spelled(
                        max(start, text_start), min(end, text_end)
                    )
                    matches[text_index] += template.verify(
                        span_words, max(start - text_start, 0)
                    )
        return [_resolve_overlapping_matches(text_matches) for text_matches in matches]

    def _retrieve(
        self, shingles: np.ndarray, tables: dict[WindowConfig, _BandTable]
    ) -> Iterator[tuple[Template, int, int]]:
        """Yield ``(template, start, end)`` for each candidate window.

        Window signatures are built from per-block minima, doubling the block size as needed.
        """
        max_stride = max(config.stride for config in tables)
        tile_size = max(_TILE_SHINGLES, max_stride)
        overlap = max_stride * max(config.blocks for config in tables)
        num_hashes = max(table.hash_count for table in tables.values())
        for offset in range(0, len(shingles), tile_size):
            tile = shingles.take(
                np.arange(offset, offset + tile_size + overlap), mode="clip"
            )
            minima, block_size = self._permuted(tile, num_hashes), 1
            for (_, stride, num_blocks), table in tables.items():
                while block_size < stride:
                    minima, block_size = (
                        np.minimum(minima[::2], minima[1::2]),
                        2 * block_size,
                    )
                block_minima = (
                    minima[i : i + tile_size // stride, : table.hash_count]
                    for i in range(num_blocks)
                )
                for window_index, template in table.collisions(
                    reduce(np.minimum, block_minima)
                ):
                    if (start := offset + window_index * stride) < len(shingles):
                        yield template, start, start + num_blocks * stride

    def _permuted(self, shingles: np.ndarray, num_hashes: int) -> np.ndarray:
        return shingles[:, None] * self.permutations[:num_hashes]


def _iter_shingles(
    words: list[bytes], shingle_size: int
) -> Iterator[tuple[bytes, ...]]:
    return zip(*(words[offset:] for offset in range(shingle_size)))


def _hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    return arrays.mix_hashes(arrays.hash_ngrams(word_hashes, shingle_size)).astype(
        np.uint32
    )


def _compute_band_keys(signatures: np.ndarray) -> np.ndarray:
    """Return one 32-bit key for each band of each signature."""
    rows = np.split(signatures, ROWS_PER_BAND, axis=1)
    return reduce(lambda key, row: key * np.uint32(0x9E3779B1) + row, rows)


def _resolve_overlapping_matches(matches: list[Match]) -> list[Match]:
    selected, covered_positions = [], set()
    for match in sorted(
        matches, key=lambda m: (-m.containment, m.start - m.end, m.start, m)
    ):
        if covered_positions.isdisjoint(positions := range(match.start, match.end)):
            selected.append(match)
            covered_positions.update(positions)
    return sorted(selected, key=lambda match: match.start)
