"""Deep-shallow suffix sorting of the buckets within a single task.

Based on Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm"
(2004). Multikey quicksort sorts each bucket to a shallow depth. Suffixes that are still tied are
inserted into a blind trie, which reads each of them once regardless of their common prefix length.
Each step is vectorised with numpy across all buckets and tries.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillroll.llm.arrays import sliding_uint64_view, concat_ranges

SHALLOW_DEPTH = 32
# As in the paper, a group too large for a trie is partitioned further until it is small enough.
MAX_TRIE_LEAVES = 32

_KEY_BYTES = 8
_LEADING_ZEROS = np.array([8 - value.bit_length() for value in range(256)])


def sort_suffixes(
    text: np.ndarray, suffixes: np.ndarray, bucket_sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each bucket of ``suffixes`` (offsets into ``text``) by their first ``depth`` bytes.

    Buckets must be contiguous, every suffix must have at least ``depth`` bytes, and ``depth`` must
    be at least eight. Returns the suffix array and a mask of the entries that share their first
    ``depth`` bytes with the previous entry.
    """
    order = suffixes.copy()
    tied = np.zeros(len(suffixes), bool)
    keys = sliding_uint64_view(text, ">")
    rng = np.random.default_rng(0)
    # One row per unsorted group: start index, size and common prefix length in bytes.
    starts = np.cumsum(bucket_sizes) - bucket_sizes
    groups = np.column_stack([starts, bucket_sizes, np.zeros_like(starts)])[
        bucket_sizes > 1
    ]
    deep_groups = [groups[:0]]
    while len(groups):
        groups = _partition_by_pivot(keys, order, groups, depth, rng)
        start, size, prefix_len = groups.T
        is_tied = prefix_len >= depth
        is_deep = ~is_tied & (prefix_len >= SHALLOW_DEPTH) & (size <= MAX_TRIE_LEAVES)
        tied[concat_ranges(start[is_tied] + 1, size[is_tied] - 1)] = True
        deep_groups.append(groups[is_deep])
        groups = groups[~is_tied & ~is_deep]

    start, size, _ = np.concatenate(deep_groups).T
    if len(start):
        indices = concat_ranges(start, size)
        tails = sliding_window_view(text, depth - SHALLOW_DEPTH)[
            order[indices] + SHALLOW_DEPTH
        ]
        leaves, prefix_len = _BlindTries(tails, size).in_order()
        order[indices], tied[indices] = (
            order[indices][leaves],
            SHALLOW_DEPTH + prefix_len >= depth,
        )
    return order, tied


def _partition_by_pivot(
    keys: np.ndarray,
    order: np.ndarray,
    groups: np.ndarray,
    depth: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Run one multikey quicksort step: partition each group three ways on its next eight bytes."""
    start, size, prefix_len = groups.T
    offset = np.minimum(prefix_len, depth - _KEY_BYTES)
    indices = concat_ranges(start, size)
    group_ids = np.repeat(np.arange(len(groups)), size)
    suffixes = order[indices]
    key = keys[suffixes + offset[group_ids]].astype(np.uint64)
    pivot = key[np.cumsum(size) - 1 - rng.integers(size)][group_ids]
    partition_ids = 3 * group_ids + (key >= pivot) + (key > pivot)
    order[indices] = suffixes[np.argsort(partition_ids, kind="stable")]

    sizes = np.bincount(partition_ids)
    unsorted = np.flatnonzero(sizes > 1)
    parent, side = np.divmod(unsorted, 3)
    starts = indices[(np.cumsum(sizes) - sizes)[unsorted]]
    return np.column_stack(
        [starts, sizes[unsorted], prefix_len[parent] + _KEY_BYTES * (side == 1)]
    )


class _BlindTries:
    """One binary blind trie per group of strings. Each node stores only its branching bit index.

    Inserting string ``i`` creates node ``i``, whose children are in ``links[2 * i : 2 * i + 2]``;
    a link value of ``~i`` denotes the leaf for string ``i``. The first string of a group creates
    no node, and its first link points to the root.
    """

    def __init__(self, strings: np.ndarray, sizes: np.ndarray):
        # Append a sequence number so that identical strings still have a bit to branch on.
        tiebreaker = concat_ranges(np.zeros_like(sizes), sizes).astype(np.uint8)
        self.strings = np.column_stack([strings, tiebreaker])
        self.firsts = np.cumsum(sizes) - sizes
        self.branch_bits = np.zeros(len(strings), np.int64)
        self.links = np.zeros(2 * len(strings), np.int64)
        self.links[2 * self.firsts] = ~self.firsts
        for offset in range(1, sizes.max()):
            starts = self.firsts[sizes > offset]
            self._insert(starts + offset, roots=2 * starts)

    def in_order(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each trie's string indices in sorted order, and their LCP array in bytes.

        The LCP array holds each string's longest common prefix length with the previous string.
        """
        frontier = self.links[2 * self.firsts]
        prefix_bits = np.zeros(len(self.firsts), np.int64)
        while len(indices := np.flatnonzero(frontier >= 0)):
            nodes = frontier[indices]
            frontier[indices] = self.links[2 * nodes]
            frontier = np.insert(frontier, indices + 1, self.links[2 * nodes + 1])
            prefix_bits = np.insert(prefix_bits, indices + 1, self.branch_bits[nodes])
        return ~frontier, prefix_bits // 8

    def _insert(self, new_ids: np.ndarray, roots: np.ndarray) -> None:
        """Insert each string: descend to a leaf, compare, and branch at the first differing bit."""
        total_bits = np.full(len(new_ids), 8 * self.strings.shape[1])
        leaf_ids = ~self.links[self._walk(new_ids, roots, total_bits)]
        byte = np.argmax(self.strings[new_ids] != self.strings[leaf_ids], axis=1)
        bit = (
            8 * byte
            + _LEADING_ZEROS[self.strings[new_ids, byte] ^ self.strings[leaf_ids, byte]]
        )
        link = self._walk(new_ids, roots, bit)
        side = self._bit(new_ids, bit)
        self.branch_bits[new_ids] = bit
        self.links[2 * new_ids + side] = ~new_ids
        self.links[2 * new_ids + 1 - side] = self.links[link]
        self.links[link] = new_ids

    def _walk(
        self, string_ids: np.ndarray, roots: np.ndarray, stop_bits: np.ndarray
    ) -> np.ndarray:
        """Return each string's link to its leaf, or to the first node at or past its stop bit."""
        link = roots.copy()
        active = np.arange(len(string_ids))
        while len(active):
            nodes = self.links[link[active]]
            can_descend = (nodes >= 0) & (self.branch_bits[nodes] < stop_bits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            link[active] = 2 * nodes + self._bit(
                string_ids[active], self.branch_bits[nodes]
            )
        return link

    def _bit(self, string_ids: np.ndarray, bit_offsets: np.ndarray) -> np.ndarray:
        return (
            self.strings[string_ids, bit_offsets >> 3] >> (7 - (bit_offsets & 7))
        ) & 1
