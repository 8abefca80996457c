"""Index arithmetic and hashing on numpy arrays."""

import numpy as np

# Odd multipliers with well-distributed bits, from the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for every start and size into one array."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start of each run of rows equal in all ``columns``, then the last run's end."""
    is_boundary = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.concatenate([[0], np.flatnonzero(is_boundary) + 1, [len(columns[0])]])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values in ``mask``."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


def sliding_uint64_view(data: bytes | np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a view that reads the eight bytes at each offset of ``data`` as a uint64."""
    return np.ndarray((len(data) - 7,), f"{byte_order}u8", data, strides=(1,))


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values so that each output bit depends on every input bit."""
    values = values * _GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    values *= _MIX_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values


def hash_ngrams(hashes: np.ndarray, size: int, step: int = 1) -> np.ndarray:
    """Return a hash for each n-gram of ``size`` elements spaced ``step`` apart in ``hashes``."""
    num_ngrams = max(len(hashes) - (size - 1) * step, 0)
    ngram_hashes = hashes[:num_ngrams].copy()
    for offset in range(step, size * step, step):
        ngram_hashes *= _GOLDEN_RATIO_64
        ngram_hashes += hashes[offset : offset + num_ngrams]
    return ngram_hashes


def sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window of ``width`` hashes.

    Only the upper 32 bits are compared, and ties go to the leftmost hash. The selection depends
    only on the window's contents, so identical windows select the same relative position.
    """
    if len(hashes) < width:
        return np.empty(0, np.int64)
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & _POSITION_MASK).view(np.int64)
