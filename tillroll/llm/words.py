"""Vectorized tokenization and word hashing for batches of UTF-8 texts."""

from dataclasses import dataclass

import numpy as np

from tillroll.llm.arrays import sliding_uint64_view, mix_hashes, find_true_runs

_SPACE = ord(" ")
_BYTES = [bytes([value]) for value in range(256)]

# Translation tables for bytes.translate that map word delimiters to spaces.
WHITESPACE_TO_SPACE = b"".join(b" " if byte.isspace() else byte for byte in _BYTES)
LOWER_ALPHANUMERIC = b"".join(
    byte.lower() if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], translation_table: bytes) -> "Words":
        data = b" ".join([*texts, b" " * 8]).translate(translation_table)
        starts, ends = find_true_runs(np.frombuffer(data, np.uint8) != _SPACE)
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        return cls(data, starts, ends, np.searchsorted(starts, text_starts))

    def hashes(self, translation_table: bytes | None = None) -> np.ndarray:
        """Hash each word's length and first and last 8 bytes, after any ``translation_table``."""
        uint64_view = sliding_uint64_view(
            self.data.translate(translation_table) if translation_table else self.data
        )
        lengths = (self.ends - self.starts).view(np.uint64)
        excess_bits = 64 - 8 * np.minimum(lengths, 8)
        prefix = uint64_view[self.starts] << excess_bits
        suffix = uint64_view[np.maximum(self.ends - 8, self.starts)] << excess_bits
        return mix_hashes(mix_hashes(prefix + lengths) + suffix)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def spelled(self, start: int, end: int) -> list[bytes]:
        """Return the words from position ``start`` (inclusive) to ``end`` (exclusive) as bytes."""
        return (
            self.data[self.starts[start] : self.ends[end - 1]].split()
            if start < end
            else []
        )
