"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

import functools
import re
import string
from collections.abc import Callable, Iterable
from dataclasses import replace
from itertools import chain, pairwise
from operator import attrgetter, itemgetter

import numpy as np
from tokenizers import Tokenizer

from tillroll.llm import arrays
from tillroll.llm.words import WHITESPACE_TO_SPACE, Words

# The concatenated token ids of a sequence of words, and the token count of each word.
Encoded = tuple[np.ndarray, np.ndarray]

# Each worker caches the token ids of up to this many words, at 64 bytes per entry.
CACHE_SLOTS = 1 << 21

_WORDS_PER_BATCH = 1 << 16
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([.,:;!?#$%&*)]{{0,8}})")
_PROBE_TEXT = f"A  b,\tc\nDE!! it's 3.14 (naïve) é ́ 日本語 {_LETTERS}.,:;!? x#$%&*) "


class Encoder:
    """Encodes UTF-8 texts as little-endian token ids of ``id_type``, without special tokens.

    A tokenizer that uses an end-of-word suffix and drops whitespace encodes words independently.
    In that case words are cached, and uncached Latin-letter words are passed directly to the
    tokenizer's model, for a combined speedup of about 10x. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self.id_type = np.dtype("<u2" if self.vocabulary_size <= 1 << 16 else "<u4")
        encode_words = self._word_encoder()
        self._cache = encode_words and _WordCache(encode_words, self.id_type)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if self._cache:
            return self._cache.encode(Words.of(texts, WHITESPACE_TO_SPACE))
        decoded = (text.decode(errors="replace") for text in texts)
        return [np.array(self._encode_whole(text), self.id_type) for text in decoded]

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _word_encoder(self) -> Callable[[list[str]], Encoded] | None:
        """Return a fast batch word encoder, or ``None`` if the tokenizer does not support one."""
        tokenizer = self._tokenizer
        model = self._tokenizer.model
        end_of_word_suffix = getattr(model, "end_of_word_suffix", None)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        if not (
            end_of_word_suffix and tokenizer.normalizer and tokenizer.pre_tokenizer
        ):
            return None
        if any(
            _PLAIN_WORD.fullmatch(token) or token.split() != [token]
            for token in added_tokens
        ):
            return None
        normalized_letters = {
            letter: self._as_the_model_sees(letter) for letter in _LETTERS
        }
        vocab_tokens = map(model.id_to_token, range(self.vocabulary_size))
        is_word_end = np.array(
            [(token or "").endswith(end_of_word_suffix) for token in vocab_tokens]
        )
        for letter in normalized_letters.values():
            if sum(is_word_end[token.id] for token in model.tokenize(letter)) != 1:
                return None
        translation_table = np.array(
            [normalized_letters.get(chr(code), " ").encode() for code in range(256)]
        )
        encode_punctuation = functools.lru_cache(maxsize=4096)(self._encode_whole)

        def normalize_stems(stems: Iterable[str]) -> list[str]:
            char_codes = np.frombuffer(
                " ".join([*stems, ""]).encode("latin-1"), np.uint8
            )
            return (
                translation_table.take(char_codes)
                .tobytes()
                .translate(None, b"\0")
                .decode()
                .split(" ")[:-1]
            )

        def encode_words(words: list[str]) -> Encoded:
            # Rare words keep missing the cache, so avoid a Python-level call per plain word.
            matches = list(map(_PLAIN_WORD.fullmatch, words))
            is_plain = np.fromiter(map(bool, matches), bool, len(words))
            plain_indices = np.flatnonzero(is_plain)
            other_indices = np.flatnonzero(~is_plain)
            matches = list(filter(None, matches))
            tokens = chain.from_iterable(
                map(model.tokenize, normalize_stems(map(itemgetter(1), matches)))
            )
            stem_ids = np.fromiter(map(attrgetter("id"), tokens), self.id_type)
            remaining_ids = list(map(encode_punctuation, map(itemgetter(2), matches)))
            remaining_ids += [
                self._encode_whole(words[index]) for index in other_indices.tolist()
            ]

            ids = np.concatenate(
                [
                    stem_ids,
                    np.fromiter(chain.from_iterable(remaining_ids), self.id_type),
                ]
            )
            stem_token_counts = np.diff(
                np.flatnonzero(is_word_end[stem_ids]), prepend=-1
            )
            token_counts = np.concatenate(
                [stem_token_counts, np.fromiter(map(len, remaining_ids), np.int64)]
            )
            word_indices = np.repeat(
                np.concatenate([plain_indices, plain_indices, other_indices]),
                token_counts,
            )
            return ids[np.argsort(word_indices, kind="stable")], np.bincount(
                word_indices, minlength=len(words)
            )

        probe_ids, _ = encode_words(_PROBE_TEXT.split())
        return (
            encode_words
            if probe_ids.tolist() == self._encode_whole(_PROBE_TEXT)
            else None
        )

    def _as_the_model_sees(self, letter: str) -> str:
        normalized = self._tokenizer.normalizer.normalize_str(letter)
        return "".join(
            piece
            for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )


class _WordCache:
    """A direct-mapped cache from words to token ids, with vectorized lookups.

    Each word hashes to one slot and evicts any existing entry. The slot stores the full word, so
    hash collisions never cause false hits. Words too long for a slot are re-encoded each time.
    """

    _KEY_BYTES, _ID_BYTES = 24, 32
    _LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
    _SPACES = np.frombuffer(b" " * 8, np.uint64)

    def __init__(self, encode_words: Callable[[list[str]], Encoded], id_type: np.dtype):
        self._encode_words = encode_words
        self._room = self._ID_BYTES // id_type.itemsize
        key_field = ("key", "u8", self._KEY_BYTES // 8)
        ids_field = ("ids", id_type, self._room)
        self._slots = np.zeros(CACHE_SLOTS, [key_field, ("count", "i8"), ids_field])

    def encode(self, words: Words) -> list[np.ndarray]:
        """Return the token ids of each text."""
        split_points = range(_WORDS_PER_BATCH, len(words.starts), _WORDS_PER_BATCH)
        batch_spans = zip(
            np.split(words.starts, split_points), np.split(words.ends, split_points)
        )
        batches = (
            replace(words, starts=starts, ends=ends) for starts, ends in batch_spans
        )
        ids, counts = map(np.concatenate, zip(*map(self._look_up, batches)))
        bounds = np.concatenate([[0], np.cumsum(counts)])[words.bounds]
        return [ids[start:end] for start, end in pairwise(bounds.tolist())]

    def _look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the token count of each word."""
        keys = self._keys(words)
        is_short = words.ends - words.starts <= self._KEY_BYTES
        hashes = functools.reduce(
            lambda acc, key: arrays.mix_hashes(acc + key), keys, 0
        )
        slots = (hashes % np.uint64(len(self._slots))).view(np.int64)
        entries = self._slots.take(slots)
        misses = np.flatnonzero(~(is_short & (entries["key"].T == keys).all(axis=0)))
        new_ids, new_counts = self._encode_missed(words, misses)
        new_starts = np.cumsum(new_counts) - new_counts

        is_cacheable = is_short[misses] & (new_counts <= self._room)
        new_entries = np.zeros(is_cacheable.sum(), self._slots.dtype)
        new_entries["key"], new_entries["count"] = (
            keys.T[misses[is_cacheable]],
            new_counts[is_cacheable],
        )
        id_mask = np.arange(self._room) < new_counts[is_cacheable, None]
        new_entries["ids"][id_mask] = new_ids[
            arrays.concat_ranges(new_starts[is_cacheable], new_counts[is_cacheable])
        ]
        self._slots[slots[misses[is_cacheable]]] = new_entries

        all_ids = np.concatenate([new_ids, entries["ids"].ravel()])
        counts = entries["count"].copy()
        starts = len(new_ids) + self._room * np.arange(len(entries))
        starts[misses], counts[misses] = new_starts, new_counts
        return all_ids.take(arrays.concat_ranges(starts, counts)), counts

    def _keys(self, words: Words) -> np.ndarray:
        """Build cache keys from each word's leading bytes, with one row per 8-byte block.

        Words never contain spaces, so bytes are XORed with a space to reserve zero for padding.
        """
        uint64_view = arrays.sliding_uint64_view(words.data)
        block_offsets = np.arange(0, self._KEY_BYTES, 8)
        starts = np.minimum(words.starts + block_offsets[:, None], words.ends)
        word_mask = self._LOW_BYTES.take(words.ends - starts, mode="clip")
        return (uint64_view[starts] ^ self._SPACES) & word_mask

    def _encode_missed(self, words: Words, misses: np.ndarray) -> Encoded:
        starts = words.starts[misses]
        byte_indices = arrays.concat_ranges(starts, words.ends[misses] - starts + 1)
        text = np.frombuffer(words.data, np.uint8).take(byte_indices).tobytes()
        missed_words = text.decode(errors="replace").split(" ")[:-1]
        word_to_index = {}
        indices = np.array(
            [
                word_to_index.setdefault(word, len(word_to_index))
                for word in missed_words
            ],
            np.int64,
        )
        ids, counts = self._encode_words(list(word_to_index))
        id_starts = np.cumsum(counts) - counts
        return (
            ids.take(arrays.concat_ranges(id_starts[indices], counts[indices])),
            counts[indices],
        )


@functools.lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> Encoder:
    """Return the encoder for ``tokenizer_json``, cached per process and shared across its tasks."""
    return Encoder(tokenizer_json)
