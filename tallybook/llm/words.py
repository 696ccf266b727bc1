"""Vectorized tokenization and shingling of text into 64-bit hashes."""

import string
import sys
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import xxhash

_HASH_BASE = 0x9E3779B97F4A7C15
# A 64-bit polynomial hash collides on regular patterns of a few hundred characters, so long words use xxHash instead.
_LONG_WORD_LENGTH = 128


class HashedWords(NamedTuple):
    """Word hashes for a batch of texts, in order. Text ``i`` maps to ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def of(self, text_index: int) -> np.ndarray:
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]


@cache
def between_spaces() -> np.ndarray:
    """Return a character map that splits only on ASCII whitespace and lowercases only A to Z."""
    char_map = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    char_map[code_points(string.ascii_uppercase)] = char_map[
        code_points(string.ascii_lowercase)
    ]
    char_map[code_points(string.whitespace)] = 0
    return char_map


@cache
def letters_and_digits() -> np.ndarray:
    """Return a case-insensitive character map that treats runs of Unicode letters and digits as words."""
    char_map = np.zeros(sys.maxunicode + 1, np.uint32)
    alnum_points = np.flatnonzero(
        np.char.isalnum(np.arange(len(char_map), dtype=np.uint32).view("U1"))
    )
    char_map[alnum_points] = [
        ord(chr(code_point).lower()[0]) for code_point in alnum_points.tolist()
    ]
    return char_map


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def hash_words(texts: list[str], char_map: np.ndarray) -> HashedWords:
    """Tokenize the texts and hash each word.

    ``char_map`` maps each code point to its normalized value, or to 0 for a delimiter.
    """
    symbols = char_map.take(code_points(" ".join(["", *texts])))
    in_word = symbols != 0
    starts = np.flatnonzero(in_word[1:] > in_word[:-1]) + 1
    # Compute a polynomial hash of each word, then rescale it so it is independent of the word's position.
    powers = np.cumprod(np.full(len(symbols), _HASH_BASE, np.uint64))
    inverse_powers = powers[len(symbols) - 1 - starts] * np.uint64(
        pow(_HASH_BASE, -len(symbols), 1 << 64)
    )
    hashes = mix64(np.add.reduceat(symbols * powers, starts) * inverse_powers)
    for index in np.flatnonzero(
        np.diff(starts, append=len(symbols)) > _LONG_WORD_LENGTH
    ).tolist():
        span = symbols[
            starts[index] : starts[index + 1] if index + 1 < len(starts) else None
        ]
        if (length := np.count_nonzero(span)) > _LONG_WORD_LENGTH:
            hashes[index] = xxhash.xxh3_64_intdigest(span[:length])
    return HashedWords(
        hashes,
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts])),
    )


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of ``width`` words.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    words = hash_words(texts, between_spaces())
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], width), 0)
    shingles = np.zeros(len(padded), np.uint64)
    for shift in range(width):
        shingles = shingles * np.uint64(_HASH_BASE) + np.roll(padded, -shift)
    shingles = mix64(shingles).view(np.int64)

    word_counts = np.diff(words.offsets)
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    stops = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        _sorted_distinct(shingles[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which distributes unsigned 64-bit values uniformly and without collisions."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
