"""Represent text passages as TF-IDF vectors over hashed terms. Passages are short, so term frequency is binary."""

import re
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tallybook.llm.randomized_svd import SparseRows
from tallybook.llm.tasks import count_codes
from tallybook.llm.words import (
    HashedWords,
    hash_words,
    letters_and_digits,
    lengths_to_offsets,
)

PASSAGE_WORDS = 48
NUM_TERM_BUCKETS = 1 << 20
MAX_COLUMNS = 1 << 14
# Hashing uses about 30 bytes per character and is fastest when a batch fits in the CPU cache.
_BATCH_CHARACTERS = 1 << 15

# Scripts written without spaces between words: Thai, Lao, Myanmar, Khmer, kana and Chinese characters.
_UNSPACED_SCRIPT = re.compile(
    r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f"
    r"\U00020000-\U000323af]+"
)


class Passages(NamedTuple):
    """Each passage's text index, starting word offset within that text, and zero-padded row of distinct term ids."""

    texts: np.ndarray
    starts: np.ndarray
    terms: np.ndarray


class TermSpace:
    """Maps selected terms to the columns of a TF-IDF matrix. Other terms only contribute to a passage's norm.

    With more than ``MAX_COLUMNS`` terms, the rarer ones share columns with terms of similar weight.
    """

    def __init__(self, weights: np.ndarray, terms: np.ndarray):
        self.weights = weights
        terms, ranks = terms[np.argsort(weights[terms], kind="stable")], np.arange(
            len(terms)
        )
        num_dedicated = MAX_COLUMNS // 2
        columns = 1 + np.minimum(
            ranks,
            num_dedicated
            + (ranks - num_dedicated) // max(1, (len(terms) - 1) // num_dedicated),
        )
        self.size = int(columns.max(initial=0)) + 1
        self._columns, self._column_weights = np.zeros(
            NUM_TERM_BUCKETS, np.uint16
        ), np.zeros(self.size, np.float32)
        self._columns[terms], self._column_weights[columns] = columns, weights[terms]

    def unit_rows(self, passages: Passages, length: float = 1.0) -> SparseRows:
        weights = self.weights.take(passages.terms)
        norms = np.sqrt(np.einsum("pt,pt->p", weights, weights))
        return SparseRows(
            self._columns.take(passages.terms), length / norms, self._column_weights
        )


def normalize_words(texts: list[str]) -> HashedWords:
    """Tokenize and hash texts, ignoring case, punctuation and spacing. Unspaced scripts use character bigrams."""
    batch_starts = (
        np.flatnonzero(
            np.diff(lengths_to_offsets(list(map(len, texts))) // _BATCH_CHARACTERS)
        )
        + 1
    )
    batches = (
        texts[start:stop] for start, stop in pairwise([0, *batch_starts, len(texts)])
    )
    hashed_batches = [
        hash_words(list(map(_split_unspaced_scripts, batch)), letters_and_digits())
        for batch in batches
    ]
    word_counts = np.concatenate([np.diff(hashed.offsets) for hashed in hashed_batches])
    return HashedWords(
        np.concatenate([hashed.hashes for hashed in hashed_batches]),
        lengths_to_offsets(word_counts),
    )


def hashes_to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes % np.uint64(NUM_TERM_BUCKETS - 1)).astype(np.int32) + 1


def cut_passages(
    words: HashedWords, stride: int = PASSAGE_WORDS, width: int = PASSAGE_WORDS
) -> Passages:
    """Split each text into passages starting every ``stride`` words. The last is shifted back to be full width."""
    lengths = np.diff(words.offsets)
    max_starts = np.maximum(lengths - width, 0)
    passage_counts = (lengths > 0) + -(-max_starts // stride)
    text_indices = np.repeat(np.arange(len(lengths)), passage_counts)
    starts = np.minimum(
        (
            np.arange(len(text_indices))
            - lengths_to_offsets(passage_counts)[text_indices]
        )
        * stride,
        max_starts[text_indices],
    )

    all_terms = np.pad(hashes_to_term_ids(words.hashes), (0, width))
    terms = np.lib.stride_tricks.sliding_window_view(all_terms, width)[
        words.offsets[text_indices] + starts
    ]
    terms[np.arange(width) >= lengths[text_indices, None]] = 0
    terms.sort(axis=1)
    terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = 0
    return Passages(text_indices, starts, terms)


def count_document_frequencies(
    docs: DataFrame, splitter: Callable[[HashedWords], Passages] = cut_passages
) -> tuple[np.ndarray, int]:
    """Return the number of passages containing each term, and the total number of passages."""

    def extract_term_ids(texts: list[str]) -> np.ndarray:
        terms = splitter(normalize_words(texts)).terms
        # No word maps to term id 0, so emit one 0 per passage to count the passages.
        return np.pad(terms[terms > 0], (0, len(terms)))

    counts = count_codes(docs, extract_term_ids, NUM_TERM_BUCKETS)
    return np.append(0, counts[1:]), int(counts[0])


def compute_idf(doc_frequencies: np.ndarray, passage_count: int) -> np.ndarray:
    """Return the smoothed inverse document frequency of each term, with 0 for the padding term."""
    return np.append(0, np.log((passage_count + 2) / (doc_frequencies[1:] + 1))).astype(
        np.float32
    )


def _split_unspaced_scripts(text: str) -> str:
    def to_bigrams(match: re.Match) -> str:
        letters = "".join(filter(str.isalnum, match[0]))
        return f" {' '.join(map(''.join, pairwise(letters))) or letters} "

    # Fast path: checking for Latin-1 by encoding is much faster than a regex search.
    is_latin = len(text.encode("latin-1", "ignore")) == len(text)
    return text if is_latin else _UNSPACED_SCRIPT.sub(to_bigrams, text)
