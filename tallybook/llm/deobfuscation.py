"""Noisy-channel decoding of words obfuscated with leetspeak, extra spaces or repeated characters.

The channel model maps each run of identical characters to candidate decodings and their costs, forming a lattice.
A character language model trained on the corpus scores how likely each candidate is as a word. Viterbi decoding
finds the path with the lowest combined cost. All costs are negative natural log probabilities.

Any space may be deleted. A retained space resets the model's context and splits the lattice into independent parts,
so tokens are first decoded individually, then jointly around each space whose deletion could lower the cost.
"""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import chain, groupby

import numpy as np
from pyspark.sql import DataFrame

from tallybook.llm.tasks import count_codes
from tallybook.llm.words import code_points

# Maps each symbol or digit to the letters it can replace.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "*": "aeiou",
}
# Cyrillic letters that look like Latin ones.
HOMOGLYPHS = {
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
    "ѕ": "s",
    "у": "y",
    "х": "x",
}

SUBSTITUTION_COST = 3.0
DROPPED_PUNCTUATION_COST = 3.5
DROPPED_SPACE_COST = 6.0
DOUBLE_LETTER_COLLAPSE_COST = 8.0
# Penalties for keeping patterns that are rare in clean text.
SPACE_BETWEEN_LETTERS_COST = 2.0
DIGIT_IN_WORD_COST = 4.0
PUNCTUATION_IN_WORD_COST = 8.0
TRIPLE_LETTER_COST = 8.0

# Model alphabet: a word boundary, a to z ignoring accents, one symbol for all digits, and four buckets for other letters.
_GAP, _DIGIT, _OTHER = 0, 27, 28
_BITS_PER_SYMBOL = 5
_ALPHABET_SIZE = 1 << _BITS_PER_SYMBOL
_NGRAM_ORDER = 4
_CONTEXT_MASK = _ALPHABET_SIZE ** (_NGRAM_ORDER - 1) - 1

_JOINERS = "-'’"
# Placeholder for the spaces in a run of single characters, so that the run is decoded as one token.
_WORD_JOINER = "\N{WORD JOINER}"
_SPACED_OUT = re.compile(r" [\"'(\[]?\S(?: \S){2,}(?!\w)")
_SPACED_TRIPLE = re.compile(rf"(.)(?:{_WORD_JOINER}\1){{2,}}")
_REPEATED_CHAR = re.compile(r"(.)\1")
_LATIN_LETTER = re.compile("[a-z]")
_TOKEN_CACHE_SIZE = 1 << 19
_END_OF_TEXT = "\n"


@dataclass(frozen=True)
class CharacterModel:
    """A fixed-size character 4-gram model of words, storing the cost of each symbol given the previous three."""

    costs: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> CharacterModel:
        """Fit the model on the full ``text`` of every row. An empty corpus yields a uniform distribution."""
        return cls(
            -np.log(
                _witten_bell_smooth(
                    _merge_cross_word_ngrams(
                        count_codes(docs, _extract_ngrams, _ALPHABET_SIZE**_NGRAM_ORDER)
                    )
                )
            ).astype(np.float32)
        )


class Deobfuscator:
    """Decodes obfuscated text, caching the result for each token."""

    def __init__(self, model: CharacterModel):
        self._costs = model.costs
        self._restored: dict[str, str] = {}

    def restore(self, texts: list[str]) -> list[str]:
        """Return the most likely deobfuscated form of each text, lowercased and with whitespace collapsed."""
        tokens = list(chain.from_iterable(map(_tokenize, texts)))
        words = self._restore_tokens(tokens)
        boundaries = np.flatnonzero(
            np.diff(self._doubtful_spaces(words), prepend=False)
        ).tolist()
        spans = [
            slice(first, last + 1)
            for first, last in zip(boundaries[::2], boundaries[1::2])
        ]
        for span, decoded in zip(
            spans,
            self._restore_tokens(
                [" ".join(tokens[token_span]) for token_span in spans]
            ),
        ):
            words[span] = [decoded] + [""] * (span.stop - span.start - 1)
        return [
            text.strip(" ")
            for text in " ".join(filter(None, words)).split(_END_OF_TEXT)[:-1]
        ]

    def _restore_tokens(self, tokens: list[str]) -> list[str]:
        token_cache = self._restored
        if len(token_cache) > _TOKEN_CACHE_SIZE:
            token_cache.clear()
        return [
            token_cache.get(token)
            or token_cache.setdefault(token, self._restore_token(token))
            for token in tokens
        ]

    def _doubtful_spaces(self, words: list[str]) -> np.ndarray:
        """Flag each word's trailing space if it is between Latin letters and deleting it, or up to three in a row, lowers the cost."""
        symbols = _encode_text(
            " " * _NGRAM_ORDER + " ".join(words) + " " * _NGRAM_ORDER
        )
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        space_positions = np.cumsum(lengths + 1) + _NGRAM_ORDER - 1
        before = [
            symbols[space_positions + offset] for offset in range(1 - _NGRAM_ORDER, 0)
        ]
        after = [symbols[space_positions + offset] for offset in range(1, _NGRAM_ORDER)]
        is_joinable = (np.minimum(before[-1], after[0]) > _GAP) & (
            np.maximum(before[-1], after[0]) < _DIGIT
        )
        original_context = self._read(0, before)[1][-1]
        split_cost = self._read(0, after)[0]

        is_candidate = np.zeros(len(words), bool)
        context = original_context
        gains = np.zeros(len(words), np.float32)
        for lookback in range(_NGRAM_ORDER - 1):
            joined_cost, contexts = self._read(context, after)
            gain = (
                self._costs[context << _BITS_PER_SYMBOL]
                + split_cost
                - joined_cost
                - DROPPED_SPACE_COST
            )
            gains = np.where(is_joinable, np.roll(gains, 1) + gain, -np.inf)
            is_candidate[
                np.flatnonzero(gains > 0)[:, None] - np.arange(lookback + 1)
            ] = True
            # After a short word, the context at the next space still includes letters from before the deleted space.
            shifted_contexts = [np.roll(step_context, 1) for step_context in contexts]
            context = np.select(
                [lengths == size for size in range(1, _NGRAM_ORDER)],
                shifted_contexts,
                original_context,
            )
        return is_candidate

    def _read(
        self, context: np.ndarray | int, steps: list[np.ndarray]
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Score symbol sequences at many positions at once, returning total costs and the contexts after each step."""
        costs, contexts = 0, []
        for symbols in steps:
            ngrams = context << _BITS_PER_SYMBOL | symbols
            costs = costs + self._costs[ngrams] * (ngrams > 0)
            context = (ngrams & _CONTEXT_MASK) * (symbols > 0)
            contexts.append(context)
        return costs, contexts

    def _restore_token(self, token: str) -> str:
        """Decode one token, skipping Viterbi for plain words (which are unambiguous), numbers and non-Latin scripts."""
        is_plain = (
            token.rstrip(".,;:?").isalpha()
            and not _REPEATED_CHAR.search(token)
            and HOMOGLYPHS.keys().isdisjoint(token)
        )
        if is_plain or not _LATIN_LETTER.search(token):
            return token.replace(_WORD_JOINER, " ")
        return self._viterbi(token)

    def _viterbi(self, token: str) -> str:
        """Return the lowest-cost decoding. Each state is an n-gram context that stores its best path and that path's cost."""
        costs = memoryview(self._costs)
        states: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        for candidates in build_lattice(token):
            next_states: dict[int, tuple[float, tuple | None]] = {}
            for prev_context, (path_cost, path) in states.items():
                for decoding, symbols, cost in candidates:
                    context = prev_context
                    cost += path_cost
                    for symbol in symbols:
                        if symbol or context:
                            ngram = context << _BITS_PER_SYMBOL | symbol
                            cost += costs[ngram]
                            context = symbol and ngram & _CONTEXT_MASK
                    if context not in next_states or cost < next_states[context][0]:
                        next_states[context] = cost, (decoding, path)
            states = next_states

        _, path = states[0]
        segments = []
        while path:
            decoding, path = path
            segments.append(decoding)
        return "".join(reversed(segments))


def build_lattice(
    token: str,
) -> Iterator[tuple[tuple[str, tuple[int, ...], float], ...]]:
    """Yield the ``(decoding, symbols, cost)`` candidates for each run of identical characters, then for the end of the token."""
    token = _SPACED_TRIPLE.sub(r"\1\1\1", token) if _WORD_JOINER in token else token
    runs = [(character, len(list(run))) for character, run in groupby(token)]
    is_alnum = [False, *(character.isalnum() for character, _ in runs), False]
    for index, (character, length) in enumerate(runs):
        yield _candidate_decodings(
            character, length, is_alnum[index] and is_alnum[index + 2]
        )
    yield (("", (_GAP,), 0.0),)


@lru_cache(maxsize=1 << 12)
def _candidate_decodings(
    character: str, length: int, inside_word: bool
) -> tuple[tuple[str, tuple[int, ...], float], ...]:
    original = character * length
    if character == _WORD_JOINER:
        costs = {" ": SPACE_BETWEEN_LETTERS_COST, "": 0.0}
    elif character == " ":
        costs = {" ": 0.0, "": DROPPED_SPACE_COST}
    elif character.isalpha():
        costs = {original: TRIPLE_LETTER_COST} | _collapse_costs(character, length)
    elif character.isalnum():
        costs = {original: DIGIT_IN_WORD_COST}
    elif inside_word:
        costs = {
            original: 0.0 if character in _JOINERS else PUNCTUATION_IN_WORD_COST,
            "": DROPPED_PUNCTUATION_COST,
        }
    else:
        costs = {original: 0.0, "": DROPPED_PUNCTUATION_COST}
    for letter in LEET_SUBSTITUTIONS.get(character) or HOMOGLYPHS.get(character, ""):
        costs |= {
            decoding: cost + SUBSTITUTION_COST
            for decoding, cost in _collapse_costs(letter, length).items()
        }
    return tuple(
        (decoding, tuple(map(_encode_char, decoding)), cost)
        for decoding, cost in costs.items()
    )


def _collapse_costs(letter: str, length: int) -> dict[str, float]:
    if length == 1:
        return {letter: 0.0}
    return {
        letter * 2: 0.0,
        letter: DOUBLE_LETTER_COLLAPSE_COST if length == 2 else 0.0,
    }


@cache
def _encode_char(character: str) -> int:
    if not character.isalpha():
        return _DIGIT if character.isalnum() else _GAP
    base_char = unicodedata.normalize("NFKD", character.casefold())[0]
    return string.ascii_lowercase.find(base_char) + 1 or _OTHER + ord(base_char) % (
        _ALPHABET_SIZE - _OTHER
    )


def _tokenize(text: str) -> list[str]:
    text = " ".join(["", *unicodedata.normalize("NFKC", text).lower().split()])
    return [
        *_SPACED_OUT.sub(
            lambda match: " " + match[0][1:].replace(" ", _WORD_JOINER), text
        ).split(),
        _END_OF_TEXT,
    ]


def _encode_text(text: str) -> np.ndarray:
    points = code_points(text)
    lookup_table = np.bincount(points).astype(np.int32)
    unique_points = np.flatnonzero(lookup_table)
    lookup_table[unique_points] = [
        _encode_char(chr(point)) for point in unique_points.tolist()
    ]
    return lookup_table.take(points)


def _extract_ngrams(texts: list[str]) -> np.ndarray:
    symbols = _encode_text(" " * _NGRAM_ORDER + " ".join(texts) + " ")
    ngrams = symbols[: 1 - _NGRAM_ORDER]
    for offset in range(1, _NGRAM_ORDER):
        ngrams = ngrams << _BITS_PER_SYMBOL | symbols[offset : offset + len(ngrams)]
    return ngrams


def _merge_cross_word_ngrams(counts: np.ndarray) -> np.ndarray:
    """Merge counts of n-grams that differ only before the start of the word, and drop consecutive word boundaries."""
    ngrams = np.arange(len(counts))
    for lookback in range(1, _NGRAM_ORDER):
        ngrams = np.where(
            ngrams >> _BITS_PER_SYMBOL * lookback & _ALPHABET_SIZE - 1 == _GAP,
            ngrams % _ALPHABET_SIZE**lookback,
            ngrams,
        )
    merged = np.bincount(ngrams, counts, len(counts))
    merged[0] = 0
    return merged


def _witten_bell_smooth(counts: np.ndarray) -> np.ndarray:
    """Apply Witten-Bell smoothing, weighting the lower-order model by the number of distinct symbols after each context."""
    probabilities = np.full((1, _ALPHABET_SIZE), 1 / _ALPHABET_SIZE)
    for context_length in range(_NGRAM_ORDER):
        ngram_counts = counts.reshape(
            -1, _ALPHABET_SIZE**context_length, _ALPHABET_SIZE
        ).sum(axis=0)
        distinct_counts = np.maximum((ngram_counts > 0).sum(axis=1, keepdims=True), 1)
        lower_order_probs = np.tile(
            probabilities, (len(ngram_counts) // len(probabilities), 1)
        )
        probabilities = (ngram_counts + distinct_counts * lower_order_probs) / (
            ngram_counts.sum(axis=1, keepdims=True) + distinct_counts
        )
    return probabilities.ravel()
