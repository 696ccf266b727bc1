"""Searching chunks of texts for benchmark items, inside a task."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallybook.llm.passages import (
    PASSAGE_WORDS,
    NUM_TERM_BUCKETS,
    Passages,
    TermSpace,
    cut_passages,
    normalize_words,
    hashes_to_term_ids,
)
from tallybook.llm.words import HashedWords, lengths_to_offsets, mix64

# Passages overlap by this much in the search, so every copy of a probe lies whole within one of them.
PROBE_WORDS = PASSAGE_WORDS // 2
# A longer item is judged by the excerpt around each probe, so that a leak of a part of it counts.
EXCERPT_WORDS = 64
SLACK_WORDS = 12
# A rewording is at most this many times as long. Over a longer stretch, common words line up by chance.
MAX_SPAN_RATIO = 1.5
# With more probes than this to a dimension, an index spares most cosines. The candidates stay the same.
PROBES_PER_DIMENSION = 8
_PAIR_BATCH_SIZE = 1 << 20
_CANDIDATE_BATCH_SIZE = 1 << 12


@dataclass(frozen=True)
class MatchCriteria:
    """When a text counts as holding an item. Shares are of the item, or of an excerpt of a long one."""

    # Of its words in order, and also of its TF-IDF weight, which common words alone cannot supply.
    min_share: float = 0.6
    min_share_with_answer: float = 0.4
    # A candidate reaches this part of the latent cosine that an exact copy of the probe would have,
    # and holds this part of the probe's TF-IDF weight.
    min_cosine_share: float = 0.15
    min_term_share: float = 0.3
    # Parts of shorter items occur by chance, so those count only word for word.
    min_reworded_words: int = 5
    rank: int = 128
    # The most of the benchmark that a task holds at once.
    block_bytes: int = 16 << 20


class MatchEvidence(NamedTuple):
    lcs_share: float
    answer_found: bool
    cosine: float | None


def cut_probes(words: HashedWords, criteria: MatchCriteria) -> Passages:
    """The probes of the items that are long enough to be reworded."""
    probes = cut_passages(words, PROBE_WORDS, PROBE_WORDS)
    is_long = np.diff(words.offsets)[probes.texts] >= criteria.min_reworded_words
    return Passages(*(field[is_long] for field in probes))


def common_subsequence_length(words: Sequence, others: Sequence) -> int:
    """The length of the longest common subsequence, with a row of the usual table held in the bits of one integer."""
    places: dict = {}
    for place, word in enumerate(words):
        places[word] = places.get(word, 0) | 1 << place
    full = unmatched = (1 << len(words)) - 1
    for word in others:
        if matched := unmatched & places.get(word, 0):
            unmatched = ((unmatched + matched) | (unmatched - matched)) & full
    return len(words) - unmatched.bit_count()


class BenchmarkMatcher:
    """A block of the benchmark, with its probes in the latent space that ``basis`` spans."""

    def __init__(
        self,
        items: pa.Table,
        space: TermSpace,
        basis: np.ndarray,
        criteria: MatchCriteria,
    ):
        self._space = space
        self._basis = basis
        self._criteria = criteria
        self._item_ids = items["item_id"].to_pylist()
        self._items, self._answers = (
            normalize_words(items[name].to_pylist()) for name in ("text", "answer")
        )
        self._probes = cut_probes(self._items, criteria)
        weights = space.weights[self._probes.terms]
        self._term_shares = weights / weights.sum(axis=1, keepdims=True)
        self._index = None
        if (
            len(weights) > PROBES_PER_DIMENSION * criteria.rank
            and criteria.min_term_share > 0
        ):
            self._index = _ProbeIndex(
                self._probes.terms, self._term_shares, criteria.min_term_share
            )

        rows = space.unit_rows(self._probes)
        latent = rows.times(basis)
        retained = np.maximum(np.linalg.norm(latent, axis=1), np.float32(1e-9))
        # A passage p that holds a whole probe has a cosine of about this over |p| with the probe's latent form.
        self._copy_strengths = retained / rows.row_weights
        self._directions = latent / (retained * self._copy_strengths)[:, None]

    def matches(self, texts: list[str]) -> dict[tuple[int, int | None], MatchEvidence]:
        """The best evidence for each text, by its place, and each id of an item that it holds."""
        words, best = normalize_words(texts), {}
        for text, item, evidence in chain(
            self._retrieved(words), self._short_copies(words)
        ):
            key = text, self._item_ids[item]
            if key not in best or evidence[:2] > best[key][:2]:
                best[key] = evidence
        return best

    def _retrieved(
        self, words: HashedWords
    ) -> Iterator[tuple[int, int, MatchEvidence]]:
        passages = cut_passages(words, PROBE_WORDS)
        for passage, probe, cosine in (
            self._candidates(passages) if len(self._directions) else ()
        ):
            text = passages.texts[passage]
            if evidence := self._verify(
                words.of(text), passages.starts[passage], probe, cosine
            ):
                yield text, self._probes.texts[probe], evidence

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int, float]]:
        """The passages and probes that are close in the latent space, and stay so when their terms are compared."""
        rows = self._space.unit_rows(passages)
        latent = rows.times(self._basis) / rows.row_weights[:, None]
        step = max(1, _PAIR_BATCH_SIZE // len(self._directions))
        for first in range(0, len(latent), step):
            if self._index:
                close = self._index.cells(passages.terms[first : first + step])
            else:
                shares = latent[first : first + step] @ self._directions.T
                close = np.flatnonzero(shares >= self._criteria.min_cosine_share)
            for cells in np.split(
                close, range(_CANDIDATE_BATCH_SIZE, len(close), _CANDIDATE_BATCH_SIZE)
            ):
                found = first + cells // len(self._directions)
                probes = cells % len(self._directions)
                shares = np.einsum("pd,pd->p", latent[found], self._directions[probes])
                is_present = (
                    self._probes.terms[probes, :, None]
                    == passages.terms[found, None, :]
                ).any(axis=2)
                holds = (self._term_shares[probes] * is_present).sum(
                    axis=1
                ) >= self._criteria.min_term_share
                holds &= shares >= self._criteria.min_cosine_share
                cosines = (
                    shares * self._copy_strengths[probes] * rows.row_weights[found]
                )
                yield from zip(
                    found[holds].tolist(),
                    probes[holds].tolist(),
                    cosines[holds].tolist(),
                )

    def _verify(
        self, words: np.ndarray, start: int, probe: int, cosine: float
    ) -> MatchEvidence | None:
        """Compare the item around the probe with the text around the passage."""
        item = self._probes.texts[probe]
        offset = self._probes.starts[probe]
        item_words = self._items.of(item)
        answer = self._answers.of(item)
        first = max(
            0,
            min(
                offset - (EXCERPT_WORDS - PROBE_WORDS) // 2,
                len(item_words) - EXCERPT_WORDS,
            ),
        )
        excerpt = item_words[first : first + EXCERPT_WORDS]
        begin = start - (offset - first) - SLACK_WORDS
        end = begin + max(len(excerpt), PROBE_WORDS) + PROBE_WORDS + 2 * SLACK_WORDS
        wanted = excerpt.tolist()
        window = words[max(begin, 0) : end].tolist()

        if (
            common_subsequence_length(wanted, window) / len(wanted)
            < self._criteria.min_share_with_answer
        ):
            return None
        length, stretch = _find_best_span(wanted, window)
        lcs_share = length / len(excerpt)
        weights = self._space.weights[hashes_to_term_ids(excerpt)]
        share = min(
            lcs_share,
            weights[[word in stretch for word in wanted]].sum() / weights.sum(),
        )
        answer_found = _contains_answer(
            words[max(begin, 0) : end + PASSAGE_WORDS + len(answer)], answer
        )
        needed = (
            self._criteria.min_share_with_answer
            if answer_found
            else self._criteria.min_share
        )
        return (
            MatchEvidence(lcs_share, answer_found, round(cosine, 3))
            if share >= needed
            else None
        )

    def _short_copies(
        self, words: HashedWords
    ) -> Iterator[tuple[int, int, MatchEvidence]]:
        """Where the items without probes stand word for word."""
        lengths = np.diff(self._items.offsets)
        for length in np.intersect1d(
            lengths, range(1, self._criteria.min_reworded_words)
        ).tolist():
            items = np.flatnonzero(lengths == length)
            wanted = _hash_phrases(
                self._items.hashes, self._items.offsets[items], length
            )
            items = items[np.argsort(wanted)]
            wanted = np.sort(wanted)
            texts = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
            starts = np.flatnonzero(
                np.arange(len(texts)) + length <= words.offsets[texts + 1]
            )
            keys = _hash_phrases(words.hashes, starts, length)
            firsts = np.searchsorted(wanted, keys)
            stops = np.searchsorted(wanted, keys, "right")
            for text, first, stop in np.unique(
                np.column_stack([texts[starts], firsts, stops])[firsts < stops], axis=0
            ):
                for item in items[first:stop]:
                    yield text, item, MatchEvidence(
                        1.0,
                        _contains_answer(words.of(text), self._answers.of(item)),
                        None,
                    )


class _ProbeIndex:
    """The probes by their rarer terms. The commonest are left out, as far as they make up half the share needed."""

    def __init__(self, terms: np.ndarray, shares: np.ndarray, needed: float):
        order = np.argsort(shares, axis=1)
        terms, shares = (
            np.take_along_axis(values, order, 1) for values in (terms, shares)
        )
        is_listed = shares.cumsum(axis=1) > needed / 2
        self._needed = needed - (shares * ~is_listed).sum(axis=1) - 1e-5
        order = np.argsort(terms[is_listed])
        self._probes = np.nonzero(is_listed)[0].astype(np.int32)[order]
        self._shares = shares[is_listed][order]
        self._offsets = lengths_to_offsets(
            np.bincount(terms[is_listed], minlength=NUM_TERM_BUCKETS)
        )

    def cells(self, passage_terms: np.ndarray) -> np.ndarray:
        """The cells, in the table of passages by probes, that may still reach the share."""
        terms = passage_terms.ravel()
        counts = self._offsets[terms + 1] - self._offsets[terms]
        entries = np.arange(counts.sum()) + np.repeat(
            self._offsets[terms] - lengths_to_offsets(counts)[:-1], counts
        )
        probes = self._probes[entries]
        cells = (
            np.repeat(
                np.arange(len(terms)) // PASSAGE_WORDS * len(self._needed), counts
            )
            + probes
        )
        return np.unique(
            cells[
                np.bincount(cells, self._shares[entries])[cells] >= self._needed[probes]
            ]
        )


def _find_best_span(wanted: list[int], window: list[int]) -> tuple[int, set[int]]:
    """The longest common subsequence with any stretch of the window that could be a rewording, and its words."""
    width = round(MAX_SPAN_RATIO * len(wanted))
    known = set(wanted)
    last = max(len(window) - width, 0)
    stretches = (
        window[start : start + width]
        for start in range(last + 1)
        if start == last or window[start] in known
    )
    length, stretch = max(
        (common_subsequence_length(wanted, stretch), stretch) for stretch in stretches
    )
    return length, set(stretch)


def _contains_answer(words: np.ndarray, answer: np.ndarray) -> bool:
    return len(answer) > 0 and answer.tobytes() in words.tobytes()


def _hash_phrases(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    keys = np.zeros(len(starts), np.uint64)
    for step in range(length):
        keys = mix64(keys + hashes[starts + step])
    return keys
