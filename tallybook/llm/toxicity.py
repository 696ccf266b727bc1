"""Toxicity scoring of deobfuscated text.

The score is based on a lexicon of words and stems learned from labelled texts in any language. The model
is a noisy-OR: each term has an independent probability of making a text toxic. Terms that only co-occur with
toxic terms are explained away and pruned, and a single slur still counts at the end of a very long text.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    flatten,
    left,
    lit,
    split,
    transform,
    xxhash64,
)

from tallybook.llm.deobfuscation import CharacterModel, Deobfuscator
from tallybook.llm.tasks import apply_text_udf
from tallybook.llm.training import PlattCalibrator, sample_labelled_docs
from tallybook.llm.words import code_points, letters_and_digits, shingle_sets
from tallybook.workspace import materialize_with_metrics

STEM_LENGTHS = (4, 5, 6, 7, 8)
NUM_FOLDS = 5
# A term is a candidate if its rate in toxic texts exceeds its rate in clean texts by this factor.
MIN_LIFT = 3
MIN_PROBABILITY = 0.01
_EM_STEPS = 100
# Pseudocount of clean texts added to each term, so that a single toxic text is only weak evidence.
_SMOOTHING = 1.0


@dataclass(frozen=True)
class Lexicon:
    """Terms to match. Every term starts with a space; whole words also end with one, while stems do not."""

    terms: list[str]

    def hits(self, text: str) -> Counter[int]:
        """Count the occurrences of each term in normalized text, keyed by its index in ``terms``."""
        return (
            Counter(term_id for _, term_id in self._automaton.iter(text))
            if self.terms
            else Counter()
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term_id, term in enumerate(self.terms):
            automaton.add_word(term, term_id)
        automaton.make_automaton()
        return automaton


@dataclass(frozen=True)
class ToxicityModel:
    characters: CharacterModel
    lexicon: Lexicon
    chances: np.ndarray
    calibration: PlattCalibrator

    def restore(self, text: Column | str) -> Column:
        """Return the full text deobfuscated, lowercased and with whitespace collapsed. Null becomes an empty string."""
        return apply_text_udf(text, Deobfuscator(self.characters).restore, pa.string())

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts score like texts with no matching term."""
        deobfuscator = Deobfuscator(self.characters)
        weights = _noisy_or_weights(self.chances)

        def score_batch(texts: list[str]) -> np.ndarray:
            texts = list(map(_normalize_text, deobfuscator.restore(texts)))
            evidence = [
                sum(
                    weights[term_id] * n
                    for term_id, n in self.lexicon.hits(normalized).items()
                )
                for normalized in texts
            ]
            return self.calibration.probability(
                _calibration_features(np.array(evidence), np.array([*map(len, texts)]))
            )

        return apply_text_udf(text, score_batch, pa.float64())


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 12_000
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    The character model is fitted on all documents. The lexicon is fitted on at most ``max_rows`` labelled ones,
    using all terms overrepresented in the toxic texts. Null and conflicting labels are ignored, and texts are
    deduplicated. With no labels or no documents, every text scores 0.5.
    """
    char_model = CharacterModel.fit(docs)
    deobfuscator = Deobfuscator(char_model)

    def preprocess_batch(texts: list[str]) -> list[tuple]:
        min_hashes = [
            shingles[0] if len(shingles) else 0 for shingles in shingle_sets(texts, 5)
        ]
        return list(zip(map(_normalize_text, deobfuscator.restore(texts)), min_hashes))

    preprocessed = apply_text_udf(
        "text",
        preprocess_batch,
        pa.struct({"words": pa.string(), "family": pa.int64()}),
    )
    sample_df = (
        sample_labelled_docs(docs, labels, "toxic", max_rows)
        .withColumn("row", preprocessed)
        .select("label", "row.*")
    )
    sample_df, class_counts = materialize_with_metrics(
        sample_df, toxic=count_if("label"), clean=count_if(~col("label"))
    )
    prior_odds = class_counts["toxic"] / max(class_counts["clean"], 1)
    candidates = Lexicon(_candidate_terms(sample_df, prior_odds))
    examples = _TrainingExamples.collect(sample_df, candidates)

    evidence = np.zeros(len(examples.labels))
    for fold in range(NUM_FOLDS):
        holdout_mask = examples.families % NUM_FOLDS == fold
        evidence[holdout_mask] = examples.evidence(examples.fit_chances(~holdout_mask))[
            holdout_mask
        ]
    calibrator = PlattCalibrator.fit(
        _calibration_features(evidence, examples.lengths), examples.labels
    )

    term_probs = examples.fit_chances(np.ones_like(examples.labels))
    selected_ids = np.flatnonzero(term_probs)
    return ToxicityModel(
        char_model,
        Lexicon([candidates.terms[term_id] for term_id in selected_ids]),
        term_probs[selected_ids],
        calibrator,
    )


def classify_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a toxicity ``score`` and a ``predicted`` label, which is 1 if the score is at least ``threshold``, else 0.

    Only ``text`` is read, so duplicate rows get the same score. Existing columns with either name are overwritten.
    Empty input returns no rows.
    """
    scored_df = docs.withColumn("score", model.score("text"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _normalize_text(text: str) -> str:
    """Replace non-alphanumeric characters with spaces and pad the text with a space on each side."""
    return (
        np.maximum(letters_and_digits().take(code_points(f" {text} ")), ord(" "))
        .tobytes()
        .decode("utf-32-le")
    )


def _candidate_terms(sample_df: DataFrame, prior_odds: float) -> list[str]:
    """Return the terms overrepresented in toxic texts. Near-duplicates, grouped by min-hash, share a total weight of 1.

    A stem must occur in more toxic texts than any term that extends it. Otherwise "pathetic" would flag "path".
    """

    def expand_with_stems(word: Column) -> Column:
        whole_word = concat(word, lit(" "))
        return array(
            whole_word, *(left(whole_word, lit(length)) for length in STEM_LENGTHS)
        )

    words = array_remove(array_distinct(split("words", " ")), "")
    weights_df = sample_df.groupBy("family").agg(
        (1 / count("*")).cast("decimal(9,8)").alias("vote")
    )
    high_lift_df = (
        sample_df.join(broadcast(weights_df), "family")
        .withColumn(
            "term",
            explode(array_distinct(flatten(transform(words, expand_with_stems)))),
        )
        .groupBy("term")
        .agg(
            expr("sum(if(label, vote, 0)) AS toxic"),
            expr("sum(if(label, 0, vote)) AS clean"),
        )
        .filter(col("toxic") > MIN_LIFT * prior_odds * col("clean"))
        .select("term", "toxic")
    )
    support = dict(sorted(high_lift_df.collect()))
    stem_term_pairs = (
        (term[:length], term)
        for term in support
        for length in STEM_LENGTHS
        if length < len(term)
    )
    redundant_stems = {
        stem for stem, term in stem_term_pairs if support.get(stem) == support[term]
    }
    return [" " + term for term in support if term not in redundant_stems]


@dataclass(frozen=True)
class _TrainingExamples:
    """The training sample as NumPy arrays.

    ``labels``, ``lengths`` and ``families`` (min-hashes) have one entry per text. ``texts``, ``terms`` and
    ``counts`` form a sparse document-term matrix in COO format.
    """

    labels: np.ndarray
    lengths: np.ndarray
    families: np.ndarray
    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    term_count: int

    @classmethod
    def collect(cls, sample_df: DataFrame, lexicon: Lexicon) -> _TrainingExamples:
        hits = apply_text_udf(
            "words",
            lambda texts: [list(lexicon.hits(text).items()) for text in texts],
            pa.list_(pa.struct({"term": pa.int32(), "n": pa.int32()})),
        )
        table = (
            sample_df.select(
                "label",
                F.length("words"),
                "family",
                hits.alias("hits"),
                xxhash64("*").alias("place"),
            )
            .toArrow()
            .sort_by("place")
        )
        hits = table["hits"].combine_chunks()
        coo_arrays = (hits.value_parent_indices(), *hits.flatten().flatten())
        return cls(
            *(np.asarray(column) for column in (*table.columns[:3], *coo_arrays)),
            len(lexicon.terms),
        )

    def fit_chances(self, train_mask: np.ndarray) -> np.ndarray:
        """Fit term probabilities by EM, splitting responsibility for each toxic text among its terms by probability."""
        doc_freqs = (
            np.bincount(self.terms[train_mask[self.texts]], minlength=self.term_count)
            + _SMOOTHING
        )
        toxic_mask = (train_mask & self.labels)[self.texts]
        text_ids = self.texts[toxic_mask]
        term_ids = self.terms[toxic_mask]
        term_probs = np.bincount(term_ids, minlength=self.term_count) / doc_freqs
        for _ in range(_EM_STEPS):
            clean_probs = np.exp(
                -np.bincount(
                    text_ids, _noisy_or_weights(term_probs)[term_ids], len(self.labels)
                )
            ) * (1 - MIN_PROBABILITY)
            term_probs = (
                np.bincount(
                    term_ids,
                    term_probs[term_ids] / (1 - clean_probs[text_ids]),
                    self.term_count,
                )
                / doc_freqs
            )
        return np.where(term_probs >= MIN_PROBABILITY, term_probs, 0)

    def evidence(self, term_probs: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.texts,
            _noisy_or_weights(term_probs)[self.terms] * self.counts,
            len(self.labels),
        )


def _noisy_or_weights(term_probs: np.ndarray) -> np.ndarray:
    return -np.log1p(-term_probs)


def _calibration_features(evidence: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the noisy-OR probability, log1p of the total evidence and the square root of the evidence per character."""
    return np.column_stack(
        [-np.expm1(-evidence), np.log1p(evidence), np.sqrt(evidence / lengths)]
    )
