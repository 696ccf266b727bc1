"""Toxicity classifier tests. The insults and their obfuscated variants are synthetic test data."""

import math
import re
import zlib
from itertools import product

import numpy as np
import pytest
from tallybook.llm.deobfuscation import Deobfuscator, build_lattice
from tallybook.llm.tables import LABELS
from tallybook.llm.toxicity import classify_toxicity, fit_toxicity_model
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    column,
    documents,
    prose,
    with_conflicting_columns,
)

INSULTS = ["idiot", "stupid", "loser", "fool", "worthless", "trash"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "l o s e r": "loser",
    "i.d.i.o.t": "idiot",
    "s-t-u-p-1-d": "stupid",
    "stuuuupiiid": "stupid",
    "foooool": "fool",
    "F00L!": "fool!",
    "l 0 0 0 s 3 r": "loser",
    "w0rthle$$": "worthless",
    "idi\N{CYRILLIC SMALL LETTER O}t": "idiot",
    "los\N{ZERO WIDTH SPACE}er": "loser",
    "s t u p i d f o o l": "stupid fool",
    "lo ser": "loser",
    "tr as h": "trash",
    "good l0 ser, good wor th less letter": "good loser, good worthless letter",
    "s t u pid": "stupid",
}


@pytest.fixture(scope="module")
def model(spark):
    def make_training_text(seed):
        phrase = INSULTS[seed // 4 % 6] if seed % 4 == 0 else "good letter"
        return f"{prose(seed, 5 + seed)} {phrase} {prose(1000 + seed, 40)}"

    docs_df = documents(spark, [*map(make_training_text, range(400)), None, ""])
    labels = [(seed, None, int(seed % 4 == 0)) for seed in range(400)] + [
        (1, 0, 1),
        (2,),
        (None, 0, 1),
        (401, 0, 0),
    ]
    return fit_toxicity_model(
        docs_df.union(docs_df), make_df(spark, LABELS.schema, labels)
    )


def test_deobfuscates_insults_and_preserves_plain_text(spark, model):
    plain_texts = ["good letter", "in 2024, 100 of 1337", prose(900), ""]
    restored_df = documents(spark, [*OBFUSCATED_INSULTS, *plain_texts]).withColumn(
        "restored", model.restore("text")
    )
    assert column(restored_df, "restored") == [
        *OBFUSCATED_INSULTS.values(),
        *plain_texts,
    ]


@pytest.mark.parametrize(
    "token",
    [
        "1d10t",
        "f00l",
        "l3tt3r",
        "g*od!",
        "a1!b.c",
        "ssstuu9",
        "l0 ser",
        "tr as h",
        "fool letter",
        "go od fo ol",
    ],
)
def test_viterbi_finds_minimum_cost_path(model, token):
    costs = model.characters.costs.reshape(32, 32, 32, 32)

    def path_cost(path):
        total = sum(edge[2] for edge in path)
        context = (0, 0, 0)
        for symbol in (symbol for edge in path for symbol in edge[1]):
            total += costs[(*context, symbol)] if symbol or any(context) else 0
            context = (*context[1:], symbol) if symbol else (0, 0, 0)
        return total

    best_path = min(product(*build_lattice(token)), key=path_cost)
    assert Deobfuscator(model.characters).restore([token]) == [
        "".join(edge[0] for edge in best_path)
    ]
    assert np.allclose(np.exp(-costs).sum(axis=3), 1)


def test_detects_obfuscated_insults_including_at_end_of_long_text(spark, model):
    toxic_texts = [
        f"{prose(700)} {word} {prose(701)}" for word in OBFUSCATED_INSULTS
    ] + [f"{VERY_LONG_TEXT} 1d10t"]
    clean_texts = [
        *map(prose, range(800, 850)),
        VERY_LONG_TEXT,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a1" * 50_000,
        "z" * 10**6,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, toxic_texts + clean_texts), "score", "predicted"
    )
    assert column(classify_toxicity(docs_df, model), "predicted") == [1] * len(
        toxic_texts
    ) + [0] * len(clean_texts)


def test_scores_match_reference_implementation(spark, model):
    def reference_score(restored_text):
        normalized_text = re.sub(r"[\W_]", " ", f" {restored_text} ")
        term_counts = (
            len(re.findall(f"(?={term})", normalized_text))
            for term in model.lexicon.terms
        )
        non_toxic_prob = math.prod(
            (1 - prob) ** count for prob, count in zip(model.chances, term_counts)
        )
        features = (
            1 - non_toxic_prob,
            math.log(1 - math.log(non_toxic_prob)),
            math.sqrt(-math.log(non_toxic_prob) / len(normalized_text)),
        )
        return 1 / (
            1
            + math.exp(
                -model.calibration.intercept - model.calibration.weights @ features
            )
        )

    texts = [
        f"{prose(seed, 9 * seed)} {f'{word}, ' * (seed % 3)}"
        for seed, word in enumerate(OBFUSCATED_INSULTS)
    ]
    scored_df = classify_toxicity(documents(spark, texts), model).withColumn(
        "restored", model.restore("text")
    )
    assert column(scored_df, "score") == pytest.approx(
        list(map(reference_score, column(scored_df, "restored")))
    )


def test_does_not_flag_benign_words_sharing_prefix_with_insult(spark, model):
    docs_df = documents(
        spark,
        [
            f"{prose(700)} {word} {prose(701)}"
            for word in ("idiom", "worth", "stupendous", "lose")
        ],
    )
    assert column(classify_toxicity(docs_df, model), "predicted") == [0, 0, 0, 0]


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    model = fit_toxicity_model(docs_df, make_df(spark, LABELS.schema, []))
    assert set(column(classify_toxicity(docs_df, model), "score")) == {0.5}
