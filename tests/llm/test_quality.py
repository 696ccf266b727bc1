import math

import pytest
import zstandard
from tallybook.llm.quality import classify_quality, fit_quality_model
from tallybook.llm.tables import LABELS
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    column,
    documents,
    prose,
    with_conflicting_columns,
)


def junk(seed, words=120):
    """Generate synthetic low-quality text by corrupting prose."""
    return prose(seed, words).upper().replace(" ", "!!! ")


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark,
        [(prose if seed % 2 else junk)(seed, 20 + 3 * seed) for seed in range(200)]
        + [None, ""],
    )
    labels = [(seed, seed % 2) for seed in range(202)] + [
        (0, 1),
        (1, 1),
        (2, None),
        (None, 1),
        (3, 7),
        (999, 0),
    ]
    return fit_quality_model(
        docs_df.union(docs_df), make_df(spark, LABELS.schema, labels)
    )


def test_scores_match_reference_implementation(spark, model):
    def reference_score(text):
        data = text.encode()
        num_chunks = len(data) // 4096 + 1
        chunks = [
            data[len(data) * i // num_chunks : len(data) * (i + 1) // num_chunks]
            for i in range(num_chunks)
        ]

        def mean_compressed_size(dictionary):
            options = {
                "level": 3,
                "dict_data": zstandard.ZstdCompressionDict(dictionary),
                "write_dict_id": False,
            }
            return (
                sum(
                    len(zstandard.ZstdCompressor(**options).compress(chunk))
                    for chunk in chunks
                )
                / num_chunks
            )

        mean_length = len(data) / num_chunks
        compression_gain = (
            mean_compressed_size(model.dictionaries.bad)
            - mean_compressed_size(model.dictionaries.good)
        ) / (mean_length + 256)
        features = (
            compression_gain,
            mean_compressed_size(b"") / (mean_length + 32),
            math.log(mean_length + 32),
        )
        return 1 / (
            1
            + math.exp(
                -model.calibration.intercept - model.calibration.weights @ features
            )
        )

    texts = [f"{prose(seed, 30 * seed)} é {junk(seed, 200)}" for seed in range(1, 60)]
    assert column(
        classify_quality(documents(spark, texts), model), "score"
    ) == pytest.approx(list(map(reference_score, texts)))


def test_classifies_full_text_without_truncation(spark, model):
    texts = [
        prose(500),
        junk(501),
        VERY_LONG_TEXT,
        f"{prose(502, 2000)} {junk(503, 60_000)}",
    ]
    assert column(classify_quality(documents(spark, texts), model), "predicted") == [
        1,
        0,
        1,
        0,
    ]


def test_handles_edge_cases_duplicate_rows_and_conflicting_columns(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2), "score", "predicted", "label"
    )
    scores = column(classify_quality(docs_df, model), "score")
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([(n, 1) for n in range(9)], 0.7, 1)]
)
def test_fits_with_no_labels_or_single_class(spark, labels, low, high):
    docs_df = documents(spark, map(prose, range(9)))
    model = fit_quality_model(docs_df, make_df(spark, LABELS.schema, labels))
    assert all(
        low <= score <= high
        for score in column(classify_quality(docs_df, model), "score")
    )


def test_training_sample_respects_max_bytes(spark):
    docs_df = documents(spark, map(prose, range(200)))
    labels_df = make_df(spark, LABELS.schema, [(seed, seed % 2) for seed in range(200)])
    dictionaries = fit_quality_model(docs_df, labels_df, max_bytes=20_000).dictionaries
    assert 0 < len(dictionaries.good) + len(dictionaries.bad) <= 10_000
