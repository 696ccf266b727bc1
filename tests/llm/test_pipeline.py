"""Pipeline tests on a corpus seeded with known bad documents. The junk text and the credential are synthetic."""

import pytest
import sentencepiece

import corpus_pipeline
from tallybook.llm import cli
from tallybook.llm.tables import DOCUMENTS
from tallybook.workspace import materialize
from tests.builders import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.test_quality import junk

BENCHMARK_ITEM = prose(5000, 30)
CLEAN_DOCS = {seed: prose(seed, 100 + seed) for seed in range(100)}
BAD_DOCS = {
    200: CLEAN_DOCS[1],
    201: f"{CLEAN_DOCS[2]} and a new end",
    202: f"{prose(202)} {BENCHMARK_ITEM} {prose(203)}",
    204: f"{prose(204, 300)} token=Made-Up-Example-Value!x9$Qz {prose(205)}",
    206: None,
    207: VERY_LONG_TEXT,
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    texts_by_id = (
        CLEAN_DOCS | {seed: junk(seed, seed) for seed in range(100, 200)} | BAD_DOCS
    )
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, text, "xx", None, len(text or ""))
            for doc_id, text in texts_by_id.items()
        ],
        labels=[(doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in range(200)],
        benchmark=[(1, BENCHMARK_ITEM)],
    )


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, data_dir, name, stage
):
    edge_case_rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS[:3])
    ]
    valid_row = (9, CLEAN_DOCS[3], "xx", "web", 1)
    null_id_row = (None, CLEAN_DOCS[4], None, None, None)
    rows = [*edge_case_rows, valid_row, valid_row, null_id_row]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS.schema, rows),
        "score",
        "row",
        "spans",
        "ids",
        "component_id",
    )
    result_df = materialize(stage(spark, docs_df, data_dir))
    if stage is corpus_pipeline.encode:
        assert (
            sorted(row.n_tokens > 0 for row in result_df.collect())
            == [False] * 2 + [True] * 4
        )
    else:
        assert result_df.dtypes == docs_df.dtypes[:5]
        assert_same_rows(
            result_df,
            {"quality_classifier": rows[3:], "jaccard_join": rows[:4]}.get(name, rows),
        )


def test_cli_writes_job_result(spark, data_dir, tmp_path):
    cli.main(argv=["secret_findings", "--data", data_dir, "--out", str(tmp_path)])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result"))
        .filter("n_assign > 0")
        .select("doc_id"),
        [(204,)],
    )


@pytest.mark.parametrize("job", [corpus_pipeline.run])
def test_empty_tables_produce_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
