"""Corpus preprocessing pipeline: filter by quality, deduplicate, decontaminate, redact secrets and tokenize.

Each stage takes the Spark session, the previous stage's output and the input table directory. All but the last
return the ``documents`` columns and drop any others. Texts are processed in full. The quality stage filters out
null and blank texts. Deduplication keeps one row per id and drops null ids. Nulls in other columns pass through,
and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when, xxhash64

from tallybook.llm.cli import main
from tallybook.llm.decontamination import drop_contaminated
from tallybook.llm.jaccard_join import drop_near_duplicates
from tallybook.llm.jobs import PIECE_MODEL
from tallybook.llm.quality import classify_quality, fit_quality_model
from tallybook.llm.secret_scan import redact_secrets
from tallybook.llm.sentence_pieces import PieceModel, encode_documents
from tallybook.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tallybook.llm.training import in_fold
from tallybook.llm.vocabularies import resolve_vocabulary_path
from tallybook.workspace import materialize_steps

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the compression classifier, the same model the quality job evaluates on held-out data."""
    model = fit_quality_model(
        DOCUMENTS.read(spark, sf_dir), LABELS.read(spark, sf_dir).filter(~in_fold(2, 4))
    )
    return (
        classify_quality(docs.select(COLUMNS), model)
        .filter("predicted = 1")
        .select(COLUMNS)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs.select(COLUMNS))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs.select(COLUMNS), BENCHMARK.read(spark, sf_dir))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder and recompute ``n_chars`` where the text changed."""
    redacted = redact_secrets(
        docs.select(*COLUMNS, xxhash64("text").alias("hash_before"))
    )
    is_changed = xxhash64("text") != col("hash_before")
    n_chars = when(is_changed, length("text")).otherwise(col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, with n-best alternatives for subword regularization."""
    encoded = encode_documents(
        docs.select(COLUMNS), PieceModel(resolve_vocabulary_path(PIECE_MODEL))
    )
    n_tokens = size("ids").cast("bigint").alias("n_tokens")
    return encoded.select(
        "doc_id", "lang", "source", n_tokens, "ids", "score", "alternatives"
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", hide_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return materialize_steps(DOCUMENTS.read(spark, sf_dir), steps)


if __name__ == "__main__":
    main({"run": run})
