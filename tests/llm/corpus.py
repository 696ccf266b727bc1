"""Small test corpora and helpers. All words and texts are synthetic."""

import random
from collections.abc import Iterable
from itertools import accumulate, product
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallybook.llm.tables import CORPUS_TABLES
from tests.builders import make_arrow_table, make_df
from tests.comparing import assert_same_rows

_SYLLABLES = "ba ke di mo lu ra sen tor vin pel gu fa ni zo wa che".split()
VOCABULARY = ["".join(parts) for parts in product(_SYLLABLES, repeat=3)]
random.Random(0).shuffle(VOCABULARY)
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences with Zipf-distributed word frequencies."""
    rng = random.Random(seed)
    sampled_words = rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=words)
    return " ".join(word + "." * (rng.random() < 0.1) for word in sampled_words)


# Larger than a task processes in a single batch.
VERY_LONG_TEXT = prose(99_999, 320_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\0",
    "  two  spaces ",
    "Grüße, 世界 😀\r\nend",
    "<s> </s> <unk> <|endoftext|>",
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential doc_ids starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with those an operator uses."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def column(df: DataFrame, name: str, sort_key: str = "doc_id") -> list:
    return df.select(sort_key, name).toArrow().sort_by(sort_key)[name].to_pylist()


def stored(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_corpus(output_dir: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write all corpus tables as Parquet and return the directory. Tables with no rows given are empty."""
    output_dir.mkdir(exist_ok=True)
    for table in CORPUS_TABLES:
        pq.write_table(
            make_arrow_table(table.schema, rows_by_table.get(table.name, [])),
            output_dir / f"{table.name}.parquet",
        )
    return str(output_dir)


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for table in CORPUS_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS SELECT * FROM '{data_dir}/{table.name}.parquet'"
            )
        expected = pa.table(connection.sql(query))
    actual = result_df.toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        )
    )
