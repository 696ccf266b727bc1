"""Assertion helpers that compare Spark results with DuckDB results or inline expected rows."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallybook.plans.sql import load_query
from tallybook.sources.tables import ALL_TABLES


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS SELECT * FROM '{data_dir}/{table.name}.parquet'"
            )
        return pa.table(connection.sql(query))


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that ``result_df`` has the same columns, types and rows as the named SQL query returns in DuckDB."""
    assert_matches_query(result_df, load_query(query_name), data_dir)


def assert_matches_query(result_df: DataFrame, query: str, data_dir: str) -> None:
    actual = _cast_timestamps_to_utc(result_df.toArrow())
    expected = _cast_timestamps_to_utc(run_sql(query, data_dir))
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both have the same rows, including duplicates, in any order. Floats are compared with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_close, actual_row, expected_row))
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    def non_float_first_key(row: tuple) -> tuple:
        return repr([value for value in row if not isinstance(value, float)]), repr(row)

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=non_float_first_key,
    )


def _close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-6)
    return one == other


def _cast_timestamps_to_utc(table: pa.Table) -> pa.Table:
    utc_type = pa.timestamp("us", "UTC")
    fields = [
        (field.name, utc_type if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))
