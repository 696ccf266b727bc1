"""Parsers for journal CSV files that resolve columns from each file's header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    posexplode_outer,
    struct,
    transform,
)

from tallybook.functions.csv_text import split_fields, split_records, unquote
from tallybook.functions.fields import (
    DEFAULT_NUMBER_FORMAT,
    Notation,
    empty_to_null,
    parse_amount,
    parse_date,
    parse_posting_number,
)
from tallybook.functions.money import null_to_zero
from tallybook.functions.periods import month_of, year_month
from tallybook.sources.exports import HEADERS

RAW_FIELDS = ("entry_date", "given_no", "subject_code", "amount", "remarks")
AGGREGATION_FIELDS = ("entry_date", "subject_code", "amount")


def parse_text_records(
    journal_files_df: DataFrame, fields: Sequence[str] = RAW_FIELDS
) -> DataFrame:
    """Return one row per CSV record, with a 1-based ``record_no`` and the requested fields as strings.

    Columns may appear in any order. Missing columns, missing trailing fields and empty fields all
    yield an empty string. Extra columns are ignored.
    """
    records_df = (
        journal_files_df.select(
            "file_id", "ledger_id", split_records("csv_text").alias("records")
        )
        .withColumn("places", find_field_positions(get("records", 0), fields))
        .select(
            "file_id",
            "ledger_id",
            "places",
            posexplode_outer("records").alias("record_no", "text"),
        )
    )
    return extract_fields(records_df.filter("record_no > 0"), fields)


def find_field_positions(header: Column, fields: Sequence[str]) -> Column:
    """Return the 1-based position of each field's first occurrence in the header, or 0 if it is missing."""
    wrapped_headers = array(transform(split_fields(header), unquote))
    return transform(
        wrapped_headers,
        lambda headers: array(
            *(array_position(headers, HEADERS[name]) for name in fields)
        ),
    )[0]


def extract_fields(records_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Split each record's ``text`` and extract the fields at the positions given by ``places``."""
    records_df = records_df.withColumn("fields", split_fields(col("text")))
    field_columns = (
        coalesce(
            unquote(expr(f"get(fields, int(places[{index}]) - 1)")), lit("")
        ).alias(name)
        for index, name in enumerate(fields)
    )
    # Project through a generator (inline) so downstream filters use the extracted fields instead of re-splitting the record.
    return records_df.select(
        "file_id", "record_no", "ledger_id", inline(array(struct(*field_columns)))
    )


def parse_typed_records(journal_files_df: DataFrame) -> DataFrame:
    """Parse journal files with ``parse_text_records`` and cast the fields to their declared types."""
    return cast_records(parse_text_records(journal_files_df))


def cast_records(
    records_df: DataFrame, notation: Notation = DEFAULT_NUMBER_FORMAT
) -> DataFrame:
    """Cast text records to their declared types. ``bad_fields`` counts non-empty fields that failed to parse."""
    records_df = records_df.withColumns(
        {
            "parsed_date": parse_date(col("entry_date")),
            "parsed_no": parse_posting_number(col("given_no")),
            "parsed_amount": parse_amount(col("amount"), notation),
        }
    )
    bad_field_count = expr("""int(entry_date != '' AND parsed_date IS NULL)
         + int(given_no != '' AND parsed_no IS NULL)
         + int(amount != '' AND parsed_amount IS NULL)""")
    return records_df.select(
        "file_id",
        "record_no",
        "ledger_id",
        col("parsed_date").alias("posting_date"),
        col("parsed_no").alias("given_no"),
        empty_to_null(col("subject_code")).alias("subject_code"),
        col("parsed_amount").alias("amount"),
        empty_to_null(col("remarks")).alias("remarks"),
        bad_field_count.alias("bad_fields"),
    )


def file_totals(
    records_df: DataFrame, notation: Notation = DEFAULT_NUMBER_FORMAT
) -> DataFrame:
    """Count records and sum amounts by file, month and code, using the ``AGGREGATION_FIELDS`` of text records."""
    amount = parse_amount(col("amount"), notation)
    return (
        records_df.withColumn("year_month", month_of(parse_date(col("entry_date"))))
        .filter("year_month IS NOT NULL AND subject_code != ''")
        .groupBy("file_id", "year_month", "subject_code", "ledger_id")
        .agg(
            count("*").alias("record_count"),
            null_to_zero(F.sum(amount)).alias("amount"),
        )
        .withColumn("year_month", year_month("year_month"))
    )
