"""Column expressions for splitting and quoting CSV text.

Spark's CSV reader applies one header to all files in a read, but each uploaded file has its own.
The regexes use possessive quantifiers to run in linear time and avoid stack overflows on long inputs.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"\G({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_FIELD_AND_COMMA = rf"\G((?:{_QUOTED})?+[^,]*+),"


def split_lines(text: Column | str) -> Column:
    """Split text into non-empty lines. Assumes the text has no quoted fields."""
    return array_remove(split(text, r"\r?\n"), "")


def split_records(text: Column | str) -> Column:
    """Split CSV text into non-empty records, preserving line breaks inside quoted fields."""
    return array_remove(regexp_extract_all(text, lit(_RECORD)), "")


def has_unclosed_quote(line: Column) -> Column:
    """Return whether a record's first line ends inside a quoted field, so the record continues on the next line."""
    return line.contains('"') & line.rlike(
        rf'\A(?:(?:{_QUOTED}|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
    )


def has_unescaped_quote(line: Column) -> Column:
    """Return whether a line contains a quote that is not escaped by doubling."""
    return line.contains('"') & replace(line, lit('""')).contains('"')


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_AND_COMMA)
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    stripped = regexp_replace(field, r'\A"|"\z', "")
    return when(
        field.startswith('"'), replace(stripped, lit('""'), lit('"'))
    ).otherwise(field)


def format_csv_field(value: Column) -> Column:
    """Format a value as a CSV field: empty for null, and quoted only if it contains a comma, quote or line break."""
    text = coalesce(value.cast("string"), lit(""))
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike('[,"\r\n]'), quoted).otherwise(text)
