"""Parsing of JSON objects with dynamic keys, significant member order and mixed value types.

``from_json`` does not distinguish the string "100" from the number 100, and it ignores anything
after the first value. To work around this, every JSON string is prefixed with a marker character before
parsing, and an untagged sentinel, which no input can forge, must immediately follow the object.

In this module, a *value* is parsed JSON in that tagged form: the marker plus the text for a string,
or the raw JSON text for any other type.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_entries,
    map_keys,
    regexp_replace,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_STRING_MARKER = "s"
# The closing quote is optional, so a file truncated inside a string is still scanned only once.
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: Column | str) -> Column:
    """Parse text into object members, or null unless it is exactly one well-formed JSON object. See ``members``."""
    tagged = regexp_replace(text, _JSON_STRING, f'"{_STRING_MARKER}$1')
    parsed = from_json(
        concat(lit('{"found":['), tagged, lit(',{"end":true}]}')),
        "found array<map<string,string>>, broken string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "broken"},
    )

    def extract_object(result: Column) -> Column:
        is_valid = result["broken"].isNull() & map_contains_key(
            get(result["found"], 1), "end"
        )
        return when(is_valid, get(result["found"], 0))

    return _once(_once(parsed, extract_object), _deduplicate_members)


def members(value: Column) -> Column:
    """Return an object's ``(name, value)`` members in order, or an empty array if the value is not an object.

    Duplicate names are merged, keeping the first position and the last value.
    """
    return _once(
        from_json(_object_or_empty(value), "map<string,string>"), _deduplicate_members
    )


def extract_string_fields(all_members: Column, *fields: str) -> Column:
    """Return each member's name and the given fields of its value. Fields that are not JSON strings are null.

    The values are parsed as a single JSON array because creating a parser costs more than parsing one value.
    """
    schema = ArrayType(
        StructType(
            [StructField(_STRING_MARKER + field, StringType()) for field in fields]
        )
    )

    def build_struct(member: Column, parsed_fields: Column) -> Column:
        return struct(
            member["name"].alias("key"),
            *(
                _untag_string(parsed_fields[_STRING_MARKER + field]).alias(field)
                for field in fields
            ),
        )

    def parse_members(member_array: Column) -> Column:
        values = array_join(transform(member_array["value"], _object_or_empty), ",")
        return zip_with(
            member_array,
            from_json(concat(lit("["), values, lit("]")), schema),
            build_struct,
        )

    return _once(all_members, parse_members)


def _object_or_empty(value: Column) -> Column:
    return when(value.startswith("{"), value).otherwise("{}")


def _untag_string(value: Column) -> Column:
    return when(
        value.startswith(_STRING_MARKER), substr(value, lit(len(_STRING_MARKER) + 1))
    )


def _once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]


def _deduplicate_members(parsed: Column) -> Column:
    entries = map_entries(parsed)
    indexed_entries = transform(
        entries,
        lambda entry, index: struct(entry["key"], index.alias("place"), entry["value"]),
    )
    has_duplicates = array_size(array_distinct(map_keys(parsed))) < array_size(entries)
    return transform(
        when(
            has_duplicates, _once(sort_array(indexed_entries), _merge_duplicate_keys)
        ).otherwise(entries),
        lambda entry: struct(
            _untag_string(entry["key"]).alias("name"), entry["value"].alias("value")
        ),
    )


def _merge_duplicate_keys(by_name: Column) -> Column:
    """Deduplicate entries sorted by name and position, keeping the last value and restoring first-occurrence order."""

    def get_run_boundaries(offset: int) -> Column:
        return F.filter(
            by_name,
            lambda entry, index: ~entry["key"].eqNullSafe(
                get(by_name, index + offset)["key"]
            ),
        )

    merged = zip_with(
        get_run_boundaries(-1),
        get_run_boundaries(1),
        lambda first, last: struct(first["place"], last["key"], last["value"]),
    )
    return transform(sort_array(merged), lambda entry: entry.dropFields("place"))
