"""Validate raw journal lines, separating valid lines from those to quarantine."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, array_size, col, expr, get, when

from tallybook.functions.fields import (
    NUMBER_PATTERN,
    DEFAULT_NUMBER_FORMAT,
    Notation,
    empty_to_null,
    parse_date,
    parse_integer,
)
from tallybook.functions.remarks import has_day_number


def get_valid_lines(
    lines: DataFrame, number_format: Notation = DEFAULT_NUMBER_FORMAT
) -> DataFrame:
    """Return the lines that pass every validation rule, with ``posting_date`` added and numeric fields parsed."""
    return lines.filter(_is_valid(_validation_rules(number_format))).withColumns(
        _typed_fields(number_format)
    )


def get_rejected_lines(
    lines: DataFrame, number_format: Notation = DEFAULT_NUMBER_FORMAT
) -> DataFrame:
    """Return the invalid lines unparsed, with the first failed rule as ``reason`` and the number of failed rules."""
    rules = _validation_rules(number_format)
    reasons = array_compact(
        array(*(when(~condition, reason) for reason, condition in rules.items()))
    )
    return lines.filter(~_is_valid(rules)).withColumns(
        {"reason": get(reasons, 0), "failed_tests": array_size(reasons)}
    )


def with_validity_flag(
    lines: DataFrame, number_format: Notation = DEFAULT_NUMBER_FORMAT
) -> DataFrame:
    """Add ``is_valid`` so valid and invalid lines can be counted in one pass. Typed fields are null on invalid lines."""
    typed_columns = {
        name: when(col("is_valid"), value)
        for name, value in _typed_fields(number_format).items()
    }
    return lines.withColumn(
        "is_valid", _is_valid(_validation_rules(number_format))
    ).withColumns(typed_columns)


def _validation_rules(number_format: Notation) -> dict[str, Column]:
    """Return the conditions a line must satisfy, in priority order, keyed by rejection reason."""
    is_unnumbered = expr("given_no IS NULL OR given_no = ''")
    rules = {
        "bad_date": parse_date(col("entry_date")).isNotNull(),
        "bad_id": is_unnumbered | col("given_no").rlike(NUMBER_PATTERN),
        "bad_code": number_format.is_code(col("subject_code")),
        "bad_amount": number_format.is_money(col("amount")),
        "bad_remarks": ~is_unnumbered | has_day_number(),
    }
    return {reason: condition.eqNullSafe(True) for reason, condition in rules.items()}


def _is_valid(rules: dict[str, Column]) -> Column:
    return reduce(operator.and_, rules.values())


def _typed_fields(number_format: Notation) -> dict[str, Column]:
    return {
        "given_no": parse_integer(empty_to_null(col("given_no"))),
        "amount": number_format.money(col("amount")),
        "posting_date": col("entry_date").try_cast("date"),
    }
