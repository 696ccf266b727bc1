"""Aggregations over amounts. Amounts are bigints or exact decimals; debits are positive and credits negative."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrays_zip,
    coalesce,
    col,
    lit,
    try_divide,
    when,
)


def get_amount_scale(df: DataFrame) -> int:
    """Return the decimal scale of the ``amount`` column, or 0 for integer amounts."""
    return getattr(df.schema["amount"].dataType, "scale", 0)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null on division by zero. Spark would round decimal division to six places."""
    return try_divide(
        (col(numerator) if isinstance(numerator, str) else numerator).cast("double"),
        denominator,
    )


def null_to_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def pad_missing_codes(codes: Column, amounts: Column, all_codes: Column) -> Column:
    """Zip codes and amounts into ``(subject_code, amount)`` structs, appending the rest of ``all_codes`` with null amounts.

    Spark map lookups are linear scans, so looking up every code in a map would be quadratic. This is linear.
    """
    return arrays_zip(
        array_union(codes, all_codes).alias("subject_code"), amounts.alias("amount")
    )


def sum_where(condition: Column, amount_col: str = "amount") -> Column:
    """Sum the amounts that match a condition, returning 0 if none do."""
    return null_to_zero(F.sum(when(condition, col(amount_col))))


def sum_debits() -> Column:
    return sum_where(col("amount") > 0)


def sum_credits() -> Column:
    """Return total credits as a positive value."""
    return -sum_where(col("amount") < 0)
