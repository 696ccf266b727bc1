"""Expressions for parsing ``remarks``: a payee or note followed by the entry's daily sequence number."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, lower, ltrim, right, rtrim, when


def day_number_text() -> Column:
    """Return the last two characters of the remarks, or the whole string if it is shorter."""
    return right("remarks", lit(2))


def has_day_number() -> Column:
    """Check whether the remarks end in digits that can be used to build a posting number."""
    return day_number_text().rlike(r"\A[0-9]+\z")


def is_blank() -> Column:
    """Check whether the remarks are null, empty or only spaces."""
    return coalesce(ltrim("remarks") == "", lit(True))


def has_payee() -> Column:
    """Check whether the remarks contain any character other than digits and spaces."""
    return col("remarks").rlike("[^0-9 ]")


def payee() -> Column:
    """Return the lowercased remarks without leading spaces or trailing digits and spaces, or null if nothing remains."""
    return when(has_payee(), lower(ltrim(rtrim("remarks", lit("0123456789 ")))))
