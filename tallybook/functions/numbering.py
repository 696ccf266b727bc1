"""Posting numbers, which encode a date, the entry's daily sequence number and a sign digit."""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    dayofmonth,
    expr,
    lit,
    month,
    replace,
    when,
    year,
)

from tallybook.functions.remarks import day_number_text


class Layout(Enum):
    """Position of the sign digit, which determines the sort order of lines within a day."""

    SIGN_LAST = "sign_last"  # Sort by entry, with each entry's credit before its debit
    SIGN_FIRST = "sign_first"  # Sort all of a day's credits before its debits


def raw_date_digits() -> Column:
    """Return the raw ``entry_date`` with hyphens removed. An unpadded date yields a shorter, smaller number."""
    return replace("entry_date", lit("-"))


def padded_date_digits() -> Column:
    """Format ``posting_date`` as YYYYMMDD."""
    date = col("posting_date")
    return (year(date) * 10_000 + month(date) * 100 + dayofmonth(date)).cast("string")


def generate_posting_number(
    date_digits: Column, layout: Layout = Layout.SIGN_LAST
) -> Column:
    """Build a posting number from a row's date, remarks and amount. The sign digit is 0 for a credit, otherwise 1."""
    sign = when(col("amount") >= 0, "1").otherwise("0")
    suffix = (
        (day_number_text(), sign)
        if layout is Layout.SIGN_LAST
        else (sign, day_number_text())
    )
    return concat(date_digits, *suffix).try_cast("bigint")


def entry_no() -> Column:
    """Return the entry number shared by all legs of an entry: the posting number without its last digit.

    Booked postings have unique numbers, so a booked entry has at most about ten legs. Raw lines can
    contain duplicates, so the size of a raw entry is unbounded.
    """
    return expr("posting_no div 10")
