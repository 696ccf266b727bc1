"""Date and time expressions. A month is represented by its first day and formatted as a string only for output."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    concat,
    date_format,
    date_from_unix_date,
    explode,
    lit,
    pmod,
    sequence,
    transform,
    trunc,
    unix_micros,
    year,
)

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def month_of(date: Column | str) -> Column:
    return trunc(date, "month")


def next_month(month: Column | str) -> Column:
    return add_months(month, 1)


def year_month(date: Column | str) -> Column:
    """Format a date as a YYYY-MM string, which sorts chronologically."""
    return date_format(date, "yyyy-MM")


def parse_month(text: Column) -> Column:
    """Parse a YYYY-MM string into the first day of that month."""
    return concat(text, lit("-01")).try_cast("date")


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates."""
    return (year(end) - year(start)) * 12 + F.month(end) - F.month(start)


def explode_months(start: Column | str, end: Column | str) -> Column:
    """Generate one row per month from the month of ``start`` to the month of ``end``, inclusive."""
    offsets = sequence(lit(0), month_diff(start, end))
    return explode(
        transform(offsets, lambda offset: add_months(month_of(start), offset))
    )


def time_bucket(timestamp: Column | str, width_micros: int) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    width = lit(width_micros)
    return call_function("div", epoch_micros - pmod(epoch_micros, width), width)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(time_bucket(timestamp, MICROS_PER_DAY).cast("int"))
