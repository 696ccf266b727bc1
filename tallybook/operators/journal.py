"""Build the processed journal from raw lines: numbering, deduplication, account names and calendar columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, month, struct, when, year

from tallybook.functions.fields import DEFAULT_NUMBER_FORMAT, Notation
from tallybook.functions.numbering import (
    Layout,
    generate_posting_number,
    padded_date_digits,
    raw_date_digits,
)
from tallybook.functions.periods import year_month
from tallybook.functions.remarks import is_blank
from tallybook.operators.charts import attach_subjects
from tallybook.operators.rows import join_lookup, keep_first
from tallybook.operators.running import (
    previous_non_null,
    row_number,
    with_running_measures,
)
from tallybook.operators.validation import get_valid_lines
from tallybook.workspace import materialize

POSTING_KEY = ["ledger_id", "posting_no"]
POSTING_COLUMNS = [*POSTING_KEY, "posting_date", "subject_code", "amount", "remarks"]
DEDUP_KEY = [*POSTING_KEY, "subject_code", "amount", "remarks"]
CALENDAR_COLUMNS = ["posting_year", "posting_month", "year_month"]
PROCESSED_COLUMNS = [*POSTING_COLUMNS, "subject", *CALENDAR_COLUMNS]

# Sort keys that define arrival order for manually entered lines and for uploaded records.
TYPED_ORDER = ("line_id",)
UPLOAD_ORDER = ("file_id", "record_no")


def assign_posting_numbers(
    lines: DataFrame, layout: Layout = Layout.SIGN_LAST, pad_dates: bool = False
) -> DataFrame:
    """Add ``posting_no`` to parsed lines, using the supplied number if present and generating one otherwise.

    Without ``pad_dates`` the date digits are used as entered, so '2025-3-7' and '2025-03-07' produce
    different numbers.
    """
    date_digits = padded_date_digits() if pad_dates else raw_date_digits()
    return lines.withColumn(
        "posting_no", coalesce("given_no", generate_posting_number(date_digits, layout))
    )


def validate_and_number_lines(
    lines: DataFrame,
    layout: Layout = Layout.SIGN_LAST,
    pad_dates: bool = False,
    notation: Notation = DEFAULT_NUMBER_FORMAT,
) -> DataFrame:
    """Return the valid raw lines, parsed and numbered, without deduplicating them."""
    return assign_posting_numbers(get_valid_lines(lines, notation), layout, pad_dates)


def first_per_number(
    numbered: DataFrame, order: Sequence[str] = TYPED_ORDER
) -> DataFrame:
    """Deduplicate by posting number, keeping the earliest line.

    Legs on the same side of a split entry share a generated number, so this drops legitimate legs as
    well as duplicates. Use ``without_repeats`` to preserve them.
    """
    return keep_first(numbered.select(*POSTING_COLUMNS, *order), POSTING_KEY, order)


def without_repeats(
    numbered: DataFrame, order: Sequence[str] = TYPED_ORDER
) -> DataFrame:
    """Deduplicate on ``DEDUP_KEY``, keeping the earliest line and counting occurrences in ``copies``."""
    return keep_first(
        numbered.select(*POSTING_COLUMNS, *order), DEDUP_KEY, order, copies=count("*")
    )


def with_calendar(rows: DataFrame) -> DataFrame:
    """Add year, month and YYYY-MM columns derived from ``posting_date``."""
    return rows.withColumns(
        {
            "posting_year": year("posting_date"),
            "posting_month": month("posting_date"),
            "year_month": year_month("posting_date"),
        }
    )


def processed_journal(
    lines: DataFrame,
    charts: DataFrame,
    order: Sequence[str] = TYPED_ORDER,
    layout: Layout = Layout.SIGN_LAST,
    keep_legs: bool = False,
    notation: Notation = DEFAULT_NUMBER_FORMAT,
) -> DataFrame:
    """Validate, number and deduplicate lines, then add calendar columns and account names from the ledger's chart.

    By default one line is kept per posting number. ``keep_legs`` preserves every distinct leg instead:
    it pads dates before numbering and drops only exact duplicates.
    """
    deduplicate = without_repeats if keep_legs else first_per_number
    return (
        validate_and_number_lines(lines, layout, pad_dates=keep_legs, notation=notation)
        .transform(deduplicate, order)
        .transform(attach_subjects, charts)
        .transform(with_calendar)
    )


def with_row_numbers(
    journal: DataFrame,
    ties_by: Sequence[str] = (),
    in_order: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``row_no`` within each ledger, ordered by posting number. ``in_order`` also sorts by ledger and number."""
    order = ["posting_no", *ties_by]
    return with_running_measures(
        journal,
        ["ledger_id"],
        order,
        {"row_no": row_number()},
        in_order=in_order,
        tasks=tasks,
    )


def filled_remarks(lines: DataFrame) -> DataFrame:
    """Forward-fill remarks within each ledger and date, returning only lines with blank remarks and no number."""
    needs_remarks = is_blank() & expr("given_no IS NULL OR given_no = ''")
    is_fill_source = ~is_blank() & (col("entry_date") != "")
    previous_remarks = previous_non_null(
        when(is_fill_source, struct("line_id", "remarks"))
    )
    day_key = ["ledger_id", "entry_date"]
    days_to_fill = materialize(lines.filter(needs_remarks).select(*day_key).distinct())
    candidate_lines = join_lookup(lines, days_to_fill, day_key, "semi")
    return (
        with_running_measures(
            candidate_lines,
            day_key,
            ["line_id"],
            {"donor": previous_remarks},
            sample_from=lines,
        )
        .filter(needs_remarks)
        .selectExpr(
            "line_id",
            "ledger_id",
            "donor.remarks AS filled_remarks",
            "donor.line_id AS donor_line_id",
        )
    )
