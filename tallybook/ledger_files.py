"""Per-ledger export of three plain CSV files, each containing only that ledger's data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, element_at, lit, split, when

from tallybook.functions.csv_text import format_csv_field
from tallybook.functions.fields import DEFAULT_NUMBER_FORMAT, Notation
from tallybook.operators.journal import POSTING_COLUMNS, with_calendar
from tallybook.operators.rows import union_frames
from tallybook.operators.statements import to_csv_lines
from tallybook.rules import Rules
from tallybook.sources.exports import HEADERS
from tallybook.sources.files import PROCESSED_FIELDS, as_postings, read_journal
from tallybook.sources.folders import Folder
from tallybook.sources.named_files import publish_files
from tallybook.workspace import materialize

JOURNAL_FILE = "journal.csv"
SHEET_FILE = "sheet.csv"
CLOSED_FILE = "closed.csv"

_JOURNAL_COLUMNS = "posting_date posting_no subject_code amount remarks subject posting_year posting_month".split()
_FREE_TEXT_COLUMNS = ["subject_code", "remarks", "subject"]


def publish_books(
    postings: DataFrame, folder: Folder, rules: Rules = Rules()
) -> DataFrame:
    """Write each ledger's journal, balance sheet and closed journal to ``<folder>/<ledger_id>/``.

    A ledger's existing files are replaced only after all three new ones are complete. Its balance sheet has one column
    per account in that ledger. Returns a manifest of the files as read back: record count without header, bytes and SHA-256.
    """
    journal = with_calendar(postings.select(*POSTING_COLUMNS, "subject"))
    sheet = materialize(rules.sheet(journal))
    journal_files = lit([JOURNAL_FILE, CLOSED_FILE])
    # Format and shuffle each posting only once, even though it is written to two files.
    records = rules.closed(journal, rules.carryover(sheet)).select(
        "ledger_id",
        when(col("is_carryover"), lit([CLOSED_FILE]))
        .otherwise(journal_files)
        .alias("file_names"),
        col("posting_no").alias("place"),
        concat_ws(",", *map(_format_column, _JOURNAL_COLUMNS)).alias("text"),
    )
    header = lit(",".join(HEADERS[name] for name in _JOURNAL_COLUMNS))
    headers = (
        sheet.select("ledger_id")
        .distinct()
        .withColumns({"file_names": journal_files, "text": header})
    )
    sheet_lines = to_csv_lines(sheet, rules.notation, quoted=True).selectExpr(
        "ledger_id",
        f"array('{SHEET_FILE}') AS file_names",
        "nullif(line_no, 0) AS place",
        "csv_line AS text",
    )
    return publish_files(union_frames(records, headers, sheet_lines), folder)


def read_published_postings(
    folder: Folder,
    file_name: str = JOURNAL_FILE,
    number_format: Notation = DEFAULT_NUMBER_FORMAT,
) -> DataFrame:
    """Read postings from every ledger's published journal or closed journal, e.g. after manual corrections."""
    records = read_journal(
        folder.spark, folder.path, PROCESSED_FIELDS, pathGlobFilter=file_name
    )
    ledger_id = element_at(split("file_id", "/"), -2).cast("bigint")
    return as_postings(records.withColumn("ledger_id", ledger_id), number_format)


def _format_column(name: str) -> Column:
    return (
        format_csv_field(col(name))
        if name in _FREE_TEXT_COLUMNS
        else coalesce(col(name).cast("string"), lit(""))
    )
