"""Jobs that parse uploaded files or round-trip an export."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.operators.charts import unreadable_charts
from tallybook.operators.uploads import compare_with_earlier_uploads
from tallybook.outputs import export_journal
from tallybook.sources.charts import (
    parse_category_accounts,
    filter_chart_accounts,
    parse_chart_members,
)
from tallybook.sources.exports import read_csv, write_table
from tallybook.sources.journals import (
    AGGREGATION_FIELDS,
    file_totals,
    parse_text_records,
    parse_typed_records,
)
from tallybook.sources.summaries import parse_summary_cells
from tallybook.sources.tables import (
    CATEGORY_FILES,
    CHART_FILES,
    JOURNAL_FILES,
    POSTINGS,
    SHEET_FILES,
)
from tallybook.workspace import resolve_job_folder, materialize


def journal_scan_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded journal files into records, keeping all fields as strings."""
    return parse_text_records(JOURNAL_FILES.read_spread(spark, data_dir))


def journal_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded journal files into typed columns, counting the fields that fail to cast."""
    return parse_typed_records(JOURNAL_FILES.read_spread(spark, data_dir))


def journal_scan_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each uploaded file by month and account code, parsing only the date, code and amount columns."""
    return file_totals(
        parse_text_records(
            JOURNAL_FILES.read_spread(spark, data_dir), AGGREGATION_FIELDS
        )
    )


def summary_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse saved balance sheets into a long-format table of cells."""
    return parse_summary_cells(SHEET_FILES.read_spread(spark, data_dir))


def chart_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the accounts of each chart file in file order and write a report of unreadable files."""
    members = materialize(
        parse_chart_members(
            CHART_FILES.read_spread(spark, data_dir).drop("uploaded_at")
        )
    )
    write_table(
        unreadable_charts(members),
        resolve_job_folder(spark, "chart_scan", out_dir) / "unreadable_charts",
    )
    return filter_chart_accounts(members)


def chart_scan_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested charts into the account codes and names of each category."""
    return parse_category_accounts(CATEGORY_FILES.read(spark, data_dir))


def journal_csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export postings as sorted CSV and return the rows read back from the files."""
    folder = resolve_job_folder(spark, "journal_csv_round_trip", out_dir) / "journal"
    postings = POSTINGS.read(spark, data_dir)
    export_journal(postings, folder)
    return read_csv(folder, postings.schema)


def compare_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect full or partial re-uploads of journal files and report what each one adds and removes."""
    return compare_with_earlier_uploads(JOURNAL_FILES.read_spread(spark, data_dir))
