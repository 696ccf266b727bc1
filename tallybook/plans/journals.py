"""Jobs that validate, number, enrich and deduplicate raw journal lines."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit

from tallybook.functions.numbering import Layout, entry_no
from tallybook.operators import charts, journal
from tallybook.operators.journal import (
    CALENDAR_COLUMNS,
    POSTING_COLUMNS,
    POSTING_KEY,
    PROCESSED_COLUMNS,
)
from tallybook.operators.journal_checks import faulty_ledgers, journal_faults
from tallybook.operators.rows import join_lookup, union_frames
from tallybook.operators.validation import get_rejected_lines, get_valid_lines
from tallybook.outputs import export_journal, export_numbered_journal, report_chart_gaps
from tallybook.sources.exports import read_csv, write_csv, write_table
from tallybook.sources.folders import Folder
from tallybook.sources.journals import (
    RAW_FIELDS,
    parse_text_records,
    parse_typed_records,
)
from tallybook.sources.tables import (
    CATEGORY_FILES,
    CHART_FILES,
    JOURNAL_FILES,
    JOURNAL_LINES,
    LEDGERS,
    POSTINGS,
)
from tallybook.workspace import (
    resolve_job_folder,
    materialize,
    checkpoint_preserving_order,
    run_concurrently,
)


def process_journal(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the processed journal from raw lines, deduplicated by posting number, and export it as CSV.

    Invalid lines, unknown account codes and unreadable charts are reported in the same job folder.
    """
    job_folder = resolve_job_folder(spark, "process_journal", out_dir)
    processed, write_gap_reports = _process_journal(
        spark, data_dir, job_folder, PROCESSED_COLUMNS, keep_legs=False
    )
    numbered, _ = run_concurrently(
        spark,
        lambda: export_numbered_journal(processed, job_folder / "processed"),
        write_gap_reports,
    )
    return numbered


def process_journal_keep_legs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process raw lines, dropping only true duplicates so that split entries retain all their legs."""
    job_folder = resolve_job_folder(spark, "process_journal_keep_legs", out_dir)
    columns = ["line_id", *POSTING_COLUMNS, "subject", "copies"]
    processed, write_gap_reports = _process_journal(
        spark, data_dir, job_folder, columns, keep_legs=True
    )
    run_concurrently(
        spark,
        lambda: export_journal(processed, job_folder / "processed"),
        write_gap_reports,
    )
    return processed


def require_balanced(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate all ledgers, then process only those without invalid lines or unbalanced entries."""
    job_folder = resolve_job_folder(spark, "require_balanced", out_dir)
    lines = JOURNAL_LINES.read(spark, data_dir)
    validation_errors = materialize(journal_faults(lines))
    write_table(
        validation_errors.filter("entry_no IS NOT NULL"),
        job_folder / "unbalanced_entries",
    )
    rejected_ledgers = faulty_ledgers(validation_errors)

    accepted_lines = join_lookup(lines, rejected_ledgers, ["ledger_id"], "left_anti")
    accepted_charts = join_lookup(
        CHART_FILES.read(spark, data_dir), rejected_ledgers, ["ledger_id"], "left_anti"
    )
    processed = journal.processed_journal(
        accepted_lines, charts.parse_latest_charts(accepted_charts)
    )
    processed = materialize(processed.select(*PROCESSED_COLUMNS))
    export_journal(processed, job_folder / "processed")

    written_counts = processed.groupBy("ledger_id").agg(
        lit("processed").alias("status"), count("*").alias("written_rows")
    )
    ledger_statuses = union_frames(
        rejected_ledgers.withColumn("status", lit("stopped")), written_counts
    )
    return ledger_statuses.fillna(
        0, ["invalid_lines", "unbalanced_entries", "written_rows"]
    )


def validate_journal(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid lines to a typed table, quarantine invalid lines, and return the rejection reasons."""
    job_folder = resolve_job_folder(spark, "validate_journal", out_dir)
    lines = JOURNAL_LINES.read(spark, data_dir)
    quarantine, _ = run_concurrently(
        spark,
        lambda: write_table(get_rejected_lines(lines), job_folder / "quarantine"),
        lambda: write_table(get_valid_lines(lines), job_folder / "valid"),
    )
    return quarantine.select("line_id", "ledger_id", "reason", "failed_tests")


def categorize_journal(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add category and account name to every raw line, valid or not, and export the result as CSV."""
    input_dfs = (
        table.read(spark, data_dir)
        for table in (JOURNAL_LINES, LEDGERS, CATEGORY_FILES)
    )
    categorized = checkpoint_preserving_order(charts.attach_categories(*input_dfs))
    write_csv(
        categorized,
        resolve_job_folder(spark, "categorize_journal", out_dir) / "categorized",
    )
    return categorized.select(
        "line_id", "ledger_id", "subject_code", "category", "subject"
    )


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a posting number, entry number and calendar columns to each valid line."""
    return journal.with_calendar(_numbered(spark, data_dir)).select(
        "line_id",
        *POSTING_KEY,
        entry_no().alias("entry_no"),
        isnotnull("given_no").alias("supplied"),
        "posting_date",
        *CALENDAR_COLUMNS,
    )


def assign_ids_sign_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and order valid lines so that credits precede debits within each day."""
    lines = JOURNAL_LINES.read(spark, data_dir)
    numbered = materialize(
        journal.validate_and_number_lines(lines, Layout.SIGN_FIRST).select(
            "line_id", *POSTING_KEY
        )
    )
    return journal.with_row_numbers(numbered, ties_by=["line_id"])


def keep_existing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid uploaded record's posting number, generating one if the value or column is missing."""
    numbered = journal.validate_and_number_lines(
        parse_text_records(JOURNAL_FILES.read_spread(spark, data_dir))
    )
    return numbered.select(*journal.UPLOAD_ORDER, "ledger_id", "given_no", "posting_no")


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the year, month and YYYY-MM string for each posting."""
    return journal.with_calendar(
        POSTINGS.read(spark, data_dir).select(*POSTING_KEY, "posting_date")
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid lines by ledger and posting number, keeping the earliest."""
    return journal.first_per_number(_numbered(spark, data_dir))


def sort_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add row numbers to postings, partitioned by ledger and ordered by posting number."""
    return journal.with_row_numbers(POSTINGS.read(spark, data_dir))


def journal_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export postings in the processed journal format and return monthly control totals for the exported files."""
    folder = resolve_job_folder(spark, "journal_sink", out_dir) / "journal"
    postings = journal.with_calendar(POSTINGS.read(spark, data_dir))
    export_journal(postings, folder)
    return (
        read_csv(folder, postings.schema)
        .groupBy("ledger_id", "year_month")
        .agg(count("*").alias("row_count"), F.sum("amount").alias("amount"))
    )


def fill_remarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest missing remarks for unnumbered lines by forward-filling from the previous line with the same date."""
    return journal.filled_remarks(JOURNAL_LINES.read(spark, data_dir))


def append_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union posted, manually entered and uploaded journals by column name, without deduplication."""
    journals_by_origin = {
        "booked": POSTINGS.read(spark, data_dir),
        "typed": get_valid_lines(JOURNAL_LINES.read(spark, data_dir)),
        "uploaded": parse_typed_records(JOURNAL_FILES.read_spread(spark, data_dir)),
    }
    labeled_dfs = (
        df.withColumnRenamed("given_no", "posting_no").withColumn("origin", lit(origin))
        for origin, df in journals_by_origin.items()
    )
    return union_frames(*labeled_dfs).select(
        "origin", *POSTING_COLUMNS, "subject", "line_id", "file_id"
    )


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union postings with numbered new lines. ``subject`` is null for new lines, and ``line_id`` for postings."""
    return union_frames(
        POSTINGS.read(spark, data_dir),
        _numbered(spark, data_dir).select("line_id", *POSTING_COLUMNS),
    )


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw string fields of manually entered and uploaded lines, without deduplication."""
    raw_dfs = JOURNAL_LINES.read(spark, data_dir), parse_text_records(
        JOURNAL_FILES.read_spread(spark, data_dir)
    )
    return union_frames(*(df.select("ledger_id", *RAW_FIELDS) for df in raw_dfs))


def _numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    return journal.validate_and_number_lines(JOURNAL_LINES.read(spark, data_dir))


def _process_journal(
    spark: SparkSession,
    data_dir: str,
    job_folder: Folder,
    columns: list[str],
    keep_legs: bool,
) -> tuple[DataFrame, Callable[[], None]]:
    """Quarantine invalid lines, then return the processed journal and a callable that writes the chart gap reports."""
    lines = JOURNAL_LINES.read(spark, data_dir)
    latest_charts, _ = run_concurrently(
        spark,
        lambda: materialize(
            charts.parse_latest_charts(CHART_FILES.read(spark, data_dir))
        ),
        lambda: write_table(get_rejected_lines(lines), job_folder / "quarantine"),
    )
    processed = journal.processed_journal(lines, latest_charts, keep_legs=keep_legs)
    processed = materialize(processed.select(*columns))
    return processed, lambda: report_chart_gaps(processed, latest_charts, job_folder)
