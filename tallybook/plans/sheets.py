"""Jobs that build monthly pivots and balance sheets from postings or saved files."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.accounts import BROAD, NARROW, ClassPrefixes
from tallybook.operators import saved_sheets, statements
from tallybook.operators.consolidation import consolidate
from tallybook.operators.history import build_merged_history
from tallybook.operators.rows import union_frames
from tallybook.operators.statements import MONTH_KEY, SHEET_TOTALS, spell_months
from tallybook.operators.validation import get_rejected_lines
from tallybook.outputs import export_sheet
from tallybook.sources.exports import read_csv, write_table
from tallybook.sources.journals import parse_text_records
from tallybook.sources.summaries import parse_summary_cells
from tallybook.sources.tables import (
    JOURNAL_FILES,
    JOURNAL_LINES,
    LEDGERS,
    PIVOT_FILES,
    POSTINGS,
    SHEET_FILES,
)
from tallybook.workspace import resolve_job_folder, materialize


def balance_sheet(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    prefixes: ClassPrefixes = BROAD,
) -> DataFrame:
    """Export each ledger's monthly movements and six running totals as CSV, and return them in long format."""
    sheet = materialize(
        statements.build_balance_sheet(POSTINGS.read(spark, data_dir), prefixes)
    )
    export_sheet(sheet, resolve_job_folder(spark, "balance_sheet", out_dir) / "sheet")
    return spell_months(statements.build_account_grid(sheet))


def monthly_pivot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each ledger's month-by-account pivot table as numbered CSV lines."""
    csv_lines = statements.to_csv_lines(
        materialize(statements.build_sparse_pivot(POSTINGS.read(spark, data_dir)))
    )
    sorted_lines = csv_lines.repartition("ledger_id").sortWithinPartitions(
        "ledger_id", "line_no"
    )
    return write_table(
        sorted_lines, resolve_job_folder(spark, "monthly_pivot", out_dir) / "pivots"
    )


def summary_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the balance sheet with natural signs as CSV and return the totals read back from the files."""
    sheet = materialize(
        statements.build_balance_sheet(
            POSTINGS.read(spark, data_dir), natural_signs=True
        )
    )
    folder = resolve_job_folder(spark, "summary_sink", out_dir) / "sheet"
    schema = export_sheet(sheet, folder)
    return read_csv(folder, schema).select("ledger_id", "year_month", *SHEET_TOTALS)


def project_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the posting columns needed for a balance sheet: ledger, month, account code and amount."""
    postings = statements.with_month(POSTINGS.read(spark, data_dir))
    return spell_months(postings.select(*MONTH_KEY, "subject_code", "amount"))


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum posting amounts by ledger, month and account code."""
    return spell_months(statements.monthly_totals(POSTINGS.read(spark, data_dir)))


def month_account_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense month-by-account grid for each ledger, filling missing movements with 0."""
    return spell_months(
        statements.build_account_grid(
            statements.build_sparse_pivot(POSTINGS.read(spark, data_dir))
        )
    )


def month_slice(
    spark: SparkSession, data_dir: str, month: str = "2024-06"
) -> DataFrame:
    """Return the given month's movement and closing balance for all accounts of ledgers active in that month."""
    return statements.month_slice(POSTINGS.read(spark, data_dir), month)


def class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute non-cumulative monthly totals per account class."""
    return spell_months(statements.class_totals(POSTINGS.read(spark, data_dir)))


def net_income_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly net income and change in equity, treating income and liabilities as positive."""
    totals = statements.class_totals(POSTINGS.read(spark, data_dir), natural_signs=True)
    return spell_months(totals.select(*MONTH_KEY, "net_income", "total_equity"))


def running_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative assets, liabilities, income, expenses, net income and equity by ledger and month."""
    return spell_months(statements.running_balances(POSTINGS.read(spark, data_dir)))


def net_worth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly time series of net worth and profit, using natural signs."""
    return spell_months(statements.net_worth(POSTINGS.read(spark, data_dir)))


def consolidated_balance_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up class totals for each ledger and all of its descendants in the ledger hierarchy."""
    return consolidate(LEDGERS.read(spark, data_dir), POSTINGS.read(spark, data_dir))


def sheet_from_saved_pivot(
    spark: SparkSession, data_dir: str, prefixes: ClassPrefixes = NARROW
) -> DataFrame:
    """Compute the six running totals for each row of the saved pivots."""
    cells = parse_summary_cells(
        PIVOT_FILES.read_spread(spark, data_dir), keep_bare_rows=True
    )
    return saved_sheets.running_totals(cells, prefixes)


def unpivot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the account columns of saved balance sheets into one row per month and account code."""
    return saved_sheets.extract_account_movements(
        parse_summary_cells(SHEET_FILES.read_spread(spark, data_dir))
    )


def saved_sheet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which prefix rule, if any, reproduces the totals of each saved balance sheet."""
    return saved_sheets.audit_totals(
        parse_summary_cells(SHEET_FILES.read_spread(spark, data_dir))
    )


def splice_ledger_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated monthly history per ledger from saved pivots, postings, manually entered lines and uploads."""
    job_folder = resolve_job_folder(spark, "splice_ledger_history", out_dir)
    lines = JOURNAL_LINES.read(spark, data_dir).selectExpr("*", "'typed' AS source")
    uploaded_records = parse_text_records(JOURNAL_FILES.read_spread(spark, data_dir))
    uploaded_records = materialize(
        uploaded_records.selectExpr("*", "'uploaded' AS source")
    )
    write_table(
        get_rejected_lines(union_frames(lines, uploaded_records)),
        job_folder / "quarantine",
    )
    cells = materialize(parse_summary_cells(PIVOT_FILES.read_spread(spark, data_dir)))
    return write_table(
        build_merged_history(
            POSTINGS.read(spark, data_dir), lines, uploaded_records, cells
        ),
        job_folder / "history",
    )
