"""Jobs for chart of accounts lookups, validation and account classification."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.accounts import NARROW, is_carried_forward
from tallybook.operators import charts, statements
from tallybook.operators.journal import POSTING_KEY
from tallybook.operators.validation import get_valid_lines
from tallybook.sources.exports import write_table
from tallybook.sources.tables import (
    CATEGORY_FILES,
    CHART_FILES,
    JOURNAL_LINES,
    LEDGERS,
    POSTINGS,
)
from tallybook.workspace import resolve_job_folder, materialize


def account_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current name for each account code, using the first match in the ledger's latest chart."""
    return charts.account_names(
        charts.parse_latest_charts(CHART_FILES.read(spark, data_dir))
    )


def attach_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich raw journal lines with the current account name, or null if there is no match."""
    lines = JOURNAL_LINES.read(spark, data_dir).select("line_id", *charts.ACCOUNT_KEY)
    return charts.attach_subjects(
        lines, charts.parse_latest_charts(CHART_FILES.read(spark, data_dir))
    )


def attach_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich postings with the category and account name from their ledger's nested chart."""
    postings = POSTINGS.read(spark, data_dir).select(*POSTING_KEY, "subject_code")
    return charts.attach_categories(
        postings, LEDGERS.read(spark, data_dir), CATEGORY_FILES.read(spark, data_dir)
    )


def unknown_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid lines whose account code has no name in the ledger's latest chart, with the reason."""
    lines = get_valid_lines(JOURNAL_LINES.read(spark, data_dir)).select(
        "line_id", *charts.ACCOUNT_KEY, "amount"
    )
    return charts.unknown_accounts(
        lines,
        materialize(charts.parse_latest_charts(CHART_FILES.read(spark, data_dir))),
    )


def validate_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check chart files for parse failures and for members and duplicate IDs that lookups ignore."""
    return charts.check_chart_quality(CHART_FILES.read(spark, data_dir))


def chart_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the account name history with a validity period for each name (SCD Type 2)."""
    history = charts.build_name_history(CHART_FILES.read(spark, data_dir))
    return write_table(
        history, resolve_job_folder(spark, "chart_history", out_dir) / "history"
    )


def stale_account_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings whose account name differs from the chart in effect on the posting date."""
    return charts.find_stale_names(
        POSTINGS.read(spark, data_dir), CHART_FILES.read(spark, data_dir)
    )


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart accounts that were never used or have been inactive for six months."""
    return charts.find_dormant_accounts(
        account_lookup(spark, data_dir), POSTINGS.read(spark, data_dir)
    )


def classify_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class, balance and carry-forward flag of each account with postings."""
    return statements.classified_accounts(POSTINGS.read(spark, data_dir))


def classify_accounts_narrow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly class totals using the NARROW prefixes, along with the unclassified amount."""
    return statements.spell_months(
        statements.class_totals(POSTINGS.read(spark, data_dir), NARROW)
    )


def carry_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals for carried-forward accounts (assets and liabilities)."""
    return statements.spell_months(
        statements.monthly_totals(
            POSTINGS.read(spark, data_dir).filter(is_carried_forward())
        )
    )
