"""Data quality and audit jobs for raw journal lines and postings."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.operators import audit, journal_checks, spending
from tallybook.operators.statements import spell_months
from tallybook.sources.tables import JOURNAL_LINES, POSTINGS


def unbalanced_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw journal entries whose legs do not sum to zero."""
    return journal_checks.unbalanced_entries(JOURNAL_LINES.read(spark, data_dir))


def dropped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines dropped by deduplication on posting number, labeled as true duplicates or distinct legs."""
    return journal_checks.dropped_lines(JOURNAL_LINES.read(spark, data_dir))


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile line counts and amounts per ledger between the raw input and the processed journal."""
    return journal_checks.control_totals(JOURNAL_LINES.read(spark, data_dir))


def infer_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group raw lines into entries based on where their amounts balance, ignoring entry numbers."""
    return journal_checks.inferred_entries(JOURNAL_LINES.read(spark, data_dir))


def brought_forward_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile manually entered opening balances against posted balances."""
    lines = JOURNAL_LINES.read(spark, data_dir)
    postings = POSTINGS.read(spark, data_dir)
    return journal_checks.brought_forward_differences(lines, postings)


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between posting date and data entry, per ledger and month of data entry."""
    return journal_checks.typing_lags(JOURNAL_LINES.read(spark, data_dir))


def unbalanced_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unbalanced posted entries with the likely cause of each imbalance."""
    return audit.unbalanced_causes(POSTINGS.read(spark, data_dir))


def entry_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each day's entry number sequence, which may indicate unposted receipts."""
    return audit.find_entry_number_gaps(POSTINGS.read(spark, data_dir))


def profit_transfer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's manually posted profit transfer against its actual net income."""
    return spell_months(audit.profit_transfers(POSTINGS.read(spark, data_dir)))


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find expenses that appear to have been paid or posted twice under different entry numbers."""
    return spending.duplicate_payments(POSTINGS.read(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find expenses that are high outliers for their ledger and account."""
    return audit.amount_outliers(POSTINGS.read(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a deterministic monetary unit sample of all expenses, weighting postings by amount."""
    return audit.monetary_unit_sample(POSTINGS.read(spark, data_dir))
