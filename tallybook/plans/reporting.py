"""Jobs that produce accounting reports from postings."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.operators import balances, reports, settlements
from tallybook.operators.statements import spell_months
from tallybook.sources.tables import CATEGORY_FILES, LEDGERS, POSTINGS


def trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the yearly trial balance for each ledger."""
    return reports.trial_balance(POSTINGS.read(spark, data_dir))


def general_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each account's postings in order, with the running balance and offsetting account."""
    return reports.general_ledger(POSTINGS.read(spark, data_dir))


def income_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly income statements by account, with year-to-date and prior-year figures."""
    return spell_months(reports.income_statement(POSTINGS.read(spark, data_dir)))


def cash_flow_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly net cash flow, split into operating, investing and financing activities."""
    return spell_months(reports.cash_flow_statement(POSTINGS.read(spark, data_dir)))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly expenses by account and category, with subtotals per ledger and across all ledgers."""
    return reports.category_rollup(
        *(table.read(spark, data_dir) for table in (POSTINGS, LEDGERS, CATEGORY_FILES))
    )


def average_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average, minimum and maximum daily balance per month for each asset and liability account."""
    return spell_months(balances.average_daily_balances(POSTINGS.read(spark, data_dir)))


def overdrawn_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which an asset account had a negative balance."""
    return balances.overdrawn_periods(POSTINGS.read(spark, data_dir))


def open_item_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report open items on asset and liability accounts, along with their age."""
    return settlements.open_items(POSTINGS.read(spark, data_dir))


def settlement_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each card or loan repayment to the earlier charges it settles."""
    return settlements.match_repayments(POSTINGS.read(spark, data_dir))
