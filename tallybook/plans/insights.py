"""Jobs for spending, payee and fund flow analytics."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.operators import flows, payees, sketches, spending
from tallybook.operators.statements import spell_months
from tallybook.sources.exports import write_table
from tallybook.sources.tables import LEDGERS, POSTINGS
from tallybook.workspace import resolve_job_folder


def top_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five payees by spending for each ledger and year."""
    return spending.top_payees(POSTINGS.read(spark, data_dir))


def spending_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly spending per account with its average over the preceding three months."""
    return spell_months(spending.spending_trend(POSTINGS.read(spark, data_dir)))


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect recurring monthly payments, such as rent and subscriptions, with their first and last amounts."""
    return spending.recurring_payments(POSTINGS.read(spark, data_dir))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund on an expense account to the most likely original purchase."""
    return spending.match_refunds(POSTINGS.read(spark, data_dir))


def payee_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each payee to a canonical name by clustering spelling variants across all ledgers."""
    return payees.cluster_payees(POSTINGS.read(spark, data_dir))


def account_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total amount transferred for each source and destination account pair."""
    return flows.account_flows(POSTINGS.read(spark, data_dir))


def fund_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts reachable from each income account, with the earliest arrival and hop count."""
    return flows.trace_funds(POSTINGS.read(spark, data_dir))


def expense_funding_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each expense account's spending to its original funding sources: income, debt or capital."""
    return flows.attribute_funding_sources(account_flows(spark, data_dir))


def approx_distinct_payees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write sketches per expense code and month, then use them to estimate distinct payee and ledger counts."""
    monthly_sketches = sketches.build_monthly_payee_sketches(
        POSTINGS.read(spark, data_dir)
    )
    stored_sketches = write_table(
        monthly_sketches,
        resolve_job_folder(spark, "approx_distinct_payees", out_dir) / "sketches",
    )
    return sketches.estimate_distinct_payees(stored_sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate expense amount quantiles per account and ledger type."""
    return sketches.estimate_amount_quantiles(
        POSTINGS.read(spark, data_dir), LEDGERS.read(spark, data_dir)
    )


def approx_frequent_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent payees per year across all ledgers."""
    return sketches.find_frequent_payees(POSTINGS.read(spark, data_dir))
