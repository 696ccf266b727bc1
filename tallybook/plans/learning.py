"""Machine learning and statistical modeling jobs over postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col

from tallybook.functions.accounts import is_expense_debit
from tallybook.models import (
    anomalies,
    association,
    forecast,
    peers,
    segments,
    suggestions,
    trends,
)
from tallybook.operators.journal import POSTING_KEY
from tallybook.operators.statements import latest_month, spell_months
from tallybook.sources.exports import write_table
from tallybook.sources.tables import POSTINGS
from tallybook.workspace import resolve_job_folder


def suggest_account(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    held_out_months: int = 3,
) -> DataFrame:
    """Train and save a model on earlier expenses, then predict accounts for the held-out latest months."""
    postings = POSTINGS.read(spark, data_dir)
    is_held_out = col("posting_date") >= add_months(
        latest_month(postings), 1 - held_out_months
    )
    model = suggestions.train(postings.filter(is_expense_debit() & ~is_held_out))
    model = write_table(
        model, resolve_job_folder(spark, "suggest_account", out_dir) / "model"
    )
    held_out = postings.filter(is_expense_debit() & is_held_out)
    labels = held_out.selectExpr(*POSTING_KEY, "subject_code AS actual_code")
    return labels.join(suggestions.suggest(held_out, model), POSTING_KEY)


def forecast_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each ledger's expenses for the latest month in the dataset from the preceding months."""
    postings = POSTINGS.read(spark, data_dir)
    return spell_months(forecast.forecast_month(postings, latest_month(postings)))


def expense_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each expense account's monthly spending to identify rising costs."""
    return trends.expense_trends(POSTINGS.read(spark, data_dir))


def similar_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five nearest neighbors for each ledger by spending distribution across accounts."""
    return peers.similar_ledgers(POSTINGS.read(spark, data_dir))


def ledger_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster ledgers into six segments by spending profile and write each segment's mean profile."""
    segmentation = segments.segment_ledgers(POSTINGS.read(spark, data_dir))
    write_table(
        segmentation.mean_profiles,
        resolve_job_folder(spark, "ledger_segments", out_dir) / "mean_profiles",
    )
    return segmentation.members


def account_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for accounts that co-occur in split entries."""
    return association.mine_association_rules(POSTINGS.read(spark, data_dir))


def unusual_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entries within each ledger by anomaly score relative to that ledger's typical activity."""
    return anomalies.rank_entries(POSTINGS.read(spark, data_dir))
