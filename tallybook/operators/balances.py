"""Daily account balances.

A balance is constant between posting dates, so these transformations operate on date intervals
instead of expanding to one row per calendar day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    dayofmonth,
    expr,
    greatest,
    last_day,
    lead,
    least,
    when,
)

from tallybook.functions.accounts import ASSET, in_class, is_carried_forward
from tallybook.functions.money import get_amount_scale
from tallybook.functions.periods import explode_months
from tallybook.operators.charts import ACCOUNT_KEY


def compute_balance_intervals(postings: DataFrame, account_filter: Column) -> DataFrame:
    """Return each matching account's ``balance`` per posting date, valid from ``first_day`` through ``last_day``.

    An account's final interval ends on ``ledger_end``, its ledger's latest posting date across all accounts.
    """
    account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("first_day")
    ledger_end_dates = postings.groupBy("ledger_id").agg(
        F.max("posting_date").alias("ledger_end")
    )
    return (
        postings.filter(account_filter)
        .groupBy(*ACCOUNT_KEY, col("posting_date").alias("first_day"))
        .agg(F.sum("amount").alias("movement"))
        .join(ledger_end_dates, "ledger_id")
        .withColumns(
            {
                "balance": F.sum("movement").over(account_window),
                "last_day": coalesce(
                    date_sub(lead("first_day").over(account_window), 1), "ledger_end"
                ),
            }
        )
    )


def average_daily_balances(postings: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum daily balance of asset and liability accounts per full calendar month."""
    overlap_days = expr(
        "datediff(least(last_day, last_day(month)), greatest(first_day, month)) + 1"
    )
    days_in_month = dayofmonth(last_day("month"))
    scale = get_amount_scale(postings)
    weighted_balance_sum = F.sum(
        col("balance").cast(f"decimal({19 + scale},{scale})") * overlap_days
    )
    # Days not covered by any interval precede the account's first posting, when its balance was 0.
    initial_balance = when(F.sum(overlap_days) < days_in_month, 0)
    return (
        compute_balance_intervals(postings, is_carried_forward())
        .withColumn(
            "last_day",
            expr("if(last_day = ledger_end, last_day(ledger_end), last_day)"),
        )
        .withColumn("month", explode_months("first_day", "last_day"))
        .groupBy(*ACCOUNT_KEY, "month")
        .agg(
            (weighted_balance_sum.cast("double") / days_in_month).alias(
                "average_balance"
            ),
            least(F.min("balance"), initial_balance).alias("lowest_balance"),
            greatest(F.max("balance"), initial_balance).alias("highest_balance"),
        )
    )


def overdrawn_periods(postings: DataFrame) -> DataFrame:
    """Return each maximal run of consecutive days in which an asset account had a negative balance."""
    account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("first_day")
    return (
        compute_balance_intervals(postings, in_class(ASSET))
        .filter("balance < 0")
        .withColumn(
            "period_no", count_if(expr("balance - movement >= 0")).over(account_window)
        )
        .groupBy(*ACCOUNT_KEY, "ledger_end", "period_no")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.min("balance").alias("lowest_balance"),
        )
        .selectExpr(
            *ACCOUNT_KEY,
            "first_day",
            "last_day",
            "datediff(last_day, first_day) + 1 AS day_count",
            "lowest_balance",
            "last_day = ledger_end AS still_open",
        )
    )
