"""Linear trends in monthly spending."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallybook.functions.money import get_amount_scale
from tallybook.functions.periods import month_diff
from tallybook.operators.charts import ACCOUNT_KEY
from tallybook.operators.spending import monthly_expense_activity


def expense_trends(postings: DataFrame, min_months: int = 6) -> DataFrame:
    """Fit a least-squares line per expense account, from its first month to its ledger's last month.

    Inactive months count as 0 and add nothing to the sums, and sums over evenly spaced months have
    closed forms, so the series needs no gap filling. Decimal sums avoid precision loss when one amount is
    much larger than the rest. Amounts are converted to minor currency units so that their squares stay exact too.
    """
    scale_factor = 10 ** get_amount_scale(postings)
    minor_units = (col("amount") * scale_factor).cast("decimal(19,0)")
    months_back = month_diff("month", "last_month")
    return (
        monthly_expense_activity(postings)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            (F.max(months_back) + 1).alias("n"),
            F.sum(minor_units).alias("total"),
            F.sum(minor_units * months_back).alias("weighted_total"),
            F.sum(minor_units * minor_units).alias("squares"),
        )
        .filter(col("n") >= max(min_months, 2))
        .selectExpr(
            "*",
            f"double(total) / n / {scale_factor} AS mean",
            f"double((n - 1) * total - 2 * weighted_total) / 2 / {scale_factor} AS co_spread",
            "(pow(n, 3) - n) / 12 AS month_spread",
            f"double(n * squares - total * total) / n / {scale_factor**2} AS amount_spread",
        )
        .selectExpr("*", "co_spread / month_spread AS slope")
        .selectExpr(
            *ACCOUNT_KEY,
            "n AS month_count",
            "slope",
            "mean - slope * (n - 1) / 2 AS intercept",
            "try_divide(slope * co_spread, amount_spread) AS r_squared",
            "mean + slope * (n + 1) / 2 AS next_month",
        )
    )
