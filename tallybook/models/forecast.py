"""Forecast each ledger's total expenses for one month.

A ledger's *level* is the median of its last twelve months, which is robust to a single outlier.
One linear regression across all ledgers predicts a month's deviation from that level, using the
deviations of recent months, of the same month last year, and of all ledgers in that month last year.
Deviations are relative to the level, so small and large ledgers carry equal weight in training.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_size,
    avg,
    col,
    collect_list,
    expr,
    greatest,
    lag,
    least,
    lit,
    month,
    sort_array,
    when,
    year,
)

from tallybook.functions.accounts import EXPENSE, in_class
from tallybook.operators.rows import join_lookup, union_frames
from tallybook.operators.statements import MONTH_KEY, with_month
from tallybook.workspace import materialize

LEVEL_MONTHS = 12
RECENT_MONTHS = 3
MAX_DEVIATION = 0.3
FEATURES = [
    "last_deviation",
    "recent_deviation",
    "lifetime_deviation",
    "year_ago_deviation",
    "season",
]


def forecast_month(
    postings: DataFrame, target_month: Column, min_months: int = 6
) -> DataFrame:
    """Forecast expenses for the month starting on ``target_month``, per ledger with at least ``min_months`` of history.

    The ``forecast`` uses only earlier months. The result also includes a ``naive`` baseline, which
    repeats the latest month, and the ``actual`` expenses if the target month has any yet.
    """
    expenses = materialize(
        with_month(postings.filter(in_class(EXPENSE)))
        .groupBy(*MONTH_KEY)
        .agg(F.sum("amount").alias("expense"))
    )
    history = expenses.filter(col("month") < target_month)
    target_rows = history.select("ledger_id", target_month.alias("month")).distinct()
    features_df = materialize(_with_ledger_features(union_frames(history, target_rows)))
    features_df = _with_seasonality(features_df)
    deviation = _fit_deviation(
        features_df.filter(f"deviation IS NOT NULL AND known_months >= {RECENT_MONTHS}")
    )
    return (
        features_df.filter(
            (col("month") == target_month) & (col("known_months") >= min_months)
        )
        .select(
            *MONTH_KEY,
            greatest(col("level") * (1 + deviation), lit(0.0)).alias("forecast"),
            "naive",
        )
        .join(expenses.withColumnRenamed("expense", "actual"), MONTH_KEY, "left")
    )


def _with_ledger_features(monthly_expenses: DataFrame) -> DataFrame:
    month_window = Window.partitionBy("ledger_id").orderBy(
        year("month") * 12 + month("month")
    )

    def sorted_expenses(frame_start: int) -> Column:
        return sort_array(
            collect_list("expense").over(month_window.rowsBetween(frame_start, -1))
        )

    def median(name: str) -> Column:
        return expr(
            f"double(get({name}, int((size({name}) - 1) / 2)) + get({name}, int(size({name}) / 2))) / 2"
        )

    def deviation(value: Column) -> Column:
        clipped = greatest(
            least(value / col("level") - 1, lit(MAX_DEVIATION)), lit(-MAX_DEVIATION)
        )
        return when(value.isNotNull() & (col("level") > 0), clipped)

    return (
        monthly_expenses.withColumns(
            {
                "recent": sorted_expenses(-RECENT_MONTHS),
                "last_year": sorted_expenses(-LEVEL_MONTHS),
                "lifetime": sorted_expenses(Window.unboundedPreceding),
                "naive": lag("expense").over(month_window),
                "year_ago": F.sum("expense").over(month_window.rangeBetween(-12, -12)),
            }
        )
        .withColumn("level", median("last_year"))
        .select(
            *MONTH_KEY,
            "level",
            "naive",
            array_size("lifetime").alias("known_months"),
            deviation(col("expense")).alias("deviation"),
            deviation(col("naive")).alias("last_deviation"),
            deviation(median("recent")).alias("recent_deviation"),
            deviation(median("lifetime")).alias("lifetime_deviation"),
            deviation(col("year_ago")).alias("year_ago_deviation"),
        )
    )


def _with_seasonality(features_df: DataFrame) -> DataFrame:
    """Add the mean deviation across all ledgers twelve months earlier, and fill null features with zero."""
    seasonality = features_df.groupBy(add_months("month", 12).alias("month")).agg(
        avg("deviation").alias("season")
    )
    return (
        join_lookup(features_df, seasonality, ["month"])
        .withColumn("season", F.round("season", 6))
        .fillna(0.0, FEATURES)
    )


def _fit_deviation(train_df: DataFrame) -> Column:
    """Fit the regression and return the predicted deviation as a column expression.

    Coefficients are rounded to remove floating-point noise caused by the order in which task results are summed.
    """
    if train_df.isEmpty():
        return lit(0.0)
    regression = LinearRegression(labelCol="deviation", solver="normal", regParam=0.01)
    model = regression.fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train_df)
    )
    terms = (
        col(name) * round(float(weight), 6)
        for name, weight in zip(FEATURES, model.coefficients)
    )
    return sum(terms, lit(round(model.intercept, 6)))
