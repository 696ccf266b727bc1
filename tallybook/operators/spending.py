"""Spending analysis: top payees, trends, recurring payments, duplicate payments and refunds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    explode,
    floor,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
    year,
)

from tallybook.functions.accounts import EXPENSE, in_class
from tallybook.functions.periods import explode_months, month_of
from tallybook.functions.remarks import has_payee, payee
from tallybook.operators.charts import ACCOUNT_KEY
from tallybook.operators.journal import POSTING_KEY
from tallybook.operators.rows import join_lookup, union_frames
from tallybook.operators.running import (
    highest,
    previous_non_null,
    with_running_measures,
)
from tallybook.operators.statements import monthly_totals
from tallybook.workspace import materialize

PAYEE_KEY = ["ledger_id", "payee", "subject_code"]
_DAY_KEY = [*PAYEE_KEY, "day"]
_REFUND_KEY = [*PAYEE_KEY, "refund_day", "size"]


def filter_payee_expenses(postings: DataFrame) -> DataFrame:
    """Return expense postings, including refunds, whose remarks name a payee, with a ``payee`` column added."""
    return postings.filter(in_class(EXPENSE) & has_payee()).withColumn("payee", payee())


def filter_purchases(postings: DataFrame) -> DataFrame:
    """Return the ``filter_payee_expenses`` rows with a positive amount."""
    return filter_payee_expenses(postings.filter("amount > 0"))


def top_payees(postings: DataFrame, count: int = 5) -> DataFrame:
    """Return the top payees per ledger and year by spending net of refunds, with their share of the total."""
    year_key = ["ledger_id", "posting_year"]
    payee_totals = materialize(
        filter_payee_expenses(postings)
        .groupBy("ledger_id", year("posting_date").alias("posting_year"), "payee")
        .agg(F.sum("amount").alias("spent"), F.count("*").alias("posting_count"))
        .filter("spent > 0")
    )
    # Spark also applies a row_number limit before the shuffle, so no task receives all of a ledger's payees.
    top_ranked = payee_totals.withColumn(
        "place",
        row_number().over(
            Window.partitionBy(*year_key).orderBy(desc("spent"), "payee")
        ),
    ).filter(col("place") <= count)
    year_totals = payee_totals.groupBy(*year_key).agg(
        F.sum("spent").alias("year_spent")
    )
    return top_ranked.join(year_totals, year_key).selectExpr(
        *year_key,
        "place",
        "payee",
        "spent",
        "posting_count",
        "double(spent) / year_spent AS share",
    )


def monthly_expense_activity(postings: DataFrame) -> DataFrame:
    """Return each expense account's total ``amount`` per active month, with its ledger's ``last_month``."""
    last_months = postings.groupBy("ledger_id").agg(
        month_of(F.max("posting_date")).alias("last_month")
    )
    return monthly_totals(postings.filter(in_class(EXPENSE))).join(
        last_months, "ledger_id"
    )


def spending_trend(
    postings: DataFrame, months: int = 3, spike_factor: int = 2
) -> DataFrame:
    """Compare each expense account's monthly spending with the preceding months, zero-filling inactive months."""
    month_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("month")
    trailing_window = month_window.rowsBetween(-months, -1)
    return (
        monthly_expense_activity(postings)
        .withColumn(
            "idle_until",
            coalesce(add_months(lead("month").over(month_window), -1), "last_month"),
        )
        .withColumn("shown_month", explode_months("month", "idle_until"))
        .selectExpr(
            *ACCOUNT_KEY,
            "shown_month AS month",
            "if(shown_month = month, amount, 0) AS spent",
        )
        .withColumns(
            {
                "month_change": col("spent") - lag("spent").over(month_window),
                "trailing_sum": when(
                    row_number().over(month_window) > months,
                    F.sum("spent").over(trailing_window),
                ),
            }
        )
        .selectExpr(
            "* EXCEPT (trailing_sum)",
            f"double(trailing_sum) / {months} AS trailing_mean",
            f"(trailing_sum > 0 AND spent * {months} > trailing_sum * {spike_factor}) IS TRUE AS is_spike",
        )
    )


def recurring_payments(
    postings: DataFrame, min_days: int = 25, max_days: int = 35, min_payments: int = 4
) -> DataFrame:
    """Find runs of payments to the same payee and account at regular intervals, roughly monthly by default."""
    date_window = Window.partitionBy(*PAYEE_KEY).orderBy("posting_date")
    is_on_schedule = datediff(
        "posting_date", lag("posting_date").over(date_window)
    ).between(min_days, max_days)
    return (
        filter_purchases(postings)
        .groupBy(*PAYEE_KEY, "posting_date")
        .agg(F.sum("amount").alias("payment"))
        .withColumn("starts_run", ~is_on_schedule.eqNullSafe(True))
        .withColumn("run_no", count_if("starts_run").over(date_window))
        .groupBy(*PAYEE_KEY, "run_no")
        .agg(
            F.min("posting_date").alias("first_date"),
            F.max("posting_date").alias("last_date"),
            F.count("*").cast("int").alias("payment_count"),
            min_by("payment", "posting_date").alias("first_amount"),
            max_by("payment", "posting_date").alias("last_amount"),
            F.sum("payment").alias("total"),
        )
        .filter(col("payment_count") >= min_payments)
        .drop("run_no")
    )


def duplicate_payments(postings: DataFrame, within_days: int = 3) -> DataFrame:
    """Find purchases that repeat the payee, account and amount of a recent purchase in a different journal entry."""
    order_columns = ["posting_date", "posting_no"]
    purchases = filter_purchases(postings).select(*PAYEE_KEY, "amount", *order_columns)
    return (
        with_running_measures(
            purchases,
            [*PAYEE_KEY, "amount"],
            order_columns,
            {"earlier": previous_non_null(struct(*order_columns))},
        )
        .filter("earlier.posting_no div 10 != posting_no div 10")
        .selectExpr(
            *POSTING_KEY,
            "earlier.posting_no AS earlier_posting_no",
            "payee",
            "subject_code",
            "amount",
            "datediff(posting_date, earlier.posting_date) AS days_apart",
        )
        .filter(col("days_apart") <= within_days)
    )


def match_refunds(postings: DataFrame, within_days: int = 60) -> DataFrame:
    """Match each refund to the recent purchase from the same payee that it most likely reverses.

    An equal amount is preferred to a larger one, and the latest purchase breaks ties. To avoid joining
    refunds to individual purchases, each refund first selects its best matching day. A single pass over
    that day's amounts in descending order then resolves all refunds that selected it.
    """
    expenses = postings.filter(in_class(EXPENSE)).withColumn("payee", payee())
    refunds = materialize(
        expenses.filter("amount < 0").selectExpr(
            *PAYEE_KEY,
            "posting_no",
            "unix_date(posting_date) AS refund_day",
            "-amount AS size",
        )
    )
    refund_keys = refunds.filter("payee IS NOT NULL").select(*_REFUND_KEY).distinct()
    candidates = materialize(
        join_lookup(
            expenses.filter("amount > 0"),
            refund_keys.select(*PAYEE_KEY).distinct(),
            PAYEE_KEY,
            "inner",
        )
        .groupBy(
            *PAYEE_KEY,
            unix_date("posting_date").alias("day"),
            col("amount").alias("size"),
        )
        .agg(F.max("posting_no").alias("purchase_no"))
    )
    events = materialize(
        union_frames(
            candidates, _find_best_match_days(refund_keys, candidates, within_days)
        )
    ).selectExpr("*", "-size AS largest_first", "purchase_no IS NULL AS is_request")
    candidate = when(~col("is_request"), struct("purchase_no", "size"))
    running_measures = {
        "closest": previous_non_null(candidate),
        "latest": highest(candidate),
    }
    matches = (
        with_running_measures(
            events,
            _DAY_KEY,
            ["largest_first", "is_request", "refund_day"],
            running_measures,
        )
        .filter("is_request")
        .selectExpr(
            *_REFUND_KEY, "day", "if(closest.size = size, closest, latest) AS purchase"
        )
    )
    return join_lookup(refunds, matches, _REFUND_KEY).selectExpr(
        *POSTING_KEY,
        "size AS refund",
        "purchase.purchase_no",
        "purchase.size AS purchase_amount",
        "refund_day - day AS days_later",
    )


def _find_best_match_days(
    refund_keys: DataFrame, candidates: DataFrame, within_days: int
) -> DataFrame:
    """Find each refund's latest ``day`` in the lookback window with an equal purchase, falling back to a larger one.

    The range join bins days by the length of the lookback window, so a refund spans at most two bins.
    """
    first_day = col("refund_day") - within_days
    last_day = col("refund_day")

    def to_bin(day: Column) -> Column:
        return floor(day / (within_days + 1))

    def range_join(purchase_days: DataFrame, join_keys: list[str]) -> DataFrame:
        binned_refunds = refund_keys.withColumn(
            "block", explode(sequence(to_bin(first_day), to_bin(last_day)))
        )
        purchase_days = purchase_days.withColumn("block", to_bin(col("day")))
        return join_lookup(
            binned_refunds,
            purchase_days,
            [*join_keys, "block"],
            "inner",
            col("day").between(first_day, last_day),
        )

    equal_matches = range_join(
        candidates.select(*_DAY_KEY, "size"), [*PAYEE_KEY, "size"]
    )
    larger_matches = range_join(
        candidates.groupBy(*_DAY_KEY).agg(F.max("size").alias("largest")), PAYEE_KEY
    ).filter("largest > size")
    return (
        union_frames(
            equal_matches.withColumnRenamed("day", "equal_day"), larger_matches
        )
        .groupBy(*_REFUND_KEY)
        .agg(coalesce(F.max("equal_day"), F.max("day")).alias("day"))
    )
