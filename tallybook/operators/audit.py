"""Audit checks and sampling for booked postings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    call_function,
    col,
    collect_set,
    count,
    expr,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tallybook.functions.accounts import (
    EXPENSE,
    INCOME,
    PROFIT_AND_LOSS,
    in_class,
    is_expense_debit,
)
from tallybook.functions.money import (
    get_amount_scale,
    null_to_zero,
    sum_credits,
    sum_debits,
    sum_where,
)
from tallybook.functions.numbering import entry_no
from tallybook.functions.remarks import day_number_text
from tallybook.operators.charts import ACCOUNT_KEY
from tallybook.operators.journal import POSTING_KEY
from tallybook.operators.rows import join_lookup
from tallybook.operators.running import total, with_running_measures
from tallybook.operators.statements import MONTH_KEY, accumulate, with_month
from tallybook.workspace import materialize

# Regular entries are numbered from 1 within each day; higher numbers are reserved for recurring entries.
MAX_REGULAR_ENTRY_NUMBER = 49


def unbalanced_causes(postings: DataFrame) -> DataFrame:
    """Return entries whose debits and credits differ, with the most likely data entry error as ``cause``.

    Transposing two digits always changes an amount by a multiple of nine minor currency units.
    """
    cause = expr(f"""CASE WHEN posting_count = 1 THEN 'lone_leg'
                WHEN least(debits, credits) = 0 THEN 'same_sign'
                WHEN try_multiply(least(debits, credits), 10) = greatest(debits, credits) THEN 'extra_zero'
                WHEN (debits - credits) * {10 ** get_amount_scale(postings)} % 9 = 0 THEN 'swapped_digits'
                ELSE 'other' END""")
    return (
        postings.groupBy("ledger_id", entry_no().alias("entry_no"))
        .agg(
            F.min("posting_date").alias("first_date"),
            count("*").cast("int").alias("posting_count"),
            sum_debits().alias("debits"),
            sum_credits().alias("credits"),
        )
        .filter("debits != credits")
        .withColumn("cause", cause)
    )


def find_entry_number_gaps(postings: DataFrame) -> DataFrame:
    """Return the ranges of missing regular entry numbers per ledger and day, up to the highest one used."""
    entry_number = when(
        day_number_text().rlike(r"\A[0-9]{2}\z"), day_number_text().try_cast("int")
    )

    def gap_before(number: Column, index: Column) -> Column:
        return struct(
            (null_to_zero(get("used", index - 1)) + 1).alias("gap_start"),
            (number - 1).alias("gap_end"),
        )

    return (
        postings.select("ledger_id", "posting_date", entry_number.alias("number"))
        .groupBy("ledger_id", "posting_date")
        .agg(
            collect_set(
                when(col("number").between(1, MAX_REGULAR_ENTRY_NUMBER), col("number"))
            ).alias("used")
        )
        .filter("array_max(used) > array_size(used)")
        .withColumn("used", sort_array("used"))
        .select("ledger_id", "posting_date", inline(transform("used", gap_before)))
        .filter("gap_start <= gap_end")
    )


def profit_transfers(postings: DataFrame) -> DataFrame:
    """Reconcile each month's actual profit with the amount transferred through the profit-and-loss account."""
    is_transfer = in_class(PROFIT_AND_LOSS)
    return (
        with_month(postings)
        .groupBy(*MONTH_KEY)
        .agg(
            (-sum_where(in_class(INCOME, EXPENSE))).alias("profit"),
            sum_where(is_transfer).alias("transferred"),
            bool_or(is_transfer).alias("has_transfer"),
        )
        .selectExpr(
            *MONTH_KEY,
            "profit",
            "transferred",
            "if(has_transfer, if(transferred = profit, 'ok', 'differs'), 'missing') AS status",
            "profit - transferred AS untransferred",
        )
        .transform(accumulate, ["untransferred"])
    )


def amount_outliers(
    postings: DataFrame, min_postings: int = 10, min_score: float = 10.0
) -> DataFrame:
    """Return expenses more than ``min_score`` median absolute deviations (MAD) above their account's median."""
    expenses = postings.filter(is_expense_debit()).select(
        *POSTING_KEY, "subject_code", "amount"
    )
    amount_counts = materialize(
        expenses.groupBy(*ACCOUNT_KEY, "amount").agg(count("*").alias("weight"))
    )
    medians = materialize(
        exact_weighted_medians(amount_counts, ACCOUNT_KEY, "amount")
        .filter(col("group_weight") >= min_postings)
        .selectExpr(*ACCOUNT_KEY, "median AS median_amount")
    )
    deviations = join_lookup(amount_counts, medians, ACCOUNT_KEY, "inner").selectExpr(
        "*", "abs(amount - median_amount) AS deviation"
    )
    account_stats = (
        exact_weighted_medians(
            deviations, [*ACCOUNT_KEY, "median_amount"], "deviation", ties_by=["amount"]
        )
        .filter("median > 0")
        .selectExpr(*ACCOUNT_KEY, "median_amount", "median AS median_deviation")
    )
    return (
        join_lookup(expenses, account_stats, ACCOUNT_KEY, "inner")
        .selectExpr("*", "(amount - median_amount) / median_deviation AS score")
        .filter(col("score") > min_score)
    )


def exact_weighted_medians(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ties_by: Sequence[str] = (),
) -> DataFrame:
    """Compute each group's exact ``median`` and ``group_weight``, counting each value ``weight`` times.

    Spark's built-in median holds all of a group's values in one task. This finds the midpoint of the
    cumulative weight instead, so it scales to groups of any size.
    """
    group_weights = value_counts.groupBy(*keys).agg(
        F.sum("weight").alias("group_weight")
    )
    return (
        with_running_measures(
            value_counts,
            keys,
            [value_col, *ties_by],
            {"weight_so_far": total("weight")},
        )
        .transform(join_lookup, group_weights, keys, "inner")
        .filter(
            "group_weight BETWEEN 2 * (weight_so_far - weight) AND 2 * weight_so_far"
        )
        .groupBy(*keys, "group_weight")
        .agg(avg(value_col).cast("double").alias("median"))
    )


def monetary_unit_sample(
    postings: DataFrame, start: int = 100_000, interval: int = 250_000
) -> DataFrame:
    """Sample expenses at fixed intervals along the running total of all ledgers' expenses."""

    def count_sampling_points(cumulative_amount: Column) -> Column:
        point_count = call_function("div", cumulative_amount - start, lit(interval)) + 1
        return when(cumulative_amount >= start, point_count).otherwise(0)

    expenses = postings.filter(is_expense_debit()).select(*POSTING_KEY, "amount")
    running_total = col("running_total")
    return (
        with_running_measures(
            expenses, [], POSTING_KEY, {"running_total": total("amount")}
        )
        .withColumn(
            "hits",
            count_sampling_points(running_total)
            - count_sampling_points(running_total - col("amount")),
        )
        .filter("hits > 0")
    )
