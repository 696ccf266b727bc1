"""Rank entries by anomaly score within their ledger.

Each ledger's baseline consists of frequency counts (account combinations, payees per combination,
debited accounts per payee, known as coding, and posting weekdays) plus the mean and variance of each
combination's log amounts. An entry's surprisal on each aspect is the log-likelihood ratio of the most
likely value to the observed one, so the surprisals can be summed into a single score.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count,
    expr,
    greatest,
    least,
    lit,
    log1p,
    sort_array,
    struct,
    when,
)

from tallybook.functions.money import sum_credits, sum_debits
from tallybook.functions.numbering import entry_no
from tallybook.functions.remarks import payee
from tallybook.operators.rows import join_lookup
from tallybook.operators.running import row_number, with_running_measures
from tallybook.workspace import materialize

ASPECTS = ["accounts", "payee", "coding", "amount", "weekday"]

# Weight of the prior as a pseudo-count of entries, and the prior variance of log amounts.
PRIOR_ENTRIES = 2
PRIOR_VARIANCE = 0.5

# Real amounts are heavy-tailed at any sample size, and unusually small amounts carry less risk.
MAX_DEGREES_OF_FREEDOM = 10
SMALL_AMOUNT_WEIGHT = 0.5

_BASELINE_KEY = ["ledger_id", "accounts"]


def rank_entries(postings: DataFrame) -> DataFrame:
    """Return each entry with its ``score``, top contributing aspect (``reason``) and rank in its ledger (``place``)."""
    entries = materialize(_extract_entry_features(postings))
    surprisals = {
        "accounts": expr("ln(commonest_accounts / accounts_count)"),
        "payee": expr("ln(commonest_payee / payee_count)"),
        "coding": expr(
            "if(payee IS NULL OR debited = '', 0D, ln(best_evidence / evidence))"
        ),
        "amount": _amount_surprisal(),
        "weekday": expr(
            "ln(array_max(weekday_counts) / weekday_counts[weekday(posting_date)])"
        ),
    }
    top_contributor = greatest(
        *(
            struct(col(f"{name}_surprise").alias("surprise"), lit(name).alias("aspect"))
            for name in ASPECTS
        )
    )
    scored = materialize(
        join_lookup(
            entries, _fit_baselines(entries), [*_BASELINE_KEY, "payee"], "inner"
        )
        .select(
            *entries.columns,
            *(surprisals[name].alias(f"{name}_surprise") for name in ASPECTS),
        )
        .withColumn("score", expr(" + ".join(f"{name}_surprise" for name in ASPECTS)))
        .withColumn("reason", top_contributor["aspect"])
        .drop("log_amount", "debited")
    )
    ranked = scored.withColumn("highest_first", -col("score"))
    ranked = with_running_measures(
        ranked, ["ledger_id"], ["highest_first", "entry_no"], {"place": row_number()}
    )
    return ranked.drop("highest_first")


def _extract_entry_features(postings: DataFrame) -> DataFrame:
    """Aggregate postings into one feature row per entry.

    ``accounts`` lists the debited codes and then the credited ones, e.g. '+500 +503 -200'. ``debited`` is the
    single debited code. It is empty for split purchases, whose rarity is already scored through ``accounts``.
    """
    debited_code = when(col("amount") >= 0, col("subject_code"))
    signed_code = expr("concat(if(amount < 0, '-', '+'), subject_code)")
    return (
        postings.withColumns({"entry_no": entry_no(), "payee": payee()})
        .repartition("ledger_id", "entry_no")
        .groupBy("ledger_id", "entry_no")
        .agg(
            F.min("posting_date").alias("posting_date"),
            array_join(sort_array(collect_set(signed_code)), " ").alias("accounts"),
            when(F.min(debited_code) == F.max(debited_code), F.min(debited_code))
            .otherwise("")
            .alias("debited"),
            F.min("payee").alias("payee"),
            greatest(sum_debits(), sum_credits()).alias("amount"),
        )
        # Decimal sums are independent of summation order, which keeps ties and ranks deterministic.
        .withColumn("log_amount", log1p("amount").cast("decimal(6,4)"))
    )


def _fit_baselines(entries: DataFrame) -> DataFrame:
    """Compute the statistics needed to score an entry, per ledger, account combination and payee."""
    payee_stats = materialize(
        entries.groupBy(*_BASELINE_KEY, "debited", "payee").agg(
            count("*").alias("payee_count"),
            expr("sum(log_amount) AS log_sum"),
            expr("sum(log_amount * log_amount) AS log_squares"),
        )
    )
    account_stats = payee_stats.groupBy(*_BASELINE_KEY).agg(
        F.sum("payee_count").alias("accounts_count"),
        F.max("payee_count").alias("commonest_payee"),
        expr("double(sum(log_sum)) AS log_sum"),
        expr("double(sum(log_squares)) AS log_squares"),
    )
    max_counts = account_stats.groupBy("ledger_id").agg(
        F.max("accounts_count").alias("commonest_accounts")
    )
    weekday_counts = entries.groupBy("ledger_id").agg(
        array(
            *(expr(f"count_if(weekday(posting_date) = {day})") for day in range(7))
        ).alias("weekday_counts")
    )
    account_stats = join_lookup(
        account_stats,
        max_counts.join(weekday_counts, "ledger_id"),
        ["ledger_id"],
        "inner",
    )
    return join_lookup(
        _with_coding_evidence(payee_stats.drop("log_sum", "log_squares")),
        account_stats,
        _BASELINE_KEY,
        "inner",
    )


def _with_coding_evidence(payee_stats: DataFrame) -> DataFrame:
    """Add smoothed counts for a payee's debited account (``evidence``) and its most likely one (``best_evidence``).

    Each is a count of the ledger's other entries plus a prior pooled across all ledgers. For a payee that is new
    to the ledger, only the prior applies.
    """
    coding_key = ["payee", "debited"]
    payee_window = Window.partitionBy("payee")
    ledger_payee_window = Window.partitionBy("ledger_id", "payee")
    global_prior = (
        payee_stats.groupBy(*coding_key)
        .agg(F.sum("payee_count").alias("share"))
        .withColumn("share", col("share") / F.sum("share").over(payee_window))
        .withColumn("top_share", F.max("share").over(payee_window))
    )
    leave_one_out_count = (
        F.sum("payee_count").over(Window.partitionBy("ledger_id", *coding_key)) - 1
    )
    return (
        join_lookup(payee_stats, global_prior, coding_key, "inner")
        .repartition("ledger_id", "payee")
        .withColumn("evidence", leave_one_out_count + PRIOR_ENTRIES * col("share"))
        .withColumn(
            "best_evidence",
            greatest(
                F.max("evidence").over(ledger_payee_window),
                PRIOR_ENTRIES * col("top_share"),
            ),
        )
        .drop("debited")
    )


def _amount_surprisal() -> Column:
    """Return the amount's surprisal under a Student's t-distribution fitted to its account combination.

    The fit is leave-one-out, so an outlier cannot mask itself by skewing its own baseline.
    """
    log_amount = col("log_amount").cast("double")
    n_others = col("accounts_count") - 1
    mean = (col("log_sum") - log_amount) / n_others
    sum_of_squares = (
        col("log_squares")
        - log_amount * log_amount
        - n_others * mean * mean
        + PRIOR_ENTRIES * PRIOR_VARIANCE
    )
    variance = sum_of_squares / (n_others - 1 + PRIOR_ENTRIES) * (1 + 1 / n_others)
    dof = least(n_others - 1 + PRIOR_ENTRIES, lit(MAX_DEGREES_OF_FREEDOM))
    surprisal = (dof + 1) / 2 * log1p(F.pow(log_amount - mean, 2) / (variance * dof))
    return (
        when(n_others == 0, 0.0)
        .when(log_amount < mean, SMALL_AMOUNT_WEIGHT * surprisal)
        .otherwise(surprisal)
    )
