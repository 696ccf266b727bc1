"""Approximate aggregations across all ledgers, using bounded-size sketches that merge before the shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    year,
)

from tallybook.functions.accounts import is_expense_debit
from tallybook.functions.periods import year_month
from tallybook.operators.rows import join_lookup
from tallybook.operators.spending import filter_payee_expenses, filter_purchases
from tallybook.operators.statements import with_month


def build_monthly_payee_sketches(postings: DataFrame, precision: int = 14) -> DataFrame:
    """Build HyperLogLog sketches of payees and ledgers per expense code and month.

    A sketch has ``2 ** precision`` registers; the default gives a standard error of 0.8%.
    """
    return (
        with_month(filter_payee_expenses(postings))
        .groupBy("subject_code", "month")
        .agg(
            count("*").alias("posting_count"),
            hll_sketch_agg("payee", precision).alias("payees"),
            hll_sketch_agg("ledger_id", precision).alias("ledgers"),
        )
    )


def estimate_distinct_payees(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct payees and ledgers per code for each month, each year and 'all'."""
    periods = array(year_month("month"), date_format("month", "yyyy"), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("subject_code", "period")
        .agg(
            F.sum("posting_count").alias("posting_count"),
            hll_sketch_estimate(hll_union_agg("payees")).alias("payee_count"),
            hll_sketch_estimate(hll_union_agg("ledgers")).alias("ledger_count"),
        )
    )


def estimate_amount_quantiles(
    postings: DataFrame, ledgers: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p50, p90 and p99 expense amounts per ledger kind and code, to within ``rank_error``."""
    quantiles = percentile_approx("amount", [0.5, 0.9, 0.99], math.ceil(1 / rank_error))
    return (
        join_lookup(
            postings.filter(is_expense_debit()),
            ledgers.select("ledger_id", "kind"),
            ["ledger_id"],
        )
        .fillna("unknown", "kind")
        .groupBy("kind", "subject_code")
        .agg(
            count("*").alias("posting_count"),
            F.max("amount").alias("max_amount"),
            quantiles.alias("found"),
        )
        .selectExpr(
            "* EXCEPT (found)", "found[0] AS p50", "found[1] AS p90", "found[2] AS p99"
        )
    )


def find_frequent_payees(postings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the payees that appear on at least ``min_share`` of a year's purchases, using a frequent-items sketch.

    The sketch is sized to keep the count error below a quarter of that share. With the threshold at
    three quarters of it, no frequent payee is missed and none below half the share is returned.
    """
    share_threshold = 0.75 * min_share
    max_items_tracked = math.ceil(16 / min_share)
    top_k = expr(
        f"approx_top_k(payee, {math.ceil(2 / min_share)}, {max_items_tracked})"
    )
    return (
        filter_purchases(postings)
        .groupBy(year("posting_date").alias("posting_year"))
        .agg(top_k.alias("leaders"), count("*").alias("year_postings"))
        .select(
            "posting_year",
            inline("leaders").alias("payee", "estimated_count"),
            "year_postings",
        )
        .filter(col("estimated_count") >= col("year_postings") * share_threshold)
    )
