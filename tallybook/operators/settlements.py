"""Match repayments to charges and report open items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lit, struct, when

from tallybook.functions.accounts import ASSET, LIABILITY, in_class, is_carried_forward
from tallybook.functions.periods import month_of
from tallybook.operators.charts import ACCOUNT_KEY
from tallybook.operators.journal import POSTING_KEY
from tallybook.operators.rows import join_lookup, union_frames
from tallybook.operators.running import (
    highest,
    previous_non_null,
    total,
    with_running_measures,
)
from tallybook.workspace import materialize

# Within a day, sort charges before repayments so that a repayment can cover same-day charges.
_EVENT_ORDER = ["posting_date", "is_repayment", "posting_no"]


def open_items(postings: DataFrame) -> DataFrame:
    """Return the items that remain open after applying each account's settlements in FIFO order.

    Items are debits on assets and credits on liabilities, aged as of the latest posting date.
    Settlements sort before all items, so the running total at an item is the open balance
    of that item and all earlier ones.
    """
    signed_postings = postings.filter(is_carried_forward()).select(
        *POSTING_KEY,
        "subject_code",
        "posting_date",
        (when(in_class(ASSET), 1).otherwise(-1) * col("amount")).alias("item_amount"),
    )
    signed_postings = signed_postings.withColumn("is_item", col("item_amount") > 0)
    return (
        with_running_measures(
            signed_postings,
            ACCOUNT_KEY,
            ["is_item", "posting_date", "posting_no"],
            {"unpaid": total("item_amount")},
        )
        .filter("is_item AND unpaid > 0")
        .withColumn(
            "age_days",
            datediff(postings.agg(F.max("posting_date")).scalar(), "posting_date"),
        )
        .selectExpr(
            *POSTING_KEY,
            "subject_code",
            "item_amount",
            "least(item_amount, unpaid) AS open_amount",
            "age_days",
            """CASE WHEN age_days <= 30 THEN '0-30'
                    WHEN age_days <= 60 THEN '31-60'
                    WHEN age_days <= 90 THEN '61-90'
                    ELSE 'over 90' END AS age_band""",
        )
    )


def match_repayments(postings: DataFrame) -> DataFrame:
    """Allocate each card or loan repayment to the charges dated on or before it.

    Returns one row per repayment and charge, with the amount ``applied``. Each ``method`` runs on the
    events left unmatched by the previous ones, so a discrepancy in one month does not shift all later matches:

    - 'statement': the repayment equals one calendar month's total charges, the oldest month if several match;
    - 'same_amount': the repayment equals one unpaid charge, as with a refund or a one-off repayment;
    - 'oldest_first': the repayment covers the oldest open charges, the last one possibly in part;
    - 'unapplied': the remainder when no charge is open; the charge columns are null.

    A repayment's rows sum to its amount, and no charge is overpaid.
    """
    events = materialize(
        postings.filter(in_class(LIABILITY) & (col("amount") != 0)).selectExpr(
            *ACCOUNT_KEY,
            "posting_no",
            "posting_date",
            "amount > 0 AS is_repayment",
            "abs(amount) AS size",
        )
    )
    statement_matches = materialize(_match_statements(events))
    events = materialize(_find_unmatched(events, statement_matches))
    amount_matches = materialize(
        _match_equal_amounts(events).withColumn("method", lit("same_amount"))
    )
    events = materialize(_find_unmatched(events, amount_matches))
    return union_frames(
        statement_matches, amount_matches, _match_fifo(events)
    ).selectExpr(
        *ACCOUNT_KEY,
        "repayment.posting_no AS repayment_no",
        "repayment.posting_date AS repayment_date",
        "repayment.size AS repayment_amount",
        "charge.posting_no AS charge_no",
        "charge.posting_date AS charge_date",
        "charge.size AS charge_amount",
        "applied",
        "method",
    )


def _with_event_struct(events: DataFrame) -> DataFrame:
    return events.withColumn("event", struct("posting_no", "posting_date", "size"))


def _match_equal_amounts(events: DataFrame) -> DataFrame:
    """Match each repayment to the oldest earlier unpaid charge of the same amount.

    Charges of equal amount form a FIFO queue. A repayment takes the next one, or stays unmatched if the queue is empty.
    """
    partition_keys = [*ACCOUNT_KEY, "size"]
    running_counts = {
        "charged": total(expr("int(NOT is_repayment)")),
        "repaid": total(expr("int(is_repayment)")),
    }
    unmatched_count = {
        "turned_away": highest(expr("repaid - charged"), includes_row=False)
    }
    return (
        with_running_measures(
            _with_event_struct(events),
            partition_keys,
            _EVENT_ORDER,
            running_counts,
            unmatched_count,
        )
        .withColumn(
            "turn", expr("if(is_repayment, repaid - greatest(turned_away, 0), charged)")
        )
        .filter("turn <= charged")
        .groupBy(*partition_keys, "turn")
        .agg(
            expr("max(if(is_repayment, event, NULL)) AS repayment"),
            expr("max(if(is_repayment, NULL, event)) AS charge"),
        )
        .filter("repayment IS NOT NULL")
        .selectExpr(*ACCOUNT_KEY, "repayment", "charge", "size AS applied")
    )


def _match_statements(events: DataFrame) -> DataFrame:
    """Match repayments to monthly charge totals, dating each total by the month's last charge."""
    statement_key = [*ACCOUNT_KEY, "month"]
    charges = events.filter("NOT is_repayment").withColumn(
        "month", month_of("posting_date")
    )
    statements = charges.groupBy(*statement_key, "is_repayment").agg(
        F.max("posting_no").alias("posting_no"),
        F.max("posting_date").alias("posting_date"),
        F.sum("size").alias("size"),
    )
    paid_statements = _match_equal_amounts(
        union_frames(statements.drop("month"), events.filter("is_repayment"))
    ).select(*ACCOUNT_KEY, month_of("charge.posting_date").alias("month"), "repayment")
    return join_lookup(
        _with_event_struct(charges), paid_statements, statement_key, "inner"
    ).selectExpr(
        *ACCOUNT_KEY,
        "repayment",
        "event AS charge",
        "size AS applied",
        "'statement' AS method",
    )


def _match_fifo(events: DataFrame) -> DataFrame:
    """Allocate repayments to charges in FIFO order by intersecting their cumulative amount intervals per account.

    A repayment's interval is capped at the total charged by its date. Each overlap is found from the
    interval that ends first, by looking up the nearest interval of the other type that ends later.
    """
    running_totals = {
        "charged": total(expr("if(is_repayment, 0, size)")),
        "repaid": total(expr("if(is_repayment, size, 0)")),
    }
    overpaid = {"overpaid": highest(expr("repaid - charged"), includes_row=False)}
    intervals = materialize(
        with_running_measures(
            _with_event_struct(events),
            ACCOUNT_KEY,
            _EVENT_ORDER,
            running_totals,
            overpaid,
        )
        .withColumn(
            "start",
            expr("if(is_repayment, repaid - greatest(overpaid, 0), charged) - size"),
        )
        .selectExpr(
            *ACCOUNT_KEY,
            "is_repayment",
            "event",
            "start",
            "least(start + size, charged) AS end",
        )
    )
    unapplied = intervals.filter("end - start < event.size").selectExpr(
        *ACCOUNT_KEY,
        "event AS repayment",
        "event.size - (end - start) AS applied",
        "'unapplied' AS method",
    )

    interval = struct("event", "start")
    is_repayment = col("is_repayment")
    next_intervals = {
        "later_charge": previous_non_null(when(~is_repayment, interval)),
        "later_repayment": previous_non_null(when(is_repayment, interval)),
    }
    non_empty_intervals = intervals.filter("end > start").withColumn(
        "latest_first", -col("end")
    )
    overlaps = (
        with_running_measures(
            non_empty_intervals,
            ACCOUNT_KEY,
            ["latest_first", "is_repayment"],
            next_intervals,
        )
        .withColumn("other", expr("if(is_repayment, later_charge, later_repayment)"))
        .filter("other.start < end")
        .selectExpr(
            *ACCOUNT_KEY,
            "if(is_repayment, event, other.event) AS repayment",
            "if(is_repayment, other.event, event) AS charge",
            "end - greatest(start, other.start) AS applied",
            "'oldest_first' AS method",
        )
    )
    return union_frames(overlaps, unapplied)


def _find_unmatched(events: DataFrame, matches: DataFrame) -> DataFrame:
    matched_keys = matches.selectExpr(
        "ledger_id",
        "explode(array(repayment.posting_no, charge.posting_no)) AS posting_no",
    )
    return events.join(matched_keys.distinct(), POSTING_KEY, "left_anti")
