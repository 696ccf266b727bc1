"""Spending profiles: the distribution of each ledger's expenses across accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array, struct

from tallybook.functions.accounts import is_expense_debit


def build_spending_profiles(postings: DataFrame) -> DataFrame:
    """Return one row per ledger with expenses: its sorted expense ``codes``, their ``amounts`` and total ``spent``."""
    return (
        postings.filter(is_expense_debit())
        .groupBy("ledger_id", "subject_code")
        .agg(F.sum("amount").alias("amount"))
        .groupBy("ledger_id")
        .agg(
            F.sum("amount").alias("spent"),
            sort_array(collect_list(struct("subject_code", "amount"))).alias("cells"),
        )
        .selectExpr(
            "ledger_id",
            "spent",
            "cells.subject_code AS codes",
            "cells.amount AS amounts",
        )
    )
