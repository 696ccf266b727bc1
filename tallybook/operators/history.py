"""Merge overlapping sources into a single monthly history per ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_set, lit, sort_array, struct

from tallybook.functions.fields import CODE_PATTERN
from tallybook.functions.periods import year_month
from tallybook.operators.charts import ACCOUNT_KEY
from tallybook.operators.journal import POSTING_KEY, validate_and_number_lines
from tallybook.operators.rows import keep_first, union_frames
from tallybook.operators.statements import accumulate
from tallybook.workspace import materialize

_MONTH_KEY = ["ledger_id", "year_month"]


def build_merged_history(
    postings: DataFrame, lines: DataFrame, records: DataFrame, saved_cells: DataFrame
) -> DataFrame:
    """Return each account's monthly ``movement`` and ``balance``, with the ``sources`` of the movement.

    Rows are deduplicated by posting number, preferring the booked posting, then the first typed line, then the
    first uploaded record. Saved pivots backfill only the months missing from all three sources.
    """
    journals = {
        "booked": postings,
        "typed": validate_and_number_lines(lines),
        "uploaded": validate_and_number_lines(records),
    }
    # The alphabetical order of the source names matches their precedence.
    order = ["source", "line_id", "file_id", "record_no"]
    combined = union_frames(
        *(df.withColumn("source", lit(source)) for source, df in journals.items())
    )
    combined = combined.select(
        *POSTING_KEY,
        year_month("posting_date").alias("year_month"),
        "subject_code",
        "amount",
        *order
    )
    journal_movements = materialize(
        _aggregate_movements(keep_first(combined, POSTING_KEY, order))
    )

    cells = saved_cells.withColumn("recency", struct("file_id", -col("row_no")))
    backfill_keys = (
        cells.groupBy(*_MONTH_KEY)
        .agg(F.max("recency").alias("recency"))
        .join(journal_movements, _MONTH_KEY, "anti")
    )
    is_movement = col("column_name").rlike(CODE_PATTERN) & (col("amount") != 0)
    backfill_cells = cells.filter(is_movement).join(
        backfill_keys, [*_MONTH_KEY, "recency"], "semi"
    )
    history = union_frames(
        journal_movements,
        _aggregate_movements(
            backfill_cells.selectExpr(
                "*", "column_name AS subject_code", "'saved' AS source"
            )
        ),
    )
    return accumulate(history, ["balance"], ACCOUNT_KEY, "year_month")


def _aggregate_movements(df: DataFrame) -> DataFrame:
    return df.groupBy(*_MONTH_KEY, "subject_code").agg(
        F.sum("amount").alias("movement"),
        F.sum("amount").alias("balance"),
        array_join(sort_array(collect_set("source")), ",").alias("sources"),
    )
