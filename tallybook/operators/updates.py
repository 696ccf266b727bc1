"""Compute incremental changes to existing postings and balance sheets from new journal lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, last, struct, when

from tallybook.functions.fields import DEFAULT_NUMBER_FORMAT, Notation
from tallybook.functions.money import null_to_zero
from tallybook.operators.journal import (
    POSTING_COLUMNS,
    POSTING_KEY,
    validate_and_number_lines,
)
from tallybook.operators.rows import keep_last, split_by_keys, union_frames
from tallybook.operators.statements import (
    CLASS_TOTALS,
    MONTH_KEY,
    class_total_aggregates,
    with_month,
)
from tallybook.workspace import materialize

_VALUE_COLUMNS = [name for name in POSTING_COLUMNS if name not in POSTING_KEY]


def find_matching_postings(numbered_lines: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the postings whose posting key appears in ``numbered_lines``.

    Applying this semi join first lets Spark avoid shuffling the postings when there are few lines.
    """
    return postings.join(numbered_lines.select(*POSTING_KEY), POSTING_KEY, "left_semi")


def fetch_full_matching_postings(
    numbered_lines: DataFrame, postings: DataFrame
) -> DataFrame:
    """Like ``find_matching_postings``, for callers that need every column. Joins only the keys, then fetches full rows."""
    matched_keys = materialize(
        find_matching_postings(
            numbered_lines.hint("shuffle_hash"), postings.select(*POSTING_KEY)
        )
    )
    return split_by_keys(postings, matched_keys, POSTING_KEY)[0]


def unbooked(numbered_lines: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the lines whose posting key is not in ``postings``."""
    return numbered_lines.join(
        find_matching_postings(numbered_lines, postings), POSTING_KEY, "left_anti"
    )


def filter_new_or_earlier_lines(
    lines: DataFrame, recorded_lines: DataFrame
) -> DataFrame:
    """Return the lines whose posting key is not yet recorded, or was recorded from a later line."""
    recorded_ids = recorded_lines.selectExpr(*POSTING_KEY, "line_id AS rival_line_id")
    new_or_earlier = lines.join(recorded_ids, POSTING_KEY, "left").filter(
        "rival_line_id IS NULL OR line_id < rival_line_id"
    )
    return new_or_earlier.drop("rival_line_id")


def get_latest_corrections(
    lines: DataFrame, number_format: Notation = DEFAULT_NUMBER_FORMAT
) -> DataFrame:
    """Return the latest valid line per posting key, among lines with an explicit posting number."""
    corrections = validate_and_number_lines(
        lines.filter("given_no != ''"), notation=number_format
    ).select(*POSTING_COLUMNS, "line_id")
    return keep_last(corrections, POSTING_KEY, ["line_id"])


def with_merge_actions(corrections: DataFrame, postings: DataFrame) -> DataFrame:
    """Add the merge ``action`` for each correction, keeping the existing account name if the code is unchanged.

    This shuffles ``postings``, so filter them with ``fetch_full_matching_postings`` first.
    """
    existing = postings.select(
        *POSTING_KEY, struct(*_VALUE_COLUMNS).alias("old"), "subject"
    )
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("old") == struct(*_VALUE_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    return (
        _align_decimal_types(postings, corrections)
        .join(existing, POSTING_KEY, "left")
        .withColumn("action", action)
        .selectExpr(
            *corrections.columns,
            "action",
            "old.amount AS old_amount",
            "old.subject_code AS old_code",
            "if(old.subject_code = subject_code, subject, NULL) AS subject",
        )
    )


def compute_upserts(numbered_lines: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the rows to upsert when applying corrections and then merging the ``validate_and_number_lines`` output.

    Deduplicates in one pass, keeping each posting key's latest correction, or its earliest line if it has none.
    Filter ``postings`` first, as for ``with_merge_actions``.
    """
    numbered_lines = numbered_lines.selectExpr(
        *POSTING_COLUMNS, "line_id", "given_no IS NOT NULL AS is_correction"
    )
    deduplicated = keep_last(
        numbered_lines,
        POSTING_KEY,
        ["is_correction", expr("if(is_correction, line_id, ~line_id)")],
    )
    merge_actions = with_merge_actions(deduplicated, postings)
    return merge_actions.filter(
        "action = 'inserted' OR action = 'updated' AND is_correction"
    )


def diff_closed_journals(new: DataFrame, old: DataFrame) -> DataFrame:
    """Return the rows that differ between two closed journals, with their ``action`` and ``old_amount``.

    The action is 'inserted', 'updated', 'deleted', or 'renamed' if only the account name changed.
    Deleted rows carry their old values.
    """
    compared_columns = [*_VALUE_COLUMNS, "is_carryover"]

    def pack_values(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            *POSTING_KEY,
            struct(*compared_columns).alias(side),
            col("subject").alias(f"{side}_subject"),
        )

    return (
        pack_values(_align_decimal_types(old, new), "new")
        .join(pack_values(old, "old"), POSTING_KEY, "full")
        .filter("NOT (new <=> old AND new_subject <=> old_subject)")
        .selectExpr(
            *POSTING_KEY,
            """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'
                    WHEN new != old THEN 'updated' ELSE 'renamed' END AS action""",
            *(f"coalesce(new, old).{name} AS {name}" for name in compared_columns),
            "old.amount AS old_amount",
            "new_subject AS subject",
        )
    )


def compute_monthly_deltas(
    added: DataFrame, removed: DataFrame | None = None
) -> DataFrame:
    """Compute the change in each month's ``posting_count`` and non-cumulative class totals from added and removed postings."""
    columns = ["ledger_id", "posting_date", "subject_code"]
    deltas = added.selectExpr(*columns, "amount", "1 AS weight")
    if removed is not None:
        deltas = union_frames(
            deltas, removed.selectExpr(*columns, "-amount AS amount", "-1 AS weight")
        )
    return (
        with_month(deltas)
        .groupBy(*MONTH_KEY)
        .agg(F.sum("weight").alias("posting_count"), *class_total_aggregates())
    )


def restate_months(balance_sheet: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply the ``compute_monthly_deltas`` output to a cumulative balance sheet and return the new or changed rows.

    A delta affects the totals of its own month and all later months. Postings are not rescanned.
    """
    running_window = (
        Window.partitionBy("ledger_id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    old_totals = balance_sheet.select(
        *MONTH_KEY, struct("posting_count", *CLASS_TOTALS).alias("old")
    )
    new_totals = {
        name: null_to_zero(last(f"old.{name}", ignorenulls=True).over(running_window))
        + null_to_zero(F.sum(name).over(running_window))
        for name in CLASS_TOTALS
    }
    new_totals = {
        name: value.cast(balance_sheet.schema[name].dataType)
        for name, value in new_totals.items()
    }
    return (
        old_totals.join(deltas, MONTH_KEY, "full")
        .withColumns(
            {
                "posting_count": null_to_zero("old.posting_count")
                + null_to_zero("posting_count"),
                **new_totals,
            }
        )
        .filter(~col("old").eqNullSafe(struct("posting_count", *CLASS_TOTALS)))
        .drop("old")
    )


def diff_sheets(new: DataFrame, old: DataFrame) -> DataFrame:
    """Return the balance sheet months that are missing from ``old`` ('new') or have different totals ('restated')."""
    old_totals = old.select(*MONTH_KEY, struct(*CLASS_TOTALS).alias("old"))
    return (
        new.join(old_totals, MONTH_KEY, "left")
        .filter(~col("old").eqNullSafe(struct(*CLASS_TOTALS)))
        .selectExpr(
            *MONTH_KEY,
            "if(old IS NULL, 'new', 'restated') AS status",
            *CLASS_TOTALS,
            "total_assets - old.total_assets AS assets_change",
        )
    )


def _align_decimal_types(reference_df: DataFrame, df: DataFrame) -> DataFrame:
    """Cast ``amount`` to its type in ``reference_df``, since structs are comparable only if their decimal types match."""
    return df.withColumn(
        "amount", col("amount").cast(reference_df.schema["amount"].dataType)
    )
