"""Operations on the cells of saved pivots and sheets, for years whose journal is no longer available.

Each file is processed independently and in row order, even if months are duplicated or out of order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    expr,
    first,
    lit,
    map_from_arrays,
    struct,
    when,
)

from tallybook.functions.accounts import (
    BROAD,
    NARROW,
    ClassPrefixes,
    is_carried_forward,
)
from tallybook.functions.periods import parse_month, next_month
from tallybook.operators.closing import CARRYOVER_REMARKS
from tallybook.operators.statements import (
    CLASS_TOTALS,
    SHEET_TOTALS,
    accumulate,
    class_total_aggregates,
    with_results,
)
from tallybook.sources.exports import HEADERS

_ROW_KEY = ["file_id", "row_no", "ledger_id", "year_month"]
_TOTAL_HEADERS = [HEADERS[name] for name in SHEET_TOTALS]


def extract_account_movements(cells: DataFrame) -> DataFrame:
    """Return the account movements of a saved sheet as rows, excluding its total columns."""
    return cells.filter(~col("column_name").isin(_TOTAL_HEADERS)).withColumnRenamed(
        "column_name", "subject_code"
    )


def running_totals(cells: DataFrame, prefixes: ClassPrefixes) -> DataFrame:
    """Compute the six running totals for every row of every file. Unparseable cells are treated as 0."""
    row_totals = cells.groupBy(*_ROW_KEY).agg(
        *class_total_aggregates(prefixes, "column_name")
    )
    return with_results(accumulate(row_totals, CLASS_TOTALS, ["file_id"], "row_no"))


def build_carryover_rows(cells: DataFrame) -> DataFrame:
    """Build an unnumbered carryover row per carried-forward cell. Duplicate months reuse their first amounts."""
    month_window = Window.partitionBy("file_id", "column_no", "year_month").orderBy(
        "row_no"
    )
    return cells.filter(is_carried_forward("column_name")).select(
        "file_id",
        "row_no",
        "column_no",
        "ledger_id",
        next_month(parse_month(col("year_month"))).alias("posting_date"),
        col("column_name").alias("subject_code"),
        first("amount").over(month_window).alias("amount"),
        lit(CARRYOVER_REMARKS).alias("remarks"),
    )


def audit_totals(cells: DataFrame) -> DataFrame:
    """Reconcile each file's saved totals, reporting the mismatches per prefix rule and which rule matches them all."""
    rules = {"broad_": BROAD, "narrow_": NARROW}
    saved_total = when(
        col("column_name").isin(_TOTAL_HEADERS), struct("column_name", "amount")
    )
    row_totals = cells.groupBy(*_ROW_KEY).agg(
        collect_list(saved_total).alias("saved"),
        *(
            total
            for tag, prefixes in rules.items()
            for total in class_total_aggregates(prefixes, "column_name", tag)
        ),
    )
    row_totals = accumulate(
        row_totals,
        [tag + name for tag in rules for name in CLASS_TOTALS],
        ["file_id"],
        "row_no",
    )
    for tag in rules:
        row_totals = with_results(row_totals, tag=tag)
    matching_rule = expr(
        "CASE WHEN broad_mismatches = 0 THEN 'broad' WHEN narrow_mismatches = 0 THEN 'narrow' ELSE 'neither' END"
    )
    return (
        row_totals.groupBy("file_id", "ledger_id")
        .agg(
            F.sum(array_size("saved")).cast("int").alias("checked_cells"),
            *(
                F.sum(_count_mismatches(tag)).cast("int").alias(f"{tag}mismatches")
                for tag in rules
            ),
        )
        .withColumn("verdict", matching_rule)
    )


def _count_mismatches(tag: str) -> Column:
    recomputed = map_from_arrays(
        lit(_TOTAL_HEADERS), array(*(tag + name for name in SHEET_TOTALS))
    )
    return array_size(
        F.filter(
            "saved",
            lambda cell: ~cell["amount"].eqNullSafe(recomputed[cell["column_name"]]),
        )
    )
