"""Monthly pivots and balance sheets.

Postings are first summed per ledger, month and code, which Spark partially aggregates before the
shuffle. A ledger's row count is then bounded by its months and chart of accounts, regardless of
how many postings it has, so later steps can safely partition by ledger.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    from_json,
    inline,
    lead,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from tallybook.functions.accounts import (
    BROAD,
    NARROW,
    ClassPrefixes,
    account_class,
    in_class,
    is_carried_forward,
    classify_account,
)
from tallybook.functions.csv_text import format_csv_field
from tallybook.functions.fields import DEFAULT_NUMBER_FORMAT, Notation
from tallybook.functions.money import null_to_zero, sum_where, pad_missing_codes
from tallybook.functions.periods import explode_months, month_of, year_month
from tallybook.sources.exports import HEADERS

MONTH_KEY = ["ledger_id", "month"]
CLASS_TOTALS = ["total_assets", "total_liabilities", "total_income", "total_expenses"]
SHEET_TOTALS = [*CLASS_TOTALS, "net_income", "total_equity"]


def with_month(postings: DataFrame) -> DataFrame:
    """Add ``month``, the first day of each posting's month."""
    return postings.withColumn("month", month_of("posting_date"))


def spell_months(rows: DataFrame) -> DataFrame:
    """Replace ``month`` with a ``year_month`` string for output, preserving column order."""
    return rows.withColumn("month", year_month("month")).withColumnRenamed(
        "month", "year_month"
    )


def latest_month(postings: DataFrame) -> Column:
    """Return the latest posting month as a literal, so that filters on it can be pushed down to the scan."""
    return lit(postings.agg(month_of(F.max("posting_date"))).first()[0]).cast("date")


def monthly_totals(postings: DataFrame, **count_conditions: Column) -> DataFrame:
    """Sum ``amount`` per ledger, month and code, and count the postings matching each of ``count_conditions``."""
    count_aggs = (
        count_if(condition).alias(name) for name, condition in count_conditions.items()
    )
    return (
        with_month(postings)
        .groupBy(*MONTH_KEY, "subject_code")
        .agg(F.sum("amount").alias("amount"), *count_aggs)
    )


def class_total_aggregates(
    prefixes: ClassPrefixes = BROAD, code_column: str = "subject_code", tag: str = ""
) -> list[Column]:
    """Return aggregate expressions for the four class totals, with stored signs and names prefixed by ``tag``."""
    return [
        sum_where(in_class(prefix, code=code_column)).alias(tag + name)
        for name, prefix in zip(CLASS_TOTALS, prefixes)
    ]


def accumulate(
    totals: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = ("ledger_id",),
    period: str = "month",
) -> DataFrame:
    """Convert per-period values to running totals. Totals do not reset at year end."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(period)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return totals.withColumns(
        {name: F.sum(name).over(running_window) for name in columns}
    )


def with_results(
    totals: DataFrame, natural_signs: bool = False, tag: str = ""
) -> DataFrame:
    """Add ``net_income`` and ``total_equity``, derived from the four class totals.

    Income and liabilities are stored as negative amounts, and by default both formulas use them as stored.
    ``natural_signs`` negates them first, which gives the true profit and net worth.
    """
    assets, liabilities, income, expenses = (tag + name for name in CLASS_TOTALS)
    if natural_signs:
        totals = totals.withColumns(
            {liabilities: -col(liabilities), income: -col(income)}
        )
    return totals.selectExpr(
        "*",
        f"{income} - {expenses} AS {tag}net_income",
        f"{assets} - {liabilities} AS {tag}total_equity",
    )


def class_totals(
    postings: DataFrame, prefixes: ClassPrefixes = BROAD, natural_signs: bool = False
) -> DataFrame:
    """Return the six non-cumulative totals per month, plus the ``untotalled`` sum of codes outside the four classes."""
    return (
        with_month(postings)
        .groupBy(*MONTH_KEY)
        .agg(
            *class_total_aggregates(prefixes),
            sum_where(~in_class(*prefixes)).alias("untotalled"),
        )
        .transform(with_results, natural_signs)
        .select(*MONTH_KEY, *SHEET_TOTALS, "untotalled")
    )


def running_balances(
    postings: DataFrame, prefixes: ClassPrefixes = BROAD, natural_signs: bool = False
) -> DataFrame:
    """Return the six running totals as of the end of each month in which a ledger has postings."""
    return accumulate(
        class_totals(postings, prefixes, natural_signs).drop("untotalled"), SHEET_TOTALS
    )


def net_worth(postings: DataFrame) -> DataFrame:
    """Return each ledger's monthly running totals with natural signs, forward-filling inactive months."""
    next_active_month = lead("month").over(
        Window.partitionBy("ledger_id").orderBy("month")
    )
    return (
        running_balances(postings, natural_signs=True)
        .withColumn("holds_until", coalesce(add_months(next_active_month, -1), "month"))
        .withColumn("shown_month", explode_months("month", "holds_until"))
        .selectExpr(
            "ledger_id",
            "shown_month AS month",
            "total_assets AS assets",
            "total_liabilities AS liabilities",
            "total_income AS income",
            "total_expenses AS expenses",
            "net_income AS profit",
            "total_equity AS net_worth",
            "shown_month > month AS is_idle",
        )
    )


def build_sparse_pivot(
    postings: DataFrame,
    *totals: Column,
    truncate: bool = False,
    having: str = "true",
    **count_conditions: Column,
) -> DataFrame:
    """Build one row per ledger and month, with a ``movements`` map from each code used that month to its sum.

    The sparse form lets ledgers with different accounts share one schema. Postings with a null code
    produce a row for their month but no map entry. See ``monthly_totals`` for ``count_conditions``.
    ``truncate`` rounds each exact sum toward zero to whole units before any further aggregation.
    ``having`` filters on the counts per month and code. Groups that fail it are treated as having no postings.
    """
    map_entry = when(col("subject_code").isNotNull(), struct("subject_code", "amount"))
    count_aggs = (F.sum(name).alias(name) for name in count_conditions)
    return (
        monthly_totals(postings, **count_conditions)
        .filter(having)
        .withColumn(
            "amount", col("amount").cast("bigint") if truncate else col("amount")
        )
        .repartition("ledger_id")
        .groupBy(*MONTH_KEY)
        .agg(
            map_from_entries(collect_list(map_entry)).alias("movements"),
            *totals,
            *count_aggs,
        )
    )


def build_balance_sheet(
    postings: DataFrame,
    prefixes: ClassPrefixes = BROAD,
    natural_signs: bool = False,
    truncate: bool = False,
    **count_conditions: Column,
) -> DataFrame:
    """Build the balance sheet: ``build_sparse_pivot`` plus the six running totals. Movements are not cumulative."""
    monthly_pivot = build_sparse_pivot(
        postings,
        *class_total_aggregates(prefixes),
        truncate=truncate,
        **count_conditions,
    )
    return with_results(accumulate(monthly_pivot, CLASS_TOTALS), natural_signs)


def build_account_grid(pivot: DataFrame) -> DataFrame:
    """Convert a pivot or balance sheet to long format, crossing each ledger's months with every code it uses."""
    cells = pivot.join(_codes_by_ledger(pivot), "ledger_id").select(
        "*", inline(_dense_movements())
    )
    return cells.select(
        *MONTH_KEY,
        "subject_code",
        null_to_zero("amount").alias("movement"),
        *_metric_columns(pivot),
    )


def ledger_codes(pivot: DataFrame) -> DataFrame:
    """Return each ledger's codes from a pivot or balance sheet, with one row per month in which a code is used."""
    return pivot.select(
        "ledger_id", explode(map_keys("movements")).alias("subject_code")
    )


def collect_pivot_codes(
    pivot: DataFrame, number_format: Notation = DEFAULT_NUMBER_FORMAT
) -> list[str]:
    """Collect the distinct codes across all ledgers in a pivot or balance sheet, in ascending order."""
    return collect_distinct_codes(ledger_codes(pivot), number_format)


def to_wide_format(pivot: DataFrame, codes: Sequence[str] | None = None) -> DataFrame:
    """Convert a pivot or balance sheet to one column per code. Defaults to all codes in use, in ascending order."""
    codes = collect_pivot_codes(pivot) if codes is None else codes
    amount_type = pivot.schema["movements"].dataType.valueType
    # Spark map lookups are linear scans, so one lookup per column is quadratic. A JSON round trip is linear.
    named_struct = from_json(
        to_json("movements"),
        StructType([StructField(code, amount_type) for code in codes]),
    )
    positional_struct = named_struct.cast(
        StructType([StructField(f"c{i}", amount_type) for i in range(len(codes))])
    )
    cell_exprs = (f"coalesce(cells.c{i}, 0)" for i in range(len(codes)))
    return (
        spell_months(pivot)
        .withColumn("cells", positional_struct)
        .selectExpr("ledger_id", "year_month", *cell_exprs, *_metric_columns(pivot))
        .toDF("ledger_id", "year_month", *codes, *_metric_columns(pivot))
    )


def to_csv_lines(
    pivot: DataFrame,
    number_format: Notation = DEFAULT_NUMBER_FORMAT,
    quoted: bool = False,
) -> DataFrame:
    """Format a pivot or balance sheet as numbered CSV lines per ledger. Line 0 is a header with only that ledger's codes."""

    def format_in_code_order(format_cell: Callable[[Column], Column]) -> Column:
        def with_sort_key(cell: Column) -> Column:
            return struct(
                number_format.code_order(cell["subject_code"]).alias("order"),
                format_cell(cell).alias("field"),
            )

        return sort_array(transform(_dense_movements(), with_sort_key))["field"]

    code_headers = format_in_code_order(
        lambda cell: (
            format_csv_field(cell["subject_code"]) if quoted else cell["subject_code"]
        )
    )
    amounts = format_in_code_order(
        lambda cell: null_to_zero(cell["amount"]).cast("string")
    )
    header_line = concat_ws(
        ",",
        lit(HEADERS["year_month"]),
        code_headers,
        *(lit(HEADERS[n]) for n in _metric_columns(pivot)),
    )
    data_line = concat_ws(
        ",",
        year_month("month"),
        amounts,
        *(col(name).cast("string") for name in _metric_columns(pivot)),
    )
    return (
        pivot.withColumn(
            "line_no",
            row_number().over(Window.partitionBy("ledger_id").orderBy("month")),
        )
        .join(_codes_by_ledger(pivot), "ledger_id")
        .withColumn(
            "line_no", explode(expr("if(line_no = 1, array(0, 1), array(line_no))"))
        )
        .select(
            "ledger_id",
            "line_no",
            when(col("line_no") == 0, header_line)
            .otherwise(data_line)
            .alias("csv_line"),
        )
    )


def collect_distinct_codes(
    rows: DataFrame, number_format: Notation = DEFAULT_NUMBER_FORMAT
) -> list[str]:
    """Collect the distinct codes in ascending order. Like Spark's ``pivot``, fails above ``spark.sql.pivotMaxValues``."""
    limit = int(rows.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    code_rows = (
        rows.select("subject_code")
        .distinct()
        .orderBy(number_format.code_order(col("subject_code")))
        .take(limit + 1)
    )
    if len(code_rows) > limit:
        raise ValueError(
            f"more than {limit} account codes; raise spark.sql.pivotMaxValues to allow it"
        )
    return [row.subject_code for row in code_rows]


def month_slice(postings: DataFrame, month: str) -> DataFrame:
    """Return each account's movement and closing balance for a YYYY-MM month, for ledgers active in that month."""
    target_month = lit(f"{month}-01").cast("date")
    in_month = col("month") == target_month
    return (
        with_month(postings)
        .groupBy("ledger_id", "subject_code")
        .agg(
            year_month(target_month).alias("year_month"),
            sum_where(in_month).alias("movement"),
            count_if(in_month).alias("posting_count"),
            sum_where(col("month") <= target_month).alias("balance"),
        )
        .withColumn(
            "is_active",
            F.max("posting_count").over(Window.partitionBy("ledger_id")) > 0,
        )
        .filter("is_active")
        .drop("is_active")
    )


def classified_accounts(postings: DataFrame) -> DataFrame:
    """Return each account in use with its balance and its class under the broad and narrow prefix rules."""
    return postings.groupBy("ledger_id", "subject_code").agg(
        account_class().alias("account_class"),
        classify_account(NARROW).alias("narrow_class"),
        is_carried_forward().alias("carried"),
        count("*").alias("posting_count"),
        F.sum("amount").alias("balance"),
    )


def _dense_movements() -> Column:
    return pad_missing_codes(
        map_keys("movements"), map_values("movements"), col("codes")
    )


def _codes_by_ledger(pivot: DataFrame) -> DataFrame:
    return (
        ledger_codes(pivot)
        .groupBy("ledger_id")
        .agg(sort_array(collect_set("subject_code")).alias("codes"))
    )


def _metric_columns(pivot: DataFrame) -> list[str]:
    return [name for name in pivot.columns if name not in (*MONTH_KEY, "movements")]
