"""Parser for saved pivots and balance sheets: unquoted CSV with one row per month and file-specific columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    expr,
    get,
    posexplode_outer,
    split,
    substring_index,
)

from tallybook.functions.csv_text import split_lines
from tallybook.functions.fields import (
    MONTH_PATTERN,
    DEFAULT_NUMBER_FORMAT,
    Notation,
    parse_total,
)


def parse_summary_cells(
    summary_files_df: DataFrame,
    keep_bare_rows: bool = False,
    notation: Notation = DEFAULT_NUMBER_FORMAT,
) -> DataFrame:
    """Unpivot summary files into one row per month row and value column, with 1-based row and column numbers.

    Rows that do not start with a month, such as a trailing 'Sum', are skipped but still count toward ``row_no``.
    ``amount`` is null if a cell is missing or cannot be parsed. With ``keep_bare_rows``, a file that
    has only the month column yields one row per month, with a null ``column_no``.
    """
    header = split(get("lines", 0), ",")
    month_rows_df = (
        summary_files_df.select(
            "file_id", "ledger_id", split_lines("csv_text").alias("lines")
        )
        .withColumn("column_names", F.slice(header, 2, array_size(header)))
        .select(
            "file_id",
            "ledger_id",
            "column_names",
            posexplode_outer("lines").alias("row_no", "line"),
        )
        .withColumns(
            {
                "year_month": substring_index("line", ",", 1),
                "fields": split("line", ","),
            }
        )
        .filter((col("row_no") > 0) & col("year_month").rlike(MONTH_PATTERN))
    )
    exploded_columns = posexplode_outer("column_names").alias("place", "column_name")
    cells_df = month_rows_df.select("*", exploded_columns).select(
        "file_id",
        "row_no",
        (col("place") + 1).alias("column_no"),
        "ledger_id",
        "year_month",
        "column_name",
        parse_total(expr("get(fields, place + 1)"), notation).alias("amount"),
    )
    return cells_df if keep_bare_rows else cells_df.filter("column_no IS NOT NULL")
