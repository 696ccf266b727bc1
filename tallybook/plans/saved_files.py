"""Batch job that processes a folder of uncompressed pivot, balance sheet and nested chart files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallybook.functions.accounts import NARROW
from tallybook.operators.rows import join_lookup, union_frames
from tallybook.sources.exports import write_table
from tallybook.sources.files import file_number, write_plain_files
from tallybook.sources.tables import (
    CATEGORY_FILES,
    JOURNAL_LINES,
    LEDGERS,
    PIVOT_FILES,
    SHEET_FILES,
)
from tallybook.stages import carryover_stage, category_stage, pivot_stage
from tallybook.workspace import resolve_job_folder, run_concurrently, get_shared_folder

_FILE_KEY = ["kind", "source_id"]


def process_saved_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage pivots, sheets and nested charts as files, export the derived outputs, and return per-file control totals."""
    job_folder = resolve_job_folder(spark, "process_saved_files", out_dir)
    staging_folder = get_shared_folder(spark).new_scratch()
    for kind in ("pivot", "sheet", "chart"):
        (staging_folder / kind).create()
    files = _read_uncompressed_files(spark, data_dir)
    write_plain_files(files, staging_folder)

    lines = JOURNAL_LINES.read(spark, data_dir)
    ledgers = LEDGERS.read(spark, data_dir)
    pivot_result, sheet_result, chart_result = run_concurrently(
        spark,
        lambda: pivot_stage(
            staging_folder / "pivot", job_folder / "sheets", NARROW, with_places=True
        ),
        lambda: carryover_stage(
            staging_folder / "sheet", job_folder / "carryover", with_places=True
        ),
        lambda: category_stage(
            staging_folder / "chart", job_folder / "categorized", lines, ledgers
        ),
    )
    parsed_files = union_frames(
        _select_file_values(pivot_result.read, "pivot"),
        _select_file_values(sheet_result.read, "sheet"),
        _select_file_values(chart_result.read, "chart"),
    )
    unparsed_files = files.join(parsed_files.distinct(), _FILE_KEY, "anti")
    write_table(
        unparsed_files.selectExpr(
            *_FILE_KEY, "if(text != '', 'unreadable', 'empty') AS reason"
        ),
        job_folder / "unread_files",
    )

    lines_with_schemes = join_lookup(lines, ledgers, ["ledger_id"])
    matched_lines = join_lookup(
        lines_with_schemes, chart_result.read, ["scheme_id", "subject_code"], "inner"
    )
    output_values = union_frames(
        _select_file_values(pivot_result.made, "pivot", "net_income + total_equity"),
        _select_file_values(sheet_result.made, "sheet", "amount"),
        _select_file_values(
            matched_lines, "chart", "length(category) + length(subject)"
        ),
    )
    totals = output_values.groupBy(*_FILE_KEY).agg(
        count("*").alias("row_count"), F.sum("value").alias("control_total")
    )
    return files.select(*_FILE_KEY).join(totals, _FILE_KEY, "left").fillna(0)


def _read_uncompressed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    csv_dfs = [
        table.read(spark, data_dir).selectExpr(
            "*", f"'{kind}' AS kind", "file_id AS source_id", "csv_text AS text"
        )
        for kind, table in (("pivot", PIVOT_FILES), ("sheet", SHEET_FILES))
    ]
    nested_charts = CATEGORY_FILES.read(spark, data_dir).selectExpr(
        "'chart' AS kind", "scheme_id source_id", "json_text text"
    )
    path_expr = "concat_ws('/', kind, 'ledger_id=' || ledger_id, source_id || if(kind = 'chart', '.json', '.csv')) AS path"
    return union_frames(*csv_dfs, nested_charts).selectExpr(
        *_FILE_KEY, "text", path_expr
    )


def _select_file_values(df: DataFrame, kind: str, value_expr: str = "0") -> DataFrame:
    df = df.withColumn(
        "source_id", col("scheme_id") if kind == "chart" else file_number()
    )
    return df.selectExpr(
        f"'{kind}' AS kind", "source_id", f"bigint({value_expr}) AS value"
    )
