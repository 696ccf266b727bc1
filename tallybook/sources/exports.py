"""CSV and Parquet export writers, and lossless readers for CSV exports.

An export is a folder of part files written in parallel. In a sorted export, row order follows the
part file names. An export replaces the previous one only after it has been fully written.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, input_file_name, lit
from pyspark.sql.types import StructField, StructType

from tallybook.sources.folders import Folder
from tallybook.sources.staging import CHECKSUM_MARKER, resolve_latest_complete, staged

# Maps column names to the CSV headers used in journal and balance sheet files.
HEADERS = {
    "ledger_id": "LedgerId",
    "stated_ledger": "LedgerId",
    "line_id": "LineId",
    "entered_at": "EnteredAt",
    "entry_date": "Date",
    "posting_date": "Date",
    "given_no": "ID",
    "posting_no": "ID",
    "subject_code": "SubjectCode",
    "amount": "Amount",
    "remarks": "Remarks",
    "category": "Category",
    "subject": "Subject",
    "posting_year": "Year",
    "posting_month": "Month",
    "year_month": "YearMonth",
    "copies": "Copies",
    "is_carryover": "IsCarryover",
    "total_assets": "TotalAssets",
    "total_liabilities": "TotalLiabilities",
    "total_income": "TotalIncome",
    "total_expenses": "TotalExpenses",
    "net_income": "NetIncome",
    "total_equity": "TotalEquity",
}

# Escape quotes by doubling them, treat backslashes as literals and preserve whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# If unset, charToEscapeQuoteEscaping defaults to NUL, which makes the reader drop NULs from quoted values.
_STRICT_READ_OPTIONS = {
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "charToEscapeQuoteEscaping": '"',
}


def write_csv(rows: DataFrame, folder: Folder, order_by: Sequence[str] = ()) -> None:
    """Write UTF-8 CSV with a header in every part file."""
    ordered_df = rows.orderBy(*order_by) if order_by else rows
    renamed_df = ordered_df.toDF(*(HEADERS.get(name, name) for name in rows.columns))
    with staged(folder) as [staging_folder]:
        renamed_df.write.options(**_CSV_OPTIONS, emptyValue="").csv(staging_folder.path)
        staging_folder.write_file(_checksum_marker_name(staging_folder), b"")


def read_csv(folder: Folder, schema: StructType) -> DataFrame:
    """Read a CSV export with the given schema. Empty strings are read as null.

    The read fails if any part file's header does not match the schema or any value cannot be parsed.
    """
    csv_schema = StructType(
        [
            StructField(HEADERS.get(field.name, field.name), field.dataType)
            for field in schema
        ]
    )
    reader = folder.spark.read.options(
        **_CSV_OPTIONS, **_STRICT_READ_OPTIONS, maxColumns=len(schema) + 1
    ).schema(csv_schema)
    return reader.csv(resolve_latest_complete(folder).path).toDF(*schema.names)


def has_valid_checksum(folder: Folder) -> bool:
    """Return whether the part file names and sizes match the checksum recorded by ``write_csv``."""
    return _checksum_marker_name(folder) in folder.names()


def read_csv_text(folder: Folder, fields: Sequence[str]) -> DataFrame:
    """Read ``file_id`` and the given fields as strings, matched by header. Missing columns become empty strings."""
    raw_df = folder.spark.read.options(**_CSV_OPTIONS, **_STRICT_READ_OPTIONS).csv(
        folder.path
    )
    columns_by_header = {
        header: coalesce(raw_df[index], lit(""))
        for index, header in enumerate(raw_df.columns)
    }
    return raw_df.select(
        input_file_name().alias("file_id"),
        *(columns_by_header.get(HEADERS[name], lit("")).alias(name) for name in fields),
    )


def write_table(rows: DataFrame, folder: Folder) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads from the written files."""
    with staged(folder) as [staging_folder]:
        rows.write.parquet(staging_folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def _checksum_marker_name(folder: Folder) -> str:
    part_entries = sorted(
        f"{name}:{size}"
        for name, size in folder.sizes().items()
        if not name.startswith(("_", "."))
    )
    return f"{CHECKSUM_MARKER}-{hashlib.sha256('/'.join(part_entries).encode()).hexdigest()}"
