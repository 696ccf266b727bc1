"""Helpers that build small test tables from inline rows. All names and figures are fictional."""

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallybook.sources.tables import (
    ALL_TABLES,
    CHART_FILES,
    JOURNAL_LINES,
    POSTINGS,
    Table,
)

START = datetime(2030, 1, 1, tzinfo=UTC)

# Covers duplicates, a split entry, an unpadded day, a year boundary, a missing month, explicit IDs,
# a code missing from the chart of accounts (260), a zero amount and a single-leg entry.
SAMPLE_JOURNAL = """\
Date,ID,SubjectCode,Amount,Remarks
2030-11-05,,400,-3000,Wages 01
2030-11-05,,101,3000,Wages 01
2030-11-20,,200,-500,Market02
2030-11-20,,500,300,Market02
2030-11-20,,531,200,Market02
2030-11-05,,400,-3000,Wages 01
2030-11-05,,101,3000,Wages 01
2030-12-3,,101,-700,Withdrawal 90
2030-12-3,,100,700,Withdrawal 90
2031-02-10,77770,100,-40,Fee 01
2031-02-10,77771,260,40,Fee 01
2031-02-11,,102,0,Opening 99
2031-02-12,,490,-5,Interest 90
"""
SAMPLE_NAMES = {
    "100": "Purse",
    "101": "Bank",
    "102": "Savings",
    "200": "Card",
    "400": "Wages",
    "490": "Interest",
    "500": "Food",
    "531": "Outings",
}
SAMPLE_CHART = json.dumps({name: {"id": code} for code, name in SAMPLE_NAMES.items()})


@contextmanager
def changed_settings(
    spark: SparkSession, settings: dict[str, object]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from the rows. Omitted trailing values become null."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(output_dir: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write every input table as Parquet and return the folder path. Tables with no rows given are empty."""
    output_dir.mkdir(exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            make_arrow_table(table.schema, rows_by_table.get(table.name, [])),
            output_dir / f"{table.name}.parquet",
        )
    return str(output_dir)


def make_uploads_df(
    spark: SparkSession, table: Table, *file_contents: str | None
) -> DataFrame:
    """Create one uploaded-file row for ledger 1 per item in ``file_contents``, with file IDs starting at 0."""
    return make_df(
        spark,
        table.schema,
        [
            (i, 1, START + timedelta(days=i), text)
            for i, text in enumerate(file_contents)
        ],
    )


def line(
    line_id: int,
    code: str,
    amount: object,
    remarks: str | None = "Shop 01",
    day: str | None = "2030-01-05",
    number: str | None = None,
    minute: float = 0,
    ledger: int = 1,
) -> tuple:
    return (
        line_id,
        ledger,
        START + timedelta(minutes=minute),
        day,
        number,
        code,
        str(amount),
        remarks,
    )


def lines(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, JOURNAL_LINES.schema, rows)


def make_sample_lines(spark: SparkSession, ledger: int = 1) -> DataFrame:
    records = [csv_line.split(",") for csv_line in SAMPLE_JOURNAL.splitlines()[1:]]
    return lines(
        spark,
        *(
            (100 * ledger + i, ledger, START, *record)
            for i, record in enumerate(records)
        ),
    )


def make_sample_chart(spark: SparkSession) -> DataFrame:
    return make_uploads_df(spark, CHART_FILES, SAMPLE_CHART)


def entry(
    number: int,
    day: str,
    *legs: tuple[str, int],
    remarks: str | None = None,
    ledger: int = 1,
) -> list[tuple]:
    """Build the posting rows of one journal entry from (code, amount) legs."""
    posting_date = date.fromisoformat(day)
    return [
        (ledger, 10 * number + i, posting_date, *leg, remarks, None)
        for i, leg in enumerate(legs)
    ]


def books(spark: SparkSession, *entries: list[tuple]) -> DataFrame:
    return make_df(
        spark,
        POSTINGS.schema,
        [posting for postings in entries for posting in postings],
    )


def read_exported_lines(export_dir: Path) -> list[str]:
    """Read the lines of a CSV export's part files in order, keeping only the first header."""
    parts = [
        path.read_text(encoding="utf-8").splitlines()
        for path in sorted(export_dir.glob("part-*"))
    ]
    return parts[0][:1] + [csv_line for part in parts for csv_line in part[1:]]


def collect_task_metrics(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[dict]:
    """Run ``action`` and return its task metrics, read from an event log enabled only for that run."""
    jvm, context = spark._jvm, spark._jsc.sc()
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        context.applicationAttemptId(),
        jvm.java.net.URI(log_dir.as_uri()),
        log_conf,
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(
        json.loads, (log_dir / "events").read_text(encoding="utf-8").splitlines()
    )
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
