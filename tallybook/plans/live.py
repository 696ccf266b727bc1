"""Jobs that backfill streaming queries from stored tables in multiple batches, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.operators.charts import parse_latest_charts
from tallybook.sources.tables import CHART_FILES, JOURNAL_FILES, JOURNAL_LINES, POSTINGS
from tallybook.streaming.entries import LegPairs, OpenEntries
from tallybook.streaming.intake import FileIngestion, JournalProcessing
from tallybook.streaming.job import StreamJob, backfill
from tallybook.streaming.monitors import (
    IngestionQualityMonitor,
    OverdraftAlerts,
    TypingSessions,
)
from tallybook.streaming.totals import LiveBalanceSheet, MonthlyTotals
from tallybook.workspace import resolve_job_folder


def stream_process_journal(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process incoming lines, deduplicating by posting number across micro-batches and restarts."""
    charts = parse_latest_charts(CHART_FILES.read(spark, data_dir))
    return _backfill_journal_lines(
        JournalProcessing(
            resolve_job_folder(spark, "stream_process_journal", out_dir), charts
        ),
        data_dir,
    )


def stream_journal_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each uploaded journal file exactly once on arrival and return the ingestion log."""
    job = FileIngestion(resolve_job_folder(spark, "stream_journal_files", out_dir))
    return backfill(job, JOURNAL_FILES.read(spark, data_dir), "file_id")


def stream_monthly_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain totals per month and account, assigning backdated lines to their posting month."""
    return _backfill_journal_lines(
        MonthlyTotals(resolve_job_folder(spark, "stream_monthly_totals", out_dir)),
        data_dir,
    )


def stream_balance_sheet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the running balance sheet, restating later months when a backdated line arrives."""
    job = LiveBalanceSheet(
        resolve_job_folder(spark, "stream_balance_sheet", out_dir),
        POSTINGS.read(spark, data_dir),
    )
    return _backfill_journal_lines(job, data_dir)


def stream_open_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track unbalanced entries, clearing each one when its missing leg arrives."""
    return _backfill_journal_lines(
        OpenEntries(resolve_job_folder(spark, "stream_open_entries", out_dir)), data_dir
    )


def stream_leg_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match incoming credit and debit legs to produce a stream of transfers between accounts."""
    return _backfill_journal_lines(
        LegPairs(resolve_job_folder(spark, "stream_leg_pairs", out_dir)), data_dir
    )


def stream_intake_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the invalid line rate over a one-day sliding window to detect upstream failures early."""
    return _backfill_journal_lines(
        IngestionQualityMonitor(
            resolve_job_folder(spark, "stream_intake_quality", out_dir)
        ),
        data_dir,
    )


def stream_typing_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each bookkeeper's data entry, with a control total per session to trace errors early."""
    return _backfill_journal_lines(
        TypingSessions(resolve_job_folder(spark, "stream_typing_sessions", out_dir)),
        data_dir,
    )


def stream_overdraft_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever an incoming line takes an asset account's balance below zero."""
    job = OverdraftAlerts(
        resolve_job_folder(spark, "stream_overdraft_alerts", out_dir),
        POSTINGS.read(spark, data_dir),
    )
    return _backfill_journal_lines(job, data_dir)


def _backfill_journal_lines(job: StreamJob, data_dir: str) -> DataFrame:
    return backfill(job, JOURNAL_LINES.read(job.folder.spark, data_dir), "line_id")
