"""Maintenance jobs that update stored postings, balance sheets and archives."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, length

from tallybook.books import (
    ClosedJournalStore,
    CompactedPostingStore,
    PostingStore,
    IncrementalBalanceSheet,
)
from tallybook.functions.money import null_to_zero, sum_credits, sum_debits
from tallybook.operators.statements import latest_month, spell_months
from tallybook.operators.validation import get_rejected_lines
from tallybook.sources import archive
from tallybook.sources.exports import write_table
from tallybook.sources.tables import JOURNAL_LINES, POSTINGS
from tallybook.workspace import resolve_job_folder, run_concurrently


def merge_new_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert lines with new posting numbers into the posting store and return all stored postings."""
    job_folder = resolve_job_folder(spark, "merge_new_lines", out_dir)
    lines = JOURNAL_LINES.read(spark, data_dir)
    store, _ = run_concurrently(
        spark,
        lambda: PostingStore(job_folder / "books", POSTINGS.read(spark, data_dir)),
        lambda: write_table(get_rejected_lines(lines), job_folder / "quarantine"),
    )
    store.merge(lines)
    return store.read().drop("subject")


def upsert_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert lines with an explicit posting number into the posting store and return the change log."""
    store = PostingStore(
        resolve_job_folder(spark, "upsert_corrections", out_dir) / "books",
        POSTINGS.read(spark, data_dir),
    )
    return store.correct(JOURNAL_LINES.read(spark, data_dir))


def reclose_books(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply corrections and late-arriving lines to the stored closed journal and return the change log."""
    job_folder = resolve_job_folder(spark, "reclose_books", out_dir)
    lines = JOURNAL_LINES.read(spark, data_dir)
    store, _ = run_concurrently(
        spark,
        lambda: ClosedJournalStore(job_folder, POSTINGS.read(spark, data_dir)),
        lambda: write_table(get_rejected_lines(lines), job_folder / "quarantine"),
    )
    return store.reclose(lines)


def refresh_balance_sheet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored balance sheet with new and backdated lines and return the changed months."""
    sheet = IncrementalBalanceSheet(
        resolve_job_folder(spark, "refresh_balance_sheet", out_dir) / "sheet",
        POSTINGS.read(spark, data_dir),
    )
    return spell_months(sheet.refresh(JOURNAL_LINES.read(spark, data_dir)))


def archive_books_by_month(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive postings partitioned by month, overwrite only the latest partition, and return control totals."""
    folder = resolve_job_folder(spark, "archive_books_by_month", out_dir) / "archive"
    postings = POSTINGS.read(spark, data_dir)
    archive.overwrite_month_partitions(postings, folder)
    archive.overwrite_month_partitions(
        postings.filter(col("posting_date") >= latest_month(postings)), folder
    )
    return (
        archive.read_month_partitions(folder)
        .groupBy("year_month")
        .agg(
            count("*").alias("posting_count"),
            count_distinct("ledger_id").alias("ledger_count"),
            sum_debits().alias("debits"),
            sum_credits().alias("credits"),
            null_to_zero(F.sum(length("remarks"))).alias("remark_chars"),
        )
    )


def condense_books(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off: date = date(2024, 1, 1),
) -> DataFrame:
    """Archive postings before the cutoff date, replace them with opening balances, and return the compacted postings."""
    store = CompactedPostingStore(
        resolve_job_folder(spark, "condense_books", out_dir),
        POSTINGS.read(spark, data_dir),
    )
    store.condense(cut_off)
    return store.books.read()
