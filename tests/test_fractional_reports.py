"""Tests that reports, checks and streams preserve cents: scaling amounts by 0.01 changes only monetary columns.

Results for integer amounts are compared against reference SQL elsewhere. All hand-written test data is synthetic.
"""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import col, expr

from tallybook.book_reports import BOOK_REPORTS
from tallybook.books import CompactedPostingStore, IncrementalBalanceSheet
from tallybook.cli import main
from tallybook.functions.fields import Notation
from tallybook.models import forecast, peers, segments
from tallybook.operators import flows
from tallybook.operators.charts import parse_latest_charts
from tallybook.operators.statements import latest_month
from tallybook.sources.tables import JOURNAL_FILES
from tallybook.streaming.entries import LegPairs, OpenEntries
from tallybook.streaming.intake import FileIngestion, JournalProcessing
from tallybook.streaming.job import backfill
from tallybook.streaming.monitors import (
    IngestionQualityMonitor,
    OverdraftAlerts,
    TypingSessions,
)
from tallybook.streaming.totals import LiveBalanceSheet, MonthlyTotals
from tests.builders import (
    books,
    entry,
    read_exported_lines,
    line,
    lines,
    make_uploads_df,
)
from tests.comparing import assert_matches_sql, assert_same_rows

CENTS = Notation(decimals=2)
# Monetary columns returned as doubles because they are computed by division.
INEXACT_MONEY_COLUMNS = {
    *("average_balance", "flow", "trailing_mean", "median_amount", "median_deviation"),
    *("slope", "intercept", "next_month", "forecast", "amount", "funded"),
}

POSTING_REPORTS = BOOK_REPORTS | {
    "forecast": lambda postings: forecast.forecast_month(
        postings, latest_month(postings)
    ),
    "peers": peers.similar_ledgers,
    "segments": lambda postings: segments.segment_ledgers(postings).members,
    "funding": lambda postings: flows.attribute_funding_sources(
        flows.account_flows(postings)
    ),
}
STREAM_JOBS = {
    "stream_balance_sheet": LiveBalanceSheet,
    "stream_overdraft_alerts": OverdraftAlerts,
    "stream_process_journal": JournalProcessing,
    "stream_monthly_totals": MonthlyTotals,
    "stream_open_entries": OpenEntries,
    "stream_leg_pairs": LegPairs,
    "stream_intake_quality": IngestionQualityMonitor,
    "stream_typing_sessions": TypingSessions,
}


def scale_to_cents(postings):
    return postings.withColumn("amount", expr("amount * 0.01"))


def scale_by_100(df):
    decimal_columns = {
        name: (col(name) * 100).cast("bigint")
        for name, dtype in df.dtypes
        if dtype.startswith("decimal")
    }
    double_columns = {
        name: col(name) * 100
        for name, dtype in df.dtypes
        if dtype == "double" and name in INEXACT_MONEY_COLUMNS
    }
    return df.withColumns(decimal_columns | double_columns)


def test_ingests_uploads_with_cents_and_long_codes(spark, folder):
    text = "Date,SubjectCode,Amount,Remarks\n2030-01-05,5001,12.5,01\n2030-01-06,1,-0.07,01\n2030-01-07,1,1.234,01"
    job = FileIngestion(folder, Notation(decimals=2, any_codes=True))
    ingestion_log = backfill(
        job, make_uploads_df(spark, JOURNAL_FILES, text), "file_id", batches=1
    )
    assert_same_rows(
        ingestion_log,
        [(0, 1, 2, 1, Decimal("12.43"), date(2030, 1, 5), date(2030, 1, 6), "partial")],
    )
    assert_same_rows(
        job.records.read().select("amount"), [(Decimal("12.50"),), (Decimal("-0.07"),)]
    )
    assert_same_rows(
        job.quarantine.read().select("amount", "reason"), [("1.234", "bad_amount")]
    )


def test_compaction_and_incremental_refresh_preserve_cents(spark, folder):
    entries = entry(1, "2029-05-01", ("100", 199), ("100", 2)), entry(
        2, "2030-02-01", ("100", 5)
    )
    postings = scale_to_cents(books(spark, *entries))
    store = CompactedPostingStore(folder / "books", postings)
    store.condense(date(2030, 1, 1))
    assert_same_rows(
        store.books.read().select("amount", "replaced"),
        [(Decimal("2.01"), 2), (Decimal("0.05"), None)],
    )

    changes_df = IncrementalBalanceSheet(folder / "sheet", postings, CENTS).refresh(
        lines(spark, line(1, "100", "0.01"))
    )
    expected = [
        ("new", Decimal("2.02"), None),
        ("restated", Decimal("2.07"), Decimal("0.01")),
    ]
    assert_same_rows(
        changes_df.select("status", "total_assets", "assets_change"), expected
    )


def test_jobs_reject_precision_loss_and_number_format_changes(spark, folder):
    for job_class in (IncrementalBalanceSheet, LiveBalanceSheet, OverdraftAlerts):
        with pytest.raises(ValueError, match="more decimals"):
            job_class(folder, scale_to_cents(books(spark)))
    for _ in range(2):
        MonthlyTotals(folder, CENTS)
    with pytest.raises(ValueError, match="another notation"):
        MonthlyTotals(folder)


def test_report_command_with_decimal_amounts(spark, tmp_path, capsys):
    processed_path = tmp_path / "processed.csv"
    legs = [
        "10,2030-01-05,100,-12.5",
        "11,2030-01-05,500,12.25",
        "11,2030-01-05,5,0.25",
    ]
    processed_path.write_text("\n".join(["ID,Date,SubjectCode,Amount", *legs]))
    options = [
        "--processed",
        str(processed_path),
        "--decimals",
        "2",
        "--out",
        str(tmp_path / "report"),
    ]
    assert main(["report", "trial_balance", "--strict", *options]) == 0
    assert main(["report", "general_ledger", *options]) == 1
    assert "ledger 0 repeats 11" in capsys.readouterr().err
    assert read_exported_lines(tmp_path / "report")[1:] == [
        "0,2030,100,0.00,0.00,12.50,-12.50,0.00",
        "0,2030,5,0.00,0.25,0.00,0.25,0.00",
        "0,2030,500,0.00,12.25,0.00,12.25,0.00",
    ]
