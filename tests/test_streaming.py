"""Tests for streaming jobs with late, out-of-order and replayed batches. The SQL comparisons cover ordered input."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tallybook.operators.charts import parse_latest_charts
from tallybook.operators.journal import validate_and_number_lines
from tallybook.sources.folders import Folder
from tallybook.sources.stored import VersionedTable
from tallybook.sources.tables import CHART_FILES, JOURNAL_FILES, JOURNAL_LINES, POSTINGS
from tallybook.streaming.entries import LegPairs, OpenEntries, find_new_pairs
from tallybook.streaming.intake import FileIngestion, JournalProcessing
from tallybook.streaming.job import ChangedTableError, backfill, read_parquet_stream
from tallybook.streaming.monitors import (
    IngestionQualityMonitor,
    OverdraftAlerts,
    TypingSessions,
)
from tallybook.streaming.totals import LiveBalanceSheet, MonthlyTotals
from tallybook.workspace import materialize, get_shared_folder
from tests.builders import books, line, lines, collect_task_metrics
from tests.comparing import assert_matches_sql, assert_same_rows

# Maps each job's SQL query name to (job factory, whether the job supports out-of-order input).
JOBS = {
    "stream_process_journal": (
        lambda out, read: JournalProcessing(
            out, parse_latest_charts(read(CHART_FILES))
        ),
        True,
    ),
    "stream_journal_files": (lambda out, read: FileIngestion(out), True),
    "stream_monthly_totals": (lambda out, read: MonthlyTotals(out), True),
    "stream_balance_sheet": (
        lambda out, read: LiveBalanceSheet(out, read(POSTINGS)),
        True,
    ),
    "stream_leg_pairs": (lambda out, read: LegPairs(out), True),
    "stream_intake_quality": (lambda out, read: IngestionQualityMonitor(out), True),
    "stream_typing_sessions": (lambda out, read: TypingSessions(out), True),
    "stream_open_entries": (lambda out, read: OpenEntries(out), False),
    "stream_overdraft_alerts": (
        lambda out, read: OverdraftAlerts(out, read(POSTINGS)),
        False,
    ),
}


def inject_failure_after_write(job, stop_at: int):
    """Make the job fail after writing batch `stop_at` but before Spark commits it to the checkpoint."""
    original_flows = job.flows

    def wrap_sink(sink):
        def write_then_fail(batch_df, batch_id):
            sink(batch_df, batch_id)
            if batch_id == stop_at:
                raise RuntimeError("stopped on purpose")

        return write_then_fail

    job.flows = lambda source: {
        name: (df, wrap_sink(sink))
        for name, (df, sink) in original_flows(source).items()
    }
    return job


def feed_and_run(job, *rows):
    landing = job.folder / "landing"
    lines(landing.spark, *rows).write.parquet(landing.path, mode="append")
    job.catch_up(read_parquet_stream(landing, JOURNAL_LINES.schema))
    return job.result()


@pytest.mark.parametrize("name", JOBS)
def test_batch_replay_and_arrival_order_do_not_affect_result(
    spark, awkward_dir, folder, name
):
    make_job, supports_out_of_order = JOBS[name]

    def read_table(table):
        return table.read(spark, awkward_dir)

    source_df = read_table(
        JOURNAL_FILES if name == "stream_journal_files" else JOURNAL_LINES
    )
    source_df = source_df.withColumn(
        "arrival", F.hash(source_df[0]) if supports_out_of_order else source_df[0]
    )
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        backfill(
            inject_failure_after_write(make_job(folder, read_table), stop_at=1),
            source_df,
            "arrival",
            batches=2,
        )
    job = make_job(folder, read_table)
    assert_matches_sql(
        backfill(job, source_df, "arrival", batches=2), name, awkward_dir
    )

    if name == "stream_process_journal":
        assert (
            job.quarantine.read().count()
            == job.quarantine.read().select("line_id").distinct().count()
            > 0
        )
    if name == "stream_journal_files":
        logged_counts = (
            job.result().agg(F.sum("valid_records"), F.sum("invalid_records")).first()
        )
        assert (job.records.read().count(), job.quarantine.read().count()) == tuple(
            logged_counts
        )


def test_failure_between_table_commits_does_not_lose_alerts(spark, folder, monkeypatch):
    job = OverdraftAlerts(folder, books(spark))
    mark_done = Folder.mark_done
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            Folder,
            "mark_done",
            lambda target: 1 / 0 if "/alerts/" in target.path else mark_done(target),
        )
        feed_and_run(job, line(1, "100", -5), line(2, "100", 5))
    alerts = feed_and_run(OverdraftAlerts(folder, books(spark)), line(3, "100", -1))
    assert_same_rows(
        alerts.select("line_id", "balance_after", "alert_no"), [(1, -5, 1), (3, -1, 2)]
    )


def test_running_job_processes_new_files_and_cleans_up_scratch_data(spark, folder):
    job = TypingSessions(folder)
    landing = folder / "landing"
    scratch_before = get_shared_folder(spark).names()
    (query,) = job.start(
        read_parquet_stream(landing, JOURNAL_LINES.schema, files_per_batch=1),
        processingTime="0 seconds",
    )
    try:
        for line_id in (1, 2):
            lines(spark, line(line_id, "100", 5)).write.parquet(
                landing.path, mode="append"
            )
            # The first call can return after a trigger that listed the folder before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert job.result().first().line_count == line_id
    finally:
        query.stop()
    assert get_shared_folder(spark).names() == scratch_before


def test_backfill_rerun_processes_appended_rows_and_rejects_changed_rows(spark, folder):
    def backfill_and_count(*rows):
        return (
            backfill(MonthlyTotals(folder), lines(spark, *rows), "line_id", batches=1)
            .first()
            .line_count
        )

    rows = [line(i, "100", 1) for i in range(6)]
    assert [
        backfill_and_count(*rows[:3]),
        backfill_and_count(*rows),
        backfill_and_count(*rows),
    ] == [3, 6, 6]
    for changed_rows in (
        [*rows[:5], line(5, "100", 2)],
        rows[1:],
        [line(-1, "100", 1), *rows],
    ):
        with pytest.raises(ChangedTableError):
            backfill_and_count(*changed_rows)


def test_pairs_of_skewed_entry_are_spread_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": 16})
    legs = lines(spark, *(line(i, "100", 1 if i % 2 else -1) for i in range(6000)))
    legs = legs.withColumns(
        {"entry_no": lit(7), "amount": col("amount").cast("bigint")}
    )
    pairs = find_new_pairs(legs.limit(0), legs, 10**6)
    stats_df = pairs.groupBy(spark_partition_id()).agg(
        F.count("*"), expr("sum(credit_line_id * debit_line_id)")
    )
    _, counts, sums = zip(*stats_df.collect())
    assert (sum(counts), sum(sums)) == (
        9_000_000,
        sum(range(0, 6000, 2)) * sum(range(1, 6000, 2)),
    )
    assert max(counts) < sum(counts) / 5


def test_pairing_reads_new_legs_twice_and_skips_legs_outside_time_window(
    spark, folder, tmp_path_factory
):
    count, job = 1000, LegPairs(folder)

    def make_legs(start_id, minute):
        return (
            line(i, "100", i % 2 or -1, minute=minute, ledger=i // 2)
            for i in range(start_id, start_id + count)
        )

    feed_and_run(job, *make_legs(0, minute=0))
    tasks = collect_task_metrics(
        spark,
        tmp_path_factory.mktemp("log"),
        lambda: feed_and_run(job, *make_legs(count, minute=62)),
    )
    assert job.result().count() == count
    # The third read is the scan of the incoming lines.
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) < 3.5 * count


def test_legs_pair_within_one_hour_with_duplicates_nulls_and_empty_batches(folder):
    minutes = [-61, -60, 0, 59.5, 60, 60.5, 119.5, 120, 120.5, 180, 240.5]
    legs = [(1, minute, amount) for minute in minutes for amount in (-5, 5)] + [
        (None, 0, -5),
        (None, 1, 5),
    ]
    legs = [(line_id, *leg) for line_id, leg in enumerate(legs)]
    # Synthetic lines that valid input would not contain: duplicate IDs and null ledgers or timestamps.
    legs += legs[4:6]
    null_time_rows = [
        (line_id, 1, None, *line(line_id, "100", amount)[3:])
        for line_id, amount in [(90, -5), (91, 5)]
    ]
    rows = [
        line(line_id, "100", amount, minute=minute, ledger=ledger)
        for line_id, ledger, minute, amount in legs
    ]

    job = LegPairs(folder)
    for batch in (
        rows[::3] + null_time_rows,
        [line(99, "100", "bad")],
        rows[1::3] + rows[2::3],
    ):
        feed_and_run(job, *batch)
    assert_same_rows(
        job.result().select("credit_line_id", "debit_line_id"),
        [
            (credit_id, debit_id)
            for credit_id, credit_ledger, credit_minute, credit_amount in legs
            for debit_id, debit_ledger, debit_minute, debit_amount in legs
            if credit_amount < 0 < debit_amount
            and credit_ledger == debit_ledger
            and abs(credit_minute - debit_minute) <= 60
        ],
    )


def test_legs_stored_without_minute_column_are_still_paired(spark, folder):
    job = LegPairs(folder)
    credit_df = validate_and_number_lines(lines(spark, line(1, "100", -5))).selectExpr(
        "*", "posting_no div 10 AS entry_no"
    )
    VersionedTable(
        job.legs.folder, job.legs.schema.replace(", minute bigint", "")
    ).append(credit_df, version=0)
    feed_and_run(job, line(1, "100", -5))
    assert_same_rows(
        feed_and_run(job, line(2, "500", 5, minute=30)).select(
            "credit_line_id", "debit_line_id"
        ),
        [(1, 2)],
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_balance_sheet",
        "stream_open_entries",
        "stream_typing_sessions",
        "stream_overdraft_alerts",
    ],
)
def test_single_ledger_batch_reads_small_fraction_of_stored_state(
    spark, folder, tmp_path, name
):
    ledger_count = 200_000
    template = lines(spark, line(0, "100", 5)).drop("line_id", "ledger_id").first()
    history = spark.range(ledger_count).withColumns(
        {field: lit(value) for field, value in template.asDict().items()}
    )
    history = history.selectExpr("id AS line_id", "id AS ledger_id", "*").to(
        lines(spark).schema
    )
    postings = validate_and_number_lines(history).withColumn(
        "posting_no", col("posting_no") + 10
    )
    job = JOBS[name][0](folder, lambda _: materialize(postings))
    backfill(job, history, "line_id", batches=1)
    tasks = collect_task_metrics(
        spark,
        tmp_path,
        lambda: feed_and_run(job, line(ledger_count, "100", -20, ledger=77)),
    )
    assert (
        0
        < sum(task["Input Metrics"]["Records Read"] for task in tasks)
        < ledger_count / 4
    )


def test_entry_is_cleared_and_reopened(folder):
    job = OpenEntries(folder)
    columns = ["imbalance", "line_count", "opened_line_id"]
    assert_same_rows(
        feed_and_run(job, line(1, "100", -5)).select(*columns), [(-5, 1, 1)]
    )
    assert feed_and_run(job, line(2, "500", 5)).isEmpty()
    assert_same_rows(
        feed_and_run(job, line(3, "500", 0), line(4, "500", 5)).select(*columns),
        [(5, 4, 4)],
    )


def test_late_line_merges_two_sessions(folder):
    job = TypingSessions(folder)
    assert (
        feed_and_run(
            job, line(1, "100", -5, minute=10), line(2, "500", 5, minute=70)
        ).count()
        == 2
    )
    sessions = feed_and_run(
        job, line(3, "500", "bad", minute=40), line(4, "500", 2, minute=0)
    )
    assert_same_rows(
        sessions.select("line_count", "invalid_lines", "imbalance"), [(4, 1, 2)]
    )


def test_late_arriving_earlier_line_retracts_month_of_superseded_duplicate(
    spark, folder
):
    job = LiveBalanceSheet(folder, books(spark))
    feed_and_run(job, line(9, "100", 5, day="2030-03-01", number="70"))
    balance_sheet = feed_and_run(job, line(1, "100", 8, day="2030-01-01", number="70"))
    assert_same_rows(
        balance_sheet.select("year_month", "total_assets"), [("2030-01", 8)]
    )
