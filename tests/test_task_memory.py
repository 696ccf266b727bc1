"""Tests that data which grows with the input is partitioned across tasks and never held entirely by one process."""

import csv
import json
from pathlib import Path

import pytest

from tallybook.operators.rows import ROWS_PER_TASK_CONF
from tallybook.plans import accounts, insights, journals, live
from tests.builders import (
    START,
    entry,
    read_exported_lines,
    line,
    collect_task_metrics,
    write_tables,
)

LEDGERS, CODES = 40, 900
NUM_ENTRIES = 5000
LINE_COUNTS_BY_LEDGER = {1: 40_000, **dict.fromkeys(range(2, 22), 1000)}


@pytest.fixture
def tasks_of(spark, tmp_path_factory):
    def run(job, data_dir: str) -> list[dict]:
        return collect_task_metrics(
            spark,
            tmp_path_factory.mktemp("log"),
            lambda: job(spark, data_dir).collect(),
        )

    return run


@pytest.fixture
def many_names(tmp_path):
    """Write identical charts of accounts, so that the account names compress to almost nothing on disk."""
    chart = json.dumps(
        {f"Account {code}": {"id": str(code)} for code in range(100, 100 + CODES)}
    )
    return write_tables(
        tmp_path,
        chart_files=[(ledger, ledger, START, chart) for ledger in range(LEDGERS)],
        postings=entry(1, "2030-01-05", ("100", 5)),
        journal_lines=[line(1, "100", 5)],
    )


@pytest.fixture
def many_entries(tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    entries = (
        entry(i, "2030-01-05", ("400", -5), ("500", 5)) for i in range(NUM_ENTRIES)
    )
    return write_tables(
        tmp_path, postings=[posting for legs in entries for posting in legs]
    )


@pytest.fixture
def long_journal(tmp_path, configure):
    """Write enough journal lines for six tasks, skewed towards one ledger and in descending key order."""
    configure({ROWS_PER_TASK_CONF: 10_000})
    indexed_keys = enumerate(reversed(make_journal_keys()))
    return write_tables(
        tmp_path,
        chart_files=[(1, 1, START, "{}")],
        journal_lines=[
            line(i, "100", 5, number=str(number), ledger=ledger)
            for i, (ledger, number) in indexed_keys
        ],
    )


def make_journal_keys() -> list[tuple[int, int]]:
    return [
        (ledger, number)
        for ledger, count in LINE_COUNTS_BY_LEDGER.items()
        for number in range(1, count + 1)
    ]


def read_exported_keys(folder: Path) -> list[tuple[int, int]]:
    return [
        (int(record["LedgerId"]), int(record["ID"]))
        for record in csv.DictReader(read_exported_lines(folder))
    ]


def max_part_line_count(folder: Path) -> int:
    return max(part.read_bytes().count(b"\n") for part in folder.glob("part-*"))


def count_shuffled_rows(tasks: list[dict]) -> int:
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def max_memory_pages(spark, tasks: list[dict]) -> float:
    """Return the peak execution memory, in pages, among tasks that read many shuffle records.

    Each sort and each hash table allocates at least one page.
    """
    large_tasks = (
        task
        for task in tasks
        if task["Shuffle Read Metrics"]["Total Records Read"] > NUM_ENTRIES / 10
    )
    return (
        max(task["Peak Execution Memory"] for task in large_tasks)
        / spark._jsc.sc().env().memoryManager().pageSizeBytes()
    )


def test_stale_account_names_does_not_broadcast_names(tasks_of, many_names):
    assert (
        count_shuffled_rows(tasks_of(accounts.stale_account_names, many_names))
        >= LEDGERS * CODES
    )


def test_stream_process_journal_does_not_broadcast_names(tasks_of, many_names):
    assert (
        count_shuffled_rows(tasks_of(live.stream_process_journal, many_names))
        >= LEDGERS * CODES
    )


def test_account_flows_memory_is_limited_to_one_sort_and_one_hash_aggregate(
    spark, tasks_of, many_entries
):
    assert max_memory_pages(spark, tasks_of(insights.account_flows, many_entries)) < 3


def test_funding_sources_buffers_entries_in_only_one_sort(
    spark, tasks_of, many_entries
):
    assert (
        max_memory_pages(
            spark, tasks_of(insights.expense_funding_sources, many_entries)
        )
        < 3
    )


def test_process_journal_does_not_broadcast_names(tasks_of, many_names):
    assert (
        count_shuffled_rows(tasks_of(journals.process_journal, many_names))
        >= LEDGERS * CODES
    )


def test_process_journal_keep_legs_does_not_broadcast_names(tasks_of, many_names):
    assert (
        count_shuffled_rows(tasks_of(journals.process_journal_keep_legs, many_names))
        >= LEDGERS * CODES
    )


def test_funding_sources_keeps_partition_size_bounded(
    spark, configure, many_entries, tmp_path_factory
):
    configure({ROWS_PER_TASK_CONF: 1000})
    result_rows = []
    tasks = collect_task_metrics(
        spark,
        tmp_path_factory.mktemp("log"),
        lambda: result_rows.extend(
            insights.expense_funding_sources(spark, many_entries).collect()
        ),
    )
    assert result_rows == [(1, "500", "400", 5.0 * NUM_ENTRIES)]
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks) < 1500
    )


def test_journal_numbering_keeps_partition_size_bounded(spark, long_journal, tmp_path):
    numbered_df = journals.process_journal(spark, long_journal, str(tmp_path / "out"))
    assert numbered_df.filter("row_no = posting_no").count() == len(make_journal_keys())
    assert read_exported_keys(tmp_path / "out" / "processed") == make_journal_keys()
    assert max_part_line_count(tmp_path / "out" / "processed") < 30_000


def test_all_legs_export_keeps_partition_size_bounded(spark, long_journal, tmp_path):
    journals.process_journal_keep_legs(spark, long_journal, str(tmp_path / "out"))
    assert read_exported_keys(tmp_path / "out" / "processed") == make_journal_keys()
    assert max_part_line_count(tmp_path / "out" / "processed") < 15_000
