"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from tallybook.plans import (
    accounts,
    checks,
    insights,
    journals,
    reporting,
    scans,
    sheets,
)


@pytest.fixture
def plan_of(spark, small_dir, configure, capsys):
    # Simulate large tables: force many input splits and disable automatic broadcast joins.
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.files.maxPartitionBytes": "1k",
        }
    )

    def explain(job) -> str:
        job(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", [sheets.running_balances, sheets.month_account_grid])
def test_sheet_jobs_prune_unused_columns(plan_of, job):
    scanned_columns = set(
        re.findall(
            r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan_of(job)))
        )
    )
    assert scanned_columns == {"ledger_id", "posting_date", "subject_code", "amount"}


@pytest.mark.parametrize(
    "job",
    [insights.recurring_payments, checks.audit_sample, insights.approx_frequent_payees],
)
def test_account_class_and_sign_filters_are_pushed_down(plan_of, job):
    pushed_filters = re.search(r"PushedFilters: (.*)", plan_of(job))[1]
    assert (
        "StringStartsWith(subject_code,5)" in pushed_filters
        and "GreaterThan(amount,0)" in pushed_filters
    )


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (scans.journal_scan, 0),
        (scans.summary_scan, 0),
        (journals.assign_ids, 0),
        (journals.dedup_keep_first, 1),
        (accounts.account_lookup, 1),
        (sheets.running_balances, 2),
        (reporting.income_statement, 2),
    ],
)
def test_shuffle_count(plan_of, job, shuffles):
    assert len(re.findall(r"^\(\d+\) Exchange", plan_of(job), re.MULTILINE)) == shuffles


@pytest.mark.parametrize(
    "job",
    [
        accounts.attach_subject,
        accounts.attach_category,
        accounts.stale_account_names,
        reporting.trial_balance,
        reporting.open_item_ageing,
        insights.account_flows,
    ],
)
def test_jobs_use_equi_joins_without_forced_broadcasts_or_python_udfs(plan_of, job):
    assert not re.search("Broadcast|Cartesian|NestedLoop|Python", plan_of(job))


def test_small_uploads_table_is_parsed_at_default_parallelism(spark, small_dir):
    assert (
        scans.journal_scan(spark, small_dir).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_chart_is_parsed_once(plan_of):
    assert plan_of(accounts.account_lookup).count("regexp_replace(") == 1
