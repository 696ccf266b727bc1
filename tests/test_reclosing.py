"""Tests that the stored closed journal stays in sync with the postings across corrections, late lines and restarts."""

import random
from datetime import date

import pytest

from tallybook.books import ClosedJournalStore, PostingStore
from tests.builders import (
    books,
    entry,
    get_file_mtimes,
    line,
    lines,
    collect_task_metrics,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def postings(spark):
    postings_df = books(
        spark,
        entry(1, "2030-01-10", ("400", -100), ("100", 100), remarks="Pay 01"),
        entry(2, "2030-04-10", ("100", -30), ("500", 30), remarks="Shop 01"),
        entry(3, "2030-06-10", ("100", 5), remarks="Shop 01"),
        entry(1, "2030-01-10", ("100", 9), ledger=2),
    )
    return postings_df.fillna("As booked", "subject")


@pytest.fixture
def late_lines(spark):
    return lines(
        spark,
        line(1, "100", 101, "Pay 01", "2030-01-10", number="11"),
        line(2, "100", 120, "Pay 01", "2030-01-10", number="11"),
        line(3, "100", 50, day="2030-04-20"),
        line(4, "100", 60, day="2030-04-20"),
        line(5, "300", 5, "Brought forward 99", "2030-07-01"),
        line(6, "500", 30, day="2030-04-10", number="21"),
        line(7, "100", "bad"),
    )


def assert_matches_full_close(store):
    assert_same_rows(
        store.closed.read(), store.rules.closed(store.books.read().drop("line_id"))
    )


def test_late_lines_update_delete_and_replace_carryover_rows_idempotently(
    folder, tmp_path, postings, late_lines
):
    store = ClosedJournalStore(folder, postings)
    assert_same_rows(
        store.reclose(late_lines).select(
            "posting_no", "action", "amount", "is_carryover", "old_amount"
        ),
        [
            (11, "updated", 120, False, 100),
            (20300201991, "updated", 120, True, 100),
            (20300420011, "inserted", 50, False, None),
            (20300501990, "deleted", -30, True, -30),
            (20300501991, "inserted", 20, True, None),
            (20300701991, "updated", 5, False, 5),
            (20300801991, "inserted", 0, True, None),
        ],
    )
    assert_matches_full_close(store)
    mtimes_before = get_file_mtimes(tmp_path)
    assert ClosedJournalStore(folder, postings).reclose(late_lines).isEmpty()
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_closed_journal_catches_up_from_several_versions_behind(
    spark, folder, postings
):
    store = ClosedJournalStore(folder, postings)
    for code in ("523", "500"):
        store.books.amend(
            lines(spark, line(1, code, 30, day="2030-04-10", number="21"))
        )
    assert store.reclose(lines(spark)).isEmpty()
    assert store.closed.read().filter("posting_no = 21").first().subject is None
    assert_matches_full_close(store)


def test_reclose_matches_correct_merge_and_full_close_on_random_lines(
    spark, folder, postings
):
    rng = random.Random(3)

    def make_random_line(line_id):
        number = rng.choice([None, None, "", "11", "30", "20300201991", "20300301990"])
        fields = (
            rng.choice(["100", "101", "200", "500"]),
            rng.randint(-50, 50),
            rng.choice(["Tea 01", "x99"]),
        )
        return line(
            line_id,
            *fields,
            f"2030-0{rng.randint(1, 4)}-01",
            number,
            ledger=rng.choice([1, 3]),
        )

    store = ClosedJournalStore(folder / "together", postings)
    reference = PostingStore(folder / "stepwise", postings)
    for start_id in (-15, 15):
        lines_df = lines(spark, *map(make_random_line, range(start_id, start_id + 30)))
        store.reclose(lines_df)
        reference.correct(lines_df)
        reference.merge(lines_df)
    assert_same_rows(store.books.read(), reference.read())
    assert_matches_full_close(store)


def test_text_of_unchanged_postings_is_not_shuffled(
    spark, folder, configure, tmp_path_factory
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng, count, length = random.Random(0), 2000, 1000
    entries = (
        entry(i, "2030-01-10", ("100", 1), remarks=rng.randbytes(length // 2).hex())
        for i in range(count)
    )
    store = ClosedJournalStore(folder, books(spark, *entries))
    lines_df = lines(spark, line(1, "100", 7, number="10"), line(2, "100", 3))
    tasks = collect_task_metrics(
        spark, tmp_path_factory.mktemp("log"), lambda: store.reclose(lines_df)
    )
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks)
        < count * length / 10
    )
    assert_matches_full_close(store)


def test_unchanged_postings_are_scanned_at_most_four_times(
    spark, folder, tmp_path_factory
):
    count = 2000
    store = ClosedJournalStore(
        folder,
        books(spark, *(entry(i, "2030-01-10", ("100", 1)) for i in range(count))),
    )
    lines_df = lines(spark, line(1, "100", 7, number="10"), line(2, "100", 3))
    tasks = collect_task_metrics(
        spark, tmp_path_factory.mktemp("log"), lambda: store.reclose(lines_df).collect()
    )
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) < 4.5 * count
    assert_matches_full_close(store)


def test_rows_replaced_by_corrections_are_not_broadcast(
    spark, folder, tmp_path_factory
):
    rng, count, length = random.Random(0), 200, 1000
    entries = (
        entry(i, "2030-01-10", ("100", 1), remarks=rng.randbytes(length // 2).hex())
        for i in range(count)
    )
    store = PostingStore(folder, books(spark, *entries))
    lines_df = lines(
        spark, *(line(i, "100", 7, number=str(10 * i)) for i in range(count))
    )
    tasks = collect_task_metrics(
        spark, tmp_path_factory.mktemp("log"), lambda: store.amend(lines_df)
    )
    # The old text is shuffled twice: once for the lookup and once for the join with its correction.
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks)
        > 1.5 * count * length
    )
    assert store.read().filter("amount = 7").count() == count


def test_carryover_is_removed_when_account_and_month_have_no_postings_left(
    spark, folder
):
    initial_df = books(
        spark,
        entry(1, "2030-01-10", ("101", 4), ("101", -4)),
        entry(2, "2030-02-10", ("100", -5)),
    )
    store = ClosedJournalStore(folder, initial_df)
    store.reclose(lines(spark, line(1, "500", -5, day="2030-01-10", number="20")))
    assert_same_rows(
        store.closed.read()
        .filter("is_carryover")
        .select("posting_no", "subject_code", "amount"),
        [(20300201991, "101", 0)],
    )
    assert_matches_full_close(store)


@pytest.mark.parametrize("is_behind", [False, True])
def test_duplicate_keys_and_nulls_give_same_changes_in_immediate_and_deferred_reclose(
    spark, folder, is_behind
):
    day = date(2030, 1, 10)
    # Synthetic rows with duplicate keys and nulls, which valid postings would not contain.
    initial_rows = [
        (1, 10, day, "100", 5, "Shop 01"),
        (1, 10, day, "100", 7, "Shop 01"),
        (1, 20, day, "100", None),
        (1, 30, day, None, 2),
        (1, None, day, "100", 100),
        (None, 10, day, "100", 9),
        (2, 10, None, "100", 1),
    ]
    lines_df = lines(
        spark,
        line(1, "100", 7, day="2030-01-10", number="10"),
        line(2, "100", 20, None, "2030-01-10", number="20"),
        line(3, "100", 300, day="2030-01-10", number="30"),
        line(4, "100", 8, number="10", ledger=None),
        line(5, "100", 6, number="20300201991", ledger=None),
        line(6, "100", 1, number="10", ledger=2),
    )
    store = ClosedJournalStore(folder, books(spark, initial_rows))
    if is_behind:
        store.books.amend(lines_df)
    changes_df = store.reclose(lines(spark) if is_behind else lines_df)
    assert_same_rows(
        changes_df.select("ledger_id", "posting_no", "action", "amount", "old_amount"),
        [
            (1, 10, "updated", 7, 5),
            (1, 20, "updated", 20, None),
            (1, 30, "updated", 300, 2),
            (1, 20300201991, "updated", 427, 112),
            (2, 10, "updated", 1, 1),
            (2, None, "deleted", 1, 1),
            (2, 20300201991, "inserted", 1, None),
            (None, 10, "inserted", 8, None),
            (None, 20300201991, "inserted", 6, None),
        ],
    )
