import pytest

from tallybook.books import PostingStore, IncrementalBalanceSheet
from tallybook.operators.statements import running_balances, spell_months
from tests.builders import books, entry, line, lines
from tests.comparing import assert_same_rows


@pytest.fixture
def postings(spark):
    return books(
        spark,
        entry(1, "2030-01-10", ("400", -100), ("100", 100), remarks="Pay 01"),
        entry(2, "2030-04-10", ("100", -30), ("500", 30), remarks="Shop 01"),
    )


@pytest.fixture
def new_lines(spark):
    return lines(
        spark,
        line(1, "100", 100, "Pay 01", "2030-01-10", number="11"),
        line(2, "500", 33, day="2030-04-10", number="21"),
        line(3, "523", 35, day="2030-04-10", number="21"),
        line(4, "100", -7, day="2030-02-01", number="30"),
        line(5, "100", -8, day="2030-02-01", number="30"),
        line(6, "100", "bad", number="40"),
    )


def amounts(store):
    return store.read().select("posting_no", "amount", "line_id")


def test_merge_inserts_new_posting_numbers_once(folder, postings, new_lines):
    for _ in range(2):
        store = PostingStore(folder, postings)
        store.merge(new_lines)
        assert_same_rows(
            amounts(store),
            [
                (10, -100, None),
                (11, 100, None),
                (20, -30, None),
                (21, 30, None),
                (30, -7, 4),
            ],
        )


def test_correct_upserts_postings_idempotently(folder, postings, new_lines):
    store = PostingStore(folder, postings)
    expected = [
        (10, -100, None),
        (11, 100, None),
        (20, -30, None),
        (21, 35, 3),
        (30, -8, 5),
    ]
    actions_df = store.correct(new_lines).select("posting_no", "action", "old_amount")
    assert_same_rows(
        actions_df,
        [(11, "unchanged", 100), (21, "updated", 30), (30, "inserted", None)],
    )
    assert_same_rows(amounts(store), expected)
    assert {row.action for row in store.correct(new_lines).collect()} == {"unchanged"}
    assert_same_rows(amounts(store), expected)


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    folder, postings, new_lines
):
    store = PostingStore(folder / "books", postings)
    store.merge(new_lines)
    sheet = IncrementalBalanceSheet(folder / "sheet", postings)
    changes_df = spell_months(sheet.refresh(new_lines)).select(
        "year_month", "status", "total_assets", "assets_change"
    )
    assert_same_rows(
        changes_df, [("2030-02", "new", 93, None), ("2030-04", "restated", 63, -7)]
    )
    assert (
        IncrementalBalanceSheet(folder / "sheet", postings).refresh(new_lines).isEmpty()
    )
    assert_same_rows(sheet.read(), running_balances(store.read()))


def test_refresh_recovers_from_failure_after_lines_are_recorded(
    folder, postings, new_lines, monkeypatch
):
    failing_sheet = IncrementalBalanceSheet(folder, postings)
    monkeypatch.setattr(failing_sheet.months, "upsert", lambda *_, **__: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        failing_sheet.refresh(new_lines)
    assert_same_rows(failing_sheet.read(), running_balances(postings))
    assert_same_rows(
        IncrementalBalanceSheet(folder, postings)
        .refresh(new_lines)
        .select("total_assets"),
        [(93,), (63,)],
    )
