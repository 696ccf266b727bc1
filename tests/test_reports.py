"""Boundary-value tests for reports and audit checks, using datasets small enough to verify by hand."""

from datetime import date

from tallybook.operators import (
    audit,
    balances,
    charts,
    flows,
    reports,
    settlements,
    spending,
)
from tests.builders import books, entry, make_sample_chart
from tests.comparing import assert_same_rows


def test_cash_flow_is_classified_by_offsetting_legs(spark):
    postings = books(
        spark,
        entry(1, "2030-01-01", ("400", -900), ("101", 900)),
        entry(2, "2030-01-02", ("101", -200), ("100", 200)),
        entry(3, "2030-01-03", ("101", -300), ("121", 250), ("500", 50)),
        entry(4, "2030-01-04", ("200", -70), ("500", 70)),
        entry(5, "2030-02-01", ("101", -70), ("200", 60)),
    )
    assert_same_rows(
        reports.cash_flow_statement(postings).drop("ledger_id", "month"),
        [(850, -250, 0, 0, 600, 600), (0, 0, -60, -10, -70, 530)],
    )


def test_average_of_large_balance_does_not_overflow(spark):
    postings = books(spark, entry(1, "2030-01-01", ("100", 4 * 10**17)))
    assert_same_rows(
        balances.average_daily_balances(postings).select("average_balance"), [(4e17,)]
    )


def test_daily_balances_include_days_before_account_opens(spark):
    postings = books(
        spark, entry(1, "2030-04-21", ("100", 90)), entry(2, "2030-05-02", ("500", 1))
    )
    assert_same_rows(
        balances.average_daily_balances(postings).drop("ledger_id", "subject_code"),
        [(date(2030, 4, 1), 30.0, 0, 90), (date(2030, 5, 1), 90.0, 90, 90)],
    )


def test_zero_balance_ends_overdraft(spark):
    rows = [
        (1, "100", -5),
        (3, "100", -4),
        (6, "100", 9),
        (7, "100", -1),
        (9, "500", 1),
    ]
    postings = books(
        spark,
        *(entry(day, f"2030-01-0{day}", (code, amount)) for day, code, amount in rows),
    )
    assert_same_rows(
        balances.overdrawn_periods(postings).drop("ledger_id", "subject_code"),
        [
            (date(2030, 1, 1), date(2030, 1, 5), 5, -9, False),
            (date(2030, 1, 7), date(2030, 1, 9), 3, -1, True),
        ],
    )


def test_settlements_apply_fifo_regardless_of_settlement_date(spark):
    rows = [
        ("2029-12-01", 25),
        ("2030-01-01", -20),
        ("2030-01-30", -20),
        ("2030-01-31", -20),
        ("2030-03-02", 0),
    ]
    postings = books(
        spark, *(entry(i, day, ("200", amount)) for i, (day, amount) in enumerate(rows))
    )
    open_items = settlements.open_items(postings).select(
        "posting_no", "open_amount", "age_band"
    )
    assert_same_rows(open_items, [(20, 15, "31-60"), (30, 20, "0-30")])


def test_account_is_dormant_after_more_than_180_days(spark):
    postings = books(
        spark,
        entry(1, "2030-01-01", ("100", 7)),
        entry(2, "2030-01-02", ("101", 0)),
        entry(3, "2030-07-01", ("999", 1)),
    )
    names_df = charts.account_names(
        charts.parse_latest_charts(make_sample_chart(spark))
    )
    dormant_df = charts.find_dormant_accounts(names_df, postings).filter(
        "subject_code LIKE '1%'"
    )
    assert_same_rows(
        dormant_df.select("subject_code", "status", "idle_days", "balance"),
        [("100", "dormant", 181, 7), ("102", "never_used", None, 0)],
    )


def test_split_entry_allocates_each_credit_pro_rata_across_debits(spark):
    postings = books(
        spark,
        entry(
            1,
            "2030-01-01",
            ("100", -60),
            ("200", -30),
            ("500", 20),
            ("500", 20),
            ("523", 80),
        ),
    )
    assert_same_rows(
        flows.account_flows(postings).drop("ledger_id"),
        [
            ("100", "500", 20.0, 1),
            ("100", "523", 40.0, 1),
            ("200", "500", 10.0, 1),
            ("200", "523", 20.0, 1),
        ],
    )


def test_refund_matching_prefers_equal_amount_over_more_recent_purchase(spark):
    rows = [
        ("2030-01-01", 40),
        ("2030-02-01", 90),
        ("2030-02-01", 50),
        ("2030-02-20", 10),
        ("2030-03-02", -40),
        ("2030-03-03", -40),
        ("2030-03-03", -91),
    ]
    postings = books(
        spark,
        *(
            entry(i, day, ("500", amount), remarks=f"Shop 0{i}")
            for i, (day, amount) in enumerate(rows)
        ),
    )
    matches = spending.match_refunds(postings).select(
        "posting_no", "purchase_no", "days_later"
    )
    assert_same_rows(matches, [(40, 0, 60), (50, 20, 30), (60, None, None)])


def test_unbalanced_entries_are_classified_by_cause(spark):
    amounts = [[5], [5, 5], [-12, 120], [-45, 54], [-10, 11], [-7, 7]]
    entries = (
        entry(i, "2030-01-01", *(("500", leg) for leg in legs))
        for i, legs in enumerate(amounts)
    )
    postings = books(spark, *entries)
    causes = ["lone_leg", "same_sign", "extra_zero", "swapped_digits", "other"]
    assert_same_rows(
        audit.unbalanced_causes(postings).select("entry_no", "cause"), enumerate(causes)
    )


def test_entry_number_gaps_ignore_standing_entries(spark):
    suffixes = ["03", "04", "04", "07", "99", " 9"]
    postings = books(
        spark,
        *(
            entry(i, "2030-01-01", ("500", 1), remarks=suffix)
            for i, suffix in enumerate(suffixes)
        ),
    )
    assert_same_rows(
        audit.find_entry_number_gaps(postings).select("gap_start", "gap_end"),
        [(1, 2), (5, 6)],
    )


def test_outlier_score_must_strictly_exceed_threshold(spark, tiny_slices):
    amounts = [9, 9, 9, 10, 10, 10, 11, 11, 20, 21]
    postings = books(
        spark,
        *(entry(i, "2030-01-01", ("500", amount)) for i, amount in enumerate(amounts)),
    )
    assert_same_rows(
        audit.amount_outliers(postings), [(1, 90, "500", 21, 10.0, 1.0, 11.0)]
    )


def test_monetary_unit_sampling_accumulates_across_ledgers(spark, tiny_slices):
    amounts = [99_999, 1, 249_999, 500_001]
    postings = books(
        spark,
        *(
            entry(1, "2030-01-01", ("500", amount), ledger=i)
            for i, amount in enumerate(amounts)
        ),
    )
    assert_same_rows(
        audit.monetary_unit_sample(postings).select("ledger_id", "hits"),
        [(1, 1), (3, 3)],
    )
