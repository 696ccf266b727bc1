"""End-to-end job tests on small synthetic edge cases, with hand-computed expected results."""

import json
from datetime import date, timedelta
from itertools import count

import pytest

from tallybook.cli import available_jobs
from tests.builders import START, entry, read_exported_lines, line, write_tables
from tests.comparing import assert_same_rows

JOBS = available_jobs()
MINUTES_PER_DAY = 24 * 60
NESTED_CHART = json.dumps(
    {
        "Notes": "no category",
        "Living": {"500": {"name": "Food"}, "510": {"label": "no name"}},
        "Leisure": {"500": {"name": "Dining"}, "510": {"name": "Trips"}},
    }
)
SCHEME_TABLES = {
    "ledgers": [(1, None, 7), (2, None, 8)],
    "category_files": [(7, NESTED_CHART), (8, NESTED_CHART[:-1])],
}


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables and collect the named columns. Jobs that export write to ``out``."""
    run_ids = count()

    def run_job(name, columns="*", out=None, **tables):
        options = {"out_dir": str(out)} if out else {}
        result = JOBS[name](
            spark,
            write_tables(tmp_path / f"tables{next(run_ids)}", **tables),
            **options,
        )
        return result.select(*columns.split()).collect()

    return run_job


def files(*texts, ledger=1, first_id=0):
    return [
        (file_id, ledger, START + timedelta(days=file_id), text)
        for file_id, text in enumerate(texts, first_id)
    ]


def booked(*rows, ledger=1):
    """Build a single-leg entry per (date, code, amount[, remarks]) row, with posting numbers 0, 10, 20 and so on."""
    return [
        (ledger, 10 * i, date.fromisoformat(day), *values)
        for i, (day, *values) in enumerate(rows)
    ]


def chart(**codes):
    return json.dumps({name: {"id": code} for name, code in codes.items()})


def test_saved_pivot_totals_use_file_order_and_narrow_prefixes(run):
    pivot = "YearMonth,100,101,200,400,500\n2030-02,5,99,-2,-7,1\nSum,9,9,9,9,9\n2030-01,n/a,99,,-1.0\n2030-02,1"
    assert_same_rows(
        run("sheet_from_saved_pivot", pivot_files=files(pivot, "YearMonth\n2030-01")),
        [
            (0, 1, 1, "2030-02", 5, -2, -7, 1, -8, 7),
            (0, 3, 1, "2030-01", 5, -2, -8, 1, -9, 7),
            (0, 4, 1, "2030-02", 6, -2, -8, 1, -9, 8),
            (1, 1, 1, "2030-01", 0, 0, 0, 0, 0, 0),
        ],
    )


def test_parses_and_unpivots_saved_sheet_cells(run):
    sheet = "YearMonth,100,NetIncome\r\n\r\n2030-13,1,1\r\n2030-01,-3.0, 4,5\r\n2030-02,1234567890123456"
    sheets = files(sheet, None, "")
    assert_same_rows(
        run("summary_scan", "row_no column_no column_name amount", sheet_files=sheets),
        [
            (2, 1, "100", -3),
            (2, 2, "NetIncome", None),
            (3, 1, "100", None),
            (3, 2, "NetIncome", None),
        ],
    )
    actual = run(
        "unpivot_summary", "year_month subject_code amount", sheet_files=sheets
    )
    assert_same_rows(actual, [("2030-01", "100", -3), ("2030-02", "100", None)])


def test_saved_sheet_audit_identifies_matching_prefix_rule(run):
    totals = [(3, 7), (1, 5), (3, "")]
    sheets = files(
        *(
            f"YearMonth,TotalAssets,100,101\n2030-02,{a},1,2\n2030-01,{b},4,"
            for a, b in totals
        ),
        "YearMonth",
    )
    assert_same_rows(
        run("saved_sheet_audit", sheet_files=sheets),
        [
            (0, 1, 2, 0, 2, "broad"),
            (1, 1, 2, 2, 0, "narrow"),
            (2, 1, 2, 1, 2, "neither"),
        ],
    )


def test_projected_journal_scan_aggregates_from_date_code_and_amount(run):
    text = "Amount,ID,SubjectCode,Date\n5,junk,500,2030-1-5\n5,,500,2030-01-31\n"
    text += "x,,5a,2030-01-05\n9,,,2030-01-05\n9,,500,2030"
    actual = run(
        "journal_scan_projected",
        "year_month subject_code record_count amount",
        journal_files=files(text),
    )
    assert_same_rows(actual, [("2030-01", "500", 2, 10), ("2030-01", "5a", 1, 0)])


def test_code_maps_to_first_category_that_names_it(run):
    assert_same_rows(
        run("chart_scan_nested", **SCHEME_TABLES),
        [
            (7, 2, "500", "Living", "Food", True),
            (7, 3, "500", "Leisure", "Dining", False),
            (7, 3, "510", "Leisure", "Trips", True),
        ],
    )
    postings = booked(("2030-01-01", "510", 1), ("2030-01-01", "100", 1))
    actual = run(
        "attach_category",
        "subject_code category subject",
        postings=postings,
        **SCHEME_TABLES,
    )
    assert_same_rows(actual, [("510", "Leisure", "Trips"), ("100", "", "")])


def test_categorizes_every_line_and_overwrites_export_on_rerun(run, tmp_path):
    raw = [line(1, "500", "bad"), line(2, "500 ", 1), line(3, None, 1)]
    raw += [line(4, "500", 1, ledger=2), line(5, "500", 1, ledger=3)]
    actual = run(
        "categorize_journal",
        "line_id category subject",
        tmp_path,
        journal_lines=raw,
        **SCHEME_TABLES,
    )
    assert_same_rows(
        actual, [(1, "Living", "Food"), *((line_id, "", "") for line_id in range(2, 6))]
    )
    run("categorize_journal", out=tmp_path, journal_lines=raw[:1], **SCHEME_TABLES)
    assert read_exported_lines(tmp_path / "categorized") == [
        "LineId,LedgerId,EnteredAt,Date,ID,SubjectCode,Amount,Remarks,Category,Subject",
        "1,1,2030-01-01T00:00:00.000000Z,2030-01-05,,500,bad,Shop 01,Living,Food",
    ]


def test_monthly_pivot_has_per_ledger_columns_and_overwrites_on_rerun(
    spark, run, tmp_path
):
    first_ledger = booked(
        ("2030-03-01", "900", 4), ("2030-01-01", "100", -1), ("2030-01-31", "100", -2)
    )
    second_ledger = booked(("2030-02-01", "500", 0), ledger=2)
    first_ledger_lines = [
        (1, 0, "YearMonth,100,900"),
        (1, 1, "2030-01,-3,0"),
        (1, 2, "2030-03,0,4"),
    ]
    actual = run("monthly_pivot", out=tmp_path, postings=first_ledger + second_ledger)
    assert_same_rows(
        actual, [*first_ledger_lines, (2, 0, "YearMonth,500"), (2, 1, "2030-02,0")]
    )
    run("monthly_pivot", out=tmp_path, postings=first_ledger)
    assert spark.read.parquet(str(tmp_path / "pivots")).collect() == first_ledger_lines


@pytest.mark.parametrize(("job", "export"), [("process_journal", "processed")])
def test_export_is_sorted_by_row_number_across_part_files(
    run, tmp_path, configure, tiny_slices, job, export
):
    configure(
        {
            "spark.sql.shuffle.partitions": 6,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    keys = [
        (ledger, i * 37 % size)
        for ledger, size in ((2, 100), (1, 2), (3, 10))
        for i in range(size)
    ]
    postings = [(ledger, number, date(2030, 1, 1), "500", 1) for ledger, number in keys]
    raw = [
        line(i, "500", 1, number=str(number), ledger=ledger)
        for i, (ledger, number) in enumerate(keys)
    ]
    actual = run(
        job,
        "ledger_id posting_no row_no",
        tmp_path,
        postings=postings,
        journal_lines=raw,
    )
    assert_same_rows(actual, [(ledger, number, number + 1) for ledger, number in keys])
    assert [
        tuple(map(int, text.split(",")[:2]))
        for text in read_exported_lines(tmp_path / export)[1:]
    ] == sorted(keys)
    assert len(list((tmp_path / export).glob("part-*"))) > 3


def test_account_classification_and_monthly_class_totals(run):
    january = [("100", 9), ("100", 0), ("201", -4), ("400", -7), ("500", 2), ("300", 1)]
    postings = booked(
        *(("2030-01-31", *leg) for leg in january),
        ("2030-02-01", "600", 3),
        ("2030-02-01", "999", 5),
    )
    assert_same_rows(
        run("classify_accounts", postings=postings),
        [
            (1, "100", "asset", "asset", True, 2, 9),
            (1, "201", "liability", None, True, 1, -4),
            (1, "300", "equity", None, False, 1, 1),
            (1, "400", "income", "income", False, 1, -7),
            (1, "500", "expense", "expense", False, 1, 2),
            (1, "600", "profit_and_loss", None, False, 1, 3),
            (1, "999", "other", None, False, 1, 5),
        ],
    )
    expected = [
        (1, "2030-01", 9, -4, -7, 2, -9, 13, 1),
        (1, "2030-02", 0, 0, 0, 0, 0, 0, 8),
    ]
    assert_same_rows(run("class_totals", postings=postings), expected)


def test_month_slice_includes_later_accounts_and_excludes_inactive_ledgers(run):
    postings = booked(
        ("2023-06-15", "100", 5), ("2024-06-30", "100", -2), ("2024-07-01", "500", 9)
    )
    postings += booked(("2024-05-31", "100", 1), ledger=2)
    expected = [(1, "100", "2024-06", -2, 1, 3), (1, "500", "2024-06", 0, 0, 0)]
    assert_same_rows(run("month_slice", postings=postings), expected)


def test_reports_unknown_account_causes_and_chart_validation_status(run):
    charts = files(chart(Food="500"), chart(Food=500, Cash="100", Purse="100"))
    charts += files("{}", "[]", None, ledger=2, first_id=2)
    raw = [
        line(0, "100", 1),
        line(4, "500", "bad"),
        *(line(ledger, "500", 1, ledger=ledger) for ledger in (1, 2, 3)),
    ]
    actual = run(
        "unknown_accounts", "line_id cause", journal_lines=raw, chart_files=charts
    )
    assert_same_rows(
        actual, [(1, "unknown_code"), (2, "unreadable_chart"), (3, "no_chart")]
    )
    assert_same_rows(
        run("validate_charts", chart_files=charts),
        [
            (0, 1, "ok", 1, 0, 0, False),
            (1, 1, "faulty", 2, 1, 1, True),
            (2, 2, "empty", 0, 0, 0, False),
            (3, 2, "unreadable", None, None, None, False),
            (4, 2, "missing", None, None, None, True),
        ],
    )


def test_stale_account_names_uses_latest_readable_chart_as_of_posting_date(run):
    names = [("2029-12-31", None), ("2029-12-31", "Food"), ("2030-01-01", "Food")]
    names += [("2030-01-02", "Food"), ("2030-01-03", None)]
    postings = [
        (1, i, date.fromisoformat(day), "500", 1, None, name)
        for i, (day, name) in enumerate(names)
    ]
    charts = files(chart(Food="500"), chart(food="500"), "{")
    actual = run(
        "stale_account_names",
        "posting_no new_subject file_id",
        postings=postings,
        chart_files=charts,
    )
    assert_same_rows(actual, [(1, None, None), (3, "food", 1), (4, "food", 1)])


def test_trial_balance_carries_inactive_accounts_forward_over_missing_year(run):
    postings = booked(
        ("2030-12-31", "500", 9), ("2030-01-01", "500", -2), ("2032-01-01", "100", -7)
    )
    assert_same_rows(
        run("trial_balance", postings=postings),
        [
            (1, 2030, "500", 0, 9, 2, 7, 7),
            (1, 2032, "500", 7, 0, 0, 7, 0),
            (1, 2032, "100", 0, 0, 7, -7, 0),
        ],
    )


def test_general_ledger_orders_by_date_and_reports_contra_account(run):
    postings = entry(1, "2030-01-09", ("100", -5), ("500", 3), ("510", 2), ("500", 0))
    postings += entry(2, "2030-01-01", ("100", 8))
    assert_same_rows(
        run(
            "general_ledger", "posting_no row_no balance contra_code", postings=postings
        ),
        [
            (20, 1, 8, None),
            (10, 2, 3, "split"),
            (11, 1, 3, "100"),
            (12, 1, 2, "100"),
            (13, 2, 3, None),
        ],
    )


def test_income_statement_resets_year_to_date_and_compares_with_prior_year(run):
    postings = booked(
        ("2030-02-01", "400", -10),
        ("2030-03-01", "400", -5),
        ("2031-02-01", "400", -30),
        ("2031-02-01", "490", -10),
        ("2031-02-01", "500", 4),
        ("2031-02-02", "500", -4),
    )
    columns = "year_month subject_code amount year_to_date prior_year section_share"
    assert_same_rows(
        run("income_statement", columns, postings=postings),
        [
            ("2030-02", "400", 10, 10, None, 1.0),
            ("2030-03", "400", 5, 15, None, 1.0),
            ("2031-02", "400", 30, 30, 10, 0.75),
            ("2031-02", "490", 10, 10, None, 0.25),
            ("2031-02", "500", 0, 0, None, None),
        ],
    )


def test_rollup_distinguishes_empty_category_from_subtotal(run):
    postings = booked(
        ("2030-01-01", "500", 9), ("2030-01-01", "599", -2), ("2030-01-01", "100", 50)
    )
    columns = "level ledger_id category subject_code amount posting_count"
    assert_same_rows(
        run("category_rollup", columns, postings=postings, **SCHEME_TABLES),
        [
            ("account", 1, "Living", "500", 9, 1),
            ("account", 1, "", "599", -2, 1),
            ("category", 1, "Living", None, 9, 1),
            ("category", 1, "", None, -2, 1),
            ("ledger", 1, None, None, 7, 2),
            ("all", None, None, None, 7, 2),
        ],
    )


def test_net_worth_forward_fills_inactive_months(run):
    legs = [("100", 9), ("200", -4), ("400", -7), ("500", 2)]
    postings = booked(*(("2030-12-31", *leg) for leg in legs), ("2031-02-01", "600", 1))
    months = [("2030-12", False), ("2031-01", True), ("2031-02", False)]
    expected = [(1, month, 9, 4, 7, 2, 5, 5, is_idle) for month, is_idle in months]
    assert_same_rows(run("net_worth_by_month", postings=postings), expected)


def test_top_five_payee_shares_are_relative_to_all_payees(run):
    payments = [
        (" Zed 01", 30),
        ("ZED02", 20),
        ("gone 01", 9),
        ("gone 02", -9),
        ("07", 99),
    ]
    payments += [(name, 10) for name in "edcba"]
    postings = booked(
        *(("2030-01-01", "500", amount, remarks) for remarks, amount in payments)
    )
    expected = [
        (1, "zed", 50, 2, 0.5),
        *((rank, name, 10, 1, 0.1) for rank, name in enumerate("abcd", 2)),
    ]
    assert_same_rows(
        run("top_payees", "place payee spent posting_count share", postings=postings),
        expected,
    )


def test_flags_spike_above_twice_trailing_three_month_mean(run):
    postings = booked(
        ("2030-01-01", "500", 9),
        ("2030-04-01", "500", 6),
        ("2030-05-01", "500", 5),
        ("2030-06-01", "100", 1),
    )
    first_quarter = [(9, None, None, False), (0, -9, None, False), (0, 0, None, False)]
    assert_same_rows(
        run(
            "spending_trend",
            "spent month_change trailing_mean is_spike",
            postings=postings,
        ),
        [
            *first_quarter,
            (6, 6, 3.0, False),
            (5, -1, 2.0, True),
            (0, -5, 11 / 3, False),
        ],
    )


def test_recurring_payments_require_four_payments_25_to_35_days_apart(run):
    day_offsets = [0, 0, 25, 60, 90, 126, 156, 186, 210]
    postings = booked(
        *(
            (str(date(2030, 1, 1) + timedelta(offset)), "500", 10, "Gym 01")
            for offset in day_offsets
        )
    )
    expected = [(1, "gym", "500", date(2030, 1, 1), date(2030, 4, 1), 4, 20, 10, 50)]
    assert_same_rows(run("recurring_payments", postings=postings), expected)


def test_duplicate_payment_requires_separate_entry_within_three_days(run):
    postings = entry(1, "2030-01-01", ("500", 5), ("500", 5), remarks="Tea 01")
    for entry_no, day in ((2, "2030-01-04"), (3, "2030-01-08")):
        postings += entry(entry_no, day, ("500", 5), remarks="TEA 02")
    actual = run(
        "duplicate_payments",
        "posting_no earlier_posting_no days_apart",
        postings=postings,
    )
    assert_same_rows(actual, [(20, 11, 3)])


def test_profit_transfer_check_reports_missing_ok_and_differs(run):
    postings = booked(
        ("2030-11-01", "400", -9),
        ("2030-12-01", "600", 0),
        ("2031-01-01", "500", 4),
        ("2031-01-31", "600", -3),
    )
    assert_same_rows(
        run(
            "profit_transfer_check",
            "profit transferred status untransferred",
            postings=postings,
        ),
        [(9, 0, "missing", 9), (0, 0, "ok", 9), (-4, -3, "differs", 8)],
    )


def test_reports_lines_dropped_by_deduplication_and_effect_on_entry_balance(run):
    split_entry = [
        line(1, "100", -7),
        line(2, "500", 3),
        line(3, "510", 2),
        line(4, "510", 2),
    ]
    entry_with_duplicate = [
        line(5, "100", -1, "Tea 02"),
        line(6, "500", 1, "Tea 02"),
        line(7, "500", 1, "tea 02"),
    ]
    raw = [
        *split_entry,
        *entry_with_duplicate,
        line(8, "500", "bad"),
        line(9, "500", "bad", ledger=2),
    ]
    actual = run("dropped_lines", "line_id kept_line_id verdict", journal_lines=raw)
    assert_same_rows(actual, [(3, 2, "lost_leg"), (4, 2, "repeat"), (7, 6, "lost_leg")])
    expected = [(1, 8, 1, 4, 3, -4, 5, 1, 1), (2, 1, 1, 0, 0, 0, 0, 0, 0)]
    assert_same_rows(run("control_totals", journal_lines=raw), expected)


def test_inferred_entries_end_when_running_total_is_zero(run):
    amounts = [0, 5, 0, "bad", -5, 2]
    raw = [
        line(i, None, amount, None, "2030-1-5" if i % 2 else "2030-01-05")
        for i, amount in enumerate(amounts)
    ]
    actual = run(
        "infer_entries",
        "group_no first_line_id last_line_id line_count imbalance",
        journal_lines=raw,
    )
    assert_same_rows(actual, [(1, 0, 0, 1, 0), (2, 1, 4, 3, 0), (3, 5, 5, 1, 2)])


def test_opening_balance_is_reconciled_with_postings_from_earlier_dates(run):
    postings = booked(("2030-01-04", "100", 7), ("2030-01-05", "100", 50))
    raw = [
        line(i, code, 7, "BROUGHT forward 99")
        for i, code in enumerate(["100", "200", "500"])
    ]
    raw.append(line(3, "100", 7, " Brought forward 99"))
    actual = run(
        "brought_forward_check",
        "line_id booked_balance difference",
        postings=postings,
        journal_lines=raw,
    )
    assert_same_rows(actual, [(0, 7, 0), (1, 0, 7)])


def test_late_line_report_measures_lag_in_utc_days(run):
    days = ["2029-12-31", "2030-01-01", "2030-01-31", "2030-02-02"]
    raw = [
        line(i, "100", 1, day=day, minute=31 * MINUTES_PER_DAY - 1)
        for i, day in enumerate(days)
    ]
    assert_same_rows(
        run("late_line_report", journal_lines=raw), [(1, "2030-01", 4, 1, 1, 15.0, 31)]
    )


def test_forward_fills_blank_remarks_within_same_date_string(run):
    raw = [
        line(1, "100", 1, None),
        line(2, None, "bad", "Tea 01"),
        line(3, "100", 1, "  "),
        line(4, "100", 1, "", number=""),
        line(5, "100", 1, None, number="70"),
        line(6, "100", 1, None, "2030-1-5"),
        line(7, "100", 1, "Undated 01", None),
        line(8, "100", 1, None, None),
    ]
    actual = run(
        "fill_remarks", "line_id filled_remarks donor_line_id", journal_lines=raw
    )
    assert_same_rows(
        actual,
        [
            (1, None, None),
            (3, "Tea 01", 2),
            (4, "Tea 01", 2),
            (6, None, None),
            (8, None, None),
        ],
    )


def test_append_journals_keeps_duplicates_and_assigns_no_posting_numbers(run):
    actual = run(
        "append_journals",
        "origin posting_no amount subject line_id file_id",
        postings=[(1, 70, date(2030, 1, 5), "500", 1, None, "Food")],
        journal_lines=[
            line(1, "500", 1, number="70.0"),
            line(2, "500", 1),
            line(3, "500", "bad"),
        ],
        journal_files=files("Amount\nbad\nbad"),
    )
    typed_rows = [("typed", 70, 1, None, 1, None), ("typed", None, 1, None, 2, None)]
    uploaded_row = ("uploaded", None, None, None, None, 0)
    assert_same_rows(
        actual,
        [
            ("booked", 70, 1, "Food", None, None),
            *typed_rows,
            uploaded_row,
            uploaded_row,
        ],
    )


def test_upload_is_compared_with_latest_file_with_largest_overlap(run):
    texts = [
        "Amount\n1\n1",
        "Amount\n1\n2\n1",
        "X,Amount\nx,1\ny,1",
        "Amount\n1\n1",
        "Amount\n9",
        None,
    ]
    actual = run(
        "compare_uploads",
        journal_files=files(*texts) + files(texts[0], ledger=2, first_id=6),
    )
    assert_same_rows(
        actual,
        [
            (0, 1, 2, None, 2, 0, "new"),
            (1, 1, 3, 0, 1, 0, "extended"),
            (2, 1, 2, 1, 0, 1, "revised"),
            (3, 1, 2, 2, 0, 0, "resent"),
            (4, 1, 1, None, 1, 0, "new"),
            (5, 1, 0, None, 0, 0, "empty"),
            (6, 2, 2, None, 2, 0, "new"),
        ],
    )


def test_ledger_history_deduplicates_by_posting_number_and_backfills_from_latest_pivot(
    run,
):
    actual = run(
        "splice_ledger_history",
        postings=[(1, 70, date(2030, 1, 5), "500", 1)],
        journal_lines=[
            line(1, "500", 99, number="70"),
            line(2, "500", 2),
            line(3, "500", "bad"),
        ],
        journal_files=files(
            "Date,SubjectCode,Amount,Remarks\n2030-01-05,500,99,A 01\n2030-02-01,500,4,A 01"
        ),
        pivot_files=files(
            "YearMonth,500\n2029-12,99",
            "YearMonth,500,5a,100\n2029-12,10,9,0\n2029-12,99\n2030-01,99",
        ),
    )
    months = [
        ("2029-12", 10, 10, "saved"),
        ("2030-01", 3, 13, "booked,typed"),
        ("2030-02", 4, 17, "uploaded"),
    ]
    assert_same_rows(actual, [(1, month, "500", *values) for month, *values in months])


def test_condense_books_is_incremental_and_idempotent(spark, tmp_path):
    postings = booked(
        ("2022-05-01", "100", 5), ("2023-12-31", "100", -5), ("2024-01-01", "100", 7)
    )
    data_dir = write_tables(tmp_path / "tables", postings=postings)
    for year in (2023, 2024, 2024):
        actual = JOBS["condense_books"](
            spark, data_dir, str(tmp_path), date(year, 1, 1)
        )
    assert_same_rows(
        actual,
        [
            (1, None, date(2023, 12, 31), "100", 0, None, None, 2),
            (*postings[2], None, None, None),
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/archive/*").select("posting_no"), [(0,), (10,)]
    )
