import pytest

from tallybook.functions.numbering import Layout
from tallybook.operators import charts, journal
from tallybook.operators.validation import get_rejected_lines, get_valid_lines
from tallybook.plans import journals as jobs
from tallybook.sources.tables import JOURNAL_LINES
from tests.builders import (
    SAMPLE_CHART,
    START,
    read_exported_lines,
    line,
    lines,
    make_sample_chart,
    make_sample_lines,
    write_tables,
)
from tests.comparing import assert_same_rows

EXPECTED_PROCESSED_ROWS = [
    (77770, "100", -40, "Purse", "2031-02"),
    (77771, "260", 40, None, "2031-02"),
    (2030123900, "101", -700, "Bank", "2030-12"),
    (2030123901, "100", 700, "Purse", "2030-12"),
    (20301105010, "400", -3000, "Wages", "2030-11"),
    (20301105011, "101", 3000, "Bank", "2030-11"),
    (20301120020, "200", -500, "Card", "2030-11"),
    (20301120021, "500", 300, "Food", "2030-11"),
    (20310211991, "102", 0, "Savings", "2031-02"),
    (20310212900, "490", -5, "Interest", "2031-02"),
]


def process(spark, raw_df, **options):
    processed_df = journal.processed_journal(
        raw_df, charts.parse_latest_charts(make_sample_chart(spark)), **options
    )
    return processed_df.filter("ledger_id = 1").select(
        "posting_no", "subject_code", "amount", "subject", "year_month"
    )


def test_deduplication_keeps_earliest_line_per_posting_number(spark):
    assert_same_rows(process(spark, make_sample_lines(spark)), EXPECTED_PROCESSED_ROWS)


def test_result_is_independent_of_other_ledgers_and_partitioning(spark):
    multi_ledger_df = (
        make_sample_lines(spark, ledger=0)
        .union(make_sample_lines(spark))
        .repartition(5)
    )
    assert_same_rows(process(spark, multi_ledger_df), EXPECTED_PROCESSED_ROWS)


def test_keep_legs_zero_pads_dates_and_preserves_split_legs(spark):
    padded_numbers = {2030123900: 20301203900, 2030123901: 20301203901}
    expected = [
        (padded_numbers.get(number, number), *rest)
        for number, *rest in EXPECTED_PROCESSED_ROWS
    ]
    split_leg = (20301120021, "531", 200, "Outings", "2030-11")
    assert_same_rows(
        process(spark, make_sample_lines(spark), keep_legs=True), [*expected, split_leg]
    )


def test_assigns_posting_numbers_in_both_layouts(spark):
    raw_df = lines(
        spark,
        line(1, "500", -5, "Tea 04", "2025-03-7"),
        line(2, "500", 5, "Tea 04", "2025-03-07"),
        line(3, "500", "-0", "4", "2025-03-07"),
        line(4, "500", 5, None, number="730000000000000001.0"),
    )
    expected = {
        Layout.SIGN_LAST: [2025037040, 20250307041, 2025030741, 730000000000000001],
        Layout.SIGN_FIRST: [2025037004, 20250307104, 2025030714, 730000000000000001],
    }
    for layout, numbers in expected.items():
        assert_same_rows(
            journal.validate_and_number_lines(raw_df, layout).select(
                "line_id", "posting_no"
            ),
            enumerate(numbers, 1),
        )


def test_each_line_is_valid_or_rejected_with_first_failed_check(spark):
    raw_df = lines(
        spark,
        line(1, "500", "130.0"),
        line(2, "500", 5, day="2030-02-30"),
        line(3, "500", 5, remarks=None, number="1e3"),
        line(4, "50", "130d"),
        line(5, "500", "5\n"),
        line(6, "500", 5, remarks="Tea 4"),
        (7, 1, START),
    )
    assert_same_rows(get_valid_lines(raw_df).select("line_id", "amount"), [(1, 130)])
    assert_same_rows(
        get_rejected_lines(raw_df).select("line_id", "reason", "failed_tests"),
        [
            (2, "bad_date", 1),
            (3, "bad_id", 1),
            (4, "bad_code", 2),
            (5, "bad_amount", 1),
            (6, "bad_remarks", 1),
            (7, "bad_date", 4),
        ],
    )


def test_validation_writes_every_line_exactly_once(spark, awkward_dir, tmp_path):
    jobs.validate_journal(spark, awkward_dir, str(tmp_path))
    raw_df = JOURNAL_LINES.read(spark, awkward_dir)
    valid_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("valid", "quarantine")
    )
    assert_same_rows(
        quarantine_df.select(*raw_df.columns),
        raw_df.join(valid_df, "line_id", "left_anti"),
    )
    assert valid_df.count() + quarantine_df.count() == raw_df.count()


@pytest.fixture
def two_ledgers(spark, tmp_path):
    return write_tables(
        tmp_path / "tables",
        journal_lines=[
            line(1, "500", 5),
            line(2, "999", -5),
            line(3, "500", 7, ledger=2),
            line(4, "100", "x", ledger=2),
        ],
        chart_files=[(1, 1, START, SAMPLE_CHART), (2, 2, START, "{")],
    )


def test_process_journal_exports_journal_and_reports(spark, two_ledgers, tmp_path):
    out_dir = tmp_path / "out"
    for _ in range(2):
        jobs.process_journal(spark, two_ledgers, str(out_dir))
    assert read_exported_lines(out_dir / "processed") == [
        "LedgerId,ID,Date,SubjectCode,Amount,Remarks,Subject,Year,Month,YearMonth",
        "1,20300105010,2030-01-05,999,-5,Shop 01,,2030,1,2030-01",
        "1,20300105011,2030-01-05,500,5,Shop 01,Food,2030,1,2030-01",
        "2,20300105011,2030-01-05,500,7,Shop 01,,2030,1,2030-01",
    ]
    assert_same_rows(
        spark.read.parquet(str(out_dir / "quarantine")).select("line_id", "reason"),
        [(4, "bad_amount")],
    )
    assert_same_rows(
        spark.read.parquet(str(out_dir / "unknown_codes")),
        [(1, "999", 1), (2, "500", 1)],
    )
    assert_same_rows(spark.read.parquet(str(out_dir / "unreadable_charts")), [(2, 2)])


def test_invalid_ledger_does_not_block_other_ledgers(spark, two_ledgers, tmp_path):
    out_dir = tmp_path / "out"
    status_df = jobs.require_balanced(spark, two_ledgers, str(out_dir))
    assert_same_rows(
        status_df,
        [(1, 0, 0, None, "processed", 2), (2, 1, 1, 2030010501, "stopped", 0)],
    )
    assert [
        text.split(",")[0] for text in read_exported_lines(out_dir / "processed")
    ] == ["LedgerId", "1", "1"]
    assert spark.read.parquet(str(out_dir / "unbalanced_entries")).count() == 1
