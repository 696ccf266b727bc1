"""Tests for decimal amounts and variable-length account codes in every stage of the accounting cycle."""

from decimal import Decimal

import pytest
from tallybook.functions.fields import Notation
from tallybook.operators.validation import get_rejected_lines, get_valid_lines
from tests.builders import read_exported_lines, line, lines
from tests.comparing import assert_same_rows
from tests.test_cycle import build_close_command, command, write_file

JOURNAL = """\
Date,SubjectCode,Amount,Remarks
2030-01-05,4,-12.50,Pay 01
2030-01-05,1000,12.5,Pay 01
2030-01-06,2,-0.75,Tea 01
2030-01-06,50010,0.75,Tea 01
2030-01-07,19,-0.40,Tea 01
2030-01-07,50010,0.40,Tea 01
2030-02-01,1000,-1.99,Tea 01
2030-02-01,50010,1.99,Tea 01
"""
CHART = '{"Bank": {"id": "1000"}, "Another bank": {"id": "01000"}}'
SHEET_HEADER = "YearMonth,2,4,19,1000,50010,TotalAssets,TotalLiabilities,TotalIncome,TotalExpenses,NetIncome,TotalEquity"
NOTATION_ARGS = ["--decimals=2", "--any-codes"]


def close(tmp_path, *options):
    write_file(tmp_path / "journals" / "all.csv", JOURNAL)
    write_file(tmp_path / "charts" / "chart.json", CHART)
    assert build_close_command(tmp_path, *NOTATION_ARGS, *options) == 0
    return (
        read_exported_lines(tmp_path / "out" / name)
        for name in ("processed", "sheet", "closed")
    )


def carried(closed_lines):
    return [
        csv_line.split(",")[2:5]
        for csv_line in closed_lines
        if csv_line.endswith("true")
    ]


def test_validates_decimal_amounts_and_account_codes(spark):
    valid_amounts = ["-999999999999.99", "0.1", "130.0", "7", "-0.00"]
    invalid_amounts = [
        "1.234",
        ".5",
        "5.",
        "1e2",
        "+1.00",
        "1000000000000.0",
        "1.5\n",
        "１.５",
    ]
    reason_by_code = {"7": None, "0" * 50: None, "": "bad_code", "1 0": "bad_code"}
    raw_df = lines(
        spark,
        *(
            line(line_id, "100", amount)
            for line_id, amount in enumerate(valid_amounts + invalid_amounts)
        ),
        *(line(100, code, "0") for code in reason_by_code),
    )
    number_format = Notation(decimals=2, any_codes=True)
    assert [
        row.amount
        for row in get_valid_lines(raw_df, number_format).orderBy("line_id").collect()
    ] == [*map(Decimal, valid_amounts), 0, 0]
    expected_reasons = [
        (reason,)
        for reason in ["bad_amount"] * len(invalid_amounts)
        + list(filter(None, reason_by_code.values()))
    ]
    assert_same_rows(
        get_rejected_lines(raw_df, number_format).select("reason"), expected_reasons
    )
    assert_same_rows(get_valid_lines(raw_df).select("amount"), [(130,), (7,)])
    with pytest.raises(ValueError):
        Notation(decimals=7)


def test_journals_preserve_cents_and_sheet_truncates_monthly_sums(spark, tmp_path):
    processed_lines, sheet_lines, closed_lines = close(tmp_path, "--strict")
    assert (
        processed_lines[2]
        == "0,20300105011,2030-01-05,1000,12.50,Pay 01,Bank,2030,1,2030-01"
    )
    assert sheet_lines == [
        f"LedgerId,{SHEET_HEADER}",
        "0,2030-01,0,-12,0,12,1,12,0,-12,1,-13,12",
        "0,2030-02,0,0,0,-1,1,11,0,-12,2,-14,11",
    ]
    # Asset 19 takes precedence over asset 1000 by numeric order, and over liability 2 by account class.
    expected_carryovers = [
        ["2030-02-01", "19", "0.00"],
        ["2030-03-01", "1000", "-1.00"],
        ["2030-03-01", "19", "0.00"],
    ]
    assert carried(closed_lines) == expected_carryovers


def test_keep_fractions_preserves_cents_in_all_stages_and_ledger_files(spark, tmp_path):
    _, sheet_lines, closed_lines = close(
        tmp_path, "--keep-fractions", f"--ledger-files={tmp_path / 'handed'}"
    )
    expected_months = [
        "2030-01,-0.75,-12.50,-0.40,12.50,1.15,12.10,-0.75,-12.50,1.15,-13.65,12.85",
        "2030-02,0.00,0.00,0.00,-1.99,1.99,10.11,-0.75,-12.50,3.14,-15.64,10.86",
    ]
    assert sheet_lines[1:] == [f"0,{month}" for month in expected_months]
    assert carried(closed_lines)[:2] == [
        ["2030-02-01", "19", "-0.40"],
        ["2030-02-01", "1000", "12.50"],
    ]
    assert (tmp_path / "handed" / "0" / "sheet.csv").read_text().splitlines() == [
        SHEET_HEADER,
        *expected_months,
    ]

    def run_stage(name, **path_options):
        assert (
            command(
                tmp_path,
                name,
                *NOTATION_ARGS,
                "--keep-fractions",
                processed="out/processed",
                **path_options,
            )
            == 0
        )

    run_stage("sheet", out="sheet", carryover="carried")
    run_stage("close-months", out="closed", carryover="carried")
    run_stage("publish", out="again")
    assert (
        read_exported_lines(tmp_path / "sheet"),
        read_exported_lines(tmp_path / "closed"),
    ) == (sheet_lines, closed_lines)
    assert (tmp_path / "again/0/closed.csv").read_bytes() == (
        tmp_path / "handed/0/closed.csv"
    ).read_bytes()

    assert (
        command(
            tmp_path, "carry-sheet", "--decimals=2", sheet="sheet", out="from_sheet"
        )
        == 0
    )
    assert "0,2030-02-01,2,-0.75,Carryover 99" in read_exported_lines(
        tmp_path / "from_sheet"
    )
    assert (
        command(
            tmp_path,
            "total-pivot",
            "--decimals=2",
            pivot="again/0/sheet.csv",
            out="totals",
        )
        == 0
    )
    assert (
        read_exported_lines(tmp_path / "totals")[-1]
        == "0,2030-02,10.11,-0.75,-12.50,3.14,-15.64,10.86"
    )


def test_strict_close_fails_on_one_cent_imbalance(spark, tmp_path, capsys):
    write_file(tmp_path / "journals" / "all.csv", JOURNAL.replace("-1.99", "-1.98"))
    write_file(tmp_path / "charts" / "chart.json", CHART)
    assert build_close_command(tmp_path, *NOTATION_ARGS, "--strict") == 1
    assert "entry 2030020101 of ledger 0 is off by 0.01" in capsys.readouterr().err
