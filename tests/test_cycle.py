import pytest

from tallybook import cli
from tests.builders import SAMPLE_CHART, SAMPLE_JOURNAL, read_exported_lines
from tests.comparing import assert_matches_sql

EXPORTS = ["processed", "sheet", "closed"]
SHEET_HEADER = (
    "LedgerId,YearMonth,100,101,102,200,260,400,490,500,"
    "TotalAssets,TotalLiabilities,TotalIncome,TotalExpenses,NetIncome,TotalEquity"
)


class SimulatedFailure(Exception):
    pass


def write_file(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def command(tmp_path, *words, **path_options):
    return cli.main(
        [
            *words,
            *(f"--{option}={tmp_path / name}" for option, name in path_options.items()),
        ]
    )


def build_close_command(tmp_path, *options):
    return command(
        tmp_path, "close", *options, journal="journals", chart="charts", out="out"
    )


def test_close_with_keep_legs_natural_signs_and_carry_balances(spark, tmp_path):
    write_file(tmp_path / "journals" / "all.csv", "\ufeff" + SAMPLE_JOURNAL)
    write_file(tmp_path / "charts" / "chart.json", SAMPLE_CHART)
    assert (
        build_close_command(
            tmp_path, "--keep-legs", "--natural-signs", "--carry-balances"
        )
        == 0
    )
    assert read_exported_lines(tmp_path / "out" / "sheet")[-1].endswith(
        ",2960,460,3005,500,2505,2500"
    )
    closed_lines = read_exported_lines(tmp_path / "out" / "closed")
    assert len(closed_lines) == 1 + 11 + 15
    assert "0,20310301991,2031-03-01,101,2300,Carryover 99,,,,,true" in closed_lines


@pytest.mark.parametrize("options", [[], ["--split-bytes=16"]])
def test_ledger_id_comes_from_partition_directory_and_order_from_file_name(
    spark, tmp_path, options
):
    for ledger_id, file_name, amount in [
        (7, "b.csv", 2),
        (7, "a.csv", 1),
        (8, "a.csv", 3),
    ]:
        text = f"Date,SubjectCode,Amount,Remarks\n2030-01-05,500,{amount},Tea 01\n"
        write_file(tmp_path / "journals" / f"ledger_id={ledger_id}" / file_name, text)
    write_file(tmp_path / "charts" / "ledger_id=7" / "chart.json", SAMPLE_CHART)
    assert build_close_command(tmp_path, *options) == 0
    assert read_exported_lines(tmp_path / "out" / "processed")[1:] == [
        "7,20300105011,2030-01-05,500,1,Tea 01,Food,2030,1,2030-01",
        "8,20300105011,2030-01-05,500,3,Tea 01,,2030,1,2030-01",
    ]


def test_each_stage_can_run_from_previous_stage_export(spark, tmp_path):
    for ledger_id in (1, 2):
        journal = SAMPLE_JOURNAL.replace("3000", f"{ledger_id}000").replace(
            "Fee 01", '"Fee,\nlate 01"'
        )
        write_file(
            tmp_path / "journals" / f"ledger_id={ledger_id}" / "all.csv", journal
        )
        write_file(
            tmp_path / "charts" / f"ledger_id={ledger_id}" / "chart.json", SAMPLE_CHART
        )
    assert build_close_command(tmp_path) == 0
    assert (
        command(tmp_path, "sheet", processed="out/processed", out="staged/sheet") == 0
    )
    assert (
        command(
            tmp_path, "close-months", processed="out/processed", out="staged/closed"
        )
        == 0
    )
    assert (
        command(
            tmp_path,
            "sheet",
            processed="out/processed",
            out="saved/sheet",
            carryover="saved/carried",
        )
        == 0
    )
    assert (
        command(
            tmp_path,
            "close-months",
            processed="out/processed",
            carryover="saved/carried",
            out="to/closed",
        )
        == 0
    )
    assert (
        command(tmp_path, "close", journal="out/processed", chart="charts", out="again")
        == 0
    )
    for rerun_path in (
        "staged/sheet",
        "staged/closed",
        "to/closed",
        *(f"again/{name}" for name in EXPORTS),
    ):
        assert read_exported_lines(tmp_path / rerun_path) == read_exported_lines(
            tmp_path / "out" / rerun_path.partition("/")[2]
        )

    assert command(tmp_path, "carry-sheet", sheet="out/sheet", out="carried") == 0
    carryover_lines = read_exported_lines(tmp_path / "carried")
    assert len(carryover_lines) == 1 + 2 * 3 * 5
    assert {
        "1,2030-12-01,101,1000,Carryover 99",
        "2,2030-12-01,101,2000,Carryover 99",
    } < set(carryover_lines)


@pytest.mark.parametrize("stage", ["sheet", "close-months"])
def test_strict_stage_reports_all_unbalanced_entries_and_writes_no_output(
    spark, tmp_path, stage
):
    legs = "1,2030-01-05,70,100,-4\n1,2030-01-05,71,500,5\n2,2030-01-05,71,500,-1\n3,2030-01-05,71,500,0\n"
    write_file(tmp_path / "books.csv", "LedgerId,Date,ID,SubjectCode,Amount\n" + legs)
    assert (
        command(
            tmp_path,
            stage,
            "--strict",
            processed="books.csv",
            out="out",
            faults="faults",
        )
        == 1
    )
    assert read_exported_lines(tmp_path / "faults")[1:] == ["1,7,1", "2,7,-1"]
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("source", "out"),
    [("in", "other/../in"), ("in/part-00000.csv", "in"), ("in", "in/closed")],
)
def test_stage_rejects_output_path_overlapping_input(
    spark, tmp_path, capsys, source, out
):
    journal_lines = ["Date,ID,SubjectCode,Amount", "2030-01-05,70,100,-4"]
    write_file(tmp_path / "in" / "part-00000.csv", "\n".join(journal_lines))
    assert command(tmp_path, "close-months", processed=source, out=out) == 1
    assert "overlaps" in capsys.readouterr().err
    assert read_exported_lines(tmp_path / "in") == journal_lines


def test_carry_sheet_skips_unreadable_sheet(spark, tmp_path):
    write_file(tmp_path / "in" / "good.csv", "YearMonth,500,100\n2030-01,5,-5\n")
    write_file(tmp_path / "in" / "edited.csv", "LedgerId,YearMonth,100\nSum,,3\n")
    assert command(tmp_path, "carry-sheet", "--places", sheet="in", out="out") == 0
    assert read_exported_lines(tmp_path / "out")[1:] == [
        "good.csv,1,2,0,2030-02-01,100,-5,Carryover 99"
    ]


def test_total_pivot_and_categorize_commands(spark, tmp_path):
    write_file(
        tmp_path / "pivot.csv",
        "YearMonth,100,101,500\n2030-01,-5,-1,6\n2030-02,-2,,2\n",
    )
    assert (
        command(tmp_path, "total-pivot", "--narrow", pivot="pivot.csv", out="totals")
        == 0
    )
    assert read_exported_lines(tmp_path / "totals")[1:] == [
        "0,2030-01,-5,0,0,6,-6,-5",
        "0,2030-02,-7,0,0,8,-8,-7",
    ]

    write_file(tmp_path / "journal.csv", "SubjectCode,Amount\n500,x\n100,1\n")
    write_file(tmp_path / "nested.json", '{"Living": {"500": {"name": "Food"}}}')
    assert (
        command(
            tmp_path,
            "categorize",
            journal="journal.csv",
            chart="nested.json",
            out="named",
        )
        == 0
    )
    assert read_exported_lines(tmp_path / "named") == [
        "LedgerId,Date,ID,SubjectCode,Amount,Remarks,Category,Subject",
        "0,,,500,x,,Living,Food",
        "0,,,100,1,,,",
    ]


def test_strict_close_reports_all_unbalanced_entries(spark, tmp_path, capsys):
    unmatched_legs = "".join(
        f"{ledger_id},2030-01-05,500,1,Tea {i:02d}\n"
        for ledger_id in (1, 2)
        for i in range(15)
    )
    write_file(
        tmp_path / "journals" / "all.csv",
        "LedgerId,Date,SubjectCode,Amount,Remarks\n" + unmatched_legs,
    )
    write_file(tmp_path / "charts" / "chart.json", SAMPLE_CHART)
    assert (
        build_close_command(tmp_path, "--strict", f"--faults={tmp_path / 'faults'}")
        == 1
    )
    assert "30 faults" in capsys.readouterr().err
    reported_keys = [
        csv_line.split(",")[:2]
        for csv_line in read_exported_lines(tmp_path / "faults")[1:]
    ]
    assert reported_keys == [
        [str(ledger_id), f"20300105{i:02d}"] for ledger_id in (1, 2) for i in range(15)
    ]


def test_strict_close_writes_no_output_for_unbalanced_journal(spark, tmp_path, capsys):
    write_file(tmp_path / "journals" / "all.csv", SAMPLE_JOURNAL)
    write_file(tmp_path / "charts" / "chart.json", SAMPLE_CHART)
    assert build_close_command(tmp_path, "--strict") == 1
    assert "2031021290" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_cli_lists_and_runs_jobs(spark, small_dir, tmp_path, capsys):
    assert cli.main(["jobs"]) == 0
    assert "validate_journal" in capsys.readouterr().out
    assert (
        cli.main(
            ["run", "validate_journal", "--data", small_dir, "--out", str(tmp_path)]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), "validate_journal", small_dir
    )
    assert (tmp_path / "quarantine").exists()
