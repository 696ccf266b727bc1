"""Tests for publishing each ledger's journal, closed journal and sheet files. All failures are injected deliberately."""

import csv
import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from tallybook.ledger_files import publish_books
from tallybook.sources import named_files
from tests.builders import books, entry
from tests.comparing import assert_same_rows

HEADER = "Date,ID,SubjectCode,Amount,Remarks,Subject,Year,Month\n"
TOTALS_HEADER = (
    "TotalAssets,TotalLiabilities,TotalIncome,TotalExpenses,NetIncome,TotalEquity\n"
)


@pytest.fixture
def postings(spark):
    return books(
        spark,
        entry(10, "2030-03-01", ("100", -30), ("500", 30), remarks='Tea, "green"\n01'),
        entry(9, "2030-01-10", ("400", -100), ("100", 100), remarks=" Pay é 01"),
        entry(9, "2030-12-31", ("5,1", 7), ledger=-2),
    )


def read_published_files(path: Path) -> dict[str, str]:
    return {
        str(file.relative_to(path)): file.read_bytes().decode()
        for file in path.glob("[!_]*/*")
    }


def test_publishes_expected_files_and_manifest(folder, tmp_path, postings):
    manifest_df = publish_books(postings, folder)
    journal_csv = HEADER + (
        "2030-01-10,90,400,-100, Pay é 01,,2030,1\n"
        "2030-01-10,91,100,100, Pay é 01,,2030,1\n"
        '2030-03-01,100,100,-30,"Tea, ""green""\n01",,2030,3\n'
        '2030-03-01,101,500,30,"Tea, ""green""\n01",,2030,3\n'
    )
    carryover_rows = "2030-02-01,20300201991,100,100,Carryover 99,,,\n2030-04-01,20300401990,100,-30,Carryover 99,,,\n"
    sheet_rows = "2030-01,100,-100,0,100,0,-100,0,-100,100\n2030-03,-30,0,30,70,0,-100,30,-130,70\n"
    single_posting_csv = HEADER + '2030-12-31,90,"5,1",7,,,2030,12\n'
    expected_files = [
        (1, "journal.csv", 4, journal_csv),
        (1, "closed.csv", 6, journal_csv + carryover_rows),
        (1, "sheet.csv", 2, f"YearMonth,100,400,500,{TOTALS_HEADER}{sheet_rows}"),
        (-2, "journal.csv", 1, single_posting_csv),
        (-2, "closed.csv", 1, single_posting_csv),
        (
            -2,
            "sheet.csv",
            1,
            f'YearMonth,"5,1",{TOTALS_HEADER}2030-12,7,0,0,0,7,-7,0\n',
        ),
    ]
    assert read_published_files(tmp_path) == {
        f"{ledger}/{name}": text for ledger, name, _, text in expected_files
    }
    assert folder.names() == ["-2", "1"]
    expected_manifest = [
        (*file, len(text.encode()), hashlib.sha256(text.encode()).hexdigest())
        for *file, text in expected_files
    ]
    assert_same_rows(manifest_df, expected_manifest)


def test_failed_run_preserves_existing_files_and_rerun_overwrites_only_its_outputs(
    folder, tmp_path, postings
):
    publish_books(postings, folder)
    (tmp_path / "1" / "notes.txt").write_text("the keeper's own")
    original_files = read_published_files(tmp_path)
    updated_df = postings.filter("posting_no >= 100")
    failing_expr = expr(
        "if(posting_no = 101, raise_error('stopped on purpose'), remarks)"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        publish_books(
            updated_df.repartition(2).withColumn("remarks", failing_expr), folder
        )
    assert read_published_files(tmp_path) == original_files

    assert_same_rows(
        publish_books(updated_df, folder).select("ledger_id", "record_count"),
        [(1, 2), (1, 3), (1, 1)],
    )
    overwritten = {
        name
        for name, text in read_published_files(tmp_path).items()
        if original_files[name] != text
    }
    assert (
        overwritten == {"1/journal.csv", "1/closed.csv", "1/sheet.csv"}
        and read_published_files(tmp_path).keys() == original_files.keys()
    )


def test_publish_task_is_idempotent_and_publishes_nothing_if_a_part_is_missing(
    tmp_path,
):
    def run_publish_task():
        files = [
            {"file_name": "a.csv", "pieces": [f"{tmp_path}/only"], "size": 2},
            {
                "file_name": "b.csv",
                "pieces": [f"{tmp_path}/first", f"{tmp_path}/second"],
                "size": 4,
            },
        ]
        return list(
            named_files._publish_ledger(
                tmp_path.as_uri(), "{}", [7], [pa.RecordBatch.from_pylist(files)]
            )
        )

    for part_name in ("only", "first"):
        (tmp_path / part_name).write_text("h\n")
    with pytest.raises(FileNotFoundError):
        run_publish_task()
    assert not read_published_files(tmp_path)
    (tmp_path / "second").write_text("1\n")
    assert run_publish_task() == run_publish_task()
    assert read_published_files(tmp_path) == {"7/a.csv": "h\n", "7/b.csv": "h\n1\n"}
