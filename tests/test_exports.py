import csv
import random
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from tallybook.sources import archive
from tallybook.sources.exports import read_csv, write_csv, write_table
from tests.builders import books, entry, get_file_mtimes, make_df
from tests.comparing import assert_same_rows


def make_edge_case_postings() -> list[tuple]:
    # Synthetic strings covering the characters and values that CSV dialects handle differently.
    rng = random.Random(5)
    tokens = [
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "'",
        "a",
        "null",
        "é",
        "🎈",
        "\ufeff",
        "\x00",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(3000)] + [
        None,
        "long " * 50_000,
    ]
    return [
        (
            1,
            730_000_000_000_000_000 + i,
            date(2030, 1, 2),
            "100",
            -(10**12),
            text,
            rng.choice(texts[:-1]),
        )
        for i, text in enumerate(texts)
    ]


@pytest.mark.parametrize("write", [write_csv, write_table])
@pytest.mark.parametrize("name", ["notes.txt", "_drafts", ".hidden"])
def test_write_does_not_overwrite_unrelated_files(spark, folder, tmp_path, write, name):
    (tmp_path / name).write_text("keep me")
    for target in (folder, folder / name):
        with pytest.raises(FileExistsError):
            write(spark.range(1), target)
    assert (tmp_path / name).read_text() == "keep me"


def test_read_csv_rejects_schema_mismatch(spark, folder):
    write_csv(make_df(spark, "amount bigint, posting_no bigint", [(5, 70)]), folder)
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv(
            folder, make_df(spark, "posting_no bigint, amount bigint", []).schema
        ).collect()


def test_overwriting_month_partition_leaves_other_partitions_unchanged(
    spark, folder, tmp_path
):
    archive.overwrite_month_partitions(
        books(
            spark,
            entry(1, "2030-01-31", ("100", 1)),
            entry(2, "2030-02-01", ("100", 2)),
        ),
        folder,
    )
    january_mtimes = get_file_mtimes(tmp_path / "year_month=2030-01")
    archive.overwrite_month_partitions(
        books(spark, entry(3, "2030-02-28", ("100", 3))), folder
    )

    assert get_file_mtimes(tmp_path / "year_month=2030-01") == january_mtimes
    assert_same_rows(
        archive.read_month_partitions(folder).select("year_month", "amount"),
        [("2030-01", 1), ("2030-02", 3)],
    )
    for path in january_mtimes:
        path.write_text("corrupted on purpose, to show that it is not read")
    assert_same_rows(
        archive.read_month_partitions(folder, "2030-02").select("amount"), [(3,)]
    )
