"""Check that journal CSV parsing matches Python's ``csv`` module. The edge-case inputs are synthetic."""

import csv
import io
import random
from datetime import date

from tallybook.sources.journals import parse_text_records, parse_typed_records
from tallybook.sources.tables import JOURNAL_FILES
from tests.builders import make_uploads_df
from tests.comparing import assert_same_rows

HEADERS = ["Date", "ID", "SubjectCode", "Amount", "Remarks"]


def parse_with_python(texts: list[str]) -> list[tuple]:
    rows = []
    for file_id, text in enumerate(texts):
        header, *records = [
            record for record in csv.reader(io.StringIO(text, newline="")) if record
        ]
        for record_no, record in enumerate(records, 1):
            fields_by_name = dict(
                reversed(list(zip(header, record + [""] * len(header))))
            )
            rows.append(
                (
                    file_id,
                    record_no,
                    1,
                    *(fields_by_name.get(name, "") for name in HEADERS),
                )
            )
    return rows


def make_random_csv(rng: random.Random) -> str:
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
    )
    writer.writerow(rng.choices([*HEADERS, "date", " ID", "a,b"], k=rng.randint(1, 8)))
    tokens = [
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\\",
        " ",
        "\t",
        "a",
        "7",
        "é",
        "🎈",
        "\u2028",
        "#",
    ]
    for _ in range(rng.randrange(8)):
        writer.writerow(
            "".join(rng.choices(tokens, k=rng.randrange(4)))
            for _ in range(rng.randrange(9))
        )
    return buffer.getvalue()


def test_random_files_match_python_csv_reader(spark):
    texts = [make_random_csv(random.Random(seed)) for seed in range(500)]
    assert_same_rows(
        parse_text_records(make_uploads_df(spark, JOURNAL_FILES, *texts)),
        parse_with_python(texts),
    )


def test_quote_inside_unquoted_field_is_literal(spark):
    texts = ['Remarks,Amount\n5" nails 01,7\n"boxed, 2"" 02",8']
    assert_same_rows(
        parse_text_records(make_uploads_df(spark, JOURNAL_FILES, *texts)),
        parse_with_python(texts),
    )


def test_files_without_records_produce_no_rows(spark):
    assert parse_text_records(
        make_uploads_df(
            spark, JOURNAL_FILES, None, "", "\r\n\n", "Date,ID", "Date,ID\n\n"
        )
    ).isEmpty()


def test_long_field_is_not_truncated(spark):
    remarks = 'a "long", note\n' * 100_000
    text = 'Remarks,Amount\n"' + remarks.replace('"', '""') + '",5\n'
    record = parse_text_records(make_uploads_df(spark, JOURNAL_FILES, text)).first()
    assert (record.remarks, record.amount) == (remarks, "5")


def test_counts_fields_that_fail_type_conversion(spark):
    text = "Date,ID,SubjectCode,Amount\n2030-1-2,730000000000000001.0,100,-5.0\n2030,x,,130d\n,,,\n"
    records_df = parse_typed_records(make_uploads_df(spark, JOURNAL_FILES, text)).drop(
        "file_id", "ledger_id", "remarks"
    )
    assert_same_rows(
        records_df,
        [
            (1, date(2030, 1, 2), 730000000000000001, "100", -5, 0),
            (2, None, None, None, None, 3),
            (3, None, None, None, None, 0),
        ],
    )
