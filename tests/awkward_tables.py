"""Small synthetic input tables with many ties, key collisions, boundary values and malformed text."""

import csv
import io
import json
import random
from datetime import date, timedelta
from pathlib import Path

from tests.builders import START, write_tables

LEDGER_IDS = [1, 1, 1, 1, 2, 2, 3, 7, 99]
CODES = [
    "100",
    "100",
    "103",
    "121",
    "200",
    "200",
    "215",
    "300",
    "400",
    "440",
    "500",
    "500",
    "500",
    "523",
    "600",
    "905",
]
EDGE_CASE_CODES = ["1", "10", "1005", "2a.b", "5", "50 ", "５００"]
NAMES = ["Bank", "bank", "Bänk", 'a"b', "Food"]
PAYEES = [
    "Corner shop",
    "Corner shop",
    " CORNER SHOP",
    "corner shp",
    "cornr shp",
    "corner sh🎈p",
    "Café",
    "",
    "4 u",
]
EDGE_CASE_REMARKS = [
    None,
    "",
    "  ",
    "7",
    "x",
    "Tea",
    "Tea 4",
    "Tea ０４",
    "Tea 04\n",
    'a,"b"\\\r\n\tc 03',
    "Carryover 99",
]
EDGE_CASE_DATES = [
    None,
    "",
    "2030",
    "2030/01/05",
    "2030-02-30",
    "2030-13-01",
    "2030-01-05 00:00:00",
    "2030-01-05\n",
]
EDGE_CASE_NUMBERS = [
    "",
    "5",
    "0",
    "12.0",
    "12.5",
    "-12",
    "x",
    " 12",
    "9" * 18,
    "9" * 19,
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    "130.0",
    "-0",
    "130d",
    "1,000",
    "NaN",
    "１３０",
    "+5",
    "9" * 12,
    "9" * 13,
    "9" * 30,
]
AMOUNTS = [0, 10, 10, 10, 12, 20, 21, 30, 100, 900, 260_000]
DAY_OFFSETS = [0, 0, 1, 3, 4, 25, 30, 55, 60, 61, 90, 120, 125, 210, 365, 395, 420]


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    chance = random.Random(seed)
    postings = _random_postings(chance)

    def make_file_rows(make_text, count: int) -> list[tuple]:
        return [
            (
                3 * i,
                chance.choice(LEDGER_IDS),
                START - timedelta(hours=chance.randrange(44_000, 56_000)),
                make_text(),
            )
            for i in range(count)
        ]

    return write_tables(
        output_dir,
        ledgers=[_random_ledger(chance, ledger_id) for ledger_id in range(1, 25)],
        postings=postings,
        journal_lines=[
            (
                7 * i,
                chance.choice(LEDGER_IDS),
                _random_entry_time(chance),
                *_random_raw_fields(chance, postings),
            )
            for i in range(700)
        ],
        journal_files=make_file_rows(lambda: _random_journal_csv(chance, postings), 30),
        chart_files=make_file_rows(
            lambda: _maybe_corrupt(
                chance, _random_json_object(chance, NAMES, _random_account_json)
            ),
            40,
        ),
        category_files=[
            (
                i,
                _random_json_object(
                    chance, ["Home", "Fun", "", "Bills"], _random_category_json
                ),
            )
            for i in range(3)
        ]
        + [(9, "{")],
        pivot_files=make_file_rows(lambda: _random_summary_csv(chance), 15),
        sheet_files=make_file_rows(lambda: _random_summary_csv(chance), 25),
    )


def _maybe_edge_case(
    chance: random.Random, default, edge_cases: list, probability: float = 0.1
):
    return chance.choice(edge_cases) if chance.random() < probability else default


def _random_ledger(chance: random.Random, ledger_id: int) -> tuple:
    parent_id = chance.choice([None, 500, ledger_id, *range(1, 15)])
    return (
        ledger_id,
        parent_id,
        chance.choice([None, 0, 1, 2, 9]),
        chance.choice([None, "club"]),
    )


def _random_date(chance: random.Random) -> date:
    return date(2023, 6, 1) + timedelta(days=chance.choice(DAY_OFFSETS))


def _random_remarks(chance: random.Random) -> str | None:
    note = _maybe_edge_case(
        chance,
        chance.choice(PAYEES),
        ["Brought forward", "BROUGHT FORWARDED", " brought forward"],
    )
    return _maybe_edge_case(
        chance,
        note + chance.choice([" 01", " 01", "02", " 05", " 49", " 50", " 00", " 99"]),
        EDGE_CASE_REMARKS,
    )


def _amount(chance: random.Random) -> int:
    return chance.choice(AMOUNTS) * chance.choice([1, 1, -1])


def _random_entry_time(chance: random.Random):
    return START + timedelta(
        minutes=30 * chance.randrange(300), microseconds=chance.choice([0, 0, 0, 1])
    )


def _random_postings(chance: random.Random) -> list[tuple]:
    postings_by_key = {}
    for entry_no in [*range(-2, 330), 2023070199, 2023080199, 73_000_000_000_000_001]:
        ledger_id = chance.choice(LEDGER_IDS)
        posting_date = _random_date(chance)
        remarks = _random_remarks(chance)
        for leg in range(chance.choice([1, 2, 2, 2, 3, 5])):
            code = _maybe_edge_case(chance, chance.choice(CODES), EDGE_CASE_CODES, 0.04)
            subject = chance.choice([None, "", "Bank", "Food"])
            values = (
                _maybe_edge_case(chance, posting_date, [_random_date(chance)]),
                code,
                _amount(chance),
                remarks,
                subject,
            )
            postings_by_key[ledger_id, 10 * entry_no + leg] = values
    for i, offset in enumerate([-25, 0, 35, 65, 101, 126, 155, 185, 215, 239]):
        postings_by_key[2, 9000 + 10 * i] = (
            date(2023, 6, 1) + timedelta(days=offset),
            "574",
            500 + i,
            "Rent 90",
            None,
        )
    return [(*key, *values) for key, values in postings_by_key.items()]


def _random_raw_fields(
    chance: random.Random, postings: list[tuple]
) -> list[str | None]:
    day = date(2023, 4, 3) + timedelta(days=chance.choice([0, 59, 59, 89, 600]))
    fields = [
        _maybe_edge_case(
            chance,
            _maybe_edge_case(
                chance, day.isoformat(), [f"{day.year}-{day.month}-{day.day}"]
            ),
            EDGE_CASE_DATES,
            0.05,
        ),
        _maybe_edge_case(chance, None, EDGE_CASE_NUMBERS),
        _maybe_edge_case(
            chance,
            chance.choice(CODES + ["107"] * 4),
            [None, "", *EDGE_CASE_CODES],
            0.05,
        ),
        _maybe_edge_case(
            chance,
            str(chance.choice([10, -10, 10, -10, 0, 20, -20, _amount(chance)])),
            EDGE_CASE_AMOUNTS,
            0.05,
        ),
        _random_remarks(chance),
    ]
    _, posting_no, posting_date, code, amount, remarks, _ = chance.choice(postings)
    resubmitted_fields = [
        posting_date.isoformat(),
        str(posting_no),
        code,
        _maybe_edge_case(chance, str(amount), ["-5"], 0.5),
        remarks,
    ]
    return _maybe_edge_case(chance, fields, [resubmitted_fields])


def _random_journal_csv(chance: random.Random, postings: list[tuple]) -> str | None:
    headers = ["Date", "ID", "SubjectCode", "Amount", "Remarks"]
    columns = chance.sample(headers + ["Checked"], chance.choice([5, 6, 6, 6]))
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=chance.choice(["\n", "\r\n"]))
    writer.writerow(columns)
    for _ in range(chance.choice([0, 1, 15, 15, 15])):
        values = dict(zip(headers, _random_raw_fields(chance, postings)))
        record = [values.get(name) for name in columns]
        writer.writerow(
            _maybe_edge_case(chance, record, [[], record[:2], [*record, "surplus"]])
        )
    return _maybe_edge_case(
        chance, buffer.getvalue(), [None, "", "\n" + buffer.getvalue().rstrip("\r\n")]
    )


def _random_json_object(chance: random.Random, keys: list[str], make_value) -> str:
    sampled_keys = chance.choices(keys, k=chance.choice([0, 3, 6, 6, 9]))
    members = (
        f"{json.dumps(key, ensure_ascii=chance.random() < 0.5)}: {make_value(chance)}"
        for key in sampled_keys
    )
    return "{" + ",\n".join(members) + "}"


def _random_account_json(chance: random.Random) -> str:
    description = chance.choice(["小銭入れ", 5, None, {"id": "1"}])
    account = {
        "id": chance.choice(["100", "200", "500", "574"]),
        "description": description,
    }
    return json.dumps(
        _maybe_edge_case(
            chance,
            account,
            [{"id": 100}, {}, [account], json.dumps(account), None, 5],
            0.2,
        )
    )


def _random_category_json(chance: random.Random) -> str:
    accounts = [{"name": "A"}, {"name": "ß"}, {"name": 1}, "A"]
    codes_json = _random_json_object(
        chance, CODES, lambda _: json.dumps(chance.choice(accounts))
    )
    return _maybe_edge_case(chance, codes_json, ["[]", "null", json.dumps(codes_json)])


def _maybe_corrupt(chance: random.Random, text: str) -> str | None:
    malformed_variants = [
        None,
        "",
        text[:-1],
        f"[{text}]",
        f"{text} x",
        text + text,
        text[:-1] + ",}",
    ]
    return _maybe_edge_case(chance, text, malformed_variants, 0.2)


def _random_summary_csv(chance: random.Random) -> str | None:
    total_cols = [
        "TotalAssets",
        "TotalLiabilities",
        "TotalIncome",
        "TotalExpenses",
        "NetIncome",
        "TotalEquity",
    ]
    columns = chance.choices(
        [*CODES, "1005", "", *total_cols], k=chance.choice([0, 2, 4, 9])
    )
    rows = [[_maybe_edge_case(chance, "YearMonth", ["100"]), *columns]]
    for _ in range(chance.randrange(5)):
        month = _maybe_edge_case(
            chance,
            chance.choice(["2021-11", "2021-12", "2022-03"]),
            ["Sum", "2021-13", "2021-1", ""],
            0.2,
        )
        num_cells = _maybe_edge_case(chance, len(columns), [0, 1, len(columns) + 1])
        edge_case_cells = ["", "n/a", "5.0", " 5", "9" * 15, "9" * 16]
        rows.append(
            [
                month,
                *(
                    _maybe_edge_case(
                        chance, chance.choice(["0", "0", "5", "-5"]), edge_case_cells
                    )
                    for _ in range(num_cells)
                ),
            ]
        )
    return _maybe_edge_case(
        chance,
        chance.choice(["\n", "\r\n", "\n\n"]).join(map(",".join, rows)),
        [None, ""],
    )
