"""Tests that chart JSON parsing matches Python's JSON parser. The corrupted charts are synthetic."""

import json
import random
from datetime import timedelta

from tallybook.operators import charts
from tallybook.sources.charts import filter_chart_accounts, parse_chart_members
from tallybook.sources.tables import CHART_FILES
from tests.builders import START, make_uploads_df
from tests.comparing import assert_same_rows

CHART = (
    '{"Bank": {"id": "101"}, "note": "{\\"id\\": \\"9\\"}", "Caf\\u00e9": {"id": "500", "description": "a\\n\\\\"},'
    ' "Old": {"id": 102}, "Bank": {"id": 1, "id": "103", "description": [1.5e3, null, true]}, "": {"id": ""},'
    ' "Deep": {"more": {"id": "7"}}, "Loud": {"ID": "8"}, "Twin": {"id": "500"}}'
)


def parse_with_python(text: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def corrupted(rng: random.Random) -> str:
    position = rng.randrange(len(CHART) + 1)
    inserted = rng.choice(
        ["", "", ",", '"', "\\", "}", "{", "]", ":", " ", "\n", "'", "0", "NaN", "//"]
    )
    return (
        CHART[:position] + inserted + CHART[position + rng.choice([0, 1, 1, 5, 500]) :]
    )


def test_parsing_corrupted_charts_matches_python_json(spark):
    texts = [
        CHART,
        "{}",
        "null",
        "[]",
        f"[{CHART}]",
        f"{CHART},{CHART}",
        CHART + ',{"end":true}]}',
        f" {CHART}\n",
    ]
    texts += [corrupted(random.Random(seed)) for seed in range(1500)]
    parsed = [parse_with_python(text) for text in texts]
    expected = [
        (
            file_id,
            member_no,
            1,
            value["id"],
            name,
            (
                description
                if isinstance(description := value.get("description"), str)
                else None
            ),
        )
        for file_id, chart in enumerate(parsed)
        for member_no, (name, value) in enumerate((chart or {}).items(), 1)
        if isinstance(value, dict) and isinstance(value.get("id"), str)
    ]
    members_df = parse_chart_members(make_uploads_df(spark, CHART_FILES, *texts))
    assert_same_rows(filter_chart_accounts(members_df), expected)
    assert_same_rows(
        charts.unreadable_charts(members_df),
        [(file_id, 1) for file_id, chart in enumerate(parsed) if chart is None],
    )


def test_long_description_is_parsed_in_full_and_rejected_when_truncated(spark):
    description = 'a "quoted" word ' * 100_000
    text = json.dumps({"Bank": {"id": "101", "description": description}})
    members_df = parse_chart_members(
        make_uploads_df(spark, CHART_FILES, text, text[:-10])
    )
    assert members_df.orderBy("file_id").select(
        "is_readable", "description"
    ).collect() == [(True, description), (False, None)]


def test_lookup_uses_first_name_in_latest_chart(spark):
    names_df = charts.account_names(
        charts.parse_latest_charts(
            make_uploads_df(spark, CHART_FILES, '{"Gone": {"id": "1"}}', CHART)
        )
    )
    assert_same_rows(
        names_df,
        [(1, "103", "Bank", 1, 1), (1, "500", "Café", 2, 1), (1, "", "", 1, 1)],
    )


def test_unreadable_latest_chart_does_not_fall_back_to_older_chart(spark):
    assert charts.account_names(
        charts.parse_latest_charts(
            make_uploads_df(spark, CHART_FILES, CHART, CHART[:-1])
        )
    ).isEmpty()


def test_name_history_skips_unreadable_uploads_and_starts_new_version_after_gap(spark):
    bank_chart = '{"Bank": {"id": "101"}}'
    giro_chart = '{"Giro": {"id": "101"}}'
    history = charts.build_name_history(
        make_uploads_df(
            spark,
            CHART_FILES,
            bank_chart,
            "{",
            bank_chart,
            giro_chart,
            "{}",
            giro_chart,
        )
    ).toArrow()
    upload_times = [START + timedelta(days=offset) for offset in range(6)]
    assert_same_rows(
        [tuple(row.values())[2:] for row in history.to_pylist()],
        [
            (1, "Bank", 0, upload_times[0], upload_times[3]),
            (2, "Giro", 3, upload_times[3], upload_times[4]),
            (3, "Giro", 5, upload_times[5], None),
        ],
    )
