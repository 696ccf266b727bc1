import pytest
from pyspark.sql.functions import desc

from tallybook.functions.accounts import NARROW
from tallybook.operators import journal, statements
from tallybook.operators.statements import SHEET_TOTALS
from tallybook.workspace import materialize
from tests.builders import books, entry, make_sample_lines
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def processed(spark):
    return materialize(
        journal.first_per_number(
            journal.validate_and_number_lines(make_sample_lines(spark))
        ).drop("line_id")
    )


def get_latest_totals(balance_sheet_df):
    return tuple(balance_sheet_df.orderBy(desc("month")).select(*SHEET_TOTALS).first())


def test_account_columns_are_monthly_and_totals_are_cumulative(processed):
    wide_df = statements.to_wide_format(statements.build_balance_sheet(processed))
    assert wide_df.columns == [
        "ledger_id",
        "year_month",
        *"100 101 102 200 260 400 490 500".split(),
        *SHEET_TOTALS,
    ]
    assert_same_rows(
        wide_df.drop("ledger_id"),
        [
            (
                "2030-11",
                0,
                3000,
                0,
                -500,
                0,
                -3000,
                0,
                300,
                3000,
                -500,
                -3000,
                300,
                -3300,
                3500,
            ),
            (
                "2030-12",
                700,
                -700,
                0,
                0,
                0,
                0,
                0,
                0,
                3000,
                -500,
                -3000,
                300,
                -3300,
                3500,
            ),
            (
                "2031-02",
                -40,
                0,
                0,
                0,
                40,
                0,
                -5,
                0,
                2960,
                -460,
                -3005,
                300,
                -3305,
                3420,
            ),
        ],
    )


def test_narrow_prefixes_and_natural_signs(processed):
    assert get_latest_totals(statements.build_balance_sheet(processed, NARROW)) == (
        660,
        -500,
        -3000,
        300,
        -3300,
        1160,
    )
    assert get_latest_totals(
        statements.build_balance_sheet(processed, natural_signs=True)
    ) == (2960, 460, 3005, 300, 2705, 2500)


def test_pivot_accepts_explicit_columns(processed):
    wide_df = statements.to_wide_format(
        statements.build_sparse_pivot(processed), ["500", "777"]
    )
    assert_same_rows(
        wide_df, [(1, "2030-11", 300, 0), (1, "2030-12", 0, 0), (1, "2031-02", 0, 0)]
    )


def test_pivot_raises_when_account_codes_exceed_max_values(processed, configure):
    configure({"spark.sql.pivotMaxValues": 7})
    with pytest.raises(ValueError, match="more than 7 account codes"):
        statements.to_wide_format(statements.build_sparse_pivot(processed))
