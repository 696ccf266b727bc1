"""Tests that sketch estimates stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tallybook.operators import sketches
from tallybook.plans import insights
from tallybook.plans.sql import load_query
from tests.comparing import run_sql

EXPENSES_SUBQUERY = (
    f"(SELECT * FROM ({load_query('described_postings')}) WHERE digit = '5') expenses"
)


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_results(query: str, data_dir: str) -> dict[tuple, tuple]:
    """Run a query and return its rows keyed by the first two columns."""
    rows = [tuple(row.values()) for row in run_sql(query, data_dir).to_pylist()]
    return {row[:2]: row[2:] for row in rows}


def test_distinct_counts(spark, data_dir, tmp_path):
    exact = query_exact_results(
        f"""SELECT subject_code, period, count(*) AS n, count(DISTINCT payee) AS p, count(DISTINCT ledger_id) AS l
            FROM (SELECT *, unnest([year_month, left(year_month, 4), 'all']) AS period FROM {EXPENSES_SUBQUERY})
            WHERE payee IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    returned_df = insights.approx_distinct_payees(spark, data_dir, str(tmp_path))
    reloaded_df = sketches.estimate_distinct_payees(
        spark.read.parquet(str(tmp_path / "sketches"))
    )
    for estimates in (returned_df.collect(), reloaded_df.collect()):
        assert sorted(row[:2] for row in estimates) == sorted(exact)
        for row in estimates:
            posting_count, payee_count, ledger_count = exact[row[:2]]
            assert row.posting_count == posting_count
            assert (row.payee_count, row.ledger_count) == pytest.approx(
                (payee_count, ledger_count), rel=0.05, abs=2
            )


def test_quantiles(spark, data_dir):
    exact = query_exact_results(
        f"""SELECT coalesce(kind, 'unknown') AS kind, subject_code, list(amount ORDER BY amount) AS amounts
            FROM {EXPENSES_SUBQUERY} LEFT JOIN ledgers USING (ledger_id) WHERE amount > 0 GROUP BY 1, 2""",
        data_dir,
    )
    estimates = insights.approx_amount_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact)
    for row in estimates:
        (amounts,) = exact[row[:2]]
        assert (row.posting_count, row.max_amount) == (len(amounts), amounts[-1])
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert estimate in amounts
            assert (
                bisect_left(amounts, estimate) <= (quantile + 0.002) * len(amounts) + 1
            )
            assert (
                bisect_right(amounts, estimate) >= (quantile - 0.002) * len(amounts) - 1
            )


@pytest.mark.parametrize("min_share", [0.002, 0.02])
def test_frequent_payees(spark, data_dir, min_share):
    exact = query_exact_results(
        f"""SELECT posting_year, payee, count(*) AS n, sum(count(*)) OVER (PARTITION BY posting_year)::BIGINT AS total
            FROM {EXPENSES_SUBQUERY} WHERE payee IS NOT NULL AND amount > 0 GROUP BY posting_year, payee""",
        data_dir,
    )
    rows = sketches.find_frequent_payees(
        spark.read.parquet(f"{data_dir}/postings.parquet"), min_share
    ).collect()
    rows_by_key = {row[:2]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    assert {
        key for key, (count, total) in exact.items() if count >= min_share * total
    } <= set(rows_by_key)
    for key, row in rows_by_key.items():
        count, total = exact[key]
        assert row.year_postings == total
        assert count >= min_share / 2 * total
        assert abs(row.estimated_count - count) <= min_share / 4 * total
