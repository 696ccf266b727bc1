"""Check that every job with a reference SQL query returns exactly the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallybook.cli import available_jobs
from tallybook.operators.running import SLICE_ROWS_CONF
from tallybook.plans.sheets import class_totals
from tallybook.plans.sql import list_query_names
from tests.builders import changed_settings
from tests.comparing import assert_matches_sql

JOBS = available_jobs()
JOBS_WITH_SQL = sorted(set(JOBS) & set(list_query_names()))


def run_comparisons_concurrently(request, spark, data_dir):
    """Run the comparisons for the selected tests concurrently, since one small job leaves most cores idle."""

    def compare(name):
        assert_matches_sql(JOBS[name](spark, data_dir), name, data_dir)

    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(compare, name)
            for name in (test.callspec.params["name"] for test in selected_tests)
        }


@pytest.fixture(scope="module")
def on_ordinary_tables(request, spark, medium_dir):
    return run_comparisons_concurrently(request, spark, medium_dir)


@pytest.fixture(scope="module")
def on_awkward_tables(request, spark, awkward_dir):
    with changed_settings(
        spark, {SLICE_ROWS_CONF: 3, "spark.sql.session.timeZone": "Pacific/Chatham"}
    ):
        return run_comparisons_concurrently(request, spark, awkward_dir)


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.withColumn("untotalled", df.untotalled + 1),
        lambda df: df.withColumn("untotalled", df.untotalled.cast("double")),
        lambda df: df.union(df.limit(1)),
        lambda df: df.limit(3),
    ],
)
def test_sql_comparison_detects_incorrect_results(spark, small_dir, spoil):
    with pytest.raises(AssertionError):
        assert_matches_sql(
            spoil(class_totals(spark, small_dir)), "class_totals", small_dir
        )
