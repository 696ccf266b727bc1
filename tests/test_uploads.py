import random
from collections import Counter, defaultdict

import pytest

from tallybook.operators.uploads import compare_with_earlier_uploads
from tallybook.plans.scans import compare_uploads, journal_scan_text
from tallybook.sources.journals import RAW_FIELDS
from tallybook.sources.tables import JOURNAL_FILES
from tests.builders import START, collect_task_metrics, make_uploads_df, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows


def make_journal_csv(amounts):
    return "\n".join(["Amount", *map(str, amounts)])


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_compare_uploads_matches_brute_force_comparison(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ledger_by_file = dict(
        JOURNAL_FILES.read(spark, data_dir).select("file_id", "ledger_id").collect()
    )
    records = defaultdict(Counter)
    for row in journal_scan_text(spark, data_dir).collect():
        records[row.file_id][tuple(row[name] for name in RAW_FIELDS)] += 1

    expected = []
    for file_id, ledger in ledger_by_file.items():
        candidates = [
            other
            for other in ledger_by_file
            if other < file_id
            and ledger_by_file[other] == ledger
            and records[other] & records[file_id]
        ]
        overlap, earlier_id = max(
            (
                ((records[other] & records[file_id]).total(), other)
                for other in candidates
            ),
            default=(0, None),
        )
        expected.append(
            (
                file_id,
                earlier_id,
                records[file_id].total() - overlap,
                records[earlier_id].total() - overlap,
            )
        )
    result_df = compare_uploads(spark, data_dir)
    assert_same_rows(
        result_df.select("file_id", "earlier_file_id", "added", "dropped"), expected
    )


def test_finds_closest_match_among_randomly_overlapping_files(
    spark, tmp_path, tiny_slices
):
    rng = random.Random(5)
    files = [
        (
            file_id,
            ledger,
            START,
            make_journal_csv(rng.choices(range(3 * ledger), k=rng.randrange(9))),
        )
        for file_id, ledger in enumerate(rng.choices([1, 2, 5, 20], k=600))
    ]
    data_dir = write_tables(tmp_path, journal_files=files)
    assert_matches_sql(compare_uploads(spark, data_dir), "compare_uploads", data_dir)


def test_record_shared_by_all_files_does_not_cause_quadratic_join(spark, tmp_path):
    count = 5000
    files_df = make_uploads_df(
        spark,
        JOURNAL_FILES,
        *(make_journal_csv(["standing", i, i + 2]) for i in range(count))
    )
    result_rows = []
    tasks = collect_task_metrics(
        spark,
        tmp_path,
        lambda: result_rows.extend(compare_with_earlier_uploads(files_df).collect()),
    )
    assert [row.earlier_file_id for row in sorted(result_rows)] == [
        None,
        0,
        *range(count - 2),
    ]
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        < 100 * count
    )
