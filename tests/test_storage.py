from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from tallybook.sources.stored import VersionedTable
from tallybook.workspace import (
    SHARED_FOLDER_SETTING,
    resolve_job_folder,
    materialize,
    materialize_steps,
    run_concurrently,
    get_shared_folder,
)
from tests.builders import make_df
from tests.comparing import assert_same_rows

SCHEMA = "id bigint, note string"


@pytest.mark.parametrize("upserts_per_snapshot", [1, 2, 20])
def test_all_table_versions_remain_readable(spark, folder, upserts_per_snapshot):
    table = VersionedTable(folder, SCHEMA, ["id"], upserts_per_snapshot)
    assert table.read().isEmpty()
    table.append(make_df(spark, SCHEMA, [(1, "a"), (2, "b")]), 0)
    table.upsert(
        make_df(spark, SCHEMA, [(1, "drop"), (2, None), (3, "c")]),
        1,
        remove_if=col("note") == "drop",
    )
    table.append(make_df(spark, SCHEMA, [(1, "back")]), 2)
    table.upsert(make_df(spark, SCHEMA, [(3, "d")]), 3)

    assert_same_rows(table.read(), [(1, "back"), (2, None), (3, "d")])
    assert_same_rows(table.read(before=2), [(2, None), (3, "c")])
    assert_same_rows(
        table.read(matching=make_df(spark, "id bigint", [(3,), (3,), (9,)])), [(3, "d")]
    )
    assert_same_rows(table.written_in(3), [(3, "d")])


def test_small_upserts_are_compacted_without_rewriting_large_table(spark, folder):
    table = VersionedTable(folder, SCHEMA, ["id"], upserts_per_snapshot=2)
    table.append(spark.range(20_000).withColumn("note", lit("old")), 0)
    initial_size = folder.size()
    for version, row in enumerate(
        [(1, "drop"), (2, "new"), (3, "drop"), (2, "newer"), (3, "back")], 1
    ):
        table.upsert(
            make_df(spark, SCHEMA, [row]), version, remove_if=col("note") == "drop"
        )
    assert_same_rows(
        table.read().filter("id < 4"), [(0, "old"), (2, "newer"), (3, "back")]
    )
    assert_same_rows(table.read(before=5).filter("id < 4"), [(0, "old"), (2, "newer")])
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 3
    assert folder.size() < 1.5 * initial_size


def test_committed_version_is_not_overwritten(spark, folder):
    table = VersionedTable(folder, SCHEMA)
    for note in ("first", "again"):
        table.append(make_df(spark, SCHEMA, [(1, note)]), 0)
    assert_same_rows(table.read(), [(1, "first")])


def test_uncommitted_version_is_ignored_and_can_be_retried(spark, folder, monkeypatch):
    table = VersionedTable(folder, SCHEMA, ["id"])
    table.append(make_df(spark, SCHEMA, [(1, "old")]), 0)
    with monkeypatch.context() as patch:
        patch.setattr(type(folder), "mark_done", lambda _: None)
        table.upsert(make_df(spark, SCHEMA, [(1, "lost"), (2, "lost")]), 1)
    assert_same_rows(table.read(), [(1, "old")])
    table.upsert(make_df(spark, SCHEMA, [(1, "new")]), table.next_version())
    assert_same_rows(table.read(), [(1, "new")])


def test_intermediate_data_is_written_to_configured_shared_folder(spark):
    shared_path = spark.conf.get(SHARED_FOLDER_SETTING)
    assert all(shared_path in path for path in materialize(spark.range(3)).inputFiles())
    assert resolve_job_folder(spark, "job").path.startswith(shared_path)
    assert resolve_job_folder(spark, "job") != resolve_job_folder(spark, "job")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_materialize_steps_cleans_up_intermediate_tables(spark):
    def count_scratch_tables():
        return len(
            list(Path(get_shared_folder(spark).path).glob("scratch-*/*/_SUCCESS"))
        )

    def step(df):
        counts.append(count_scratch_tables() - initial_count)
        return materialize(df).selectExpr("id + 1 AS id")

    initial_count, counts = count_scratch_tables(), []
    assert_same_rows(materialize_steps(spark.range(1), [step] * 3), [(3,)])
    assert [*counts, count_scratch_tables() - initial_count] == [0, 1, 1, 1]


def test_reading_matching_rows_uses_at_most_three_sorts(
    spark, folder, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    schema = "grp bigint, id bigint, note string"
    table = VersionedTable(folder, schema, ["grp", "id"])
    table.append(
        make_df(
            spark,
            schema,
            [(1, 1, "a"), (1, 2, "b"), (1, 2, "b"), (1, None, "c"), (2, 1, "d")],
        ),
        0,
    )
    table.upsert(make_df(spark, schema, [(1, 1, "e"), (1, 3, "f"), (1, None, "g")]), 1)
    table.upsert(make_df(spark, schema, [(1, 3, "h")]), 2)
    matched_df = table.read(matching=make_df(spark, "grp bigint", [(1,)]))
    matched_df.explain()
    assert capsys.readouterr().out.count("Sort [") <= 3
    assert_same_rows(matched_df, table.read().filter("grp = 1"))
