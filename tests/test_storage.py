import random
from pathlib import Path
from unittest import mock

import pytest

from tests.support import (
    list_files,
    create_df,
    in_order,
    collect_rows,
    settings,
    stopping_at,
)
from tillbook.storage.folders import Folder
from tillbook.storage.scratch import CHECKPOINT_DIR_KEY, materialize, get_checkpoint_dir
from tillbook.storage.tables import KeyedTable, AppendOnlyTable

SCHEMA = "key long, value long"


def test_folder_listing(spark, tmp_path):
    folder = Folder(spark, tmp_path / "sales, 100% é")
    assert folder.names() == Folder(spark, tmp_path).names() == []
    for name in ("v1", "a, b", "[x]"):
        (tmp_path / "sales, 100% é" / name).mkdir(parents=True)
    assert (
        folder.names()
        == Folder(spark, f"file://{tmp_path}/sales, 100% é/").names()
        == ["[x]", "a, b", "v1"]
    )


def test_publish_archives_previous_output(spark, tmp_path):
    folder = Folder(spark, tmp_path) / "report"
    folder.publish(spark.range(3).write.parquet)
    previous_files = list_files(tmp_path / "report")
    folder.publish(spark.range(5).write.parquet)
    assert spark.read.parquet(folder.path).count() == 5
    assert [
        list_files(archived_dir) for archived_dir in tmp_path.glob("_replaced/*/report")
    ] == [previous_files]


def test_interrupted_publish_leaves_folder_unchanged(spark, tmp_path):
    folder = Folder(spark, tmp_path) / "report"
    with stopping_at("report"):
        folder.publish(spark.range(3).write.parquet)
    assert not folder.exists()
    folder.publish(spark.range(4).write.parquet)
    with stopping_at("report"):
        folder.publish(spark.range(5).write.parquet)
    assert folder.is_published() and spark.read.parquet(folder.path).count() == 4


def test_uncommitted_batch_is_ignored_and_then_replaced(spark, tmp_path):
    table = AppendOnlyTable(Folder(spark, tmp_path), SCHEMA)
    table.append(create_df(spark, SCHEMA, [(1, 1)]))
    # Simulate a batch directory left behind by an interrupted rename.
    create_df(spark, SCHEMA, [(2, 2)]).write.parquet(
        str(tmp_path / "v00000001-00000001")
    )
    assert collect_rows(table.read()) == [(1, 1)]
    table.append(create_df(spark, SCHEMA, [(2, 2), (3, 3)]))
    for df in (table.read(), spark.read.parquet(f"{tmp_path}/v*")):
        assert sorted(collect_rows(df)) == [(1, 1), (2, 2), (3, 3)]


def test_keyed_table_preserves_upsert_semantics_across_merges_and_compaction(
    spark, tmp_path
):
    rng = random.Random(5)
    table = KeyedTable(Folder(spark, tmp_path), SCHEMA, ["key"])
    table.BATCHES_PER_MERGE = 2
    snapshots: list[list[tuple]] = [[]]
    for version in range(6):
        keys = rng.sample([None, *range(6)], 4)
        rows = [
            (key, 10 * version + n)
            for key in keys[:3]
            for n in range(rng.randint(1, 2))
        ]
        table.upsert(
            create_df(spark, SCHEMA, rows),
            replacing=create_df(spark, "key long", [(key,) for key in keys[2:]]),
        )
        snapshots.append(
            in_order([row for row in snapshots[-1] if row[0] not in keys] + rows)
        )
        assert in_order(collect_rows(table.read())) == snapshots[-1]
        assert in_order(collect_rows(table.written_in(version))) == in_order(rows)
    assert len({Path(name).parent for name in table.read().inputFiles()}) == 3

    keys_df = create_df(spark, "key long", [(None,), (2,)])
    assert in_order(collect_rows(table.read(2, keys=keys_df))) == [
        row for row in snapshots[3] if row[0] in (None, 2)
    ]
    table.compact()
    assert table.version == 5 and in_order(collect_rows(table.read())) == snapshots[-1]
    live_dfs = [table.read(), table.read(4), table.written_in(5)]
    live_dirs = {Path(name).parent.name for df in live_dfs for name in df.inputFiles()}
    assert {Path(path).name for path in table.obsolete_paths()} == {
        path.name for path in tmp_path.glob("v*")
    } - live_dirs


def test_read_raises_on_missing_batch(spark, tmp_path):
    (Folder(spark, tmp_path) / "v00000001-00000001").publish(
        create_df(spark, SCHEMA, [(2, 2)]).write.parquet
    )
    with pytest.raises(FileNotFoundError, match="version 1"):
        AppendOnlyTable(Folder(spark, tmp_path), SCHEMA).read()


def test_append_rejects_duplicate_version(spark, tmp_path):
    table = AppendOnlyTable(Folder(spark, tmp_path), SCHEMA)
    table.append(create_df(spark, SCHEMA, []), version=3)
    with pytest.raises(ValueError, match="already holds"):
        table.append(create_df(spark, SCHEMA, []), version=3)


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {CHECKPOINT_DIR_KEY: str(tmp_path)}):
            materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3 and all(
        str(tmp_path) in name for name in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(session)
