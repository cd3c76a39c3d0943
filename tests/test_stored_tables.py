"""Tests for stored tables, merged tables and the shared folder."""

import json
import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, configured, make_df, stopping_at
from thriftwatt.errors import SettingError, SourceError
from thriftwatt.limits import ROWS_PER_TASK_KEY
from thriftwatt.storage import workspace
from thriftwatt.storage.files import SharedPath
from thriftwatt.storage.merged_table import MergedTable
from thriftwatt.storage.stored_table import StoredTable

SCHEMA = "period string, key int, n bigint"


def totals(spark, location):
    def sum_by_key(df):
        return df.groupBy("period", "key").agg(F.sum("n").alias("n"))

    return MergedTable(
        spark, str(location), SCHEMA, part=F.col("period"), combine=sum_by_key
    )


def test_unwritten_table_reads_as_empty_only_if_schema_is_known(spark, tmp_path):
    assert StoredTable(spark, str(tmp_path), SCHEMA).read().collect() == []
    with pytest.raises(SourceError, match="no table"):
        StoredTable(spark, str(tmp_path)).read()


def test_partition_overwrite_preserves_other_partitions_and_earlier_snapshots(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path / "odd [name] {1}"))
    initial_rows = [("a", 1, 1), ("b", 1, 1), ("c", 1, 1)]
    table.replace(make_df(spark, SCHEMA, initial_rows), part=F.col("period"))
    snapshot_df = table.read()
    table.replace(
        make_df(spark, SCHEMA, [("b", 2, 2)]), part=F.col("period"), only=["b", "c"]
    )
    assert_rows_equal(table.read(), [("a", 1, 1), ("b", 2, 2)])
    assert_rows_equal(table.read(["b", "absent"]), [("b", 2, 2)])
    assert_rows_equal(snapshot_df, initial_rows)
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "part=b",
        "part=c",
    ]


def test_interrupted_write_preserves_previous_version(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).replace(
        make_df(spark, SCHEMA, [("a", 1, 1)]), progress={"batch": 1}
    )
    with stopping_at("versions"):
        StoredTable(spark, str(tmp_path)).replace(
            make_df(spark, SCHEMA, [("a", 2, 2)]), progress={"batch": 2}
        )
    table = StoredTable(spark, str(tmp_path))
    assert (table.version, table.progress, len(table.unused_folders())) == (
        1,
        {"batch": 1},
        1,
    )
    assert_rows_equal(table.read(), [("a", 1, 1)])


def test_append_is_idempotent_and_visible_to_other_handles(spark, tmp_path):
    reader = StoredTable(spark, str(tmp_path))
    writer = StoredTable(spark, str(tmp_path))
    for batch_id in (0, 0, 1, 0):
        writer.append(
            make_df(spark, SCHEMA, [("a", batch_id, 1)]), progress={"stream": batch_id}
        )
    for handle in (reader, StoredTable(spark, str(tmp_path))):
        assert_rows_equal(handle.read(), [("a", 0, 1), ("a", 1, 1)])
    assert (
        len(json.loads((tmp_path / "versions/00000002.json").read_text())["folders"])
        == 1
    )


def test_unused_folders_raises_for_non_table_directory(spark, tmp_path):
    (tmp_path / "data" / "precious").mkdir(parents=True)
    with pytest.raises(SourceError, match="no table"):
        StoredTable(spark, str(tmp_path)).unused_folders()


def test_second_writer_cannot_overwrite_version(spark, tmp_path):
    path = SharedPath(spark, str(tmp_path / "note"))
    path.create(b"first")
    with pytest.raises(FileExistsError):
        path.create(b"second")
    assert path.read_bytes() == b"first"


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = totals(spark, tmp_path)
    table.merge(make_df(spark, SCHEMA, [("a", 1, 1), ("b", 1, 1)]))
    unaffected_folders = table.stored.folders(["a"])
    table.merge(make_df(spark, SCHEMA, [("b", 1, 2), ("c", 1, 1)]))
    assert table.stored.folders(["a"]) == unaffected_folders
    assert_rows_equal(table.stored.read(), [("a", 1, 1), ("b", 1, 3), ("c", 1, 1)])


def test_small_late_batches_do_not_rewrite_large_partition(spark, tmp_path):
    table = totals(spark, tmp_path)
    rng = random.Random(1)
    expected = Counter(range(1000))
    with configured(spark, {ROWS_PER_TASK_KEY: 1}):
        table.merge(make_df(spark, SCHEMA, [("a", key, 1) for key in expected]))
        (base_folder,) = table.stored.folders()
        folder_states = []
        for batch_size in (40, 2, 2, 30, 60):
            keys = rng.choices(range(1100), k=batch_size)
            expected.update(keys)
            table.merge(make_df(spark, SCHEMA, [("a", key, 1) for key in keys]))
            assert_rows_equal(
                table.read(), [("a", key, n) for key, n in expected.items()]
            )
            folder_states.append(
                (base_folder in table.stored.folders(), len(table.stored.folders()))
            )
    assert folder_states == [(True, 2), (True, 3), (True, 3), (True, 2), (False, 1)]


def test_plain_parquet_read_returns_current_rows_after_compaction(spark, tmp_path):
    table = totals(spark, tmp_path)
    with configured(spark, {ROWS_PER_TASK_KEY: 1}):
        table.merge(
            make_df(spark, SCHEMA, [("a", key, 1) for key in range(20)] + [("b", 0, 1)])
        )
        table.merge(make_df(spark, SCHEMA, [("a", 0, 1), ("b", 0, 1)]))
    assert len(table.stored.folders()) == 3
    table.settle()
    expected = [("a", 0, 2), ("b", 0, 2), *(("a", key, 1) for key in range(1, 20))]
    assert_rows_equal(spark.read.parquet(*table.stored.current_folders()), expected)


def test_small_partition_is_written_as_one_file_regardless_of_task_count(
    spark, tmp_path
):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals(spark, tmp_path).merge(
            make_df(
                spark,
                SCHEMA,
                [(period, key, 1) for period in "abc" for key in range(99)],
            )
        )
    assert len(list(tmp_path.rglob("*.parquet"))) == 3


def test_empty_append_records_progress_and_adds_no_folder(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.append(make_df(spark, SCHEMA, []), progress={"stream": 0})
    assert (
        table.holds({"stream": 0})
        and table.folders() == []
        and table.read().collect() == []
    )


def test_temporary_files_are_written_to_configured_shared_folder(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(workspace.create_unique_folder(spark, "test")).is_relative_to(
        shared_dir
    )
    assert all(
        str(shared_dir) in file
        for file in workspace.materialize_as_parquet(
            spark.range(3), "test"
        ).inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(SettingError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_folder_cleanup_preserves_sibling_folders(spark):
    sibling_dir = Path(workspace.create_unique_folder(spark, "test"))
    with workspace.scratch_folder(spark, "test") as scratch_dir:
        Path(scratch_dir, "file").touch()
    assert sibling_dir.exists() and not Path(scratch_dir).exists()


def test_cached_dataframe_is_unpersisted_on_context_exit(spark):
    with workspace.cached(spark.range(5)) as df:
        assert df.storageLevel.useMemory and df.storageLevel.useDisk
    assert not df.storageLevel.useMemory
