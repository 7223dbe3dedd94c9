"""Tests for atomic table writes in the store."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from martwright import Store
from martwright.operators.frames import stage, materialize_temporarily
from martwright.storage.folders import (
    SHARED_FOLDER_SETTING,
    HadoopPath,
    new_scratch_path,
)
from martwright.storage.store import WriteConflict, collect_partition_ids
from martwright.storage.tables import SchemaError, Table, partition_by_id
from tests.support import make_df, collect_values

UNPARTITIONED_TABLE = Table("plain", "id bigint")
PARTITIONED_TABLE = Table("by_tens", "id bigint", partition="id div 10")


@pytest.fixture
def ids(spark):
    return lambda *values: make_df(spark, "id bigint", [(value,) for value in values])


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: Store(spark, str(tmp_path))


def test_missing_table_reads_as_empty(reopen):
    assert not reopen().holds(UNPARTITIONED_TABLE)
    assert reopen().read(UNPARTITIONED_TABLE).dtypes == [("id", "bigint")]
    assert reopen().read(UNPARTITIONED_TABLE).isEmpty()


def test_table_can_be_overwritten_from_its_own_snapshot(reopen, ids):
    store = reopen()
    original_df = store.publish(UNPARTITIONED_TABLE, ids(1, 2))
    store.publish(UNPARTITIONED_TABLE, original_df.selectExpr("id * 10 AS id"))
    assert collect_values(reopen().read(UNPARTITIONED_TABLE), "id") == [10, 20]
    assert collect_values(original_df, "id") == [1, 2]


@pytest.mark.parametrize("table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE])
def test_delta_contains_only_latest_append(reopen, ids, table):
    for appended_ids, expected_ids in [
        ([1, 11], [1, 11]),
        ([2], [1, 2, 11]),
        ([], [1, 2, 11]),
    ]:
        with reopen().commit() as changes:
            changes.append(table, ids(*appended_ids), as_delta=True)
        assert collect_values(reopen().read(table), "id") == expected_ids
        assert collect_values(reopen().read(table.delta), "id") == appended_ids


def test_earlier_deltas_stay_readable_by_version(spark, tmp_path, reopen, ids):
    for value in (1, 2):
        with reopen().commit() as changes:
            changes.append(UNPARTITIONED_TABLE, ids(value), as_delta=True)
    assert reopen().version == 2
    assert collect_values(
        Store(spark, str(tmp_path), version=1).read(UNPARTITIONED_TABLE.delta), "id"
    ) == [1]


def test_latest_commit_is_found_without_directory_listing(reopen, monkeypatch):
    store = reopen()
    monkeypatch.delattr(HadoopPath, "names")
    for position in range(1, 19):
        with store.commit() as changes:
            changes.record("writer", position)
        assert reopen().progress("writer") == position


def test_store_opens_after_oldest_commits_are_archived(tmp_path, reopen):
    for position in range(1, 5):
        with reopen().commit() as changes:
            changes.record("writer", position)
    for commit_file in sorted((tmp_path / "commits").glob("*.json"))[:2]:
        commit_file.rename(tmp_path / commit_file.name)
    assert reopen().progress("writer") == 4


def test_aborted_commit_leaves_no_visible_changes(reopen, ids):
    reopen().publish(UNPARTITIONED_TABLE, ids(1))
    with pytest.raises(KeyboardInterrupt), reopen().commit() as changes:
        changes.replace(UNPARTITIONED_TABLE, ids(2))
        changes.append(PARTITIONED_TABLE, ids(3))
        changes.record("writer", 1)
        raise KeyboardInterrupt
    store = reopen()
    assert collect_values(store.read(UNPARTITIONED_TABLE), "id") == [1]
    assert not store.holds(PARTITIONED_TABLE)
    assert store.progress("writer") is None
    assert len(store.unused_folders()) == 1


def test_partition_overwrite_does_not_rewrite_other_partitions(reopen, ids):
    store = reopen()
    store.publish(PARTITIONED_TABLE, ids(-15, 1, 11, 21))
    untouched_paths = store.paths(PARTITIONED_TABLE.name, [-1, 0])
    with store.commit() as changes:
        changes.replace(PARTITIONED_TABLE, ids(12), [1, 2])
    assert collect_values(store.read(PARTITIONED_TABLE), "id") == [-15, 1, 12]
    assert store.paths(PARTITIONED_TABLE.name, [-1, 0]) == untouched_paths
    with pytest.raises(ValueError, match="other partitions"), store.commit() as changes:
        changes.replace(PARTITIONED_TABLE, ids(31), [1])


def test_concurrent_writers_conflict_only_on_same_table(reopen, ids):
    first_writer = reopen()
    second_writer = reopen()
    third_writer = reopen()
    first_writer.publish(UNPARTITIONED_TABLE, ids(1))
    second_writer.publish(PARTITIONED_TABLE, ids(2))
    with pytest.raises(WriteConflict, match="plain"):
        third_writer.publish(UNPARTITIONED_TABLE, ids(3))
    assert collect_values(reopen().read(UNPARTITIONED_TABLE), "id") == [1]
    assert collect_values(reopen().read(PARTITIONED_TABLE), "id") == [2]


def test_publish_rejects_column_type_mismatch(reopen, ids):
    with pytest.raises(SchemaError, match="id is int, expected bigint"):
        reopen().publish(UNPARTITIONED_TABLE, ids(1).selectExpr("int(id) AS id"))


def test_compaction_preserves_rows_and_delta(reopen, ids):
    store = reopen()
    for value in (1, 2, 3):
        with store.commit() as changes:
            changes.append(PARTITIONED_TABLE, ids(value), as_delta=True)
    store.compact(PARTITIONED_TABLE)
    assert len(store.paths(PARTITIONED_TABLE.name)) == 1
    assert collect_values(store.read(PARTITIONED_TABLE), "id") == [1, 2, 3]
    assert collect_values(store.read(PARTITIONED_TABLE.delta), "id") == [3]
    assert (
        collect_values(store.read(PARTITIONED_TABLE.added), "id") == [1, 2, 3]
        and not store.unused_folders()
    )
    store.forget(PARTITIONED_TABLE.added, store.version)
    assert len(store.unused_folders()) == 2


def test_sparse_ids_map_to_bounded_number_of_partitions(ids):
    striped_table = Table(
        "striped", "id bigint", partition_by_id("id", span=100, stripes=4)
    )
    assert collect_partition_ids(striped_table, ids(0, 99)) == {0}
    assert collect_partition_ids(
        striped_table, ids(*(-(3**n) for n in range(39)))
    ) == {0, 1, 2, 3}


def test_stage_writes_to_shared_folder(spark, ids):
    files = stage(ids(1)).inputFiles()
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(Path(shared_dir).name in Path(file).parts for file in files)


def test_materialize_temporarily_deletes_files_on_exit(spark, ids):
    with materialize_temporarily(ids(1)) as df:
        files = [HadoopPath(spark, file) for file in df.inputFiles()]
        assert collect_values(df, "id") == [1]
    assert files and not any(file.exists() for file in files)


def test_scratch_path_requires_shared_folder_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        new_scratch_path(cluster_session, "stage")
