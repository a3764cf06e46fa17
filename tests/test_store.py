from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from tests.support import rows, stored
from tillhouse.sources import scratch
from tillhouse.sources.store import Store, partition_by_id_range


@pytest.fixture
def store(spark, tmp_path):
    """Return a store whose `numbers` table has IDs 0 to 5 in partitions 1, 2 and null."""
    store = Store(spark, tmp_path)
    with store.update() as update:
        update.replace("numbers", spark.range(6), "nullifzero(id % 3)")
    return store


def ids(df) -> list[int]:
    return [key for (key,) in rows(df)]


def test_read_returns_only_selected_partitions(store):
    assert ids(store.read("numbers", [1, None, 7])) == [0, 1, 3, 4]
    assert ids(store.read("numbers", [])) == []


def test_merge_rewrites_only_affected_partitions(spark, store):
    unaffected_dirs = store.folders("numbers", [2, None])
    with store.update() as update:
        before, after = update.merge(
            "numbers", spark.range(1, 5, 3), lambda a, b: a.subtract(b)
        )
    assert (ids(before), ids(after), ids(store.read("numbers"))) == (
        [1, 4],
        [],
        [0, 2, 3, 5],
    )
    assert store.folders("numbers") == unaffected_dirs


def test_failed_update_commits_nothing(spark, store):
    before = stored(store)
    failing_df = spark.range(9, numPartitions=9).selectExpr(
        "if(id < 8, id, raise_error('lost')) AS id"
    )
    with pytest.raises(PySparkException), store.update(batch=1) as update:
        update.replace("other", spark.range(1))
        update.rewrite("numbers", failing_df)
    assert stored(store) == before
    assert store.mark("batch") is None


def test_replace_preserves_reader_snapshots_and_existing_files(spark, store):
    snapshot_df = store.read("numbers")
    original_paths = set(Path(store.root).rglob("*"))
    first_write_dir = str(Path(store.folders("numbers")[0]).parent)
    store.replace(numbers=spark.range(1))
    assert (ids(snapshot_df), ids(store.read("numbers"))) == (list(range(6)), [0])
    assert original_paths < set(Path(store.root).rglob("*"))
    assert store.superseded() == [first_write_dir]


def test_compact_preserves_rows_and_metadata_and_rewrites_only_fragmented_partitions(
    spark, store
):
    store.replace(flat=spark.range(2))
    with store.update(batch=4) as update:
        update.append_all(numbers=spark.range(6, 8), flat=spark.range(2))
    before = stored(store)
    unaffected_dirs = store.folders("numbers", [2])
    store.compact()
    assert (stored(store), store.mark("batch")) == (before, 4)
    assert [len(store.folders(name)) for name in ("flat", "numbers")] == [1, 3]
    assert store.folders("numbers", [2]) == unaffected_dirs


def test_consolidate_merges_small_new_dirs_and_skips_large_existing_dir(spark, store):
    store.replace(flat=spark.range(100_000))
    large_dirs = store.folders("flat")
    with patch("tillhouse.sources.store.MAX_FOLDERS", 3), store.update() as update:
        for _ in range(3):
            update.append("flat", spark.range(-2, 0))
            update.consolidate("flat", lambda df: df.distinct())
    assert store.folders("flat")[:-1] == large_dirs
    assert store.read("flat").count() == 100_002


def test_id_range_partitions_increase_monotonically_without_overflow(spark):
    ids_df = spark.range(-(2**63), 2**63 - 1, 2**53).union(spark.range(0, 2**30, 2**20))
    partitions = [
        p
        for _, p in rows(
            ids_df.distinct().selectExpr("id", partition_by_id_range("id"))
        )
    ]
    assert partitions == sorted(set(partitions))


def test_new_reader_resolves_latest_version(spark, store):
    for batch_id in range(40):
        with store.update(batch=batch_id):
            pass
        assert Store(spark, store.root).mark("batch") == batch_id


def test_concurrent_write_conflict_fails_second_commit(spark, store):
    with pytest.raises(FileExistsError), store.update() as update:
        update.append("numbers", spark.range(10, 11))
        Store(spark, store.root).replace(numbers=spark.range(1))
    assert ids(store.read("numbers")) == [0]


def test_declare_does_not_overwrite_existing_table(store):
    store.declare("numbers", "id bigint")
    store.declare("names", "name string")
    assert [len(table_rows) for table_rows in stored(store).values()] == [0, 6]


def test_materialize_writes_to_shared_scratch_dir(spark):
    scratch_dir = scratch.get_scratch_dir(spark).removeprefix("file:")
    assert all(
        scratch_dir in path for path in scratch.materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
