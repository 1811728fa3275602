"""Tests for table storage and scratch directories."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from revtide.storage.scratch import materialize, create_scratch_folder, workspace
from revtide.storage.tables import RANGE_BYTES_SETTING, Warehouse
from tests.support import (
    assert_rows_equal,
    make_df,
    create_isolated_session,
    stop_before_commit,
    to_tuples,
)

SCHEMA = "id bigint, part int"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path)


def list_snapshots(table):
    return sorted(
        int(path.name.partition("=")[2]) for path in Path(table.path).iterdir()
    )


def test_missing_table_reads_empty_with_schema_and_raises_without(warehouse):
    assert warehouse.table("t", SCHEMA).read().dtypes == [
        ("id", "bigint"),
        ("part", "int"),
    ]
    with pytest.raises(FileNotFoundError):
        warehouse.table("t").read()


def test_interrupted_write_preserves_previous_snapshot(spark, warehouse, monkeypatch):
    table = warehouse.table("t").replace(make_df(spark, SCHEMA, [(1, 1)]), step=1)
    with stop_before_commit(monkeypatch, "t"):
        table.replace(make_df(spark, SCHEMA, [(2, 2)]), step=2)
    reopened_table = warehouse.table("t")
    assert_rows_equal(reopened_table.read(), [(1, 1)])
    assert reopened_table.notes() == {"step": 1}
    assert_rows_equal(
        reopened_table.replace(make_df(spark, SCHEMA, [(3, 3)])).read(), [(3, 3)]
    )


def test_replace_with_empty_df_clears_partitions(spark, warehouse):
    table = warehouse.table("t", partition_by="part")
    table.replace(make_df(spark, SCHEMA, [(1, 1), (2, 2)]))
    assert_rows_equal(table.replace(make_df(spark, SCHEMA, []), [1]).read(), [(2, 2)])
    assert_rows_equal(table.replace(make_df(spark, SCHEMA, [])).read(), [])


def test_replace_rejects_rows_outside_target_partitions(spark, warehouse):
    table = warehouse.table("t", partition_by="part").replace(
        make_df(spark, SCHEMA, [(1, 1)])
    )
    with pytest.raises(ValueError, match="outside"):
        table.replace(make_df(spark, SCHEMA, [(9, 1)]), [2])
    assert_rows_equal(table.read(), [(1, 1)])


def test_run_removes_only_its_own_outdated_snapshots(spark, warehouse):
    warehouse.store("t", make_df(spark, SCHEMA, [(0, 0)]))
    reopened_table = warehouse.table("t")
    for _ in range(4):
        reopened_table.replace(reopened_table.read().selectExpr("id + 1 AS id", "part"))
    assert list_snapshots(reopened_table) == [1, 4, 5]
    assert [
        int(path.rpartition("=")[2]) for path in reopened_table.outdated_snapshots()
    ] == [1, 4]
    assert_rows_equal(reopened_table.read(), [(4, 0)])


def merge_ids(table, spark, ids):
    df = make_df(spark, SCHEMA, [(row_id, 0) for row_id in ids])
    table.merge(df, df.union)
    return set(table.read().inputFiles())


def make_keyed_table(spark, warehouse_dir, max_range_bytes):
    session = create_isolated_session(
        spark, {RANGE_BYTES_SETTING: str(max_range_bytes)}
    )
    return Warehouse(session, warehouse_dir).keyed_table("t", "id", SCHEMA)


def test_merge_rewrites_only_affected_key_ranges(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path, 100)
    large_id = 10**12
    files_before = merge_ids(table, spark, [-1, 1, large_id])
    files_after = merge_ids(table, spark, [large_id + 1])
    assert_rows_equal(table.read(), [(-1, 0), (1, 0), (large_id, 0), (large_id + 1, 0)])
    assert len(files_before & files_after) == 2


def test_ranges_stay_within_size_limit_for_any_key_distribution(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path, 8_000)
    sparse_ids = range(-(2**63), 2**63, 2**52 + 1)
    batches = [range(9_000), sparse_ids, range(9_000, 18_000), [2**63 - 1]]
    *_, files_before, files_after = (merge_ids(table, spark, ids) for ids in batches)
    assert_rows_equal(table.read().select("id"), [(n,) for ids in batches for n in ids])
    assert (
        max(Path(urlparse(file).path).stat().st_size for file in files_after) <= 8_000
    )
    assert len(files_before) > 12 and len(files_before - files_after) == 1
    matched_df = table.matching(make_df(spark, SCHEMA, [(2**63 - 1, 7)]))
    assert (
        to_tuples(matched_df) == [(2**63 - 1, 0)] and len(matched_df.inputFiles()) == 1
    )


def test_skewed_key_exceeding_size_limit_gets_its_own_range(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path, 8_000)
    df = make_df(spark, SCHEMA, [(5, n) for n in range(9_000)] + [(4, 0), (6, 0)])
    table.merge(df, df.union)
    assert table.ranges_of(df) == [-(2**63), 5, 6]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_workspace_is_removed_on_context_exit(spark):
    with workspace(spark) as scratch_dir:
        assert materialize(spark.range(3), scratch_dir).count() == 3
    assert not Path(scratch_dir).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=sc))
