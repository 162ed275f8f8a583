from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from fieldbook.runtime import (
    materialize,
    get_checkpoint_root,
    temporary_folder,
    write_and_read,
)
from fieldbook.sources.folders import Folder
from fieldbook.sources.warehouse import (
    ConcurrentWriteError,
    TableNotFoundError,
    Warehouse,
)
from tests.support import assert_same_rows, read_table_rows


def ids(df):
    return sorted(row.id for row in df.collect())


def test_transaction_is_visible_only_after_commit(spark, warehouse):
    with warehouse.change() as txn:
        txn.append("a", spark.range(2))
    with warehouse.change() as txn:
        txn.replace("a", txn.table("a").selectExpr("id + 10 AS id"))
        txn.append("b", spark.range(1))
        assert (ids(txn.table("a")), ids(warehouse.table("a"))) == ([10, 11], [0, 1])
        with pytest.raises(TableNotFoundError):
            warehouse.table("b")
    reopened = Warehouse(spark, warehouse.root)
    assert (ids(reopened.table("a")), ids(reopened.table("b"))) == ([10, 11], [0])
    assert ids(reopened.snapshot(1).table("a")) == [0, 1]


def test_failed_write_rolls_back_transaction(spark, warehouse):
    with warehouse.change() as txn:
        txn.append("a", spark.range(2))
    with pytest.raises(PySparkException), warehouse.change() as txn:
        txn.append("b", spark.range(1))
        txn.marks["progress"] = 1
        txn.replace(
            "a",
            spark.range(100).selectExpr("if(id < 99, id, raise_error('lost')) AS id"),
        )
    assert (warehouse.snapshot().names(), warehouse.mark("progress")) == (["a"], None)
    assert ids(warehouse.table("a")) == [0, 1]


def test_unused_folders_lists_replaced_but_not_uncommitted_folders(spark, warehouse):
    assert warehouse.unused_folders() == []
    for _ in range(2):
        with warehouse.change() as txn:
            txn.replace("a", spark.range(2))
            assert warehouse.unused_folders() == []
    assert warehouse.unused_folders() == warehouse.snapshot(1).folders("a")


def test_concurrent_write_rejects_later_commit(warehouse):
    with pytest.raises(ConcurrentWriteError), warehouse.change() as stale_txn:
        stale_txn.marks["slower"] = True
        warehouse.once("faster")
    assert warehouse.snapshot().marks == {"faster": True}


def test_snapshot_resolves_latest_version(warehouse):
    for version in range(1, 20):
        warehouse.once(f"step {version}")
        warehouse.once(f"step {version}", lambda txn: pytest.fail("a step ran twice"))
        assert warehouse.snapshot().version == version


def test_append_resolves_columns_by_name_and_excludes_extra_columns_from_table(
    spark, small_dir, warehouse
):
    original_rows = read_table_rows(small_dir, "managers")
    new_manager_df = spark.sql(
        "SELECT 'x' AS origin, 1 AS is_reviewer, 'B' AS last_name, NULL AS first_name, -1 AS mgr_id"
    )
    with warehouse.with_copies(small_dir, "managers").change() as txn:
        assert txn.append("managers", new_manager_df).first().origin == "x"
    expected = [*(row.values() for row in original_rows), (-1, None, "B", 1)]
    assert_same_rows(
        warehouse.with_copies(small_dir, "managers").table("managers"), expected
    )
    assert read_table_rows(small_dir, "managers") == original_rows


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_temporary_folder_is_deleted_on_exit_without_affecting_other_data(spark):
    materialized_df = materialize(spark.range(3), "test")
    with temporary_folder(spark, "test") as folder:
        write_and_read(materialized_df, folder)
        assert Folder(folder).exists()
    assert not Folder(folder).exists() and materialized_df.count() == 3


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))
