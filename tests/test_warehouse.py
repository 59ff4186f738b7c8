"""Tests for warehouse storage, commits, schema validation and scratch folders."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from feedgate import Warehouse
from feedgate.custody import ACTIONS, TRADES
from feedgate.runtime import create_scratch_folder
from feedgate.sources.folder import TableFolder
from feedgate.sources.warehouse import Batch, ConcurrentWriteError, SchemaError
from tests.builders import action, collect_multiset, make_df, trade


def trades(spark, *rows):
    return make_df(spark, TRADES.staging, rows)


def get_staged_ids(warehouse):
    return collect_multiset(warehouse.read(TRADES.staging), "transaction_id")


def test_rows_are_visible_only_after_commit(spark, warehouse):
    folder = warehouse.write(TRADES.staging, trades(spark, trade()))
    pre_commit_df = warehouse.read(TRADES.staging)
    assert not get_staged_ids(Warehouse(spark, warehouse.root))

    warehouse.commit(Batch(TRADES.staging, [folder]))
    assert get_staged_ids(Warehouse(spark, warehouse.root)) == {"TXN1": 1}
    assert pre_commit_df.isEmpty()


def test_copied_warehouse_uses_its_own_folders(spark, warehouse, tmp_path):
    warehouse.append(TRADES.staging, trades(spark, trade("replaced")))
    warehouse.replace(TRADES.staging, trades(spark, trade("current")))
    warehouse_copy = Warehouse(
        spark, str(shutil.copytree(tmp_path / "warehouse", tmp_path / "copy"))
    )

    (unused_folder,), (active_folder,) = (
        warehouse_copy.unused_folders(),
        warehouse_copy.folders(TRADES.staging),
    )
    assert active_folder.startswith(warehouse_copy.root) and get_staged_ids(
        warehouse_copy
    ) == {"current": 1}
    assert collect_multiset(spark.read.parquet(unused_folder), "transaction_id") == {
        "replaced": 1
    }


def test_concurrent_write_is_rejected_and_first_commit_is_preserved(spark, warehouse):
    concurrent_writer = Warehouse(spark, warehouse.root)
    warehouse.append(TRADES.staging, trades(spark, trade("first")))
    with pytest.raises(ConcurrentWriteError):
        concurrent_writer.append(TRADES.staging, trades(spark, trade("second")))
    assert get_staged_ids(Warehouse(spark, warehouse.root)) == {"first": 1}


@pytest.mark.parametrize("amount", ["amount AS amt", "string(amount) AS amount"])
def test_export_with_schema_mismatch_is_rejected(spark, warehouse, tmp_path, amount):
    path = str(tmp_path / "stg_actions.parquet")
    actions_df = make_df(spark, ACTIONS.staging, [action()])
    actions_df.selectExpr("* EXCEPT (amount)", amount).write.parquet(path)
    with pytest.raises(SchemaError, match="amount is"):
        TableFolder(spark, tmp_path).read(ACTIONS.staging)
    with pytest.raises(SchemaError, match="amount is"):
        warehouse.attach({ACTIONS.staging: [path]})


def test_scratch_folder_is_created_in_shared_checkpoint_dir(spark):
    folder = create_scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(folder).parent == Path(checkpoint_dir)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "test"
        )
