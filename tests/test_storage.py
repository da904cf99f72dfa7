"""Test warehouse commits, date-partitioned tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, day, get_physical_plan, create_table_df
from tillhouse.operators.frames import create_dataframe
from tillhouse.plans.maintenance import compact
from tillhouse.schema import MERCHANTS, TRANS_TYPES
from tillhouse.sources.days import DatePartitionedTable
from tillhouse.sources.scratch import materialized, new_scratch_path, shared_folder
from tillhouse.sources.warehouse import Warehouse

BATCH_SCHEMA = "v string, batch_date date"


def test_writes_are_isolated_until_commit_and_old_snapshots_stay_readable(spark, lake):
    with lake.warehouse.change() as txn:
        txn.append(MERCHANTS, create_table_df(spark, MERCHANTS, [(1, "first")]))
    with lake.warehouse.change() as txn:
        txn.append(
            MERCHANTS,
            create_dataframe(spark, "appname string, appid int", [("by name", 2)]),
        )
        assert txn.read(MERCHANTS).count() == 2
        assert lake.table(MERCHANTS).count() == 1
    compact(lake.warehouse, MERCHANTS)
    assert len(lake.folders(MERCHANTS)) == 1
    assert to_multiset(lake.table(MERCHANTS)) == to_multiset(
        [(1, "first"), (2, "by name")]
    )
    assert to_multiset(lake.warehouse.snapshot(1).read(MERCHANTS)) == to_multiset(
        [(1, "first")]
    )


def test_failed_transaction_leaves_all_tables_unchanged(spark, lake):
    with lake.warehouse.change() as txn:
        txn.append(MERCHANTS, create_table_df(spark, MERCHANTS, [(1, "kept")]))
    with pytest.raises(Exception, match="stopped"), lake.warehouse.change() as txn:
        txn.replace(MERCHANTS, create_table_df(spark, MERCHANTS, []))
        txn.append(
            TRANS_TYPES,
            spark.range(1).selectExpr(
                "id AS transtype", "raise_error('stopped') transtypename"
            ),
        )
    assert to_multiset(lake.table(MERCHANTS)) == to_multiset([(1, "kept")])
    assert lake.table(TRANS_TYPES).isEmpty()


def test_conflicting_commit_fails_without_overwriting_first_commit(lake):
    with pytest.raises(FileExistsError), lake.warehouse.change() as slow_txn:
        with lake.warehouse.change() as quick_txn:
            quick_txn.notes["writer"] = "quick"
        slow_txn.notes["writer"] = "slow"
    assert lake.warehouse.snapshot().notes == {"writer": "quick"}


def test_warehouse_can_be_moved(spark, tmp_path):
    with Warehouse(spark, str(tmp_path / "here")).change() as txn:
        txn.append(MERCHANTS, create_table_df(spark, MERCHANTS, [(1, "a")]))
    (tmp_path / "here").rename(tmp_path / "there")
    assert Warehouse(spark, str(tmp_path / "there")).read(MERCHANTS).count() == 1


def test_write_overwrites_only_target_partitions_even_with_no_rows(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), BATCH_SCHEMA)
    table.write(
        create_dataframe(
            spark,
            BATCH_SCHEMA,
            [("a", day(1)), ("b", day(2)), ("c", day(3)), ("undated", None)],
        )
    )
    mtimes_before = {
        file: file.stat().st_mtime_ns for file in Path(table.folder(day(1))).iterdir()
    }

    for _ in range(2):
        table.write(
            create_dataframe(spark, BATCH_SCHEMA, [("new", day(2))]),
            [day(2), day(3), day(4)],
        )
        assert to_multiset(table.read()) == to_multiset(
            [("a", day(1)), ("new", day(2)), ("undated", None)]
        )
    assert table.days() == [day(1), day(2), day(3), day(4), None]
    assert {
        file: file.stat().st_mtime_ns for file in Path(table.folder(day(1))).iterdir()
    } == mtimes_before


def test_read_prunes_partitions_and_treats_missing_dates_as_empty(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path / "table"), BATCH_SCHEMA)
    assert table.read().dtypes == [("v", "string"), ("batch_date", "date")]
    table.write(
        create_dataframe(spark, BATCH_SCHEMA, [("a", day(1)), ("b", day(2))]), [day(3)]
    )

    assert to_multiset(table.read([day(2), day(9)])) == to_multiset([("b", day(2))])
    assert all(
        "batch_date=2024-03-02" in file for file in table.read([day(2)]).inputFiles()
    )
    assert "PartitionFilters: [isnotnull(batch_date" in get_physical_plan(
        table.read().filter(F.col("batch_date") == day(1))
    )
    for empty_df in (table.read([day(3)]), table.read([day(9)])):
        assert empty_df.isEmpty() and empty_df.dtypes == table.read().dtypes


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_materialized_deletes_only_its_own_table_on_exit(spark):
    def list_scratch_tables() -> set[Path]:
        return set(Path(new_scratch_path(spark, "test")).parent.glob("*"))

    with materialized(spark.range(1)):
        tables_before = list_scratch_tables()
        with materialized(spark.range(3)) as df:
            assert (
                df.count() == 3 and len(list_scratch_tables()) == len(tables_before) + 1
            )
        assert list_scratch_tables() == tables_before


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(
        master="spark://cluster:7077", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
