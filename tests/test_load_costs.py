"""Test load costs: jobs per scheduled run, shuffle volume for a large history, and folders rewritten or read."""

import re
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LOAD_TIME,
    to_multiset,
    day,
    get_file_mtimes,
    get_physical_plan,
    settings,
    create_table_df,
)
from tests.test_deliveries import create_lake
from tests.test_loading import NOON, stop_before_commit, vouchers
from tillhouse.operators.bloom import BLOOM_THRESHOLD_CONF
from tillhouse.operators.constraints import mark_existing_keys
from tillhouse.operators.skew import estimate_size_bytes
from tillhouse.plans.loading import load_batches
from tillhouse.plans.maintenance import change_keys, compact, delete_rows
from tillhouse.plans.queries import suspect_batch_transactions
from tillhouse.schema import (
    PROMO_FEED,
    PROMOTIONS,
    TABLES,
    USER_FEED,
    USERS,
)
from tillhouse.sources import key_index
from tillhouse.sources.key_index import KEY_BUCKETS, KeyIndex, get_key_lookup
from tillhouse.sources.lake import Export, Lake, create_trial_lake
from tillhouse.sources.ledger import BatchCounts

HISTORY_ROWS = 200_000
# Each stored key holds 128 random bits, so it cannot compress below 16 bytes.
HISTORY_BYTES = HISTORY_ROWS * 16
LARGE_HISTORY_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BLOOM_THRESHOLD_CONF: "1000000",
}


@contextmanager
def measured(spark):
    """Yield a dict populated on exit with the block's job count (`jobs`) and shuffle write bytes (`shuffled`).

    Uses executor totals because Spark evicts old stage metrics in long sessions.
    """
    sc, metrics = spark.sparkContext, {}

    def get_shuffle_write_bytes() -> int:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return sc._jsc.sc().statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_shuffle_write_bytes()
    sc.setJobGroup(job_group := uuid4().hex, "a measured load")
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    metrics |= {
        "shuffled": get_shuffle_write_bytes() - bytes_before,
        "jobs": len(sc.statusTracker().getJobIdsForGroup(job_group)),
    }


def codes(spark, *bounds: int):
    return spark.range(*bounds).selectExpr("md5(string(id)) AS vouchercode")


@pytest.fixture
def long_history(spark, tmp_path):
    lake = create_lake(spark, tmp_path, {})
    non_key_exprs = [
        "7 AS userid",
        "'USED' AS status",
        "1 AS campaignid",
        f"'{NOON}' AS promotime",
        "NULL AS modifieddate",
    ]
    with lake.warehouse.change() as change:
        change.append(
            PROMOTIONS, codes(spark, HISTORY_ROWS).selectExpr("*", *non_key_exprs)
        )
    with settings(spark, LARGE_HISTORY_CONF):
        yield lake


def test_daily_load_does_not_shuffle_history_even_after_deletes_and_key_updates(
    spark, long_history
):
    lake, (unchanged_key, deleted_key, renamed_key) = long_history, (
        row.vouchercode for row in codes(spark, 3).collect()
    )
    with measured(spark) as index_build_metrics:
        load_batches(lake, {PROMO_FEED: vouchers(spark, ("first", 1, day(1)))})
    assert index_build_metrics["shuffled"] > HISTORY_BYTES
    delete_rows(lake.warehouse, {PROMOTIONS: F.col("vouchercode") == deleted_key})
    change_keys(
        lake.warehouse, PROMOTIONS, spark.sql(f"VALUES ('{renamed_key}', 'moved here')")
    )

    mtimes_before = get_file_mtimes(Path(lake.warehouse.root) / "key_index")
    staged_keys = [
        unchanged_key,
        deleted_key,
        renamed_key,
        "moved here",
        "first",
        *map(str, range(95)),
    ]
    with measured(spark) as metrics:
        result = load_batches(
            lake,
            {PROMO_FEED: vouchers(spark, *[(code, 1, day(2)) for code in staged_keys])},
        )
    assert result == {PROMO_FEED: {day(2): BatchCounts(100, 100, 97)}}
    assert 0 < metrics["shuffled"] < HISTORY_BYTES / 50
    assert {
        row.vouchercode for row in lake.refused_rows(PROMO_FEED).read().collect()
    } == {unchanged_key, "moved here", "first"}

    mtimes_after = get_file_mtimes(Path(lake.warehouse.root) / "key_index")
    assert mtimes_before.items() <= mtimes_after.items()
    assert (
        spark.read.parquet(
            *[
                file
                for file in mtimes_after.keys() - mtimes_before
                if file.endswith(".parquet")
            ]
        ).count()
        == 97
    )


@pytest.mark.parametrize(
    ("batch_bytes", "join"), [(1000, "ShuffledHashJoin"), (10**15, "SortMergeJoin")]
)
def test_stored_keys_are_scanned_once_without_exchange_for_any_batch_size(
    spark, long_history, batch_bytes, join
):
    with settings(spark, {KEY_BUCKETS: "5"}):
        KeyIndex(long_history.warehouse.snapshot(), PROMOTIONS).update()
    # Simulate a new application, which starts with an empty catalog.
    for namespace in spark.catalog.listDatabases("tillhouse_keys_*"):
        for table in spark.catalog.listTables(namespace.name):
            spark.sql(f"DROP TABLE {namespace.name}.{table.name}")
    mtimes_before = get_file_mtimes(Path(long_history.root))

    index = KeyIndex(
        Lake(spark, long_history.root).warehouse.snapshot(), PROMOTIONS, batch_bytes
    )
    marked_df = mark_existing_keys(
        codes(spark, HISTORY_ROWS - 70, 3 * HISTORY_ROWS), "vouchercode", index
    )
    plan = get_physical_plan(marked_df)
    assert join in plan and re.findall("Exchange|Range|FileScan", plan) == [
        "Exchange",
        "Range",
        "FileScan",
    ]
    assert "Bucketed: true" in plan and "5 out of 5" in plan
    assert to_multiset(marked_df.groupBy("held").count()) == to_multiset(
        [(True, 70), (False, 2 * HISTORY_ROWS)]
    )
    assert get_file_mtimes(Path(long_history.root)) == mtimes_before


def test_history_is_not_shuffled_when_task_count_exceeds_bucket_count(
    spark, long_history
):
    index = KeyIndex(long_history.warehouse.snapshot(), PROMOTIONS)
    index.update()
    batch_df = codes(spark, HISTORY_ROWS - 70, HISTORY_ROWS + 30)
    with measured(spark) as metrics:
        marked_df = mark_existing_keys(
            batch_df, "vouchercode", index, tasks=index.buckets + 1
        )
        assert to_multiset(marked_df.groupBy("held").count()) == to_multiset(
            [(True, 70), (False, 30)]
        )
    assert 0 < metrics["shuffled"] < HISTORY_BYTES / 50


def test_index_bucket_count_is_derived_from_table_size_and_persisted(
    spark, long_history, monkeypatch
):
    snapshot = long_history.warehouse.snapshot()
    monkeypatch.setattr(
        key_index,
        "_TABLE_BYTES_PER_BUCKET",
        estimate_size_bytes(snapshot.read(PROMOTIONS)) // 11 + 1,
    )
    get_key_lookup(snapshot, PROMOTIONS).update()
    monkeypatch.undo()
    index = get_key_lookup(snapshot, PROMOTIONS)
    assert (index.buckets, index.keys().count()) == (11, HISTORY_ROWS)


def test_single_user_upsert_rewrites_one_folder_and_is_atomic(
    spark, sample, monkeypatch
):
    export = Export(spark, sample)
    lake = create_trial_lake(export, *TABLES)
    user = export.table(USERS).dropna(subset="vouchercode").first()
    with lake.warehouse.change() as change:
        change.replace(USERS, export.table(USERS).repartition(32))
    code, label = export.table(TABLES[0]).first()
    folders_before = set(lake.folders(USERS))
    updated_time = user.updatedtime + timedelta(1)
    update = {
        USER_FEED: create_table_df(
            spark,
            USER_FEED.staged,
            [(user.userid, None, None, code, updated_time, day(1))],
        )
    }
    with stop_before_commit(monkeypatch):
        load_batches(lake, update)
    assert to_multiset(lake.table(USERS)) == to_multiset(export.table(USERS))

    load_batches(lake, update, load_time=LOAD_TIME)
    assert (
        len(folders_before) == len(lake.folders(USERS)) == 4
        and len(folders_before.intersection(lake.folders(USERS))) == 3
    )
    updated_rows = to_multiset(
        [(user.userid, None, None, label, updated_time, user.vouchercode, LOAD_TIME)]
    )
    expected = to_multiset(export.table(USERS)) - to_multiset([user]) + updated_rows
    assert (
        to_multiset(spark.read.parquet(*lake.folders(USERS)))
        == to_multiset(create_trial_lake(lake, USERS).table(USERS))
        == expected
    )
    compact(lake.warehouse, USERS)
    assert to_multiset(lake.table(USERS)) == expected and len(lake.folders(USERS)) == 1


def test_batch_date_filter_prunes_partitions_before_and_after_compaction(
    spark, tmp_path
):
    lake = create_lake(spark, tmp_path, {})
    for batch in ([("a", 1, day(1)), ("b", 1, day(2))], [("c", 1, day(3))]):
        load_batches(lake, {PROMO_FEED: vouchers(spark, *batch)})
    for _ in range(2):
        second_batch_df = (
            lake.warehouse.snapshot()
            .filed(PROMOTIONS)
            .filter(F.col("batch_date") == day(2))
        )
        assert "PartitionFilters: [isnotnull(batch_date" in get_physical_plan(
            second_batch_df
        )
        assert [row.vouchercode for row in second_batch_df.collect()] == ["b"]
        compact(lake.warehouse, PROMOTIONS)


def test_ledger_join_uses_dynamic_partition_pruning(spark, awkward):
    assert "dynamicpruningexpression(batch_date" in get_physical_plan(
        suspect_batch_transactions(spark, awkward)
    )
