"""Change sets: deferred foreign key checks, cascades, and minimal rewrites."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LOAD_TIME,
    at,
    to_multiset,
    day,
    get_file_mtimes,
    create_table_df,
)
from tests.test_loading import NOON, stop_before_commit
from tillhouse.operators.cascade import ChangeRejectedError
from tillhouse.operators.constraints import find_orphans
from tillhouse.operators.frames import create_dataframe
from tillhouse.plans.changes import UpdateKeys, Delete, Insert, Update, apply_changes
from tillhouse.schema import (
    CAMPAIGNS,
    PROFILE_LEVELS,
    PROMOTIONS,
    TABLES,
    TRANS_TYPES,
    TRANSACTIONS,
    USERS,
)
from tillhouse.sources.lake import Lake


def seed_lake(lake: Lake) -> Lake:
    """Seed vouchers a-c, issued to users 1-3 on separate days and held by users 2-4, plus an orphan voucher and user."""
    vouchers = [
        ("a", 1, "USED", 1),
        ("b", 2, "ISSUED", 1),
        ("c", 3, "USED", 2),
        ("stray", 3, "s" * 40, 9),
    ]
    timestamps = {userid: at(f"{day(userid)} 23:59") for userid in (1, 2, 3)}
    tables = [
        (CAMPAIGNS, [(campaignid, 1, NOON, 0, NOON, None) for campaignid in (1, 2)]),
        (PROFILE_LEVELS, [(1, "guest"), (2, "verified")]),
        (TRANS_TYPES, [(1, "purchase")]),
        (
            PROMOTIONS,
            [(*voucher, NOON, timestamps[voucher[1]]) for voucher in vouchers],
        ),
        (
            TRANSACTIONS,
            [
                (f"t{n}", 1, n, NOON, 1, 1, Decimal(n), None, timestamps[min(n, 2)])
                for n in (1, 2, 3)
            ],
        ),
        (
            USERS,
            [(1, None, 1, None, NOON, None, NOON), (2, None, 1, None, NOON, "a", NOON)],
        ),
        (USERS, [(3, None, 2, None, NOON, "b", NOON)]),
        (
            USERS,
            [(4, None, 2, None, NOON, "c", NOON), (5, None, 9, None, NOON, None, NOON)],
        ),
    ]
    with lake.warehouse.change() as txn:
        for table, rows in tables:
            txn.append(table, create_table_df(lake.spark, table, rows))
    return lake


@pytest.fixture
def stocked(lake) -> Lake:
    return seed_lake(lake)


@pytest.fixture(scope="module")
def unchanging(spark, tmp_path_factory) -> Lake:
    return seed_lake(Lake(spark, str(tmp_path_factory.mktemp("unchanging"))))


def column(lake: Lake, table, column_name: str) -> dict:
    return dict(
        lake.warehouse.snapshot().filed(table).select(table.key, column_name).collect()
    )


def folders(lake: Lake) -> set[str]:
    return {folder for table in TABLES for folder in lake.folders(table)}


def dangling(lake: Lake) -> list:
    foreign_keys = [(table, field) for table in TABLES for field in table.foreign_keys]
    return [
        row[table.key]
        for table, field in foreign_keys
        for row in find_orphans(lake.table(table), field, lake.table).collect()
    ]


def create_campaign_df(spark, campaignid: int):
    return create_dataframe(
        spark,
        "campaignID int, expireDate string, expireTime int",
        [(campaignid, str(NOON), 60)],
    )


def test_replaces_campaign_and_repoints_promotions_atomically(
    spark, stocked, as_on_a_cluster, monkeypatch
):
    changes = [
        Update(
            PROMOTIONS,
            {"campaignid": F.lit(7)},
            F.expr("campaignid = 1 AND status = 'USED'"),
        ),
        Delete(CAMPAIGNS, F.col("campaignid") == 1),
        Insert(CAMPAIGNS, create_campaign_df(spark, 7)),
        UpdateKeys(CAMPAIGNS, spark.sql("VALUES (7, 1)")),
    ]
    folders_before = folders(stocked)
    with stop_before_commit(monkeypatch):
        apply_changes(stocked.warehouse, changes[:3], LOAD_TIME)
    assert folders(stocked) == folders_before

    apply_changes(stocked.warehouse, changes, LOAD_TIME)
    assert stocked.warehouse.version() == 2
    assert to_multiset(stocked.table(CAMPAIGNS)) == to_multiset(
        [(1, None, NOON, 60, None, LOAD_TIME), (2, 1, NOON, 0, NOON, None)]
    )
    assert column(stocked, PROMOTIONS, "campaignid") == {"a": 1, "c": 2, "stray": 9}
    assert column(stocked, USERS, "modifieddate") == dict.fromkeys((1, 2, 4, 5), NOON)
    assert dangling(stocked) == ["stray", 5]


@pytest.mark.parametrize(
    ("changes", "violations"),
    [
        (
            lambda spark: [
                Delete(TRANS_TYPES),
                Update(PROMOTIONS, {"campaignid": F.expr("campaignid * 2")}),
            ],
            [
                ("unknown_campaign", "campaignid", "c"),
                ("unknown_campaign", "campaignid", "stray"),
            ],
        ),
        (
            lambda spark: [
                Insert(CAMPAIGNS, create_campaign_df(spark, 2)),
                Delete(CAMPAIGNS, F.col("expiretime") == 0),
            ],
            [("already_stored", "campaignid", "2")],
        ),
        (
            lambda spark: [
                Update(USERS, {"vouchercode": F.lit("stray")}, F.isnull("vouchercode"))
            ],
            [("repeated_key", "vouchercode", "stray")],
        ),
        (
            lambda spark: [
                Update(
                    TRANSACTIONS,
                    {"amount": F.lit(1e10), "appid": F.lit(None)},
                    F.expr("userid = 1"),
                )
            ],
            [("bad_value", "amount", "t1"), ("null_required", "appid", "t1")],
        ),
    ],
    ids=[
        "dangling at the end",
        "a key repeats on the way",
        "a voucher held twice",
        "values that do not fit",
    ],
)
def test_rejected_change_set_reports_violations_and_writes_nothing(
    spark, unchanging, changes, violations
):
    mtimes_before = get_file_mtimes(Path(unchanging.root))
    with pytest.raises(ChangeRejectedError) as exc_info:
        apply_changes(unchanging.warehouse, changes(spark))
    assert to_multiset(exc_info.value.violations.drop("table_name")) == to_multiset(
        violations
    )
    assert get_file_mtimes(Path(unchanging.root)) == mtimes_before


def test_noop_change_set_writes_nothing(unchanging):
    mtimes_before = get_file_mtimes(Path(unchanging.root))
    apply_changes(
        unchanging.warehouse,
        [Update(TRANSACTIONS, {"appid": F.lit(1)}), Delete(USERS, F.lit(None) == 1)],
    )
    assert get_file_mtimes(Path(unchanging.root)) == mtimes_before


@pytest.mark.parametrize("deleting", [True, False], ids=["delete", "key change"])
def test_single_key_change_rewrites_one_folder_per_table_and_adds_no_orphans(
    spark, stocked, deleting
):
    folders_before = folders(stocked)
    mtimes_before = get_file_mtimes(Path(stocked.root))
    keys_df = spark.sql("SELECT 'c' AS vouchercode")
    key_update = Update(PROMOTIONS, {"vouchercode": F.lit("z")}, among=keys_df)
    apply_changes(
        stocked.warehouse,
        [Delete(PROMOTIONS, among=keys_df) if deleting else key_update],
    )

    rewritten_tables = sorted(
        folder.split("/")[-3] for folder in folders_before - folders(stocked)
    )
    assert rewritten_tables == [PROMOTIONS.name, USERS.name] and len(
        folders(stocked)
    ) == len(folders_before)
    assert mtimes_before.items() <= get_file_mtimes(Path(stocked.root)).items()
    rekeyed_dates = {} if deleting else {"z": day(3)}
    assert (
        column(stocked, PROMOTIONS, "batch_date")
        == {"a": day(1), "b": day(2), "stray": day(3)} | rekeyed_dates
    )
    assert column(stocked, USERS, "vouchercode").get(4) == (None if deleting else "z")
    assert dangling(stocked) == ["stray", 5]
