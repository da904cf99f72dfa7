import pytest
from pyspark.sql import functions as F

from tests.support import at, to_multiset, day, create_table_df
from tillhouse.operators.constraints import ConstraintError
from tillhouse.operators.frames import create_dataframe
from tillhouse.plans.maintenance import (
    BLOCKED_VOUCHERS,
    change_keys,
    delete_rows,
    link_vouchers,
    normalise_voucher_codes,
    repartition_by_event_date,
)
from tillhouse.schema import CAMPAIGNS, PROFILE_LEVELS, PROMO_FEED, PROMOTIONS, USERS

NOON = at("2024-03-01 12:00")


@pytest.fixture
def stocked(spark, lake):
    vouchers = [("a", 1), ("b", 2), ("B ", 2), ("D", 9)]
    users = [(1, 1, "a"), (2, 2, "b"), (3, 1, None), (4, None, "dangling")]
    tables = {
        CAMPAIGNS: [
            (campaignid, campaignid * 10, NOON, 0, NOON, None) for campaignid in (1, 2)
        ],
        PROFILE_LEVELS: [(1, "guest"), (2, "verified")],
        PROMOTIONS: [
            (code, 3, "USED", campaignid, NOON, None) for code, campaignid in vouchers
        ],
        USERS: [
            (userid, None, level, "woman", NOON, code, NOON)
            for userid, level, code in users
        ],
    }
    with lake.warehouse.change() as change:
        for table, rows in tables.items():
            change.append(table, create_table_df(spark, table, rows))
    return lake


def column(lake, table, column_name):
    return dict(lake.table(table).select(table.key, column_name).collect())


def test_delete_cascades_across_two_levels_and_from_both_parent_tables(stocked):
    conditions = {
        CAMPAIGNS: F.col("campaignid") == 1,
        PROFILE_LEVELS: F.col("profilelevel") == 2,
    }
    assert to_multiset(delete_rows(stocked.warehouse, conditions)) == to_multiset(
        [
            ("campaigns", "1", "1"),
            ("stored_promotions", "a", "1"),
            ("stored_users", "1", "1"),
            ("profile_levels", "2", "2"),
            ("stored_users", "2", "2"),
        ]
    )
    assert column(stocked, PROMOTIONS, "campaignid") == {"b": 2, "B ": 2, "D": 9}
    assert column(stocked, USERS, "vouchercode") == {3: None, 4: "dangling"}
    assert delete_rows(stocked.warehouse, conditions).isEmpty()


def test_key_swap_leaves_dangling_references_unchanged(spark, stocked):
    change_keys(
        stocked.warehouse,
        CAMPAIGNS,
        create_dataframe(spark, "old bigint, new bigint", [(1, 2), (2, 1), (9, 3)]),
    )
    assert column(stocked, CAMPAIGNS, "campaigntype") == {2: 10, 1: 20}
    assert column(stocked, PROMOTIONS, "campaignid") == {
        "a": 2,
        "b": 1,
        "B ": 1,
        "D": 9,
    }


@pytest.mark.parametrize(
    "moves", [[(1, 2)], [(1, 3), (2, 3)], [(1, 3), (1, 4)], [(1, None)]]
)
def test_conflicting_or_null_key_updates_are_rejected_without_commit(
    spark, stocked, moves
):
    with pytest.raises(ConstraintError):
        change_keys(
            stocked.warehouse,
            CAMPAIGNS,
            create_dataframe(spark, "old bigint, new bigint", moves),
        )
    assert stocked.warehouse.version() == 1


def test_normalise_voucher_codes_reports_collisions_and_is_idempotent(stocked):
    for _ in range(2):
        normalise_voucher_codes(stocked.warehouse)
        assert set(column(stocked, PROMOTIONS, "userid")) == {"A", "b", "B ", "D"}
        assert column(stocked, USERS, "vouchercode") == {
            1: "A",
            2: "b",
            3: None,
            4: "dangling",
        }
        assert to_multiset(stocked.table(BLOCKED_VOUCHERS)) == to_multiset(
            [("b", "B"), ("B ", "B")]
        )


def test_link_vouchers_fills_only_null_codes_and_is_idempotent(stocked):
    other_columns_before = to_multiset(stocked.table(USERS).drop("vouchercode"))
    for _ in range(2):
        link_vouchers(stocked.warehouse)
        assert column(stocked, USERS, "vouchercode") == {
            1: "a",
            2: "b",
            3: "B ",
            4: "dangling",
        }
    assert to_multiset(stocked.table(USERS).drop("vouchercode")) == other_columns_before


def test_repartition_by_event_date_removes_stale_partitions_on_rerun(spark, lake):
    rows = [("a", 7, "USED", 1, NOON, day(5)), ("b", 7, "USED", 1, None, day(5))]
    assert repartition_by_event_date(
        lake, PROMO_FEED, create_table_df(spark, PROMO_FEED.staged, rows)
    ).days() == [day(1), None]
    repartitioned_table = repartition_by_event_date(
        lake, PROMO_FEED, create_table_df(spark, PROMO_FEED.staged, rows[1:])
    )
    assert [row.vouchercode for row in repartitioned_table.read().collect()] == ["b"]
