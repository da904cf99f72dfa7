from decimal import Decimal

import pytest

from tests.support import LOAD_TIME, at, to_multiset, create_table_df, write_export
from tillhouse.operators.conform import conform_to_schema
from tillhouse.operators.constraints import ConstraintError, violations
from tillhouse.operators.frames import create_dataframe
from tillhouse.plans.strict import insert_rows
from tillhouse.quality.queries import audit_warehouse
from tillhouse.schema import (
    CAMPAIGNS,
    PROFILE_LEVELS,
    PROMOTIONS,
    TIMESTAMP,
    TRANS_TYPES,
    TRANSACTIONS,
    USERS,
)

NOON = at("2024-03-01 12:00")


def test_conform_matches_by_name_casts_and_fills_only_missing_columns(spark):
    df = create_dataframe(
        spark, "Amount double, TRANSID string, userId int", [(1.005, "t", 7)]
    )
    assert to_multiset(conform_to_schema(df, TRANSACTIONS, LOAD_TIME)) == to_multiset(
        [("t", None, 7, None, None, None, Decimal("1.01"), None, LOAD_TIME)]
    )
    explicit_null_df = create_dataframe(
        spark, f"transid string, modifieddate {TIMESTAMP}", [("t", None)]
    )
    assert (
        conform_to_schema(explicit_null_df, TRANSACTIONS, LOAD_TIME)
        .first()
        .modifieddate
        is None
    )


def test_conform_rejects_unknown_column(spark):
    with pytest.raises(ValueError, match="no column channel"):
        conform_to_schema(
            create_dataframe(spark, "transid string, channel string"), TRANSACTIONS
        )


def test_detects_each_violation_type_and_allows_nulls_in_nullable_columns(spark):
    parent_dfs = {
        PROFILE_LEVELS: create_table_df(spark, PROFILE_LEVELS, [(1, "guest")]),
        PROMOTIONS: create_dataframe(spark, "vouchercode string", [("a",), ("b",)]),
    }
    existing_df = create_dataframe(
        spark, "userid bigint, vouchercode string", [(1, "b")]
    )
    incoming_df = create_dataframe(
        spark,
        f"userid bigint, birthdate string, profilelevel bigint, gender string, updatedtime {TIMESTAMP}, "
        "vouchercode string",
        [
            (1, None, None, "g" * 32 + "  ", NOON, None),
            (2, "soon", 9, "g" * 33, None, None),
            (3, "1990-01-01", 1, None, NOON, "a"),
            (3, None, 1, None, NOON, "a"),
            (4, None, 1, None, NOON, "b"),
            (5, None, 1, None, NOON, "B"),
        ],
    )
    assert to_multiset(
        violations(incoming_df, USERS, parent_dfs.get, existing_df).drop("table_name")
    ) == to_multiset(
        [
            ("already_stored", "userid", "1"),
            ("bad_value", "birthdate", "2"),
            ("unknown_level", "profilelevel", "2"),
            ("too_long", "gender", "2"),
            ("null_required", "updatedtime", "2"),
            ("repeated_key", "userid", "3"),
            ("repeated_key", "vouchercode", "a"),
            ("already_stored", "vouchercode", "b"),
            ("unknown_voucher", "vouchercode", "5"),
        ]
    )


def test_insert_defers_foreign_key_checks_and_is_atomic(spark, lake):
    def make_inserts(voucher_code: str):
        return {
            USERS: create_dataframe(
                spark,
                f"userid int, updatedTime {TIMESTAMP}, voucherCode string",
                [(7, NOON, voucher_code)],
            ),
            PROMOTIONS: create_table_df(
                spark, PROMOTIONS, [("v", 7, "USED", 1, NOON, None)]
            ),
            CAMPAIGNS: create_dataframe(
                spark,
                f"campaignid int, expiredate {TIMESTAMP}, expiretime int",
                [(1, NOON, 0)],
            ),
        }

    with pytest.raises(
        ConstraintError, match="stored_users.vouchercode: 1 unknown_voucher"
    ):
        insert_rows(lake.warehouse, make_inserts("other"))
    assert lake.warehouse.version() == 0

    insert_rows(lake.warehouse, make_inserts("v"), LOAD_TIME)
    assert to_multiset(lake.table(USERS)) == to_multiset(
        [(7, None, None, None, NOON, "v", LOAD_TIME)]
    )
    with pytest.raises(ConstraintError, match="already_stored"):
        insert_rows(lake.warehouse, make_inserts("v"))


def test_audit_reports_constraint_violations_per_table(spark, tmp_path):
    transaction_values = (1, 7, NOON, 1, 1, Decimal("1.00"), None, None)
    export_dir = write_export(
        tmp_path,
        {
            TRANS_TYPES.name: [(1, "top-up"), (2, None)],
            USERS.name: [(7, None, 3, None, NOON, "gone", None)],
            TRANSACTIONS.name: [
                ("t", *transaction_values),
                ("t", *transaction_values),
                ("t" * 65, *transaction_values),
            ],
        },
    )
    empty_tables = [
        (name, 0, 0, None)
        for name in ("gender_codes", "merchants", "profile_levels", "campaigns")
    ]
    assert to_multiset(audit_warehouse(spark, export_dir)) == to_multiset(
        [
            *empty_tables,
            ("stored_promotions", 0, 0, None),
            ("trans_types", 2, 1, "transtypename null_required"),
            (
                "stored_users",
                1,
                2,
                "profilelevel unknown_level,vouchercode unknown_voucher",
            ),
            ("stored_transactions", 3, 2, "transid repeated_key,transid too_long"),
        ]
    )
