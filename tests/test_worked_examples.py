"""Dry-run query tests against hand-calculated results for a small wallet dataset. All data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import at, to_multiset, day, write_export
from tillhouse.plans import queries

EARLY, NOON, LATE = (at(f"2024-03-01 {hour}:00") for hour in ("08", "12", "18"))
EXPIRED = at("2023-10-31 23:59")
LOADED = at("2023-12-31 23:00")

WALLET_TABLES = {
    "gender_codes": [(1, "woman")],
    "merchants": [(1, "Shop"), (2, "s" * 64 + " ")],
    "profile_levels": [(1, "guest"), (2, "verified")],
    "trans_types": [(1, "purchase"), (2, "refund")],
    "campaigns": [(1, 1, EXPIRED, 0), (2, 1, LATE, 0)],
    "stored_promotions": [
        ("used", 1, "USED", 1, EARLY, LOADED),
        ("issued", 2, "ISSUED", 1, NOON, LOADED),
        ("new", 3, "USED", 2, EARLY, None),
        ("new ", 3, "USED", 9, EARLY, None),
    ],
    "stored_users": [
        (1, date(2006, 1, 1), 1, "woman", NOON, None, None),
        (2, date(2005, 12, 31), 1, "woman", NOON, "used", None),
        (3, None, 2, "woman", NOON, "issued", None),
        (4, None, None, "woman", NOON, "new", None),
    ],
    "stored_transactions": [("t1", 1, 1, EARLY, 1, 1, Decimal("1.00"), None, LOADED)],
    "user_feed": [
        (2, None, 2, 1, LATE, day(1)),
        (3, None, 1, 1, NOON, day(1)),
        (1, None, 1, 9, LATE, day(2)),
    ],
    "promo_feed": [
        (code, 1, "USED", 2, LATE, day(1)) for code in ("NEW", "NEW", "used")
    ],
    "trans_feed": [
        ("t1", 1, 1, EARLY, 1, 1, 1.005, None, day(1)),
        ("t2", 1, 2, NOON, 1, 2, -2.5, None, day(1)),
        ("t3", 1, None, NOON, 1, 1, 3.0, None, day(1)),
        ("t4", 1, 2, LATE, 1, 1, 4.0, None, day(2)),
    ],
    "feed_repairs": [
        (
            "transactions",
            2,
            *[None] * 4,
            batch,
            *[None] * 4,
            "t3",
            1,
            NOON,
            1,
            1,
            3.0,
            None,
        )
        for batch in (day(1), day(9))
    ],
}


@pytest.fixture(scope="module")
def wallet(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("wallet"), WALLET_TABLES)


def test_sql_warehouse(spark, wallet):
    assert to_multiset(queries.sql_warehouse(spark, wallet)) == to_multiset(
        [
            *[(name, None, 2, None, None) for name in ("merchants", "profile", "type")],
            ("campaign", None, 2, LATE, None),
            ("users", None, 4, LATE, None),
            ("promotions", LOADED.date(), 2, NOON, None),
            ("promotions", None, 2, EARLY, None),
            ("promotions", day(1), 1, LATE, None),
            ("transactions", LOADED.date(), 1, EARLY, Decimal("1.00")),
            ("transactions", day(1), 1, NOON, Decimal("-2.50")),
            ("transactions", day(2), 1, LATE, Decimal("4.00")),
        ]
    )


def test_suspect_batch_transactions(spark, wallet):
    assert to_multiset(
        queries.suspect_batch_transactions(spark, wallet)
    ) == to_multiset([(day(1), "t2", 2, Decimal("-2.50"), 3, 2)])


def test_indexed_key_conflicts(spark, wallet):
    # Two stored codes would both normalize to NEW, so both are left unchanged.
    assert to_multiset(queries.indexed_key_conflicts(spark, wallet)) == to_multiset(
        [("used", True, False)]
    )


def test_replay_quarantine(spark, wallet):
    assert to_multiset(queries.replay_quarantine(spark, wallet)) == to_multiset(
        [
            ("users", day(1), 2, 2, 2, 0, 0),
            ("users", day(2), 1, 0, 0, 0, 0),
            ("promotions", day(1), 3, 3, 1, 0, 0),
            ("transactions", day(1), 4, 3, 2, 1, 1),
            ("transactions", day(2), 1, 1, 1, 0, 0),
        ]
    )


def test_apply_corrections(spark, wallet):
    history = queries.apply_corrections(spark, wallet)
    assert to_multiset(
        history.select("transid", "version_no", "amount", "valid_from", "valid_to")
    ) == to_multiset(
        [
            ("t1", 1, Decimal("1.00"), None, day(1)),
            ("t1", 2, Decimal("1.01"), day(1), None),
            ("t2", 1, Decimal("-2.50"), day(1), None),
            ("t4", 1, Decimal("4.00"), day(2), None),
        ]
    )
