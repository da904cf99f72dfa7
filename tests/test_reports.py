"""Test reports on a small synthetic dataset against hand-computed results and the column types consumers rely on."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import at, to_multiset, write_export
from tillhouse.analytics import queries

# (userid, time, appid, amount). 2024-01-01 is a Monday.
PAYMENTS = [
    (1, "2024-01-01 00:00", 2, "10.00"),
    (1, "2024-01-07 23:59", 10, "-4.00"),
    (1, "2024-02-05 12:00", 3, "1.00"),
    (2, "2024-01-03 12:00", 2, "6.00"),
    (2, "2024-01-03 13:00", 10, "0.00"),
    (3, "2024-01-08 00:00", 2, "9.00"),
    (3, "2024-01-15 00:00", 10, "0.50"),
    (4, "2024-02-06 00:00", 2, "7.00"),
    (5, "2024-02-07 00:00", 99, "7.00"),
]
TABLES = {
    "merchants": [(2, "two"), (3, "three"), (10, "ten")],
    "campaigns": [(campaignid, 2, at("2024-01-10"), 60) for campaignid in (1, 2, 3)],
    "stored_transactions": [
        (f"t{n}", n % 2, userid, at(time), appid, 1, Decimal(amount), None, None)
        for n, (userid, time, appid, amount) in enumerate(PAYMENTS)
    ],
    "stored_users": [
        (1, date(1994, 1, 1), 1, "woman", at("2023-01-01"), None, None),
        (2, date(1994, 1, 2), 1, "woman", at("2023-01-01"), None, None),
        (6, date(2024, 1, 2), 1, None, at("2023-01-01"), None, None),
    ],
    "stored_promotions": [
        ("a", 1, " used", 2, at("2024-01-05"), None),
        ("b", 1, "USED", 1, at("2024-01-05"), None),
        ("c", 1, "USED", 2, at("2024-01-11"), None),
        ("d", 2, "USED", 2, at("2024-01-10"), None),
        ("e", 2, "USED", 9, at("2024-01-01"), None),
        ("f", 3, "ISSUED", 1, at("2024-01-12"), None),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("by hand"), TABLES)


def get_column_types(df) -> str:
    return " ".join(dtype for _, dtype in df.dtypes)


def test_spend_tier_moves(spark, folder):
    """January: users 1 and 2 tie in tier 1, user 3 is in tier 1 + 5 * 2 // 3. February: users 4 and 5 tie above user 1."""
    report = queries.spend_tier_moves(spark, folder)
    assert to_multiset(report) == to_multiset(
        (date(2024, 2, 1), *move)
        for move in [(1, 1, 1), (1, 0, 1), (4, 0, 1), (0, 2, 2)]
    )
    assert get_column_types(report) == "date int int bigint"


def test_cohort_retention(spark, folder):
    report = queries.cohort_retention(spark, folder)
    assert to_multiset(report) == to_multiset(
        [
            (date(2024, 1, 1), 0, 2, 2, 1.0),
            (date(2024, 1, 1), 5, 2, 1, 0.5),
            (date(2024, 1, 8), 0, 1, 1, 1.0),
            (date(2024, 1, 8), 1, 1, 1, 1.0),
            (date(2024, 2, 5), 0, 2, 2, 1.0),
        ]
    )
    assert get_column_types(report) == "date bigint bigint bigint double"


def test_frequent_merchant_sets(spark, folder):
    """Four users transacted with a known merchant, three of them with both merchants 2 and 10."""
    report = queries.frequent_merchant_sets(spark, folder)
    assert (
        to_multiset(report) == to_multiset([("2,10", 2, 3, 0.75)])
        and get_column_types(report) == "string int bigint double"
    )


def test_campaign_performance(spark, folder):
    """User 1's first two vouchers tie, and campaign 1 wins the tie-break. User 2's voucher for unknown campaign 9 is excluded."""
    report = queries.campaign_performance(spark, folder)
    assert to_multiset(report) == to_multiset(
        [
            (1, 2, 1, 1, 0, 1, at("2024-01-05"), at("2024-01-05")),
            (2, 3, 3, 2, 1, 1, at("2024-01-05"), at("2024-01-11")),
            (3, 0, 0, 0, 0, 0, None, None),
        ]
    )
    assert get_column_types(report) == "bigint " * 6 + "timestamp_ntz timestamp_ntz"


def test_demographic_segments(spark, folder):
    """User 1 turns 30 on the reference date and user 2 a day later. User 6 is born after the reference date."""
    report = queries.demographic_segments(spark, folder)
    assert to_multiset(
        report.filter("grouped_by IN ('---', 'A--', '-GP')")
    ) == to_multiset(
        [
            ("---", None, None, None, 3, 2, 5, Decimal("13.00")),
            ("A--", 30, None, None, 1, 1, 3, Decimal("7.00")),
            ("A--", 20, None, None, 1, 1, 2, Decimal("6.00")),
            ("A--", None, None, None, 1, 0, 0, Decimal("0.00")),
            ("-GP", None, "woman", 1, 2, 2, 5, Decimal("13.00")),
            ("-GP", None, None, 1, 1, 0, 0, Decimal("0.00")),
        ]
    )
    assert (
        get_column_types(report)
        == "string int string bigint bigint bigint bigint decimal(38,2)"
    )
