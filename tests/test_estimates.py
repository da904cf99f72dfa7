"""Compare the approximate reports with exact results on the largest sample and on edge-case data."""

import os
from bisect import bisect_left, bisect_right
from itertools import combinations
from pathlib import Path

import pytest

from tests.support import run_sql
from tillhouse.analytics import queries


@pytest.fixture(params=["large", "awkward"])
def folder(request, awkward) -> str:
    return (
        awkward
        if request.param == "awkward"
        else str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    )


def query_exact_rows(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= 0.02 * exact


def test_active_users(spark, folder):
    daily_stats = query_exact_rows(
        folder,
        "SELECT batch_date, count(*), list(DISTINCT userid) FROM trans_feed GROUP BY ALL",
    )
    estimates = {
        row.batch_date: row
        for row in queries.approx_active_users(spark, folder).collect()
    }
    assert len(estimates) == len(daily_stats)
    for day, row_count, _ in daily_stats:
        assert estimates[day].row_count == row_count
        for column, window_days in (
            ("day_users", 1),
            ("week_users", 7),
            ("total_users", 10**6),
        ):
            users = {
                user
                for other_day, _, users in daily_stats
                if 0 <= (day - other_day).days < window_days
                for user in users
            }
            assert is_within_tolerance(estimates[day][column], len(users - {None}))


def test_amount_quantiles(spark, folder):
    sql = "SELECT appid, list(amount ORDER BY amount) FROM trans_feed WHERE isfinite(amount) GROUP BY ALL"
    amounts_by_app = dict(query_exact_rows(folder, sql))
    estimates = queries.approx_amount_quantiles(spark, folder).collect()
    assert {row.appid for row in estimates} == set(amounts_by_app)
    for row in estimates:
        amounts = amounts_by_app[row.appid]
        assert (row.value_count, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lower_rank = bisect_left(amounts, value)
            upper_rank = bisect_right(amounts, value)
            assert lower_rank < upper_rank
            assert (
                lower_rank / len(amounts) <= quantile + 0.002
                and upper_rank / len(amounts) >= quantile - 0.002
            )


@pytest.mark.parametrize("column", ["userid", "appid"])
def test_hot_keys(spark, folder, column):
    counts = dict(
        query_exact_rows(
            folder,
            f"SELECT {column}, count(*) FROM trans_feed WHERE {column} IS NOT NULL GROUP BY ALL",
        )
    )
    total = sum(counts.values())
    hot_keys = [
        row
        for row in queries.approx_hot_keys(spark, folder).collect()
        if row.column_name == column
    ]
    assert {key for key, count in counts.items() if count >= 0.01 * total} <= {
        row.key_value for row in hot_keys
    }
    for row in hot_keys:
        assert row.total_rows == total and counts[row.key_value] >= 0.005 * total
        assert abs(row.estimated_rows - counts[row.key_value]) <= 0.001 * total


def test_campaign_overlap(spark, folder):
    sql = """SELECT campaignid, list(DISTINCT userid)
             FROM (SELECT campaignid, userid FROM promo_feed UNION SELECT campaignid, userid FROM stored_promotions)
             WHERE userid IS NOT NULL AND campaignid IN (SELECT campaignid FROM campaigns) GROUP BY ALL"""
    audiences = {
        campaign: set(users) for campaign, users in query_exact_rows(folder, sql)
    }
    pairs = queries.approx_campaign_overlap(spark, folder).collect()
    assert sorted((row.campaign_a, row.campaign_b) for row in pairs) == list(
        combinations(sorted(audiences), 2)
    )
    for row in pairs:
        users_a = audiences[row.campaign_a]
        users_b = audiences[row.campaign_b]
        assert is_within_tolerance(row.users_a, len(users_a)) and is_within_tolerance(
            row.users_b, len(users_b)
        )
        assert is_within_tolerance(row.users_either, len(users_a | users_b))
        assert row.users_both >= 0 and abs(
            row.users_both - len(users_a & users_b)
        ) <= 0.03 * len(users_a | users_b)


def test_stored_key_screen(spark, folder):
    sql = """SELECT transid, count(*), transid IN (SELECT transid FROM stored_transactions)
             FROM trans_feed WHERE transid IS NOT NULL GROUP BY transid"""
    exact_rows = query_exact_rows(folder, sql)
    screened = {
        row["transid"]: row
        for row in queries.approx_stored_key_screen(spark, folder).toArrow().to_pylist()
    }
    assert {key: row["row_count"] for key, row in screened.items()} == {
        key: count for key, count, _ in exact_rows
    }
    assert all(
        screened[key]["maybe_stored"] for key, _, is_stored in exact_rows if is_stored
    )
    false_positive_flags = [
        screened[key]["maybe_stored"]
        for key, _, is_stored in exact_rows
        if not is_stored
    ]
    assert sum(false_positive_flags) <= 0.006 * len(false_positive_flags) + 3
