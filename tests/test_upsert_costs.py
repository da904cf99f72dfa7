"""Test that user upserts scale by adding tasks rather than rows per task, without changing the result."""

from datetime import timedelta
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tests.support import LOAD_TIME, to_multiset, day, settings, write_export
from tests.test_judging_costs import SMALL_TASK_CONF, MAX_TASK_ROWS, get_max_task_rows
from tillhouse.operators import skew
from tillhouse.plans import loading, queries
from tillhouse.quality.queries import duplicate_user_audit
from tillhouse.sources import warehouse
from tillhouse.transforms.queries import current_user_profiles, user_merge_changes

EARLIER = LOAD_TIME - timedelta(1)
LATER = LOAD_TIME + timedelta(1)


@pytest.fixture(scope="module")
def backlog(tmp_path_factory) -> str:
    """Write an export with two updates for each of 2,000 users.

    Of the 500 existing rows, 100 are newer than their updates. User 7 is a hot key, with 300 more updates the next day.
    """
    existing_users = [
        (user_id, None, None, "man", LATER if user_id >= 400 else EARLIER, None, None)
        for user_id in range(500)
    ]
    updates = [
        (user_id, None, None, 1, time, day(1))
        for user_id in [*range(2_000), None]
        for time in (EARLIER, LOAD_TIME)
    ]
    updates += [(7, None, None, 1, LATER, day(2))] * 300
    tables = {
        "gender_codes": [(1, "woman")],
        "stored_users": existing_users,
        "user_feed": updates,
    }
    return write_export(tmp_path_factory.mktemp("user_backlog"), tables)


@pytest.fixture(params=["200", "1000"], ids=["a_busy_user", "no_busy_user"])
def cramped(spark, request):
    with settings(spark, SMALL_TASK_CONF | {skew.HOT_KEY_ROWS_CONF: request.param}):
        yield


def track_max_task_rows(monkeypatch, module, func_name: str) -> list[int]:
    """Patch `func_name` in `module` and return a list that records each call's maximum output rows per task."""
    max_row_counts = []
    original_func = getattr(module, func_name)

    def spy(*args, **kwargs):
        max_row_counts.append(get_max_task_rows(df := original_func(*args, **kwargs)))
        return df

    monkeypatch.setattr(module, func_name, spy)
    return max_row_counts


def test_transform_and_load_merges_user_backlog_within_task_row_limit(
    spark, backlog, cramped, monkeypatch
):
    counts_by_step = [
        track_max_task_rows(monkeypatch, loading, step)
        for step in ("merge_changes", "repeated_users", "newest_profiles")
    ]
    load_summary = queries.transform_and_load(spark, backlog)
    assert to_multiset(load_summary) == to_multiset(
        [("users", day(1), 4_002, 4_000, 1_900), ("users", day(2), 300, 300, 1)]
    )
    assert all(
        len(counts) == 1 and counts[0] <= MAX_TASK_ROWS for counts in counts_by_step
    ), counts_by_step


@pytest.mark.parametrize(
    ("query", "row_count"),
    [
        (user_merge_changes, 2_001),
        (duplicate_user_audit, 2_002),
        (current_user_profiles, 2_000),
    ],
)
def test_user_reports_return_same_rows_within_task_row_limit(
    spark, backlog, cramped, query, row_count
):
    with settings(spark, {skew.TASK_ROWS_CONF: "1000000"}):
        expected = to_multiset(query(spark, backlog))
    result = query(spark, backlog)
    assert to_multiset(result) == expected and expected.total() == row_count
    assert get_max_task_rows(result) <= MAX_TASK_ROWS


def test_hot_key_rows_stay_distributed_before_aggregation(spark):
    df = spark.range(0, 3_000, 1, 30).selectExpr("IF(id % 3 = 0, NULL, id) AS key")
    max_row_counts = []

    def count_by_key(subset_df):
        max_row_counts.append(get_max_task_rows(subset_df))
        return subset_df.groupBy("key").agg(F.count("*"))

    with settings(spark, SMALL_TASK_CONF | {skew.HOT_KEY_ROWS_CONF: "200"}):
        counts = to_multiset(
            skew.aggregate_skewed(df, skew.find_hot_keys(df, "key"), count_by_key)
        )
    assert counts == to_multiset(
        [(None, 1_000), *[(key, 1) for key in range(3_000) if key % 3]]
    )
    assert max(max_row_counts) <= MAX_TASK_ROWS


def test_upsert_removes_replaced_users_from_large_table_in_small_tasks(
    spark, tmp_path, monkeypatch
):
    # Random voucher codes keep the table megabytes in size regardless of compression.
    existing_users = [
        (user_id, None, None, "man", EARLIER, uuid4().hex, None)
        for user_id in range(100_000)
    ]
    update = (0, None, None, 1, LATER, day(1))
    folder = write_export(
        tmp_path,
        {
            "gender_codes": [(1, "woman")],
            "stored_users": existing_users,
            "user_feed": [update],
        },
    )
    max_row_counts = []
    original_regrouped = warehouse.regrouped

    def spy_regrouped(table, df):
        max_row_counts.append(get_max_task_rows(df))
        return original_regrouped(table, df)

    monkeypatch.setattr(warehouse, "regrouped", spy_regrouped)
    with settings(spark, SMALL_TASK_CONF | {skew.TASK_ROWS_CONF: "5000"}):
        users = to_multiset(queries.load_users(spark, folder))
    assert users == to_multiset(
        [
            (0, None, None, "woman", LATER, existing_users[0][5], LOAD_TIME),
            *existing_users[1:],
        ]
    )
    assert len(max_row_counts) == 1 and max_row_counts[0] <= 6_000
