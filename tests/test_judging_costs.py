"""Test that key validation scales to larger batches with more tasks, bounded task size and unchanged results."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import LOAD_TIME, to_multiset, day, settings, write_export
from tillhouse.operators.admission import judge_keys
from tillhouse.operators.bloom import BLOOM_THRESHOLD_CONF
from tillhouse.operators.skew import HOT_KEY_ROWS_CONF
from tillhouse.plans import loading, queries

# Use far too few shuffle partitions for the test data to simulate a large backlog.
SMALL_TASK_CONF = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.tillhouse.taskRows": "100",
}
# Allow headroom because hash partitioning is only approximately uniform.
MAX_TASK_ROWS = 150


def get_max_task_rows(df) -> int:
    # Select all columns so that column pruning does not optimize away part of the plan.
    rows_with_partition_id = df.select(
        F.spark_partition_id().alias("task"), "*"
    ).toArrow()
    return max(to_multiset(rows_with_partition_id.select(["task"])).values())


def payment(number: int, amount: float = 1.0, batch: int = 1) -> tuple:
    return (f"t{number}", 1, 7, LOAD_TIME, 1, 1, amount, None, day(batch))


@pytest.fixture(scope="module")
def backlog(tmp_path_factory) -> str:
    """Write an export with 3,000 staged keys, 500 of which are already stored.

    t500 has a conflicting row, t501 has an exact duplicate, and t502 is redelivered a day later.
    """
    stored_rows = [
        (*payment(number)[:6], 1, None, LOAD_TIME - timedelta(60))
        for number in range(500)
    ]
    staged_rows = [
        *map(payment, range(3_000)),
        payment(500, 2.0),
        payment(501),
        payment(502, batch=2),
    ]
    tables = {
        "trans_types": [(1, "purchase")],
        "stored_transactions": stored_rows,
        "trans_feed": staged_rows,
    }
    return write_export(tmp_path_factory.mktemp("backlog"), tables)


@pytest.fixture
def task_sizes(spark, monkeypatch):
    """Record the maximum rows per task for each `judge_keys` call on transactions."""
    sizes = []

    def judge_keys_spy(df, key, stored_keys):
        validated_df = judge_keys(df, key, stored_keys)
        if key == "transid":
            sizes.append(get_max_task_rows(validated_df))
        return validated_df

    monkeypatch.setattr(loading, "judge_keys", judge_keys_spy)
    with settings(spark, SMALL_TASK_CONF):
        yield sizes


def test_transform_and_load_validates_backlog_in_small_tasks(
    spark, backlog, task_sizes
):
    ledger_df = queries.transform_and_load(spark, backlog)
    assert to_multiset(ledger_df) == to_multiset(
        [
            ("transactions", day(1), 3_002, 3_002, 2_499),
            ("transactions", day(2), 1, 1, 0),
        ]
    )
    assert len(task_sizes) == 1 and task_sizes[0] <= MAX_TASK_ROWS


@pytest.mark.parametrize("hot_from", ["2", "1000"])
def test_quarantine_summary_validates_backlog_in_small_tasks(
    spark, backlog, task_sizes, hot_from
):
    with settings(spark, {HOT_KEY_ROWS_CONF: hot_from}):
        summary_df = queries.quarantine_summary(spark, backlog).drop("feed")
    expected = [
        (day(1), "already_stored", 500, 500),
        (day(1), "key_clash", 2, 2),
        (day(2), "already_stored", 1, 1),
    ]
    assert to_multiset(summary_df) == to_multiset(expected)
    assert len(task_sizes) == 1 and task_sizes[0] <= MAX_TASK_ROWS


def test_sql_warehouse_validates_in_small_tasks_despite_few_index_buckets(
    spark, backlog, task_sizes
):
    with settings(spark, {BLOOM_THRESHOLD_CONF: "0"}):
        counts_df = queries.sql_warehouse(spark, backlog).filter(
            "table_name = 'transactions'"
        )
    assert to_multiset(counts_df.select("batch_date", "row_count")) == to_multiset(
        [(date(2024, 2, 1), 500), (day(1), 2_499)]
    )
    assert len(task_sizes) == 1 and task_sizes[0] <= MAX_TASK_ROWS
