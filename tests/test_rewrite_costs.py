"""Test that a table rewrite produces few files without reducing the parallelism of upstream stages."""

import re
from datetime import timedelta
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tests.support import LOAD_TIME, to_multiset, day, get_physical_plan, write_export
from tillhouse.operators.conform import conform_to_schema
from tillhouse.plans import queries
from tillhouse.schema import USERS
from tillhouse.sources.warehouse import WriteTransaction

PARTITION_ID_EXPR = "java_method('org.apache.spark.TaskContext', 'getPartitionId')"


def users(spark, start: int, end: int, gender_expr: str):
    df = spark.range(start, end, 1, 8).selectExpr(
        "id AS userid", f"{gender_expr} AS gender"
    )
    return conform_to_schema(
        df.withColumn("updatedtime", F.lit(str(LOAD_TIME))), USERS, LOAD_TIME
    )


def test_rewrite_computes_rows_in_parallel_and_writes_one_file(spark, lake):
    with lake.warehouse.change() as txn:
        folders = txn.append(USERS, users(spark, 0, 60_000, "'stored'"))
        # Use the gender column to record the partition ID of the task that computed each row.
        updates_df = users(spark, 20_000, 100_000, PARTITION_ID_EXPR)
        txn.rewrite(USERS, folders, gone=updates_df, rows=updates_df)
    assert to_multiset(
        lake.table(USERS).groupBy("gender").count().select("count")
    ) == to_multiset([(20_000,), *[(10_000,)] * 8])
    assert [
        len(list(Path(folder).glob("*.parquet"))) for folder in lake.folders(USERS)
    ] == [1]


@pytest.fixture(scope="module")
def many_users(tmp_path_factory) -> str:
    # Random voucher codes keep the table megabytes in size regardless of compression.
    existing_users = [
        (
            user_id,
            None,
            None,
            "man",
            LOAD_TIME - timedelta(1, user_id),
            uuid4().hex,
            None,
        )
        for user_id in range(150_000)
    ]
    updates = [
        (7, None, None, 1, LOAD_TIME, day(1)),
        (8, None, None, 2, LOAD_TIME, day(1)),
    ]
    tables = {
        "gender_codes": [(1, "woman")],
        "stored_users": existing_users,
        "user_feed": updates,
    }
    return write_export(tmp_path_factory.mktemp("many_users"), tables)


@pytest.fixture
def writers_work(monkeypatch) -> list[str]:
    """Return a list that captures the write stage's physical plan for each rewrite of the users table."""
    plans = []
    original_write = WriteTransaction._write

    def spy_write(txn, table, df):
        if table == USERS and "Coalesce" in (plan := get_physical_plan(df)):
            plans.append(plan.partition("Exchange")[0])
        return original_write(txn, table, df)

    monkeypatch.setattr(WriteTransaction, "_write", spy_write)
    return plans


def is_write_only(plans: list[str]) -> bool:
    return len(plans) == 1 and not re.search("Join|Aggregate|Union", plans[0])


def test_sql_warehouse_merges_users_before_write_stage(spark, many_users, writers_work):
    result = queries.sql_warehouse(spark, many_users)
    assert to_multiset(result) == to_multiset(
        [("users", None, 150_000, LOAD_TIME, None)]
    )
    assert is_write_only(writers_work)


def test_quarantine_summary_merges_users_before_write_stage(
    spark, many_users, writers_work
):
    assert to_multiset(queries.quarantine_summary(spark, many_users)) == to_multiset(
        [("users", day(1), "unknown_gender", 1, 1)]
    )
    assert is_write_only(writers_work)


def test_transform_and_load_merges_users_before_write_stage(
    spark, many_users, writers_work
):
    assert to_multiset(queries.transform_and_load(spark, many_users)) == to_multiset(
        [("users", day(1), 2, 1, 1)]
    )
    assert is_write_only(writers_work)
