"""Test the catalog tables from a plain Spark SQL session that does not use the library."""

from datetime import timedelta
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tests.support import at, to_multiset, day, get_file_mtimes, get_physical_plan
from tests.test_loading import NOON, campaign, vouchers
from tillhouse.operators.cascade import ChangeRejectedError
from tillhouse.operators.conform import current_load_time
from tillhouse.plans.changes import commit_sql_inserts
from tillhouse.plans.loading import load_batches
from tillhouse.plans.lookups import initialize_warehouse
from tillhouse.plans.maintenance import delete_rows
from tillhouse.schema import CAMPAIGNS, MERCHANTS, PROMO_FEED, PROMOTIONS, USERS
from tillhouse.sources.lake import Lake
from tillhouse.sources.sql_tables import SQL_NAMES, SqlTables


@pytest.fixture
def named(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "it's a lake"), namespace=f"wallet_{uuid4().hex}")


def sql(lake: Lake, statement: str):
    session = lake.spark.newSession()
    session.catalog.setCurrentDatabase(lake.sql_tables.namespace)
    return session.sql(statement)


def test_sql_tables_reflect_every_commit_and_setup_is_idempotent(spark, named):
    seeds = {CAMPAIGNS: campaign(spark, 1)}
    initialize_warehouse(named.warehouse, seeds)
    for table, name in SQL_NAMES.items():
        assert sql(named, f"SELECT * FROM {name}").dtypes[: len(table.fields)] == list(
            table.types.items()
        )
    assert sql(named, "SELECT startdate FROM campaign").first()[0] == at(
        "2024-03-01 11:00"
    )

    load_batches(
        named, {PROMO_FEED: vouchers(spark, ("a", 1, day(1)), ("b", 1, day(1)))}
    )
    first_batch_mtimes = get_file_mtimes(Path(named.warehouse.root) / PROMOTIONS.name)
    load_batches(
        named, {PROMO_FEED: vouchers(spark, ("c", 1, day(2)), ("a", 1, day(2)))}
    )
    assert (
        first_batch_mtimes.items()
        <= get_file_mtimes(Path(named.warehouse.root)).items()
    )
    delete_rows(named.warehouse, {PROMOTIONS: F.col("vouchercode") == "b"})
    mtimes_before = get_file_mtimes(Path(named.root))
    initialize_warehouse(named.warehouse, seeds)
    assert get_file_mtimes(Path(named.root)) == mtimes_before

    assert to_multiset(
        sql(named, "SELECT vouchercode, batch_date FROM promotions")
    ) == to_multiset([("a", day(1)), ("c", day(2))])
    day2_df = sql(named, f"SELECT * FROM promotions WHERE batch_date = DATE '{day(2)}'")
    assert "PartitionFilters: [isnotnull(batch_date" in get_physical_plan(day2_df)
    assert {file.split("/")[-2] for file in day2_df.inputFiles()} == {
        f"batch_date={day(2)}"
    }


def test_sql_inserts_apply_defaults_commit_once_and_enforce_constraints(
    named, monkeypatch
):
    initialize_warehouse(named.warehouse)
    sql(
        named,
        f"INSERT INTO users (userid, updatedtime) VALUES (1, TIMESTAMP_NTZ '{NOON}')",
    )
    sql(
        named,
        f"INSERT INTO users (userid, updatedtime, modifieddate) VALUES (2, TIMESTAMP_NTZ '{NOON}', NULL)",
    )
    modified_dates = dict(
        sql(named, "SELECT userid, modifieddate FROM users").collect()
    )
    original_release = SqlTables.release
    assert (
        abs(modified_dates[1] - current_load_time()) < timedelta(minutes=10)
        and modified_dates[2] is None
    )

    def interrupt_before_releasing_inserts(tables, table, partitions):
        if any("sql-" in partition for partition in partitions):
            raise KeyboardInterrupt
        original_release(tables, table, partitions)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(SqlTables, "release", interrupt_before_releasing_inserts)
        commit_sql_inserts(named)
    commit_sql_inserts(named)
    for users_df in (named.table(USERS), sql(named, "SELECT * FROM users")):
        assert to_multiset(users_df.select("userid", "modifieddate")) == to_multiset(
            modified_dates.items()
        )

    columns = "vouchercode, userid, status, campaignid, promotime"
    sql(
        named,
        f"INSERT INTO promotions ({columns}) VALUES ('v', 1, 'USED', 9, TIMESTAMP_NTZ '{NOON}')",
    )
    with pytest.raises(ChangeRejectedError, match="1 unknown_campaign"):
        commit_sql_inserts(named)
    assert named.table(PROMOTIONS).isEmpty()


def test_setup_does_not_overwrite_table_it_does_not_own(spark, named, tmp_path, caplog):
    spark.sql(
        f"CREATE DATABASE {named.sql_tables.namespace} LOCATION '{tmp_path}/theirs'"
    )
    sql(named, "CREATE TABLE merchants USING parquet AS SELECT 'theirs' AS owner")
    initialize_warehouse(named.warehouse, {MERCHANTS: spark.sql("VALUES (1, 'ours')")})
    assert (
        to_multiset(sql(named, "SELECT * FROM merchants")) == to_multiset([("theirs",)])
        and "merchants alone" in caplog.text
    )
    assert sql(named, "SELECT * FROM type").isEmpty()
