"""A daily load avoids shuffling a table that is too small for a key index, and still validates edge-case rows."""

from datetime import timedelta
from hashlib import md5
from pathlib import Path

import pytest

from tests.support import LOAD_TIME, to_multiset, day, settings, create_table_df
from tests.test_deliveries import create_lake
from tests.test_load_costs import HISTORY_ROWS, codes
from tests.test_loading import NOON
from tests.test_upsert_costs import track_max_task_rows
from tillhouse.operators.bloom import sifted
from tillhouse.operators.skew import HOT_KEY_ROWS_CONF
from tillhouse.plans import loading
from tillhouse.schema import CAMPAIGNS, GENDER_CODES, PROMOTIONS, USER_FEED, USERS
from tillhouse.sources.lake import create_trial_lake
from tillhouse.sources.ledger import BatchCounts


def make_voucher_code(number: int) -> str:
    return md5(str(number).encode()).hexdigest()


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    lake = create_lake(spark, tmp_path_factory.mktemp("history"), {})
    promotion_exprs = [
        "7 AS userid",
        "'USED' AS status",
        "1 AS campaignid",
        f"'{NOON}' AS promotime",
        "NULL AS modifieddate",
    ]
    users_df = spark.range(HISTORY_ROWS).selectExpr(
        "id", "NULL", "NULL", "NULL", f"'{NOON}'", "md5(string(id))", "NULL"
    )
    with lake.warehouse.change() as txn:
        txn.append(
            PROMOTIONS, codes(spark, HISTORY_ROWS).selectExpr("*", *promotion_exprs)
        )
        txn.append(USERS, users_df.toDF(*USERS.columns))
    return lake


@pytest.fixture
def lake(spark, history):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield create_trial_lake(history, GENDER_CODES, CAMPAIGNS, PROMOTIONS, USERS)


def test_daily_user_upsert_prefilters_existing_users(spark, lake, monkeypatch):
    next_day = NOON + timedelta(1)
    max_task_rows = track_max_task_rows(monkeypatch, loading, "sifted")
    update_times = [
        (1, next_day),
        (1, next_day),
        (2, NOON),
        (-1, NOON),
        (None, next_day),
        (3, None),
    ]
    updates_df = create_table_df(
        spark,
        USER_FEED.staged,
        [
            (userid, None, None, 1, updated_at, day(1))
            for userid, updated_at in update_times
        ],
    )
    batch_counts = loading.load_batches(
        lake, {USER_FEED: updates_df}, load_time=LOAD_TIME
    )
    assert batch_counts == {USER_FEED: {day(1): BatchCounts(6, 4, 2)}}
    upserted_df = (
        lake.table(USERS)
        .dropna(subset="modifieddate")
        .select("userid", "updatedtime", "vouchercode")
    )
    assert to_multiset(upserted_df) == to_multiset(
        [(1, next_day, make_voucher_code(1)), (-1, NOON, None)]
    )
    assert lake.table(USERS).count() == HISTORY_ROWS + 1
    assert len(max_task_rows) == 1 and max_task_rows[0] < 100


def test_bloom_filter_drops_all_rows_for_empty_batch_and_is_skipped_for_table_sized_batch(
    spark, lake
):
    existing_df = lake.table(PROMOTIONS)
    assert sifted(existing_df, codes(spark, 0), ["vouchercode"], 0).isEmpty()
    assert (
        sifted(existing_df, codes(spark, HISTORY_ROWS), ["vouchercode"], HISTORY_ROWS)
        is existing_df
    )
