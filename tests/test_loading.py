"""Test load idempotency, interruptions, late-arriving batches, and equivalence of incremental and full loads."""

from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import LOAD_TIME, at, to_multiset, day, create_table_df, write_files
from tillhouse.operators.constraints import ConstraintError
from tillhouse.plans.landing import LandingZone
from tillhouse.plans.loading import load_batches, load_days
from tillhouse.plans.lookups import LOOKUP_ISSUES, refresh_lookups, initialize_warehouse
from tillhouse.plans.strict import load_batches_atomically, violations_report
from tillhouse.schema import (
    CAMPAIGNS,
    FEEDS,
    GENDER_CODES,
    MERCHANTS,
    PROMO_FEED,
    PROMOTIONS,
    TABLES,
    TRANS_FEED,
    USER_FEED,
)
from tillhouse.sources.lake import Export, Lake, create_trial_lake
from tillhouse.sources.ledger import LEDGER, BatchCounts, Ledger
from tillhouse.sources.storage import Storage

NOON = at("2024-03-01 12:00")
# Synthetic test data, including the malformed line.
DELIVERIES = {
    "users/2024-03-01/a.csv": [
        "userid\tgender\tupdatedTime",
        f"7\t1\t{NOON}",
        "7\t2\t2024-03-01 11:00:00",
        "cut",
    ],
    "users/2024-03-04/a.csv": [
        "userid\tgender\tupdatedTime",
        "7\t2\t2024-03-04 12:00:00",
        f"8\t9\t{NOON}",
    ],
    "promotions/2024-03-02/a.csv": [
        "userid\tvoucherCode\tstatus\tcampaignID\tpromoTime"
    ],
    "promotions/2024-03-03/notice.txt": ["skipped"],
}


def create_lake_with_deliveries(spark, root: Path) -> Lake:
    lake = Lake(spark, str(root))
    write_files(root / "source", DELIVERIES)
    with lake.warehouse.change() as change:
        change.append(
            GENDER_CODES,
            create_table_df(spark, GENDER_CODES, [(1, "woman"), (2, "man")]),
        )
    return lake


def collect_lake_state(lake: Lake, feeds=FEEDS) -> list:
    return [
        to_multiset(df)
        for feed in feeds
        for df in (lake.table(feed.target), lake.refused_rows(feed).read())
    ]


def vouchers(spark, *rows):
    records = [
        (code, 7, "USED", campaignid, NOON, batch_date)
        for code, campaignid, batch_date in rows
    ]
    return create_table_df(spark, PROMO_FEED.staged, records)


def campaign(spark, campaignid: int):
    return create_table_df(
        spark, CAMPAIGNS, [(campaignid, 1, NOON, 3600, None, None)]
    ).drop("startdate", "modifieddate")


@contextmanager
def stop_before_commit(monkeypatch):
    original_publish = Storage.publish_text

    def interrupt_on_commit(storage, path, text):
        if "/_commits/" in path:
            raise KeyboardInterrupt
        original_publish(storage, path, text)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Storage, "publish_text", interrupt_on_commit)
        yield


def test_incremental_and_repeated_loads_match_full_load(spark, awkward):
    export = Export(spark, awkward)
    full_lake = create_trial_lake(export, *TABLES)
    incremental_lake = create_trial_lake(export, *TABLES)
    load_batches(
        full_lake, {feed: export.feed(feed) for feed in FEEDS}, load_time=LOAD_TIME
    )
    for cutoff_date in (date(2024, 1, 1), date(2024, 1, 12), date.max, date.max):
        batches = {
            feed: export.feed(feed).filter(F.col("batch_date") <= cutoff_date)
            for feed in FEEDS
        }
        result = load_batches(incremental_lake, batches, load_time=LOAD_TIME)
    assert not any(result.values())
    assert collect_lake_state(incremental_lake) == collect_lake_state(full_lake)
    assert to_multiset(incremental_lake.table(LEDGER).drop("run_no")) == to_multiset(
        full_lake.table(LEDGER).drop("run_no")
    )


def test_load_days_selects_dates_per_feed_and_treats_missing_dates_as_empty(
    spark, lake
):
    initialize_warehouse(lake.warehouse, {CAMPAIGNS: campaign(spark, 1)})
    lake.staging(PROMO_FEED).write(vouchers(spark, ("a", 1, day(1)), ("b", 1, day(2))))
    result = load_days(
        lake, {PROMO_FEED: [day(2)], USER_FEED: [day(1)], TRANS_FEED: [day(3)]}
    )
    assert result == {
        PROMO_FEED: {day(2): BatchCounts(1, 1, 1)},
        USER_FEED: {},
        TRANS_FEED: {},
    }
    assert [row.vouchercode for row in lake.table(PROMOTIONS).collect()] == ["b"]


def test_promotion_can_reference_campaign_from_same_load(spark, lake):
    batch_df = vouchers(spark, ("a", 1, day(1)), ("b", 2, day(1)))
    load_batches(
        lake,
        {PROMO_FEED: batch_df},
        lookups={CAMPAIGNS: campaign(spark, 1)},
        load_time=LOAD_TIME,
    )
    assert to_multiset(lake.table(CAMPAIGNS)) == to_multiset(
        [(1, 1, NOON, 3600, at("2024-03-01 11:00"), LOAD_TIME)]
    )
    assert [row.vouchercode for row in lake.table(PROMOTIONS).collect()] == ["a"]
    assert to_multiset(
        lake.refused_rows(PROMO_FEED).read().select("vouchercode", "reason")
    ) == to_multiset([("b", "unknown_campaign")])


def test_rejected_batch_stores_no_rows_reports_violations_and_can_be_retried(
    spark, lake
):
    initialize_warehouse(lake.warehouse, {CAMPAIGNS: campaign(spark, 1)})
    load_batches_atomically(
        lake,
        {
            PROMO_FEED: vouchers(
                spark, ("a", 1, day(1)), ("b", 2, day(1)), ("c", 1, day(2))
            )
        },
    )
    assert [row.vouchercode for row in lake.table(PROMOTIONS).collect()] == ["c"]
    assert to_multiset(violations_report(lake, PROMO_FEED).read()) == to_multiset(
        [("b", 1, "unknown_campaign", day(1))]
    )

    corrected_df = vouchers(spark, ("a", 1, day(1)), ("b", 1, day(1)), ("c", 1, day(2)))
    assert to_multiset(
        load_batches_atomically(lake, {PROMO_FEED: corrected_df})
    ) == to_multiset([("promotions", day(1), 2, 0, True, 3)])
    assert violations_report(lake, PROMO_FEED).read().isEmpty()


def test_landing_resumes_after_interruption_and_ingests_late_batch(
    spark, tmp_path, monkeypatch
):
    initial_df = vouchers(spark, ("a", 1, day(2)), ("a", 1, day(2)), ("b", 1, day(3)))
    LandingZone(spark, str(tmp_path)).land({PROMO_FEED: initial_df}, batches_per_feed=1)
    with stop_before_commit(monkeypatch):
        LandingZone(spark, str(tmp_path)).land({PROMO_FEED: initial_df})

    zone = LandingZone(spark, str(tmp_path))
    combined_df = initial_df.union(vouchers(spark, ("late", 1, day(1))))
    zone.land(
        {
            PROMO_FEED: combined_df,
            USER_FEED: create_table_df(spark, USER_FEED.staged, []),
        }
    )
    assert to_multiset(zone.table(PROMO_FEED).read()) == to_multiset(combined_df)
    assert to_multiset(zone.ledger().select("batch_date", "batch_no")) == to_multiset(
        [(day(2), 1), (day(1), 2), (day(3), 3)]
    )


def test_initialize_warehouse_creates_typed_tables_and_preserves_existing_rows(
    spark, lake
):
    assert initialize_warehouse(
        lake.warehouse, {MERCHANTS: spark.sql("VALUES (1, 'first')")}
    ) == {"merchants": 1}
    for table in TABLES:
        assert dict(spark.read.parquet(*lake.folders(table)).dtypes) == table.types
    seeds = {
        MERCHANTS: create_table_df(spark, MERCHANTS, [(1, "renamed"), (2, "second")])
    }
    initialize_warehouse(lake.warehouse, seeds)
    version = lake.warehouse.version()
    assert (
        initialize_warehouse(lake.warehouse, seeds) == {"merchants": 0}
        and lake.warehouse.version() == version
    )
    assert to_multiset(lake.table(MERCHANTS)) == to_multiset(
        [(1, "first"), (2, "second")]
    )
    assert Ledger(lake.warehouse.snapshot()).entries == []


def test_duplicate_seed_keys_are_rejected(spark, lake):
    with pytest.raises(ConstraintError):
        initialize_warehouse(
            lake.warehouse,
            {
                GENDER_CODES: create_table_df(
                    spark, GENDER_CODES, [(1, "one"), (1, "other")]
                )
            },
        )


def test_refresh_lookups_loads_all_formats_idempotently_and_reports_issues(lake):
    source_dir = Path(lake.source.root)
    write_files(
        source_dir,
        {"mapping/gender.csv": ["gender\tname", "1\tfirst", "1\tlast", "x\tunset"]},
    )
    write_files(
        source_dir,
        {"configs/campaign.csv": ['"header"', f'"1\t\t{NOON}\t60"', '"2\t1"']},
    )
    (source_dir / "mapping/appid.csv").write_bytes(b"appid appname\r\n10  Corner Shop")

    expected_inserts = {
        "gender_codes": 1,
        "profile_levels": 0,
        "trans_types": 0,
        "merchants": 1,
        "campaigns": 1,
    }
    assert refresh_lookups(lake, load_time=LOAD_TIME) == expected_inserts
    assert not any(refresh_lookups(lake).values())
    assert to_multiset(lake.table(GENDER_CODES)) == to_multiset([(1, "last")])
    assert to_multiset(lake.table(MERCHANTS)) == to_multiset([(10, "Corner Shop")])
    assert to_multiset(lake.table(CAMPAIGNS)) == to_multiset(
        [(1, None, NOON, 60, at("2024-03-01 11:59"), LOAD_TIME)]
    )
    assert to_multiset(lake.table(LOOKUP_ISSUES).drop("line_text")) == to_multiset(
        [
            ("mapping/gender.csv", 3, "repeated_code"),
            ("mapping/gender.csv", 4, "skipped_line"),
            ("configs/campaign.csv", 3, "skipped_line"),
        ]
    )
