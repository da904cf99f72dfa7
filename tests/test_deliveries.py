"""Hidden, late-arriving and repaired deliveries, corrections, and ingestion paths. All files are synthetic."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import LOAD_TIME, at, to_multiset, day, create_table_df, write_files
from tests.test_loading import NOON, campaign, stop_before_commit, vouchers
from tillhouse.operators.frames import create_dataframe
from tillhouse.plans.corrections import correct_transactions, transaction_history
from tillhouse.plans.inferred import stage_and_load_inferred, unconverted_rows
from tillhouse.plans.loading import load_batches
from tillhouse.plans.lookups import initialize_warehouse
from tillhouse.plans.repairs import ledger_with_repairs, replay_repairs, unfiled_repairs
from tillhouse.schema import (
    CAMPAIGNS,
    FEED_REPAIRS,
    GENDER_CODES,
    PROMO_FEED,
    PROMOTIONS,
    TRANS_FEED,
    TRANS_TYPES,
    TRANSACTIONS,
    USER_FEED,
    USERS,
)
from tillhouse.sources.lake import Lake
from tillhouse.sources.ledger import DELIVERIES, LEDGER, BatchCounts

HEADER = "userid\tvoucherCode\tstatus\tcampaignID\tpromoTime"


def make_voucher_lines(*voucher_codes: str, campaignid: int = 1) -> list[str]:
    return [
        HEADER,
        *[f"7\t{code}\tUSED\t{campaignid}\t{NOON}" for code in voucher_codes],
    ]


def create_lake(spark, root: Path, files: dict[str, list[str]]) -> Lake:
    lake = Lake(spark, str(root))
    write_files(root / "source", files)
    with lake.warehouse.change() as txn:
        txn.append(
            GENDER_CODES,
            create_table_df(spark, GENDER_CODES, [(1, "x" * 32 + " "), (2, "x" * 33)]),
        )
        txn.append(
            CAMPAIGNS, create_table_df(spark, CAMPAIGNS, [(1, 1, NOON, 0, NOON, None)])
        )
    return lake


def counts(lake: Lake):
    return to_multiset(
        lake.table(LEDGER).select("feed", "batch_date", *BatchCounts._fields)
    )


def codes(df) -> list[str]:
    return sorted(row.vouchercode for row in df.collect())


def test_inferred_load_rejects_lossy_casts_and_overlong_labels(spark, tmp_path):
    lines = [
        "userid\tbirthdate\tgender\tupdatedTime\tchannel",
        "1.0\t1990-01-01 00:00:00\t1\t2024-03-01\t",
        "2.5\t\t1\t2024-03-01\t",
        "3\t1990-01-01 08:00:00\t1\t2024-03-01\t",
        "4\t\t1\t2024-03-01\tweb",
        "5\t\t2\t2024-03-01\t",
    ]
    lake = create_lake(spark, tmp_path, {"users/2024-03-01/a.csv": lines})
    assert stage_and_load_inferred(lake, {USER_FEED: [day(1), day(2)]}, LOAD_TIME) == {
        USER_FEED: {day(1): BatchCounts(5, 1, 1)}
    }
    assert to_multiset(lake.table(USERS)) == to_multiset(
        [(1, date(1990, 1, 1), None, "x" * 32 + " ", at("2024-03-01"), None, LOAD_TIME)]
    )
    assert to_multiset(
        unconverted_rows(lake, USER_FEED).read().select("reason", "column_name")
    ) == to_multiset(
        [
            ("bad_value", "userid"),
            ("bad_value", "birthdate"),
            ("unknown_column", "channel"),
        ]
    )
    assert to_multiset(
        lake.refused_rows(USER_FEED).read().select("userid", "reason")
    ) == to_multiset([(5, "too_long")])


def test_repair_replay_is_idempotent_and_preserves_batch_quarantine(
    spark, lake, monkeypatch
):
    initialize_warehouse(lake.warehouse, {CAMPAIGNS: campaign(spark, 1)})
    load_batches(
        lake,
        {
            PROMO_FEED: vouchers(
                spark, ("a", 1, day(1)), ("b", 9, day(1)), ("c", 9, day(2))
            )
        },
    )

    def create_repairs_df(*rows):
        promotions_df = vouchers(spark, *rows).withColumn("feed", F.lit("promotions"))
        return create_dataframe(spark, FEED_REPAIRS.ddl).unionByName(
            promotions_df, allowMissingColumns=True
        )

    repairs_df = create_repairs_df(
        ("b", 1, day(1)),
        ("b", 1, day(1)),
        ("a", 1, day(1)),
        ("c", 8, day(2)),
        ("z", 1, day(9)),
    )
    with stop_before_commit(monkeypatch):
        replay_repairs(lake, repairs_df)
    replay_repairs(lake, repairs_df)
    version = lake.warehouse.version()
    assert (
        not any(replay_repairs(lake, repairs_df.repartition(3)).values())
        and lake.warehouse.version() == version
    )
    replay_repairs(lake, create_repairs_df(("c", 1, day(2))))

    assert codes(lake.table(PROMOTIONS)) == ["a", "b", "c"]
    assert to_multiset(ledger_with_repairs(lake).drop("feed")) == to_multiset(
        [(day(1), 5, 4, 2, 3, 1), (day(2), 3, 1, 1, 2, 1)]
    )
    assert to_multiset(
        lake.refused_rows(PROMO_FEED)
        .read()
        .select("vouchercode", "campaignid", "reason")
    ) == to_multiset(
        [
            ("b", 9, "unknown_campaign"),
            ("c", 9, "unknown_campaign"),
            ("a", 1, "already_stored"),
            ("c", 8, "unknown_campaign"),
        ]
    )
    assert codes(spark.read.parquet(unfiled_repairs(lake))) == ["z"]


@pytest.mark.parametrize(
    "portions",
    [[(1, 2, 3)], [(1,), (1, 2), (3,), (3,)]],
    ids=["at once", "in portions, retried"],
)
def test_corrections_preserve_version_history(spark, lake, portions):
    existing_rows = [
        (transid, 1, 7, NOON, 1, 1, Decimal("1.00"), None, None)
        for transid in ("old", "untouched")
    ]
    with lake.warehouse.change() as txn:
        txn.append(TRANS_TYPES, create_table_df(spark, TRANS_TYPES, [(1, "purchase")]))
        txn.append(TRANSACTIONS, create_table_df(spark, TRANSACTIONS, existing_rows))
    incoming_rows = [
        ("old", 1.004, 1),
        ("new", 5.0, 1),
        ("old", 2.0, 2),
        ("old", 2.0, 2),
        ("new", 6.0, 2),
        ("new", 7.0, 2),
    ]
    incoming_rows += [("old", 1.0, 3), ("new", 5.005, 3), ("bad", float("nan"), 3)]
    staged_df = create_table_df(
        spark,
        TRANS_FEED.staged,
        [
            (key, 1, 7, NOON, 1, 1, amount, None, day(n))
            for key, amount, n in incoming_rows
        ],
    )
    for days in portions:
        correct_transactions(
            lake, staged_df.filter(F.dayofmonth("batch_date").isin(*days)), LOAD_TIME
        )

    history_df = transaction_history(lake.warehouse.snapshot())
    assert to_multiset(
        history_df.select(
            "transid",
            "version_no",
            F.col("amount").cast("string"),
            "valid_from",
            "valid_to",
        )
    ) == to_multiset(
        [
            ("untouched", 1, "1.00", None, None),
            ("old", 1, "1.00", None, day(2)),
            ("old", 2, "2.00", day(2), day(3)),
            ("old", 3, "1.00", day(3), None),
            ("new", 1, "5.00", day(1), day(3)),
            ("new", 2, "5.01", day(3), None),
        ]
    )
    assert lake.table(TRANSACTIONS).count() == 3
    assert to_multiset(
        lake.table(DELIVERIES).select(
            "batch_date", *BatchCounts._fields, "rows_corrected"
        )
    ) == to_multiset([(day(1), 2, 2, 1, 0), (day(2), 4, 4, 1, 1), (day(3), 3, 2, 2, 2)])
    assert to_multiset(
        lake.refused_rows(TRANS_FEED).read().select("reason")
    ) == to_multiset([("key_clash",), ("key_clash",), ("bad_amount",)])
