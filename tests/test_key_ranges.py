"""Test batch key ranges and how effectively they prune key index scans. All keys are synthetic."""

import random
from unittest.mock import Mock

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import to_multiset, day, settings
from tests.test_deliveries import create_lake
from tests.test_loading import NOON, vouchers
from tillhouse.operators.frames import create_dataframe
from tillhouse.operators.key_ranges import (
    MAX_RANGES,
    KeyRange,
    merge_ranges,
    compute_covering_ranges,
    in_ranges,
)
from tillhouse.plans.loading import load_batches
from tillhouse.schema import PROMO_FEED, PROMOTIONS
from tillhouse.sources.key_index import KEY_BUCKETS, KeyIndex
from tillhouse.sources.ledger import BatchCounts

CAMPAIGNS, SERIALS = 40, 20_000
EDGE_CASE_CODES = ["", " 1007-1", "1007-é", "1007-😀", "￿", "zz"]


def count_scanned_rows(df) -> int:
    """Return the number of rows read by the DataFrame's single file scan, before filtering."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@pytest.fixture(scope="module")
def indexed(spark, tmp_path_factory):
    lake = create_lake(spark, tmp_path_factory.mktemp("indexed"), {})
    codes_df = spark.range(CAMPAIGNS * SERIALS).selectExpr(
        f"(1000 + id div {SERIALS}) || '-' || id % {SERIALS}"
    )
    codes_df = codes_df.toDF("vouchercode").union(
        create_dataframe(spark, "vouchercode string", zip(EDGE_CASE_CODES))
    )
    non_key_exprs = [
        "7 AS userid",
        "'USED' AS status",
        "1 AS campaignid",
        f"'{NOON}' AS promotime",
        "NULL AS modifieddate",
    ]
    with lake.warehouse.change() as change:
        change.append(PROMOTIONS, codes_df.selectExpr("*", *non_key_exprs))
    with settings(spark, {KEY_BUCKETS: "2"}):
        KeyIndex(lake.warehouse.snapshot(), PROMOTIONS).update()
    return lake


@given(
    st.lists(st.lists(st.binary(max_size=3), min_size=2, max_size=2).map(sorted)),
    st.integers(1, 5),
)
def test_merged_ranges_are_within_limit_disjoint_and_cover_inputs(bounds, max_ranges):
    merged = merge_ranges([KeyRange(*pair) for pair in bounds], max_ranges)
    assert len(merged) <= max_ranges and all(
        left.high < right.low for left, right in zip(merged, merged[1:])
    )
    assert all(
        any(key_range.low <= low and high <= key_range.high for key_range in merged)
        for low, high in bounds
    )


def test_covering_ranges_preserve_widest_gaps(spark):
    keys = ["W230904-8", "W240101-0", "W240101-F", "W240102-3", None, "w240101-c"]
    assert compute_covering_ranges(
        create_dataframe(spark, "key string", zip(keys)), "key", most=3
    ) == [
        (b"W230904-8", b"W230904-8"),
        (b"W240101-0", b"W240102-3"),
        (b"w240101-c", b"w240101-c"),
    ]


@pytest.mark.parametrize(
    "key",
    [
        "md5(string(id))",
        "repeat('x', 40) || id",
        "string(unhex(md5(string(id))))",
        "string(NULL)",
    ],
)
def test_parquet_range_filter_retains_all_keys_including_random_and_invalid_utf8(
    spark, tmp_path, key
):
    spark.range(30_000).selectExpr(f"{key} AS key").sort("key").write.parquet(
        str(tmp_path / "keys")
    )
    keys_df = spark.read.parquet(str(tmp_path / "keys"))
    ranges = compute_covering_ranges(keys_df, "key")
    assert len(ranges) <= MAX_RANGES
    assert (
        keys_df.filter(in_ranges("key", ranges)).count()
        == keys_df.agg(F.count("key")).first()[0]
    )


def test_single_campaign_batch_prunes_most_of_the_index(spark, indexed):
    batch_df = spark.range(0, 2 * SERIALS, 3).selectExpr("'1017-' || id AS vouchercode")
    snapshot = indexed.warehouse.snapshot()
    candidate_keys_df = KeyIndex(snapshot, PROMOTIONS, batch_bytes=100_000).keys_near(
        batch_df
    )
    assert SERIALS <= count_scanned_rows(candidate_keys_df) <= CAMPAIGNS * SERIALS / 8
    assert candidate_keys_df.intersect(batch_df).count() == len(range(0, SERIALS, 3))
    assert (
        count_scanned_rows(
            KeyIndex(snapshot, PROMOTIONS, batch_bytes=10**12).keys_near(batch_df)
        )
        > CAMPAIGNS * SERIALS
    )


def test_load_rejects_exactly_the_existing_keys_across_ranges(
    spark, indexed, monkeypatch
):
    rng = random.Random(3)
    in_ranges_spy = Mock(wraps=in_ranges)
    monkeypatch.setattr("tillhouse.sources.key_index.in_ranges", in_ranges_spy)
    existing_keys = {
        f"{1000 + rng.randrange(CAMPAIGNS)}-{rng.randrange(SERIALS)}" for _ in range(60)
    } | set(EDGE_CASE_CODES)
    new_keys = {f"{code}+" for code in existing_keys}
    indexed.staging(PROMO_FEED).write(
        vouchers(spark, *[(code, 1, day(1)) for code in existing_keys | new_keys])
    )
    result = load_batches(indexed, {PROMO_FEED: indexed.feed(PROMO_FEED)})
    assert in_ranges_spy.called and result == {
        PROMO_FEED: {
            day(1): BatchCounts(2 * len(new_keys), 2 * len(new_keys), len(new_keys))
        }
    }
    rejected_df = (
        indexed.refused_rows(PROMO_FEED).read().select("vouchercode", "reason")
    )
    assert to_multiset(rejected_df) == to_multiset(
        (code, "already_stored") for code in existing_keys
    )
