"""Test the generic operators against brute-force results, with hot keys split as they would be on a cluster."""

import random
from collections import defaultdict
from dataclasses import replace
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import at, to_multiset, get_physical_plan, settings
from tillhouse.operators import bloom
from tillhouse.operators.bloom import KeyBloomFilter, filter_by_keys
from tillhouse.operators.codes import decode, filter_by_lookup, right_join_lookup
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import create_dataframe
from tillhouse.operators.newest import (
    get_latest_rows,
    deduplicate_by_key,
    find_duplicate_keys,
)
from tillhouse.operators.ranking import (
    compute_quantile_bounds,
    assign_quantile_bucket,
    with_cumulative_sums,
)
from tillhouse.operators.skew import HotKeys, find_hot_keys, lookup_join, skew_join
from tillhouse.operators.timeline import (
    as_of_join,
    find_combined_hot_keys,
    latest,
    with_running_aggregates,
    slice_micros,
    total,
    upcoming,
)
from tillhouse.schema import TIMESTAMP, TRANSACTIONS
from tillhouse.sources.lake import Lake

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
START = at("2024-03-09 22:00")
EVENTS_SCHEMA = f"k bigint, t {TIMESTAMP}, v bigint"
VERSIONS = [
    (1, 1, "a"),
    (1, 2, "b"),
    (2, 5, "c"),
    (2, 5, "d"),
    (3, None, "e"),
    (3, None, "f"),
    (4, None, "g"),
    (4, 1, "h"),
    (None, 7, "i"),
    (None, 8, "j"),
]


def get_max_partition_rows(df) -> int:
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


def generate_skewed_events(count: int, seed: int) -> list[tuple]:
    """Generate events over several hours, with about half on key 0 and many tied timestamps."""
    rng = random.Random(seed)
    return [
        (
            rng.choice([0, rng.randrange(1, 40)]),
            START + timedelta(minutes=20 * rng.randrange(30)),
            rng.randrange(-9, 9),
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, how):
    left = create_dataframe(
        spark,
        "k bigint, v bigint",
        [(key, 1) for key in [1] * 50 + [None] * 30 + [9] * 20 + [2, 3]],
    )
    right = create_dataframe(
        spark, "k int, w string", [(1, "a"), (1, "b"), (2, "c"), (4, "d"), (None, "e")]
    )
    assert to_multiset(skew_join(left, right, "k", how)) == to_multiset(
        left.join(right, "k", how)
    )


def test_skew_join_spreads_identical_hot_key_rows_across_partitions(spark):
    left = spark.range(0, 6400, numPartitions=64).select(
        F.lit(1).cast("bigint").alias("k")
    )
    right = spark.range(5).selectExpr("id AS k", "id AS w")
    with settings(spark, NO_COALESCE_CONF):
        assert get_max_partition_rows(skew_join(left, right, "k")) < 6400 / 2


def test_lookup_join_only_broadcasts_small_lookup(spark):
    df = spark.range(10)
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(df, spark.range(100), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        lookup_join(df, spark.range(10**9), "id")
    )


def test_find_hot_keys_returns_only_frequent_keys(spark):
    df = create_dataframe(
        spark, "k bigint", [(key,) for key in [1] * 50 + [None] * 12 + [2] * 11 + [3]]
    )
    assert to_multiset(
        df.filter(find_hot_keys(df, "k").matches).distinct()
    ) == to_multiset([(1,), (None,)])


@pytest.mark.parametrize("split", [True, False])
@pytest.mark.parametrize("pretended_rows", [0, 6 * 10**9])
def test_running_aggregates_match_brute_force(spark, split, pretended_rows):
    rows = generate_skewed_events(300, seed=1)
    df = create_dataframe(spark, EVENTS_SCHEMA, rows)
    value = F.col("v")
    hot_keys = find_hot_keys(df, "k") if split else HotKeys(("k",), ())
    hot_keys = replace(hot_keys, most_rows=pretended_rows)
    assert slice_micros(hot_keys) == (60 if pretended_rows else 3600) * 10**6
    measures = {
        "upto": total(value),
        "before": total(value, strict=True),
        "top": latest(value, strict=True),
    }
    result = with_running_aggregates(
        df, "k", "t", hot_keys, **measures, next=upcoming(value, strict=True)
    )

    def compute_expected(key, time):
        earlier = [v for k, t, v in rows if k == key and t < time]
        later = [v for k, t, v in rows if k == key and t > time]
        running_total = sum(v for k, t, v in rows if k == key and t <= time)
        return (
            running_total,
            sum(earlier) if earlier else None,
            max(earlier, default=None),
            min(later, default=None),
        )

    assert bool(hot_keys) == split
    assert to_multiset(result) == to_multiset(
        (k, t, v, *compute_expected(k, t)) for k, t, v in rows
    )


@pytest.mark.parametrize("copies", [0, 40])
def test_as_of_join_matches_brute_force_with_duplicate_timestamps(spark, copies):
    events = sorted(set(generate_skewed_events(150, seed=2)))
    left_rows = (
        generate_skewed_events(80, seed=3)
        + [(None, START, 1), (0, None, 2)]
        + [(0, START + timedelta(hours=5), 3)] * copies
    )
    left_df = create_dataframe(spark, EVENTS_SCHEMA, left_rows)
    events_df = create_dataframe(spark, EVENTS_SCHEMA, events).withColumnRenamed(
        "v", "w"
    )
    result = as_of_join(
        left_df,
        events_df,
        "k",
        "t",
        find_combined_hot_keys("k", left_df, events_df),
        so_far=total(F.col("w")),
    )

    def sum_as_of(key, time):
        values = [
            w for k, t, w in events if k == key and time is not None and t <= time
        ]
        return sum(values) if values else None

    assert to_multiset(result) == to_multiset(
        (k, t, v, sum_as_of(k, t)) for k, t, v in left_rows
    )


def test_cumulative_sums_carry_across_range_partitions(spark):
    df = spark.range(200).selectExpr("id % 2 AS g", "id AS v")
    with settings(spark, NO_COALESCE_CONF):
        result = to_multiset(
            with_cumulative_sums(df, ["g"], [F.desc("v")], upto=F.col("v"))
        )
    assert result == to_multiset(
        (v % 2, v, sum(range(v, 200, 2)), sum(range(v % 2, 200, 2))) for v in range(200)
    )


def test_quantile_bucket_depends_on_count_of_strictly_lower_values(spark):
    rng = random.Random(4)
    rows = [
        (size, rng.choice([0, rng.randrange(50)]))
        for size in (1, 2, 5, 7, 100)
        for _ in range(size)
    ]
    df = create_dataframe(spark, "g bigint, v bigint", rows)
    bucketed_df = df.join(compute_quantile_bounds(df, "g", "v", 5), "g").select(
        "g", "v", assign_quantile_bucket(F.col("v"), F.col("limits"), 5)
    )
    lower_counts = {
        (g, v): sum(other_g == g and other_v < v for other_g, other_v in rows)
        for g, v in rows
    }
    assert to_multiset(bucketed_df) == to_multiset(
        (g, v, 1 + 5 * lower_counts[g, v] // g) for g, v in rows
    )


def test_get_latest_rows_keeps_ties_and_null_pads_unmatched_rows(spark):
    df = create_dataframe(spark, "k bigint, t bigint, v string", VERSIONS)
    expected = [
        (1, 2, "b"),
        (2, 5, "c"),
        (2, 5, "d"),
        (3, None, None),
        (4, 1, "h"),
        (None, 8, None),
    ]
    assert to_multiset(get_latest_rows(df, ["k"], "t")) == to_multiset(expected)


def test_deduplicate_by_key_keeps_one_full_row_per_key(spark):
    deduped_df = deduplicate_by_key(
        create_dataframe(spark, "k bigint, t bigint, v string", VERSIONS),
        ["k"],
        [F.col("t")],
    )
    assert to_multiset(deduped_df) == to_multiset(
        [(1, 2, "b"), (2, 5, "d"), (3, None, "f"), (4, 1, "h"), (None, 8, "j")]
    )
    assert find_duplicate_keys(deduped_df, ["k"]).isEmpty()


@pytest.mark.parametrize("code", [9, None])
def test_strict_decode_fails_even_if_label_is_not_selected(spark, code):
    df = create_dataframe(spark, "id bigint, code bigint", [(1, 1), (2, code)])
    mapping = create_dataframe(spark, "code bigint, label string", [(1, "one")])
    assert to_multiset(decode(df, "code", mapping)) == to_multiset(
        [(1, "one"), (2, None)]
    )
    assert to_multiset(
        decode(df.limit(1), "code", mapping, strict=True)
    ) == to_multiset([(1, "one")])
    with pytest.raises(Exception, match="No label for code"):
        decode(df, "code", mapping, strict=True).select("id").collect()


def test_lookup_filter_keeps_matches_and_right_join_null_pads_unused_keys(spark):
    df = create_dataframe(
        spark, "v string, app int", [("a", 1), ("a", 1), ("b", 2), ("c", None)]
    )
    lookup = create_dataframe(
        spark, "app bigint, name string", [(1, "used"), (3, "idle")]
    )
    assert to_multiset(filter_by_lookup(df, lookup, "app")) == to_multiset(
        [("a", 1), ("a", 1)]
    )
    assert to_multiset(right_join_lookup(df, lookup, "app")) == to_multiset(
        [("a", 1), ("a", 1), (None, 3)]
    )


def test_connected_components_on_chain_star_and_ring_graphs(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(-500, 500), 260)
    chain = nodes[:120]
    star = nodes[120:240]
    ring = nodes[240:]
    edges = [
        *zip(chain, chain[1:]),
        *[(max(star), leaf) for leaf in star],
        *zip(ring, ring[1:] + ring[:1]),
    ]
    components = defaultdict(set)
    for node, component in connected_components(
        create_dataframe(spark, "a bigint, b bigint", edges * 2)
    ).collect():
        components[component].add(node)
    assert components == {min(group): set(group) for group in (chain, star, ring)}


def test_reloaded_and_extended_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, tmp_path
):
    keys = spark.range(60_000).selectExpr("id", "concat('key-', id) AS transid")
    warehouse = Lake(spark, str(tmp_path)).warehouse
    with warehouse.change() as txn:
        KeyBloomFilter.build(
            keys.filter("id < 10000"), ["transid"], capacity=20_000
        ).save(txn, TRANSACTIONS)
    bloom_filter = KeyBloomFilter.load(warehouse.snapshot(), TRANSACTIONS).extended(
        keys.filter("id DIV 10000 = 1")
    )
    positive_counts = dict(
        bloom_filter.flag(keys, "maybe")
        .filter("maybe")
        .groupBy(F.col("id") < 20_000)
        .count()
        .collect()
    )
    assert positive_counts[True] == 20_000
    assert positive_counts.get(False, 0) < 0.006 * 40_000


@pytest.mark.parametrize("one_screen", [True, False])
def test_filter_by_keys_bounds_broadcast_size_for_any_batch_size(
    spark, monkeypatch, one_screen
):
    monkeypatch.setattr(bloom, "_MOST_BROADCAST_KEYS", 100 if one_screen else 99)
    history = spark.range(20_000).selectExpr("id", "-id AS value")
    batch = spark.range(19_950, 20_050).selectExpr("INT(id) AS id")
    matched_df = filter_by_keys(history, batch, ["id"])
    assert ("BroadcastHashJoin" in get_physical_plan(matched_df)) == one_screen
    assert to_multiset(matched_df) == to_multiset(
        (key, -key) for key in range(19_950, 20_000)
    )
    assert bloom.sifted(history, batch, ["id"]).count() < 400


def test_connected_components_cleans_up_intermediate_tables(spark, tmp_path):
    chain = create_dataframe(
        spark, "a bigint, b bigint", [(n, n + 1) for n in range(6)]
    )
    with patch("tillhouse.sources.scratch.shared_folder", return_value=str(tmp_path)):
        assert dict(connected_components(chain).collect()) == dict.fromkeys(range(7), 0)
    assert len(list(tmp_path.glob("*/table-*"))) == 1
