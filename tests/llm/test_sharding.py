"""Test shard sizes, slot assignment and shuffle uniformity."""

from collections import Counter
from math import comb

import numpy as np
import pytest

from tests.llm.corpus import documents, make_edge_case_rows, records
from tests.support import to_multiset
from tillhouse.llm import sharding
from tillhouse.llm.sharding import (
    communication_matrix,
    sample_multivariate_hypergeometric,
    sample_contingency_rows,
    shuffle_into_shards,
)


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    observed = Counter(
        int(sample_multivariate_hypergeometric(rng, np.array([4, 6]), 5)[0])
        for _ in range(6000)
    )
    for k in range(5):
        assert observed[k] / 6000 == pytest.approx(
            comb(4, k) * comb(6, 5 - k) / comb(10, 5), abs=0.02
        )


def test_matrix_has_exact_marginals_beyond_a_billion_rows():
    block_sizes = np.array([7 * 10**11, 0, 3 * 10**11 + 1])
    target_sizes = np.array([5 * 10**11, 5 * 10**11 + 1])
    matrix = np.array(
        list(
            sample_contingency_rows(np.random.default_rng(1), block_sizes, target_sizes)
        )
    )
    assert (
        (matrix.sum(axis=1) == block_sizes).all()
        and (matrix.sum(axis=0) == target_sizes).all()
        and matrix.min() == 0
    )


def test_hierarchically_sampled_matrix_matches_uniform_shuffle_distribution(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "_FAN_OUT", 5)
    sizes_df = spark.range(100).selectExpr("id AS number", "200L AS rows")
    matrix = np.zeros((100, 100), np.int64)
    for cell in communication_matrix(
        sizes_df, sizes_df, 20_000, 100, seed=-1
    ).collect():
        matrix[cell.block, cell.target] += cell.rows
    assert set(matrix.sum(axis=0)) == set(matrix.sum(axis=1)) == {200}
    reference = np.bincount(
        np.arange(20_000) // 200 * 100
        + np.random.default_rng(0).permutation(20_000) // 200
    )
    assert np.bincount(matrix.ravel())[:7] == pytest.approx(
        np.bincount(reference)[:7], abs=200
    )


def test_block_size_is_bounded_regardless_of_block_count(spark, monkeypatch):
    max_sizes = []

    def spy_communication_matrix(blocks_df, targets_df, *args):
        max_sizes.extend(
            df.agg({"rows": "max"}).first()[0] for df in (blocks_df, targets_df)
        )
        return communication_matrix(blocks_df, targets_df, *args)

    monkeypatch.setattr(sharding, "communication_matrix", spy_communication_matrix)
    sharded_df = shuffle_into_shards(spark.range(10_000), 1, key=["id"], block_rows=1)
    assert to_multiset(sharded_df.select("slot")) == to_multiset(
        (slot,) for slot in range(10_000)
    )
    assert max_sizes[0] < 10 and max_sizes[1] == 1


@pytest.mark.parametrize("shards", [1, 7, 500])
def test_every_row_gets_a_slot_and_shard_sizes_differ_by_at_most_one(spark, shards):
    docs_df = documents(
        spark, [(n, "same") for n in range(300)] + make_edge_case_rows(), clashing=True
    )
    sharded_df = shuffle_into_shards(docs_df, shards, block_rows=10)
    assert to_multiset(sharded_df.drop("shard", "slot")) == to_multiset(
        docs_df.drop("slot")
    )
    row_count = docs_df.count()
    sizes = [
        row_count // shards + (shard < row_count % shards) for shard in range(shards)
    ]
    assert to_multiset(sharded_df.select("shard", "slot")) == to_multiset(
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    )


def test_shuffle_depends_on_seed_but_not_on_partitioning(spark):
    docs_df = documents(spark, [(n % 150, str(n)) for n in range(200)])
    baseline = to_multiset(shuffle_into_shards(docs_df, 4, block_rows=10))
    assert (
        to_multiset(shuffle_into_shards(docs_df.repartition(11), 4, block_rows=10))
        == baseline
    )
    assert (
        to_multiset(shuffle_into_shards(docs_df, 4, seed=1, block_rows=10)) != baseline
    )


def test_adjacent_and_duplicate_rows_are_shuffled_independently(spark):
    rows = records(
        shuffle_into_shards(
            documents(spark, [(n // 2, "pair") for n in range(4000)]), 4, block_rows=100
        )
    )
    assert (
        abs(
            np.corrcoef(
                [row["doc_id"] for row in rows],
                [row["shard"] * 1000 + row["slot"] for row in rows],
            )[0, 1]
        )
        < 0.06
    )
    n_colocated_pairs = 4000 - len({(row["doc_id"], row["shard"]) for row in rows})
    assert n_colocated_pairs / 2000 == pytest.approx(1 / 4, abs=0.04)
