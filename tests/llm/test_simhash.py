"""Test SimHash fingerprints against a pure Python reference, and neighbour search against all-pairs comparison."""

import random
from collections import Counter
from functools import cache
from math import comb

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    tokenize_words,
)
from tests.support import to_multiset, get_physical_plan
from tillhouse.llm.simhash import (
    BITS,
    BLOCKS,
    RADIUS,
    REACH,
    to_hex,
    plan_block_tables,
    count_neighbours,
    halves,
    hamming_similarity,
    nearest_neighbours,
    simhash,
    find_within_radius,
)
from tillhouse.operators.frames import create_dataframe
from tillhouse.sources.scratch import materialize

FINGERPRINT_TYPE = "struct<low: bigint, high: bigint>"


@cache
def fingerprint(text: str | None) -> int:
    words = [word.encode() for word in tokenize_words((text or "").lower())]
    votes = [0] * BITS
    for shingle, count in Counter(
        tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))
    ).items():
        # Spark hashes multiple values by using each hash as the seed for the next, starting with seed 42.
        shingle_hash = 42
        for word in shingle:
            shingle_hash = xxhash.xxh64_intdigest(word, shingle_hash)
        shingle_hash |= (
            xxhash.xxh64_intdigest(shingle_hash.to_bytes(8, "little"), 42) << 64
        )
        weight = count * sum(map(len, shingle))
        votes = [
            vote + (weight if shingle_hash >> bit & 1 else -weight)
            for bit, vote in enumerate(votes)
        ]
    return sum(1 << bit for bit, vote in enumerate(votes) if vote > 0)


def flip_random_bits(rng: random.Random, value: int, count: int) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(BITS), count))


def test_fingerprints_match_reference(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "aa bb cc dd ee ff", "a tie wherever its two terms differ"),
    ]
    fingerprints_df = simhash(
        documents(spark, rows, clashing=True), ("doc_id", "odd.name")
    )
    assert to_multiset(
        fingerprints_df.withColumn("fingerprint", to_hex(F.col("fingerprint")))
    ) == to_multiset(
        (doc_id, "mine", f"{fingerprint(text):032x}") for doc_id, text, _ in set(rows)
    )
    assert (
        "Python" not in get_physical_plan(fingerprints_df)
        and simhash(documents(spark, [])).isEmpty()
    )


def test_similarity_is_high_for_small_edit_and_low_for_unrelated_text(spark):
    rng = random.Random(7)
    text = generate_text(rng, 600)
    fingerprints = dict(
        simhash(
            documents(
                spark, [(0, text), (1, f"{text} added"), (2, generate_text(rng, 600))]
            )
        ).collect()
    )
    pairs_df = create_dataframe(
        spark,
        f"one {FINGERPRINT_TYPE}, other {FINGERPRINT_TYPE}",
        [(fingerprints[0], fingerprints[n]) for n in (1, 2)],
    )
    (edited_score,), (unrelated_score,) = pairs_df.select(
        hamming_similarity(F.col("one"), F.col("other"))
    ).collect()
    assert edited_score >= 0.9 and unrelated_score <= 0.7


@pytest.mark.parametrize(("radius", "blocks"), [(0, 1), (3, 6), (6, 7)])
def test_block_tables_find_each_pair_within_radius_exactly_once(
    spark, as_on_a_cluster, radius, blocks
):
    rng = random.Random(radius)
    centres = [0, 2**BITS - 1, *(rng.getrandbits(BITS) for _ in range(6))]
    values = [
        flip_random_bits(rng, centre, rng.randrange(5)) for centre in centres * 30
    ]
    corpus_df = create_dataframe(
        spark, f"fingerprint {FINGERPRINT_TYPE}", zip([*map(halves, values), None])
    )
    distances = {(a, b): (a ^ b).bit_count() for a in values for b in values}
    assert to_multiset(
        find_within_radius(corpus_df, corpus_df, radius, blocks).collect()
    ) == to_multiset(
        (*map(halves, pair), distance)
        for pair, distance in distances.items()
        if distance <= radius
    )
    expected_counts = {
        halves(a): sum(distances[a, b] <= radius for b in values) for a in values
    }
    assert (
        dict(count_neighbours(corpus_df, corpus_df, radius, blocks).collect())
        == expected_counts
    )


def test_default_search_has_90_percent_recall_at_80_percent_similarity(spark):
    rng = random.Random(11)
    # Generate pairs of texts that have 90 shingles each and share 80 of them.
    prefixes = [generate_text(rng, 84) for _ in range(300)]
    rows = [
        (2 * n + side, f"{prefix} {generate_text(rng, 10)}")
        for n, prefix in enumerate(prefixes)
        for side in (0, 1)
    ]
    neighbours_df = nearest_neighbours(
        materialize(simhash(documents(spark, rows))), F.col("doc_id") % 2 == 0
    )
    assert neighbours_df.filter("nearest_doc_id = doc_id + 1").count() >= 0.9 * len(
        prefixes
    )


def test_candidate_rate_is_low_and_false_positives_are_rare_among_a_million_fingerprints():
    def binomial_cdf(n_bits: int, max_distance: int) -> float:
        return sum(comb(n_bits, count) for count in range(max_distance + 1)) / 2**n_bits

    assert (
        sum(
            binomial_cdf(mask.bit_count(), tolerance)
            for mask, tolerance in plan_block_tables(RADIUS, BLOCKS)
        )
        < 1 / 1000
    )
    assert binomial_cdf(BITS, REACH) * 1_000_000 < 0.01


@pytest.mark.parametrize(("radius", "blocks"), [(RADIUS, BLOCKS), (12, 5)])
def test_large_radius_search_counts_all_neighbours_and_returns_nearest(
    spark, as_on_a_cluster, radius, blocks
):
    rng = random.Random(radius)
    flip_counts = [0, 0, 0, *range(1, 22), *[radius, radius + 1] * 10]
    values = [
        flip_random_bits(rng, centre, count)
        for centre in (0, 2**BITS - 1, rng.getrandbits(BITS))
        for count in flip_counts
    ]
    fingerprints = dict(enumerate([*values, rng.getrandbits(BITS)]))
    rows = [(doc_id, halves(value)) for doc_id, value in fingerprints.items()]
    corpus_df = create_dataframe(
        spark, f"doc_id bigint, fingerprint {FINGERPRINT_TYPE}", [*rows, (-1, None)]
    )

    expected = []
    for doc_id in fingerprints.keys() - {1}:
        distances = [
            ((fingerprints[doc_id] ^ value).bit_count(), other_id)
            for other_id, value in fingerprints.items()
            if other_id != doc_id
        ]
        neighbours = [pair for pair in distances if pair[0] <= radius]
        expected.append(
            (doc_id, len(neighbours), *min(neighbours, default=(None, None))[::-1])
        )
    assert to_multiset(
        nearest_neighbours(
            corpus_df, F.col("doc_id") != 1, radius, blocks, reach=radius
        )
    ) == to_multiset(expected)
