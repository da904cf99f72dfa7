"""Test MinHash groups against all-pairs comparison, and odd sketch estimates against exact Jaccard similarity."""

import random
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.corpus import documents, generate_text, records
from tests.llm.test_jaccard import compare_all_pairs, make_corpus, edited, make_shingles
from tests.support import to_multiset
from tillhouse.llm import minhash
from tillhouse.llm.batches import lengths_to_offsets
from tillhouse.llm.jaccard import deduplicate_by_group
from tillhouse.llm.minhash import find_minhash_groups
from tillhouse.llm.odd_sketch import Sketcher, hamming_distance
from tillhouse.llm.queries import minhash_duplicates, read_table


def compute_expected_groups(
    rows: list[tuple], shingle_words: int, threshold: str
) -> list[tuple]:
    """Return the expected (doc_id, n_shingles, component_id) for each row."""
    shingle_sets = [make_shingles(row[1], shingle_words) for row in rows]
    groups, _ = compare_all_pairs(shingle_sets, Fraction(threshold))
    min_ids = [
        min((rows[n][0] for n in group if rows[n][0] is not None), default=None)
        for group in groups
    ]
    return [
        (row[0], len(shingles), component_id)
        for row, shingles, component_id in zip(rows, shingle_sets, min_ids)
    ]


def make_sketch_pairs(n_shared: int, n_unique: int, n_pairs: int = 1500):
    """Return band keys and sketches for random set pairs with `n_shared` common tokens and `n_unique` more per set."""
    tokens = np.random.default_rng(n_shared).integers(
        0, 2**64, (n_pairs, n_shared + 2 * n_unique), np.uint64
    )
    sketcher = Sketcher()
    offsets = lengths_to_offsets([n_shared + n_unique] * n_pairs)
    sides = tokens[:, n_unique:], tokens[:, : n_shared + n_unique]
    return [sketcher.fold(sketcher.minima(side.ravel(), offsets)) for side in sides]


@pytest.mark.parametrize(
    ("shared", "own", "spread"),
    [(50, 0, 1e-9), (190, 5, 0.02), (160, 20, 0.035), (8, 1, 0.035)],
)
def test_odd_sketches_estimate_high_similarity_and_bands_collide_at_expected_rate(
    shared, own, spread
):
    (keys, sketches), (other_keys, other_sketches) = make_sketch_pairs(shared, own)
    similarity = shared / (shared + 2 * own)
    estimates = Sketcher().similarity(hamming_distance(sketches, other_sketches))
    assert (
        estimates.mean() == pytest.approx(similarity, abs=0.005)
        and estimates.std() < spread
    )
    assert (keys == other_keys).mean() == pytest.approx(similarity**5, abs=0.01)
    assert (keys == other_keys).any(axis=1).all()


def test_estimate_cutoff_bounds_false_negative_rate_and_rejects_dissimilar_sets():
    def estimate_similarities(n_shared: int, n_unique: int) -> np.ndarray:
        (_, left), (_, right) = make_sketch_pairs(n_shared, n_unique)
        return Sketcher().similarity(hamming_distance(left, right))

    assert (
        0.02
        < (estimate_similarities(160, 20) < Sketcher().least_estimate(0.8, 0.05)).mean()
        < 0.06
    )
    assert (
        estimate_similarities(160, 20).min()
        > Sketcher().least_estimate(0.8, 1e-6)
        > estimate_similarities(60, 70).max()
    )


@pytest.mark.parametrize(
    "bounds",
    [{}, {"block_weight": 1500, "part_rows": 3}],
    ids=["whole", "in small blocks"],
)
def test_groups_match_all_pairs_comparison(spark, as_on_a_cluster, bounds):
    rows = make_corpus()
    docs_df = documents(spark, rows, clashing=True)
    groups_df = find_minhash_groups(docs_df, **bounds)
    assert to_multiset(
        groups_df.select("doc_id", "n_shingles", "component_id")
    ) == to_multiset(compute_expected_groups(rows, 5, "0.8"))
    components = {
        frozenset(group)
        for group in compare_all_pairs(
            [make_shingles(row[1], 5) for row in rows], Fraction(4, 5)
        )[0]
    }
    assert len(records(deduplicate_by_group(docs_df, groups_df))) == len(components)


def test_links_pairs_at_threshold_but_not_one_shingle_below(spark):
    words = [f"w{n}" for n in range(100)]
    rows = enumerate(
        map(" ".join, [words[:50], words[:40], words[50:], words[50:89]]), start=1
    )
    groups_df = find_minhash_groups(documents(spark, rows), shingle_words=1)
    assert dict(groups_df.select("doc_id", "component_id").collect()) == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
    }


def test_hot_bucket_groups_near_duplicates_and_prunes_dissimilar_documents_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = random.Random(1)
    original_visits = minhash._Linker.visits
    visit_counts = []

    def spy_visits(self, entries):
        visit_counts.append((visits_df := original_visits(self, entries)).count())
        return visits_df

    monkeypatch.setattr(minhash._Linker, "visits", spy_visits)
    base_words = generate_text(rng, 300).split()
    rows = [(n, edited(rng, " ".join(base_words), 2)) for n in range(1000)]
    for n in range(1000, 1600):
        rows.append(
            (
                n,
                " ".join(
                    f"own{n}" if (i + n) % 30 == 0 else word
                    for i, word in enumerate(base_words)
                ),
            )
        )
    groups_df = find_minhash_groups(documents(spark, rows))
    assert to_multiset(groups_df.select("component_id")) == to_multiset(
        zip([0] * 1000 + [*range(1000, 1600)])
    ) and visit_counts == [0]


def test_rejects_band_configuration_with_insufficient_recall(spark):
    with pytest.raises(ValueError, match="overlook"):
        find_minhash_groups(documents(spark, []), threshold=0.5)


def test_query_handles_sample_data_and_empty_table(spark, sample, tmp_path):
    rows = read_table(spark, sample, "documents").select("doc_id", "text").collect()
    expected = [
        (*row, row[0] == row[2]) for row in compute_expected_groups(rows, 4, "0.8")
    ]
    assert to_multiset(minhash_duplicates(spark, sample)) == to_multiset(expected)
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert minhash_duplicates(spark, str(tmp_path)).isEmpty()
