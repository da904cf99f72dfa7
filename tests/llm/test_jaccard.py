"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    records,
    tokenize_words,
)
from tillhouse.llm import jaccard, signature_tree
from tillhouse.llm.batches import lengths_to_offsets
from tillhouse.llm.jaccard import find_jaccard_groups, deduplicate_by_group
from tillhouse.llm.signature_tree import cluster_similar_sets


def make_shingles(text: str | None, width: int) -> set[tuple]:
    words = tokenize_words(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    } - {()}


def compare_all_pairs(
    sets: list[set], threshold: Fraction, sides: list[bool] | None = None
) -> tuple[list[set], list[list]]:
    """Return each set's connected component and direct neighbours, as indices into `sets`."""
    groups = [{n} for n in range(len(sets))]
    neighbours = [[] for _ in sets]
    for a, b in combinations(range(len(sets)), 2):
        is_candidate = sets[a] and (sides is None or sides[a] != sides[b])
        if is_candidate and len(sets[a] & sets[b]) >= threshold * len(
            sets[a] | sets[b]
        ):
            neighbours[a].append(b)
            neighbours[b].append(a)
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    return groups, neighbours


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[], [generate_text(rng, 1)], [words[i].upper()]])
    return " ".join(words)


def make_corpus() -> list[tuple]:
    """Build a corpus with borderline near-duplicates, a transitive chain, exact duplicates and a shared passage."""
    rng = random.Random(3)
    passage = generate_text(rng, 60)
    chain_words = generate_text(rng, 400).split()
    texts = [
        edited(rng, base, rng.randrange(4))
        for base in [generate_text(rng, n) for n in (8, 30, 90, 200)]
        for _ in range(25)
    ]
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 240, 8)]
    texts += (
        [texts[30]] * 60
        + [f"{passage} {generate_text(rng, n)}" for n in range(40)]
        + [generate_text(rng, 50) for _ in range(30)]
    )
    texts += ["a b", "A\tb ", "a b c", "É", "é"]
    return [
        (doc_id, text, "src")
        for doc_id, text in zip(rng.sample(range(-500, 500), len(texts)), texts)
    ] + make_edge_case_rows()


@pytest.mark.parametrize("two_sided", [False, True])
@pytest.mark.parametrize("seed", range(12))
def test_dual_tree_traversal_matches_brute_force(seed, two_sided):
    rng = random.Random(seed)
    threshold = Fraction(4, 5)
    base_sets = [
        set(rng.sample(range(400), rng.randint(3, 90)))
        for _ in range(rng.randint(1, 5))
    ]
    sets = [
        rng.choice(base_sets)
        ^ set(rng.sample(range(400, 430), rng.randrange(seed + 1)))
        for _ in range(rng.randint(2, 150))
    ]
    sides = [rng.random() < 0.4 for _ in sets] if two_sided else None
    sizes = np.array([len(token_set) for token_set in sets])
    weights = np.array([rng.randint(1, 4) for _ in sets])
    tokens = np.array([token for token_set in sets for token in token_set])
    groups, link_counts = cluster_similar_sets(
        tokens,
        lengths_to_offsets(sizes),
        sizes,
        weights,
        sides and np.array(sides),
        threshold,
    )

    expected_groups, neighbours = compare_all_pairs(sets, threshold, sides)
    assert link_counts.tolist() == [weights[indices].sum() for indices in neighbours]
    assert [set(np.flatnonzero(groups == group)) for group in groups] == expected_groups


def test_tree_prunes_dissimilar_nodes_and_accepts_similar_nodes_in_bulk(monkeypatch):
    comparison_counts = []
    original_shared_bits = signature_tree._shared_bits
    monkeypatch.setattr(
        signature_tree,
        "_shared_bits",
        lambda a, b: comparison_counts.append(len(a)) or original_shared_bits(a, b),
    )
    tokens = np.concatenate([np.arange(50) + 50 * (n % 8) for n in range(2000)])
    sizes = np.full(2000, 51)
    _, link_counts = cluster_similar_sets(
        tokens,
        lengths_to_offsets(sizes - 1),
        sizes,
        np.ones(2000, np.int64),
        None,
        Fraction(4, 5),
    )
    assert set(link_counts) == {249} and sum(comparison_counts) < 2000**2 / 2 / 100


@pytest.mark.parametrize(
    ("width", "threshold", "branch_weight"), [(4, 0.85, 1_000_000), (5, 0.8, 2_000)]
)
def test_groups_and_link_counts_match_brute_force(
    spark, as_on_a_cluster, width, threshold, branch_weight
):
    rows = make_corpus()
    docs_df = documents(spark, rows, clashing=True)
    groups_df = find_jaccard_groups(
        docs_df, shingle_words=width, threshold=threshold, branch_weight=branch_weight
    )

    sets = [make_shingles(text, width) for _, text, _ in rows]
    groups, neighbours = compare_all_pairs(sets, Fraction(str(threshold)))
    min_doc_ids = [
        min((rows[n][0] for n in group if rows[n][0] is not None), default=None)
        for group in groups
    ]
    expected = Counter(
        (row[0], len(sets[n]), min_doc_ids[n], len(neighbours[n]))
        for n, row in enumerate(rows)
    )
    assert (
        Counter(
            map(
                tuple,
                groups_df.select(
                    "doc_id", "n_shingles", "component_id", "n_links"
                ).collect(),
            )
        )
        == expected
    )

    deduplicated = records(deduplicate_by_group(docs_df, groups_df))
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        min_doc_ids[n] for n, group in enumerate(groups) if n == min(group)
    )
    assert list(deduplicated[0]) == docs_df.columns


def test_links_between_clique_and_less_similar_duplicates_match_brute_force(
    spark, as_on_a_cluster
):
    rng = random.Random(5)
    passage = generate_text(rng, 40)
    base_texts = [f"{passage} {generate_text(rng, n)}" for n in (260, 400)]
    texts = [
        edited(rng, base, rng.choice([1, 1, 2, 3, 5, 8, 12]))
        for base in base_texts
        for _ in range(120)
    ]
    rows = list(enumerate(texts + texts[:30]))
    groups_df = find_jaccard_groups(documents(spark, rows), branch_weight=6_000)

    groups, neighbours = compare_all_pairs(
        [make_shingles(text, 5) for _, text in rows], Fraction(4, 5)
    )
    expected = {n: (min(groups[n]), len(neighbours[n])) for n, _ in rows}
    assert {
        row.doc_id: (row.component_id, row.n_links) for row in groups_df.collect()
    } == expected


def test_large_near_duplicate_group_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rows_compared = spark.sparkContext.accumulator(0)
    original_link_cell = jaccard._link_cell
    monkeypatch.setattr(
        jaccard,
        "_link_cell",
        lambda cell, *args: rows_compared.add(len(cell))
        or original_link_cell(cell, *args),
    )
    words = generate_text(random.Random(6), 200).split()
    rows = [
        (n, " ".join([*words[: n % 200], f"edit{n}", *words[n % 200 + 1 :]]))
        for n in range(1500)
    ]
    groups_df = find_jaccard_groups(documents(spark, rows), branch_weight=10_000)

    assert Counter((row.component_id, row.n_links) for row in groups_df.collect()) == {
        (0, 1499): 1500
    }
    assert rows_compared.value == 0


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(20)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:17])), (3, " ".join(words[4:]))]
    groups_df = find_jaccard_groups(
        documents(spark, rows), shingle_words=1, threshold=0.85
    )
    assert {row.doc_id: row.component_id for row in groups_df.collect()} == {
        1: 1,
        2: 1,
        3: 3,
    }
