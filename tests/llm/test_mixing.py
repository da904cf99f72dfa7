"""Test source mixing against a reference budget allocation and a sort by sampling hash."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, make_edge_case_rows, records, tokenize_words
from tests.support import to_multiset
from tillhouse.llm import mixing
from tillhouse.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    plan_mix,
    repeat_rows,
    count_words,
)
from tillhouse.operators.frames import create_dataframe

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"


def allocate_budget(sizes: dict, weights: dict, budget: float) -> dict:
    targets = {}
    while remaining := [source for source in sizes if source not in targets]:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            source: 3 * sizes[source]
            for source in remaining
            if scale * weights[source] > 3 * sizes[source]
        }
        targets |= capped or {source: scale * weights[source] for source in remaining}
    return targets


def test_mix_meets_targets_using_lowest_hashes_and_is_nested_across_budgets(
    spark, as_on_a_cluster
):
    rng = random.Random(5)
    counts = {"hot": 6000, "Z": 900, "": 300, "é": 12, "a": 2000, None: 150}
    rows = [
        (n, source, rng.randrange(60))
        for n, source in enumerate(Counter(counts).elements())
    ] + [(-1, "blank", 0)]
    sizes_df = create_dataframe(spark, SIZES_SCHEMA, rows)
    shares = (0.3, 1.0, 5.0)
    weights = dict(zip(["", "Z", "a", "blank", "hot", "é", None], [1, 2, 3] * 3))
    assert dict(assign_cyclic_weights(sizes_df, (1, 2, 3)).collect()) == weights
    plan = plan_mix(sizes_df, assign_cyclic_weights(sizes_df, (1, 2, 3)), shares=shares)

    totals, previous_copies = {
        source: sum(size for _, row_source, size in rows if row_source == source)
        for source in weights
    }, Counter()
    for share in shares:
        mixed_rows = records(
            apply_mix(sizes_df, plan, share=share).withColumn(
                "draw", mixing._sampling_hash(F.col("doc_id"), 0)
            )
        )
        by_source = defaultdict(list)
        for row in sorted(mixed_rows, key=lambda row: row["draw"]):
            by_source[row["source"]].append(row)
        for source, target in allocate_budget(
            totals, weights, share * sum(totals.values())
        ).items():
            source_rows = by_source[source]
            copies = [row["copies"] for row in source_rows]
            assert (source_rows[0]["target"], source_rows[0]["source_size"]) == (
                pytest.approx(target),
                totals[source],
            )
            assert (
                abs(sum(row["size"] * row["copies"] for row in source_rows) - target)
                <= 30
            )
            assert (
                copies == sorted(copies, reverse=True)
                and 3 >= copies[0] >= copies[-1] >= copies[0] - 1
            )
        assert all(
            row["copies"] >= previous_copies[row["doc_id"]] for row in mixed_rows
        )
        previous_copies = Counter({row["doc_id"]: row["copies"] for row in mixed_rows})


def test_counts_words_in_edge_case_rows_and_excludes_unweighted_sources(spark):
    rows = make_edge_case_rows()
    docs_df = documents(spark, rows, clashing=True)
    sizes_df = count_words(docs_df)
    assert to_multiset(sizes_df) == to_multiset(
        (doc_id, source, len(tokenize_words(text))) for doc_id, text, source in rows
    )

    plan = plan_mix(
        sizes_df,
        create_dataframe(
            spark, "source string, weight double", [("odd", 1.0), ("absent", 9.0)]
        ),
        shares=[9],
    )
    mixed_df = apply_mix(docs_df, plan, share=9)
    assert to_multiset(mixed_df.select("doc_id", "copies", "_key")) == to_multiset(
        (row[0], 3 if row[2] else 0, "mine") for row in rows
    )
    assert to_multiset(repeat_rows(mixed_df).select("doc_id", "copies")) == to_multiset(
        (row[0], n) for row in rows if row[2] for n in range(3)
    )
