"""Find near-duplicate cliques, where every pair meets the similarity threshold, in time linear in the shingle count.

If two sets contain a and b of the n shingles in a core set, their intersection has at least a + b - n shingles. This
bound decomposes into an independent condition per set, so all sets that satisfy it match without pairwise comparison.
The bound holds for any core, but is most useful when the core is the shingles shared by most of a candidate group.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import lookup_join
from tillhouse.sources.scratch import materialize, materialized

# Below this many classes per anchor, pairwise comparison is cheaper than clique detection.
_MIN_CANDIDATE_GROUP_SIZE = 16


def _find_core_tokens(signatures_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Assign each `token` to the `core` of the largest candidate group in which a majority of classes contain it.

    Near-duplicates whose anchor was changed by an edit form a smaller group. Choosing the largest group prevents
    them from creating a competing core.
    """
    tokens_df = lookup_join(signatures_df, groups_df, "anchor").select(
        "anchor", "crowd", F.explode("tokens").alias("token")
    )
    majority_df = (
        tokens_df.groupBy("anchor", "crowd", "token")
        .count()
        .filter(F.col("count") * 2 > F.col("crowd"))
    )
    return majority_df.groupBy("token").agg(
        F.max(F.struct("crowd", "anchor"))["anchor"].alias("core")
    )


def find_cliques(signatures_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the `class`, `copies` and `clique` of each clique member. All pairs in a clique meet `threshold`.

    `signatures_df` has one row per `class`, with its `size`, `copies`, shared `tokens` and a MinHash `anchor`.
    Sets not in the result may also be near-duplicates and still require pairwise comparison.
    """
    groups_df = (
        signatures_df.groupBy("anchor")
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") >= _MIN_CANDIDATE_GROUP_SIZE)
    )
    tokens_df = signatures_df.select(
        "class", "size", "copies", F.explode("tokens").alias("token")
    )
    with (
        materialized(groups_df) as groups_df,
        materialized(_find_core_tokens(signatures_df, groups_df)) as cores_df,
        materialized(
            cores_df.groupBy("core").agg(F.count("*").alias("core_size"))
        ) as core_sizes_df,
    ):
        overlap_df = (
            lookup_join(tokens_df, cores_df, "token")
            .groupBy("class", "size", "copies", "core")
            .count()
        )
        margin = (F.col("count") * 2 - F.col("core_size")) * (
            threshold.numerator + threshold.denominator
        )
        members_df = lookup_join(overlap_df, core_sizes_df, "core").filter(
            margin >= F.col("size") * 2 * threshold.numerator
        )
        return materialize(
            members_df.groupBy("class", "copies").agg(F.min("core").alias("clique"))
        )


def build_clique_edges(cliques_df: DataFrame) -> DataFrame:
    """Link each `class` to its clique's lowest class (`linked_to`). `links` counts the other members' texts."""
    totals_df = cliques_df.groupBy("clique").agg(
        F.min("class").alias("linked_to"), F.sum("copies").alias("texts")
    )
    members_df = lookup_join(cliques_df, materialize(totals_df), "clique")
    return members_df.select(
        "class", "linked_to", (F.col("texts") - F.col("copies")).alias("links")
    )
