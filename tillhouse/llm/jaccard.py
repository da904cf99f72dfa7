"""Exact Jaccard self-join on word shingles, using a signature tree whose top level is distributed across the cluster.

1. Texts with too many unique shingles are filtered out, and identical sets are collapsed into one equivalence class.
2. Classes are bucketed by min-hash into branches of bounded weight, the tree's top-level nodes. Near-duplicates that
   are guaranteed to match each other form a clique instead: a single node, however many branches it spans, whose
   internal pairs are accepted without comparison. A node's signature is the union of its members' rarest shingles,
   plus the range of their set sizes. It is stored sparsely, by shingle.
3. Matching sets share one of their rarest shingles, so all node pairs with disjoint signatures or incompatible sizes
   are pruned. A class is compared only against nodes that overlap its own part of the signature.
4. Each remaining pair of branches is one call to `cluster_similar_sets`, which builds and traverses the lower levels.

Each pair of classes is compared at most once, and the pairs are never materialized. Exact duplicates add no cost, and
a clique's cost is linear in its shingles, regardless of group size. Near-duplicates that are too dissimilar for a
clique and span b branches are replicated b times to count their links.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import lengths_to_offsets
from tillhouse.llm.cliques import build_clique_edges, find_cliques
from tillhouse.llm.columns import SHUFFLE_CLEANUP_KEY, column, row_key, setting, unused
from tillhouse.llm.dealing import group_by_udf_batch, assign_udf_batches
from tillhouse.llm.shingles import prefilter_candidates, with_shingles
from tillhouse.llm.signature_tree import cluster_similar_sets
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.scratch import materialize, materialized

# Fixed weight per class, added to its shingle count. This bounds the number of small sets in a branch.
_CLASS_WEIGHT = 250
# When one group dominates the workload, its branches shrink to a few tasks' share, but not below the minimum weight.
_MAX_TASK_SHARES = 4
_MIN_BRANCH_WEIGHT = 50_000


def _key(id: str, text: str) -> Column:
    return row_key(column(id).cast("bigint"), column(text))


def _build_signatures(classes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return classes with enough shared `tokens` to match. Tokens are sorted rarest first; `probes` is the prefix length."""
    class_tokens = classes.select("class", F.explode("tokens").alias("token"))
    with materialized(
        class_tokens.groupBy("token").count().filter(F.col("count") > 1)
    ) as shared_tokens:
        tokens_by_frequency = F.sort_array(F.collect_list(F.struct("count", "token")))[
            "token"
        ]
        sorted_tokens = (
            class_tokens.join(shared_tokens, "token")
            .repartition("class")
            .groupBy("class")
            .agg(tokens_by_frequency.alias("tokens"))
        )
        min_overlap = F.expr(
            f"(size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
        )
        prefix_length = (F.size("tokens") - min_overlap + 1).cast("int")
        signatures = sorted_tokens.join(
            classes.select("class", "size", "copies"), "class"
        ).withColumn("probes", prefix_length)
        # Near-duplicates differ in their rare shingles, so bucket them by the min-hash of the remaining ones.
        min_hash = F.array_min(F.slice("tokens", F.col("probes"), F.size("tokens")))
        return materialize(
            signatures.filter(F.col("probes") > 0).withColumn("anchor", min_hash)
        )


def _assign_branches(
    signatures: DataFrame, cliques: DataFrame, branch_weight: int
) -> DataFrame:
    """Assign each class a `node`, that node's branch count (`parts`), and a `branch` within the node.

    A clique is one node, split into as many branches as its weight requires. Other classes are grouped by `anchor`
    and split the same way, but each of their branches is a separate node.
    """
    in_clique = F.col("clique").isNotNull()
    total_weight = F.sum(F.col("size") + _CLASS_WEIGHT).alias("weight")
    num_partitions = int(
        signatures.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    balanced_weight = (
        (signatures.agg(total_weight).first()[0] or 0)
        * _MAX_TASK_SHARES
        // num_partitions
    )
    branch_weight = min(branch_weight, max(balanced_weight, _MIN_BRANCH_WEIGHT))
    members = signatures.join(cliques.select("class", "clique"), "class", "left")
    members = members.withColumn(
        "family", F.xxhash64(in_clique, F.coalesce("clique", "anchor"))
    )
    group_weights = members.groupBy("family").agg(total_weight)
    oversized_groups = group_weights.select(
        "family", F.ceil(F.col("weight") / branch_weight).alias("needs")
    ).filter(F.col("needs") > 1)
    num_branches = F.coalesce("needs", F.lit(1))
    class_hash = F.xxhash64("class")
    node = F.when(in_clique, F.col("family")).otherwise(
        F.xxhash64("family", F.pmod(class_hash, num_branches))
    )
    return (
        lookup_join(members, materialize(oversized_groups), "family", "left")
        .withColumns(
            {"node": node, "parts": F.when(in_clique, num_branches).otherwise(1)}
        )
        .withColumn("branch", F.xxhash64("node", F.pmod(class_hash, F.col("parts"))))
    )


def _find_candidate_branches(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each class's `others`: the branches outside its own node that may contain a matching set."""
    probe_token = F.explode(F.slice("tokens", 1, F.col("probes"))).alias("token")
    probes = members.select(
        "class", F.struct("node", "parts").alias("top"), "size", probe_token
    )
    size_ranges = probes.groupBy("token", "top").agg(
        F.min("size").alias("smallest"), F.max("size").alias("largest")
    )
    inverted_index = size_ranges.groupBy("token").agg(
        F.collect_list(F.struct("top", "smallest", "largest")).alias("holders")
    )

    def is_candidate(posting: Column) -> Column:
        large_enough = (
            posting["largest"] * threshold.denominator
            >= F.col("size") * threshold.numerator
        )
        small_enough = (
            posting["smallest"] * threshold.numerator
            <= F.col("size") * threshold.denominator
        )
        return (posting["top"] != F.col("top")) & large_enough & small_enough

    def get_branch_ids(node: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), node["parts"] - 1),
            lambda part: F.xxhash64(node["node"], part),
        )

    with materialized(inverted_index.filter(F.size("holders") > 1)) as shared_tokens:
        candidates = probes.join(shared_tokens, "token").select(
            "class", F.filter("holders", is_candidate)["top"].alias("tops")
        )
        candidate_nodes = F.array_distinct(F.flatten(F.collect_set("tops")))
        return materialize(
            candidates.groupBy("class").agg(
                F.flatten(F.transform(candidate_nodes, get_branch_ids)).alias("others")
            )
        )


def _link_cell(cell: pa.Table, low: int, high: int, threshold: Fraction) -> pa.Table:
    """Find matching classes between two branches, or within one branch if `low` equals `high`."""
    class_ids = cell["class"].to_numpy()
    branch_ids = cell["branch"].to_numpy()
    tokens = cell["tokens"].combine_chunks()
    groups, link_counts = cluster_similar_sets(
        tokens.flatten().to_numpy(),
        lengths_to_offsets(pc.list_value_length(tokens).to_numpy()),
        cell["size"].to_numpy(),
        cell["copies"].to_numpy(),
        None if low == high else branch_ids == high,
        threshold,
    )
    linked_idx = np.flatnonzero(link_counts)
    return pa.table(
        {
            "class": class_ids[linked_idx],
            "linked_to": class_ids[groups[linked_idx]],
            "links": link_counts[linked_idx],
        }
    )


def _link_classes(
    signatures: DataFrame, threshold: Fraction, branch_weight: int
) -> DataFrame:
    """Return direct or transitive edges from `class` to `linked_to`, with partial counts of `links` to other texts."""
    cliques = find_cliques(signatures, threshold)
    members = _assign_branches(signatures, cliques, branch_weight)
    with_candidates = members.join(
        _find_candidate_branches(members, threshold), "class", "left"
    )
    own_branch = F.when(F.col("clique").isNull(), F.array("branch")).otherwise(
        F.array()
    )
    other_branch = F.explode(F.concat(F.coalesce("others", F.array()), own_branch))
    pair_cols = {
        "low": F.least("branch", "other"),
        "high": F.greatest("branch", "other"),
    }
    replicated = (
        with_candidates.select("class", "branch", "size", other_branch.alias("other"))
        .withColumns(pair_cols)
        .drop("other")
    )

    def link_branch_pair(key: tuple, cell: pa.Table) -> pa.Table:
        _, low, high = key
        return _link_cell(cell, low.as_py(), high.as_py(), threshold)

    with materialized(replicated) as assignments:
        batched = assign_udf_batches(
            assignments, list(pair_cols), F.col("size") + _CLASS_WEIGHT, branch_weight
        )
        grouped = group_by_udf_batch(
            batched.join(signatures.select("class", "copies", "tokens"), "class"),
            *pair_cols,
        )
        edges = grouped.applyInArrow(
            link_branch_pair, "class bigint, linked_to bigint, links bigint"
        )
        return materialize(union_by_name([edges, build_clique_edges(cliques)]))


def find_jaccard_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    branch_weight: int = 1_000_000,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `component_id`, `n_links`, `is_first` and its row `key`.

    Text is split on ASCII whitespace and ASCII letters are lowercased. Two documents are linked if the Jaccard
    similarity of their shingle sets is at least `threshold`. `component_id` is the smallest integer id in the connected
    component, `is_first` marks its row, and `n_links` counts direct links. Shingles are compared by 64-bit hashes.

    A text with fewer than `shingle_words` words has one shingle; a null or blank text has none and matches nothing.
    Rows with null or duplicate ids are treated as ordinary documents, and null ids sort last. Other columns are
    ignored, long texts are not truncated, and empty input returns no rows.

    Each task holds two branches of about `branch_weight` shingles each.
    """
    exact_threshold = Fraction(str(threshold))
    if not 0 < exact_threshold <= 1:
        raise ValueError("The threshold must lie above 0 and be at most 1")
    texts = documents.select(_key(id, text).alias("key"), column(text).alias("text"))
    sort_key = F.struct(F.col("key.id").isNull().alias("unnumbered"), "key")

    with setting(documents.sparkSession, SHUFFLE_CLEANUP_KEY, "true"):
        prefiltered = prefilter_candidates(texts, shingle_words, exact_threshold)
        candidates = texts.join(
            prefiltered.filter("suspect").select("key"), "key", "left_semi"
        )
        with materialized(with_shingles(candidates, shingle_words)) as shingle_sets:
            members = materialize(shingle_sets.select("key", "size", "digest"))
            distinct_sets = shingle_sets.groupBy("digest").agg(
                F.first("size").alias("size"),
                F.first("tokens").alias("tokens"),
                F.count("*").alias("copies"),
                F.min(sort_key).alias("first"),
            )
            with materialized(
                distinct_sets.withColumn("class", F.monotonically_increasing_id())
            ) as with_tokens:
                classes = materialize(with_tokens.drop("tokens"))
                signatures = _build_signatures(with_tokens, exact_threshold)
        edges = _link_classes(signatures, exact_threshold, branch_weight)

        components = connected_components(edges.select("class", "linked_to")).toDF(
            "class", "component"
        )
        link_counts = edges.groupBy("class").agg(F.sum("links").alias("links"))
        clustered = classes.join(components, "class", "left").join(
            link_counts, "class", "left"
        )
        clustered = materialize(
            clustered.withColumn("component", F.coalesce("component", "class"))
        )
        representatives = materialize(
            clustered.groupBy("component").agg(F.min("first")["key"].alias("leader"))
        )
        n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
        class_results = materialize(
            clustered.join(representatives, "component").select(
                "digest", "leader", n_links.alias("n_links")
            )
        )

    non_candidates = prefiltered.filter(~F.col("suspect")).withColumns(
        {"leader": F.col("key"), "n_links": F.lit(0)}
    )
    return union_by_name(
        [non_candidates, members.join(class_results, "digest")]
    ).select(
        F.col("key.id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.col("leader.id").alias("component_id"),
        "n_links",
        (F.col("key") == F.col("leader")).alias("is_first"),
        "key",
    )


def deduplicate_by_group(
    documents: DataFrame, groups: DataFrame, *, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Keep the document with the smallest id in each group from `find_jaccard_groups`, dropping duplicate rows."""
    key_col, row_number_col = unused(documents, "key", "repeat")
    representative_keys = groups.filter("is_first").select(F.col("key").alias(key_col))
    representatives = documents.withColumn(key_col, _key(id, text)).join(
        representative_keys, key_col, "left_semi"
    )
    numbered = representatives.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
    )
    return numbered.filter(F.col(row_number_col) == 1).drop(key_col, row_number_col)
