"""Prefix trie of conversation turns, used to measure the savings from training on each shared prefix only once.

Each conversation is encoded as a path of turn digests, so no text is shuffled. Paths are range-partitioned into
shards with equal turn counts, and each shard builds its nodes independently (`trie_shard`). A common prefix or a
heavily duplicated conversation simply spans several shards. Only nodes on shard boundaries need to be merged.
Very long conversations are split into segments (see `legs`), which are sorted and sharded like whole conversations.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.columns import column, null_to_empty
from tillhouse.llm.legs import MAX_SEGMENT_TURNS, split_into_segments, with_depths
from tillhouse.llm.trie_shard import (
    SEGMENT_SUMS_SCHEMA,
    PARTIAL_NODES_SCHEMA,
    TURN_ID_BYTES,
    leg_sums,
    node_parts,
)
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.ranking import with_cumulative_sums
from tillhouse.sources.scratch import materialize, materialized

_SUM_COLUMNS = ("n_convs", "n_children", "n_forks", "saved_tokens")
_SHARDS_PER_PARTITION = 4


@dataclass(frozen=True)
class Trie:
    """A prefix trie whose nodes are keyed by `depth` and `conv_id`, the smallest conversation id with that prefix.

    `nodes` also has `parent_conv_id`, `n_convs`, `n_children`, and two subtree totals: `n_leaves` and the
    `saved_tokens` from deduplicating shared turns. `endings` lists in `ending` the conversations that end at a node.
    These lists are bounded in size, so a node may have several. Ids are ascending when they are ordered by `shard`.
    """

    nodes: DataFrame
    endings: DataFrame


def _normalize_turns(
    turns: DataFrame, id: str, turn: str, role: str, text: str, *extra_cols: Column
) -> DataFrame:
    """Standardize the column names and add `turn_id`, a hash of each turn's role and text."""
    role_col = null_to_empty(column(role))
    text_col = null_to_empty(column(text))
    digest = F.sha2(F.concat_ws(":", F.length(role_col), role_col, text_col), 256)
    return turns.filter(column(id).isNotNull()).select(
        column(id).cast("bigint").alias("conv_id"),
        column(turn).alias("turn"),
        role_col.alias("role"),
        text_col.alias("text"),
        F.substring(digest, 1, 2 * TURN_ID_BYTES).alias("turn_id"),
        *extra_cols,
    )


def _assign_shards(segments: DataFrame, shard_turns: int) -> DataFrame:
    """Assign each segment a `shard` by sort order. The last segment of each shard is also copied to the next one."""
    min_shards = _SHARDS_PER_PARTITION * int(
        segments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    weighted = segments.withColumn("weight", F.size("tokens") + 1)
    ranked = with_cumulative_sums(
        weighted,
        [],
        [F.col("stem"), F.col("path"), F.col("conv_id")],
        upto=F.col("weight"),
    )
    shard_size = f"least({shard_turns}, upto_total div {min_shards} + 1)"
    shard = F.expr(f"(upto - weight) div {shard_size}")
    next_shard = F.expr(f"upto div {shard_size}")
    is_replicated = (next_shard > shard) & (F.col("upto") < F.col("upto_total"))
    sharded = ranked.withColumn(
        "shard",
        F.explode(
            F.when(is_replicated, F.array(shard, next_shard)).otherwise(F.array(shard))
        ),
    )
    is_replica = F.col("shard") != shard
    return sharded.select(
        "shard",
        *segments.columns,
        is_replica.alias("borrowed"),
        is_replicated.alias("lent"),
    )


def _compute_suffix_sums(
    later_segments: DataFrame, shard_turns: int, leg_turns: int
) -> DataFrame:
    """For each segment with a successor, sum the `saved` tokens and `forks` over the rest of its conversation."""
    sums = (
        _assign_shards(later_segments, shard_turns)
        .groupBy("shard")
        .applyInArrow(leg_sums, SEGMENT_SUMS_SCHEMA)
    )
    suffix_window = Window.partitionBy("conv_id").orderBy(F.col("base").desc())
    totals = {name: F.sum(name).over(suffix_window) for name in ("saved", "forks")}
    return materialize(
        sums.withColumns(totals).withColumn("base", F.col("base") - leg_turns)
    )


def _merge_segment_boundary_nodes(nodes: DataFrame, leg_turns: int) -> DataFrame:
    """Merge the two rows emitted for each node on a segment boundary.

    The row from the segments ending at the node supplies every field except `n_children`, which is summed.
    """
    is_boundary = F.col("depth") % leg_turns == 0
    row_with_parent = F.max_by(
        F.struct(*nodes.columns), F.col("parent_conv_id").isNotNull()
    )
    merged = row_with_parent.withField("n_children", F.sum("n_children")).alias("node")
    return union_by_name(
        [
            nodes.filter(~is_boundary),
            nodes.filter(is_boundary)
            .groupBy("conv_id", "depth")
            .agg(merged)
            .select("node.*"),
        ]
    )


def _merge_partial_nodes(partials: DataFrame) -> Trie:
    """Aggregate partial nodes by `seam` and propagate each node's minimum `conv_id` to its children and endings."""
    is_split = F.col("seam").isNotNull()
    by_seam = partials.filter(is_split).groupBy("seam", "parent_seam", "depth")
    sums = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
    merged = materialize(
        by_seam.agg(
            F.min("shard").alias("shard"), F.min("conv_id").alias("conv_id"), *sums
        )
    )
    # Keep one row per (shard, seam) to avoid join skew: the children of a large node like the root span many tasks.
    min_ids = merged.select("seam", F.col("conv_id").alias("smallest"))
    id_lookup = materialize(partials.select("shard", "seam").join(min_ids, "seam"))

    def remap_ids(df: DataFrame, seam_col: str, id_col: str) -> DataFrame:
        remapped = df.join(
            id_lookup.withColumnRenamed("seam", seam_col), ["shard", seam_col]
        ).withColumn(id_col, F.col("smallest"))
        return union_by_name(
            [df.filter(F.col(seam_col).isNull()), remapped.drop("smallest")]
        )

    nodes = remap_ids(
        union_by_name([partials.filter(~is_split).drop("ending"), merged]),
        "parent_seam",
        "parent_conv_id",
    )
    n_leaves = (F.col("n_forks") + 1).alias("n_leaves")
    return Trie(
        nodes.select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            n_leaves,
            "saved_tokens",
        ),
        remap_ids(partials.filter(F.size("ending") > 0), "seam", "conv_id").select(
            "conv_id", "depth", "shard", "ending"
        ),
    )


def _build_trie_from_segments(segments: DataFrame, shard_turns: int) -> Trie:
    return _merge_partial_nodes(
        materialize(
            _assign_shards(segments, shard_turns)
            .groupBy("shard")
            .applyInArrow(node_parts, PARTIAL_NODES_SCHEMA)
        )
    )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    tokens: Column | None = None,
    shard_turns: int = 250_000,
    leg_turns: int = MAX_SEGMENT_TURNS,
    id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> Trie:
    """Build a trie with one node at depth d for each distinct prefix of d turns, compared by role and text.

    The root has depth 0 and no turn. `conversations` may list additional ids; those without turns end at the root.
    `tokens` is the cost of a turn, by default its text's UTF-8 byte length, and must be equal for identical turns. A
    task holds about `shard_turns + 2 * leg_turns` turns at 24 bytes each, regardless of text or conversation length.

    Turns are ordered by `turn`, nulls first, with ties broken by digest. Duplicate rows count as repeated turns. A
    null role or text is treated as empty, and turns with a null id are dropped. Texts are compared in full, using 128
    bits of SHA-256. With no conversations the trie has no nodes, not even a root. Other columns are ignored,
    regardless of their names.
    """
    cost = F.coalesce(
        F.octet_length(column(text)) if tokens is None else tokens, F.lit(0)
    ).cast("bigint")
    normalized = _normalize_turns(
        turns, id, turn, role, text, cost.alias("tokens")
    ).drop("role", "text")
    if conversations is not None:
        conversations = conversations.select(
            column(id).cast("bigint").alias("conv_id")
        ).dropna()
    with materialized(normalized) as hashed_turns, materialized(
        split_into_segments(hashed_turns, conversations, leg_turns)
    ) as segments:
        if (later_segments := segments.filter(F.col("base") > 0)).isEmpty():
            null_bigint = F.lit(None).cast("bigint")
            return _build_trie_from_segments(
                segments.withColumns({"saved": null_bigint, "forks": null_bigint}),
                shard_turns,
            )
        suffix_sums = _compute_suffix_sums(later_segments, shard_turns, leg_turns)
        trie = _build_trie_from_segments(
            segments.join(suffix_sums, ["conv_id", "base"], "left"), shard_turns
        )
    return replace(trie, nodes=_merge_segment_boundary_nodes(trie.nodes, leg_turns))


def with_last_turn(
    nodes: DataFrame,
    turns: DataFrame,
    *,
    id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Add the `role` and `text` of each node's last turn (null for the root), so each shared turn appears once."""
    numbered = with_depths(
        _normalize_turns(turns, id, turn, role, text), ["turn", "turn_id"]
    ).drop("turn", "turn_id")
    return nodes.join(numbered, ["conv_id", "depth"], "left")
