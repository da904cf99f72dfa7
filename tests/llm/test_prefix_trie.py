"""Test the prefix trie against a dictionary-based reference implementation. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import CONFLICTING_COLUMNS
from tests.support import to_multiset
from tillhouse.llm.legs import split_into_segments, with_depths
from tillhouse.llm.prefix_trie import build_prefix_trie, with_last_turn
from tillhouse.llm.queries import trie_report
from tillhouse.operators.frames import create_dataframe

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def compute_expected_trie_report(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """Return the expected `trie_report` rows for a mapping of conversation ID to (role, text) turns."""
    node_ids = {}
    members = defaultdict(list)
    endings = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        node = None
        for depth, turn in enumerate([("", ""), *turns]):
            node = node_ids.setdefault((node, depth, turn), len(node_ids))
            members[node].append(conv_id)
        endings[node].append(conv_id)
    rows = []
    child_counts = defaultdict(int)
    leaf_counts = defaultdict(int)
    saved_tokens = defaultdict(int)
    for (parent, depth, (_, text)), node in reversed(node_ids.items()):
        leaf_counts[node] = leaf_counts[node] or 1
        saved_tokens[node] += (len(members[node]) - 1) * len(text.encode())
        child_counts[parent] += 1
        leaf_counts[parent] += leaf_counts[node]
        saved_tokens[parent] += saved_tokens[node]
        digest = hashlib.sha256(",".join(map(str, endings[node])).encode()).hexdigest()
        node_key = (members[node][0], depth, members[parent][0] if depth else None)
        rows.append(
            (
                *node_key,
                len(members[node]),
                child_counts[node],
                leaf_counts[node],
                saved_tokens[node],
                digest,
            )
        )
    return rows


def make_edge_case_turns() -> list[tuple]:
    """Return rows covering nulls in every column, tied and duplicate turns, very long text, and negative or huge IDs."""
    ids = (*range(-12, 12), 2**63 - 1)
    rows = [
        (conv_id, turn, "user", f"t{turn}")
        for conv_id in ids
        for turn in range(conv_id % 11)
    ]
    rows += [
        (5, None, None, None),
        (5, 1, "user", "t1"),
        (5, 2, "assistant", "é😀"),
        (6, 0, None, "x" * 300_000),
    ]
    return [
        *rows,
        (None, 0, "user", "lost"),
        (51, 0, "user", None),
        (52, 7, "user", ""),
    ]


def generate_branching_conversations(seed: int) -> dict[int, list[tuple]]:
    """Generate conversations that duplicate, truncate and extend each other, some far past the first depth bands."""
    rng, paths = random.Random(seed), [[]]
    for _ in range(150):
        prefix = rng.choice(paths)
        prefix = prefix[
            : rng.choice(
                [
                    len(prefix),
                    len(prefix),
                    7,
                    8,
                    9,
                    23,
                    24,
                    25,
                    rng.randint(0, len(prefix)),
                ]
            )
        ]
        n_extra_turns = rng.choice([0, 0, 1, 2, 3, 30])
        paths.append(
            prefix
            + [
                (rng.choice(["user", ""]), rng.choice(["", "yes", "né😀"]))
                for _ in range(n_extra_turns)
            ]
        )
    paths += [paths[-1]] * 70 + [[("user", "again")] * 2500] * 2
    return dict(zip(rng.sample(range(-1000, 1000), len(paths)), paths))


def create_conversation_dfs(spark, conversations: dict[int, list[tuple]]):
    rows = [
        (conv_id, 3 * n - 5, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    ids_df = create_dataframe(
        spark, "conv_id bigint", [(conv_id,) for conv_id in conversations]
    )
    return (
        create_dataframe(
            spark, TURNS_SCHEMA, random.Random(0).sample(rows, len(rows))
        ).repartition(3),
        ids_df,
    )


@pytest.mark.parametrize("shard_turns", [1, 40])
def test_nodes_are_independent_of_shard_boundaries(spark, as_on_a_cluster, shard_turns):
    conversations = generate_branching_conversations(shard_turns)
    trie = build_prefix_trie(
        *create_conversation_dfs(spark, conversations), shard_turns=shard_turns
    )
    assert to_multiset(trie.nodes) == to_multiset(
        row[:-1] for row in compute_expected_trie_report(conversations)
    )
    assert trie.endings.agg(F.max(F.size("ending"))).first()[0] <= shard_turns


@pytest.mark.parametrize(("leg_turns", "shard_turns"), [(1, 300), (8, 30)])
def test_nodes_and_endings_are_independent_of_segment_boundaries(
    spark, leg_turns, shard_turns
):
    conversations = generate_branching_conversations(leg_turns)
    trie = build_prefix_trie(
        *create_conversation_dfs(spark, conversations),
        leg_turns=leg_turns,
        shard_turns=shard_turns,
    )
    assert to_multiset(trie.nodes) == to_multiset(
        row[:-1] for row in compute_expected_trie_report(conversations)
    )
    assert to_multiset(
        trie.endings.select("conv_id", "depth", F.explode("ending"))
    ) == to_multiset(
        (
            min(
                other_id
                for other_id in conversations
                if conversations[other_id][: len(turns)] == turns
            ),
            len(turns),
            conv_id,
        )
        for conv_id, turns in conversations.items()
    )


def test_segment_size_is_bounded_for_conversation_of_identical_turns(
    spark, as_on_a_cluster
):
    turns_df = spark.range(3000).selectExpr(
        "IF(id < 1000, -1, id) conv_id", "0 turn", "md5('a') turn_id", "1L tokens"
    )
    segments = (
        split_into_segments(turns_df, None, 64)
        .filter("conv_id = -1")
        .orderBy("base")
        .collect()
    )
    assert [(segment.base, len(segment.tokens)) for segment in segments] == [
        (i, min(64, 1000 - i)) for i in range(0, 1000, 64)
    ]
    assert len({bytes(segment.stem) for segment in segments}) == len(segments)
    depths_df = with_depths(turns_df, ["turn"], 64).select("conv_id", "depth")
    assert to_multiset(depths_df) == to_multiset(
        (-1, n + 1) if n < 1000 else (n, 1) for n in range(3000)
    )


def test_report_hashes_ids_of_duplicate_conversations_spanning_shards(spark):
    conversations = generate_branching_conversations(0) | {
        conv_id: [("user", "hello")] for conv_id in range(9_990, 11_000)
    }
    assert to_multiset(
        trie_report(*create_conversation_dfs(spark, conversations))
    ) == to_multiset(compute_expected_trie_report(conversations))


def test_report_handles_edge_case_rows(spark):
    long_text = "x" * 300_000
    rows = [
        (1, 0, "a", long_text),
        (1, None, None, None),
        (2, 5, "", ""),
        (2, 6, "a", long_text),
        (2, 6, "a", long_text),
    ]
    rows += [(3, 0, "a:b", ""), (4, 0, "a", "b:"), (None, 0, "a", "lost")]
    turns_df = create_dataframe(spark, TURNS_SCHEMA, rows).withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "path", "tokens"], F.lit("mine"))
    )
    expected = {
        1: [("", ""), ("a", long_text)],
        2: [("", ""), ("a", long_text), ("a", long_text)],
        3: [("a:b", "")],
        4: [("a", "b:")],
    }
    assert to_multiset(trie_report(turns_df)) == to_multiset(
        compute_expected_trie_report(expected)
    )
    assert trie_report(turns_df.limit(0)).isEmpty()


def test_tied_turns_are_ordered_deterministically_and_nodes_join_to_last_turn(spark):
    rows = [
        (1, 0, "user", "one two"),
        (1, 0, "user", "three"),
        (2, 4, "user", "three"),
        (2, 4, "user", "one two"),
    ]
    turns_df = create_dataframe(spark, TURNS_SCHEMA, rows)
    trie = build_prefix_trie(turns_df, tokens=F.size(F.split("text", " ")))
    nodes = with_last_turn(trie.nodes, turns_df).orderBy("depth").collect()
    assert [node.n_convs for node in nodes] == [2, 2, 2]
    assert {node.text for node in nodes} == {None, "one two", "three"}
    assert [node.saved_tokens for node in nodes] == [3, 3, len(nodes[2].text.split())]
