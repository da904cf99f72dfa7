"""Test tokenization against the underlying tokenizer, and sequence packing against exhaustive search."""

import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, make_edge_case_rows, records
from tillhouse.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    compute_bin_lower_bound,
    pack,
)
from tillhouse.llm.tokens import BatchEncoder, default_tokenizer, tokenize_into_chunks
from tillhouse.operators.frames import create_dataframe

TOKENIZER = Tokenizer.from_file(default_tokenizer())
ENCODER = BatchEncoder(TOKENIZER.to_str())
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x1c",
    "a",
    "The",
    "'s",
    "'",
    "12",
    "é",
    "😀",
    "©",
    "!",
    "<",
    "<|endoftext|>",
]


def encode_text(text: str | None, tokenizer: Tokenizer = TOKENIZER) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def compute_min_bins(lengths: list[int], capacity: int, loads: tuple = ()) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        tuple(sorted((*loads[:n], load + first, *loads[n + 1 :])))
        for n, load in enumerate((*loads, 0))
    }
    return min(
        compute_min_bins(rest, capacity, candidate)
        for candidate in candidates
        if candidate[-1] <= capacity
    )


def assert_contiguous(chunks: list[dict], capacity: int) -> int:
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk["sequence_id"]].append((chunk["offset"], chunk["length"]))
    for spans in map(sorted, sequences.values()):
        *starts, end = accumulate((length for _, length in spans), initial=0)
        assert starts == [offset for offset, _ in spans] and end <= capacity
    return len(sequences)


@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        max_size=6,
    )
)
@settings(max_examples=400, deadline=None)
def test_per_word_encoding_matches_tokenizer_ids(texts):
    ids, offsets = ENCODER.encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])] == [
        encode_text(text) for text in texts
    ]


def test_normalizing_tokenizer_encodes_full_texts():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    assert BatchEncoder(tokenizer.to_str()).encode(pa.array(["Two  Words"]))[
        0
    ].tolist() == encode_text("Two  Words", tokenizer)


@given(st.lists(st.integers(1, 20), min_size=1, max_size=7))
@settings(max_examples=200, deadline=None)
def test_lower_bound_never_exceeds_optimum_and_best_fit_respects_capacity(lengths):
    sorted_lengths = np.array(sorted(lengths, reverse=True))
    bins = pack_best_fit(sorted_lengths, 20)
    assert np.bincount(bins, sorted_lengths).max() <= 20
    assert (
        -(-sum(lengths) // 20)
        <= compute_bin_lower_bound(sorted_lengths, 20)
        <= compute_min_bins(lengths, 20)
        <= bins.max() + 1
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert compute_bin_lower_bound(np.full(30, 35), 100) == 15
    assert compute_bin_lower_bound(np.array([60] * 10 + [45] * 10), 100) == 15


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert pack_best_fit(np.array([6, 7, 3, 4]), 10).tolist() == [0, 1, 1, 0]


def test_documents_round_trip_through_packed_sequences(spark):
    rows = make_edge_case_rows()
    packed_df = pack(
        tokenize_into_chunks(documents(spark, rows, clashing=True), 256), 256
    ).pieces
    chunks = records(packed_df)
    assert_contiguous(chunks, 256)

    expected = Counter()
    for doc_id, text, _ in rows:
        ids = [*encode_text(text), 0]
        boundaries = sorted({0, *range(len(ids), 0, -256)})
        expected.update(
            (doc_id, n, start, tuple(ids[start:stop]))
            for n, (start, stop) in enumerate(zip(boundaries, boundaries[1:]))
        )
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in records(assemble_sequences(packed_df))
    }
    actual = Counter(
        (
            row["doc_id"],
            row["piece"],
            row["start"],
            tuple(sequences[row["sequence_id"]][row["offset"] :][: row["length"]]),
        )
        for row in chunks
    )
    assert actual == expected


def test_partitions_above_lower_bound_exchange_chunks_to_reduce_sequence_count(spark):
    rng = random.Random(1)
    chunks_df = create_dataframe(
        spark,
        "length bigint, _key string",
        [(rng.randint(20, 70), "mine") for _ in range(3000)],
    )
    baseline, exchanged = (
        pack(chunks_df, 100, part_pieces=100, exchanges=exchanges)
        for exchanges in (0, 3)
    )
    packed_rows = records(exchanged.pieces)
    certificates = records(exchanged.certificates)
    assert len(packed_rows) == 3000 and {row["_key"] for row in packed_rows} == {"mine"}
    assert assert_contiguous(packed_rows, 100) < assert_contiguous(
        records(baseline.pieces), 100
    )
    assert (
        all(row["bins"] >= row["bound"] for row in certificates)
        and max(row["round"] for row in certificates) > 0
    )


def test_leaves_empty_chunks_unassigned_and_rejects_oversized_chunks(spark):
    packed_rows = records(
        pack(create_dataframe(spark, "length bigint", [(None,), (0,), (8,)]), 8).pieces
    )
    assert {row["length"]: row["offset"] for row in packed_rows} == {
        None: None,
        0: None,
        8: 0,
    }
    with pytest.raises(ValueError, match="longer than 8"):
        pack(create_dataframe(spark, "length bigint", [(9,)]), 8)
    assert pack(tokenize_into_chunks(documents(spark, []))).pieces.isEmpty()
