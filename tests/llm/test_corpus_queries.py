"""Test the corpus queries on edge-case data against pure-Python reference implementations."""

import base64
import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    records,
    tokenize_words,
)
from tests.llm.test_line_rules import METRIC_COLUMNS, compute_expected_metrics
from tests.llm.test_minhash import compute_expected_groups
from tests.llm.test_packing import assert_contiguous, encode_text
from tests.llm.test_simhash import fingerprint
from tests.support import to_multiset
from tillhouse.llm import queries
from tillhouse.operators.frames import create_dataframe

ROWS = [
    (n, generate_text(random.Random(n % 150), 20 + n % 7), "abc"[n % 4 % 3])
    for n in range(200)
]
ROWS += [
    (200, "Released under the MIT License", "c"),
    *[row[:2] + (None,) for row in make_edge_case_rows()],
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("odd corpus")
    documents(spark, ROWS, clashing=True).write.parquet(f"{path}/documents.parquet")
    pages = [(n, source, text) for n, (_, text, source) in enumerate(ROWS)]
    create_dataframe(
        spark, "page_id bigint, url string, html string", pages
    ).write.parquet(f"{path}/pages.parquet")
    return str(path)


def encode_utf8(text: str | None) -> bytes:
    return (text or "").encode()


def test_packed_chunks_preserve_document_token_ids(spark, folder):
    expected = []
    for doc_id, text, _ in ROWS:
        token_ids = np.array([*encode_text(text), 0], "<u4")
        for chunk_index, stop in enumerate(
            range((len(token_ids) - 1) % 2048 + 1, len(token_ids) + 1, 2048)
        ):
            start = max(0, stop - 2048)
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    stop - start,
                    zlib.crc32(token_ids[start:stop]),
                )
            )
    packed_df = queries.packed_documents(spark, folder)
    assert to_multiset(
        packed_df.select("doc_id", "piece", "start", "length", "ids_crc32")
    ) == to_multiset(expected)
    assert_contiguous(records(packed_df), 2048)


def test_license_is_detected_only_in_licensed_document(spark, folder):
    result_df = queries.license_notices(spark, folder).select("doc_id", "license")
    assert to_multiset(result_df) == to_multiset(
        (doc_id, "MIT" if doc_id == 200 else None) for doc_id, *_ in ROWS
    )


def test_near_duplicate_groups_match_brute_force(spark, folder):
    assert to_multiset(
        queries.near_duplicate_groups(spark, folder).drop("n_links")
    ) == to_multiset(compute_expected_groups(ROWS, 4, "0.85"))


def test_fingerprint_report_computes_similarity_to_edited_and_next_documents(spark):
    texts = [text for _, text, _ in ROWS]
    rows = [
        (n, text, (n + 1) % len(texts), f"{text} more") for n, text in enumerate(texts)
    ]
    df = create_dataframe(
        spark, "doc_id bigint, text string, next_id bigint, edited string", rows
    )

    def compute_similarity(left: str, right: str) -> float:
        return 1 - (fingerprint(left) ^ fingerprint(right)).bit_count() / 128

    assert to_multiset(
        queries.fingerprint_report(df).select("doc_id", "near_edited", "near_next")
    ) == to_multiset(
        (n, compute_similarity(text, edited), compute_similarity(text, texts[next_id]))
        for n, text, next_id, edited in rows
    )
    assert queries.fingerprint_report(df.limit(0)).isEmpty()


def test_line_rule_verdicts_match_reference_metrics(spark, folder):
    verdicts_df = queries.line_rule_verdicts(spark, folder).select(
        "doc_id", *METRIC_COLUMNS, "kept"
    )
    assert to_multiset(verdicts_df) == to_multiset(
        (
            doc_id,
            *compute_expected_metrics(text),
            not compute_expected_metrics(text)[-1],
        )
        for doc_id, text, _ in ROWS
    )


def test_sharding_preserves_texts_and_assigns_unique_slots(spark, folder):
    sharded = queries.shuffled_shards(spark, folder).toArrow()
    assert to_multiset(sharded.select(["doc_id", "size", "text_crc32"])) == to_multiset(
        (doc_id, len(encode_utf8(text)) + 1, zlib.crc32(encode_utf8(text)))
        for doc_id, text, _ in ROWS
    )
    assert to_multiset(sharded.select(["slot", "shard"])) == to_multiset(
        divmod(n, 16) for n in range(len(ROWS))
    )


def test_duplicate_payloads_become_revisit_records_referencing_first_page(
    spark, folder
):
    payloads = [encode_utf8(text) for _, text, _ in ROWS]
    expected = []
    for n, payload in enumerate(payloads):
        type_and_reference = (
            ("response", None)
            if payloads.index(payload) == n
            else ("revisit", payloads.index(payload))
        )
        expected.append(
            (
                n,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    assert to_multiset(
        queries.archived_pages(spark, folder).drop("file", "offset")
    ) == to_multiset(expected)


def test_source_mix_meets_each_target_within_half_a_document(spark, folder):
    source_words, sampled_words = Counter(), Counter()
    for _, text, source in ROWS:
        source_words[source] += len(tokenize_words(text))
    # The null source is so large that the other three reach the 3x upsampling cap.
    targets = {source: 3 * source_words[source] for source in "abc"}
    targets[None] = source_words.total() - sum(targets.values())
    for row in records(queries.source_mix(spark, folder)):
        assert (row["source_size"], row["target"]) == (
            source_words[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert row["taken"] in [copies * row["size"] for copies in range(4)]
        sampled_words[row["source"]] += row["taken"]
    assert (
        all(sampled_words[source] == targets[source] for source in "abc")
        and abs(sampled_words[None] - targets[None]) <= 15_000
    )
