"""Test pipeline stages on synthetic, edge-case and empty input, and every query on empty tables."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, records
from tillhouse.llm import queries
from tillhouse.operators.frames import create_dataframe
from tillhouse.sources.scratch import materialize

STAGES = dict(corpus_pipeline.STAGES)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    """Write synthetic documents and labels, and return their directory.

    Documents 0-99 are clean with a boilerplate header, 100-159 are low quality and 160-219 are toxic.
    The rest are two near-duplicates and one document that is too short.
    """
    rng = random.Random(13)
    data_dir = tmp_path_factory.mktemp("planted")
    texts = [generate_text(rng, 120) for _ in range(220)]
    rows = [(n, f"Home About Contact\n{texts[n]}", "ab"[n < 20]) for n in range(100)]
    rows += [(n, texts[n].upper().replace(" ", "!! "), "a") for n in range(100, 160)]
    rows += [(n, f"{texts[n]} rudeword", "a") for n in range(160, 220)]
    rows += [
        (300, texts[0], "a"),
        (301, f"{texts[1]} more", "b"),
        (302, "too short", "a"),
    ]
    labels = [(n, int(not 100 <= n < 160), int(n >= 160)) for n in range(220) if n % 5]
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    create_dataframe(spark, LABELS_SCHEMA, labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("nothing")
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    create_dataframe(spark, LABELS_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
    create_dataframe(spark, "page_id bigint, url string, html string").write.parquet(
        f"{data_dir}/pages.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_the_expected_documents(spark, planted):
    docs_df = queries.read_table(spark, planted, "documents")
    rows_by_stage = {}
    for name, stage in STAGES.items():
        docs_df = materialize(stage(spark, docs_df, planted))
        rows_by_stage[name] = records(docs_df)
    ids = {
        name: sorted(row["doc_id"] for row in rows)
        for name, rows in rows_by_stage.items()
    }

    assert ids["quality_rules"] == [*range(220), 300, 301]
    assert all(
        "Home" not in row["text"] and row["n_chars"] == len(row["text"])
        for row in rows_by_stage["quality_rules"]
    )
    assert ids["quality_classifier"] == [*range(100), 300, 301]
    assert ids["near_duplicates"] == list(range(100))
    assert Counter(row["source"] for row in rows_by_stage["source_mix"]) == {
        "a": 40,
        "b": 60,
    }
    assert ids["packing"] == ids["source_mix"]
    assert len(
        {(row["row_no"], row["piece"]) for row in rows_by_stage["packing"]}
    ) == len(rows_by_stage["packing"])


def test_eleven_near_duplicates_reduce_to_one_intact_document(spark, planted):
    article = "\n".join(generate_text(random.Random(n), 15) for n in range(8))
    docs_df = documents(spark, [(n, f"{article}\nViewed {n} times") for n in range(11)])
    for name in ("quality_rules", "near_duplicates"):
        docs_df = materialize(STAGES[name](spark, docs_df, planted))
    assert [(row["doc_id"], row["text"]) for row in records(docs_df)] == [
        (0, f"{article}\nViewed 0 times")
    ]


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(spark, planted, name):
    result_df = STAGES[name](
        spark, documents(spark, make_edge_case_rows(), clashing=True), planted
    )
    assert result_df.count() > 0
    assert (
        name == "packing"
        or tuple(result_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.packed_documents,
        queries.license_notices,
        queries.quality_scores,
        queries.near_duplicate_groups,
        queries.line_rule_verdicts,
        queries.shuffled_shards,
        queries.archived_pages,
        queries.source_mix,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, nothing, query):
    assert query(spark, nothing).isEmpty()
