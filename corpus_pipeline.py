"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last return
the documents table schema and drop any other input columns. The first stage filters out null and blank texts. Every
stage still accepts those, as well as very long texts, ties, null and duplicate ids and empty input, as documented by
its operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.cotraining import classify_quality
from tillhouse.llm.jaccard import find_jaccard_groups, deduplicate_by_group
from tillhouse.llm.line_rules import apply_line_rules
from tillhouse.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    plan_mix,
    repeat_rows,
    count_words,
)
from tillhouse.llm.packing import pack
from tillhouse.llm.queries import SEQUENCE_TOKENS, WEIGHT_CYCLE, read_table
from tillhouse.llm.tokens import tokenize_into_chunks
from tillhouse.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules, strip per-source boilerplate lines and recompute `n_chars`."""
    passed_df = apply_line_rules(docs.select(*DOCUMENT_COLUMNS)).filter("kept")
    cleaned_df = passed_df.withColumn("text", F.col("clean_text")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    return cleaned_df.select(*DOCUMENT_COLUMNS)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality and toxic documents using a classifier trained on the labels in `sf_dir`."""
    classified_df = classify_quality(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "labels")
    )
    return classified_df.filter("kept").select(*DOCUMENT_COLUMNS)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return deduplicate_by_group(
        docs.select(*DOCUMENT_COLUMNS),
        find_jaccard_groups(docs, shingle_words=5, threshold=0.8),
    )


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the input word count with cyclic source weights 1, 2, 3. A document appears at most three times."""
    word_counts = count_words(docs)
    mixed_df = apply_mix(
        docs.select(*DOCUMENT_COLUMNS),
        plan_mix(word_counts, assign_cyclic_weights(word_counts, WEIGHT_CYCLE)),
    )
    return repeat_rows(mixed_df).select(*DOCUMENT_COLUMNS)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into chunks with token ids and a sequence position; `assemble_sequences` concatenates them.

    Chunks of the same row share a `row_no`, which distinguishes the copies of a document upsampled by the source mix.
    """
    numbered_df = docs.select(
        F.struct("doc_id", F.monotonically_increasing_id().alias("row_no")).alias(
            "doc_id"
        ),
        "text",
    )
    chunks_df = tokenize_into_chunks(numbered_df, SEQUENCE_TOKENS)
    flattened_df = chunks_df.withColumns(
        {"doc_id": F.col("doc_id.doc_id"), "row_no": F.col("doc_id.row_no")}
    )
    return pack(flattened_df, SEQUENCE_TOKENS).pieces


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_duplicates", near_duplicates),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
