"""Test the co-training classifier against held-out labels."""

import os
import random
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpus import documents, make_edge_case_rows, generate_text, records
from tillhouse.llm.cotraining import TrainingConfig, classify_quality, score_documents
from tillhouse.llm.queries import read_table
from tillhouse.operators.frames import create_dataframe

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_predicts_held_out_labels_with_calibrated_scores(spark):
    sf_dir = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    labels_df = read_table(spark, sf_dir, "labels")
    is_held_out = F.col("doc_id") % 4 == 0
    scored_df = classify_quality(
        read_table(spark, sf_dir, "documents"), labels_df.where(~is_held_out)
    )
    predictions = (
        scored_df.drop("text")
        .join(labels_df.where(is_held_out), "doc_id")
        .toArrow()
        .to_pandas()
    )
    for target, min_accuracy in (("quality", 0.98), ("toxic", 0.97)):
        assert (
            (predictions[f"{target}_score"] > 0.5) == predictions[target]
        ).mean() >= min_accuracy
        assert (
            abs(predictions[f"{target}_score"].mean() - predictions[target].mean())
            < 0.02
        )
    is_clean = (predictions.quality == 1) & (predictions.toxic == 0)
    assert (
        predictions.kept[is_clean].mean() >= 0.99
        and predictions.kept[~is_clean].mean() <= 0.1
    )


def test_content_view_learns_unseen_words_from_page_view_pseudo_labels(spark):
    """Labelled spam comes from one host. Unlabelled spam, from that host and another, uses different words."""
    rng, rows, labels = random.Random(10), [], []
    for n in range(900):
        is_spam, is_labelled = n % 3 == 0, n < 300
        signal_word = (
            ("cheap" if is_labelled else "bargain")
            if is_spam
            else generate_text(rng, 1)
        )
        rows.append(
            (
                n,
                f"{generate_text(rng, 30)} {signal_word}",
                "unseen" if n >= 750 else "spam" if is_spam else "news",
            )
        )
        labels += [(n, int(not is_spam), 0)] * is_labelled

    def compute_accuracy(rounds: int) -> float:
        config = TrainingConfig(rounds=rounds, picks_per_round=300, confidence=0.9)
        scored_df = score_documents(
            documents(spark, rows),
            create_dataframe(spark, LABELS_SCHEMA, labels),
            training=config,
            metadata=["source"],
        )
        return np.mean(
            [
                (row["quality_content_score"] < 0.5) == (row["doc_id"] % 3 == 0)
                for row in records(scored_df)
                if row["doc_id"] >= 750
            ]
        )

    assert compute_accuracy(0) < 0.75 and compute_accuracy(1) > 0.95


def test_edge_case_rows_are_scored_and_untrainable_targets_reject_no_rows(spark):
    rng = random.Random(11)
    rows = [
        (n, generate_text(rng, 30) + " JUNK!!" * 20 * (n % 2), "src")
        for n in range(120)
    ] + make_edge_case_rows()
    labels = [(n, 1 - n % 2, 0) for n in range(100)] + [
        (0, 1, None),
        (1, 1, 0),
        (None, 1, 0),
        (9000, None, None),
        (777, 0, 1),
    ]
    results = records(
        classify_quality(
            documents(spark, rows, clashing=True),
            create_dataframe(spark, LABELS_SCHEMA, labels),
            TrainingConfig(rounds=1),
        )
    )
    assert len(results) == len(rows) and {
        (row["toxic_score"], row["_key"]) for row in results
    } == {(None, "mine")}
    assert all(0 <= row["quality_score"] <= 1 for row in results)
    assert all(
        row["kept"] == (row["doc_id"] % 2 == 0)
        for row in results
        if row["source"] == "src"
    )

    for insufficient_labels in ([], labels[1:4]):
        unscored_df = classify_quality(
            documents(spark, rows),
            create_dataframe(spark, LABELS_SCHEMA, insufficient_labels),
        )
        assert {
            (row["quality_score"], row["kept"]) for row in records(unscored_df)
        } == {(None, True)}
