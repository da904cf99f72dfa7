"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import create_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "_key",
    "_found",
    "_block",
    "_rank",
    "kept",
    "size",
    "words",
    "target",
    "slot",
    "odd.name",
)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(
        f"w{rng.randrange(vocab_size)}".translate(
            str.maketrans("0123456789", "abcdefghij")
        )
        for _ in range(num_words)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build (doc_id, text, source) rows with nulls in each column, blank and long texts, and duplicate ids and rows."""
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 40)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "É😀 é x y  Z\n\n",
        generate_text(rng, 30_000),
        "x" * 20_000,
        duplicate_text,
        duplicate_text,
    ]
    rows = [
        (first_id + n, text, None if n % 3 == 0 else "odd")
        for n, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[-1],
        (None, generate_text(rng, 30), "odd"),
        (None, None, None),
        (first_id + 3, generate_text(rng, 30), "odd"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], *, clashing: bool = False
) -> DataFrame:
    """Create a documents DataFrame with three partitions from (doc_id, text) or (doc_id, text, source) rows."""
    rows_with_source = [(*row, "src")[:3] for row in rows]
    data = [
        (doc_id, text, source and "en", source, text and len(text) or None)
        for doc_id, text, source in rows_with_source
    ]
    df = create_dataframe(spark, DOCUMENTS_SCHEMA, data).repartition(3)
    return (
        df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))
        if clashing
        else df
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()
