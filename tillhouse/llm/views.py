"""Build two hashed feature views of a document for co-training: text content, and page metadata and layout."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillhouse.llm.batches import (
    TokenizedTexts,
    to_binary_array,
    distinct,
    hashes,
    get_string_buffers,
    split_batches_by_bytes,
    split_words,
)
from tillhouse.llm.columns import column

VIEWS = ("content", "page")
FEATURES = 1 << 20
FEATURE_TYPE = np.uint32

_BATCH_BYTES = 4 << 20
_STEM_LENGTH = 5
_SENTENCE_PUNCTUATION = ".,;:?\"'()"
_SYMBOLS = b"!#$%&*+<=>@^_`{|}~"
# Thermometer encoding: a value sets one feature per threshold it reaches, so similar values share most features.
_RATIO_BINS = np.array(
    [0.005, 0.01, 0.02, 0.04, 0.07, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
)
_COUNT_BINS = 2.0 ** np.arange(1, 16)
_WORD_LENGTH_BINS = np.arange(3, 14, 0.5)


def _entries(rows: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Pack each (row, feature) pair into a uint64 that sorts by row first."""
    return rows.astype(np.uint64) << np.uint64(32) | features.astype(np.uint64)


def _bucketize_feature(
    name: str, values: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    rows, bins = np.nonzero(values[:, None] >= thresholds)
    return _entries(
        rows,
        (
            hashes(pa.array([f"{name} {threshold}" for threshold in thresholds]))
            % FEATURES
        )[bins],
    )


def _pack_feature_sets(entries: Sequence[np.ndarray], n_rows: int) -> pa.Array:
    ordered = distinct(np.concatenate(entries))
    return to_binary_array(
        ordered.astype(FEATURE_TYPE),
        np.searchsorted(ordered, _entries(np.arange(n_rows + 1), np.zeros(1))),
    )


def _byte_counts(
    data: np.ndarray, offsets: np.ndarray, byte_values: Iterable[int]
) -> np.ndarray:
    """Count the bytes in each text that are in `byte_values`."""
    byte_mask = np.zeros(256, bool)
    byte_mask[list(byte_values)] = True
    return np.diff(np.searchsorted(np.flatnonzero(byte_mask[data]), offsets))


def _build_content_view(
    tokens: TokenizedTexts, data: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Build features from words, stems, and the ratios of capitals, digits, symbols and distinct or repeated words."""
    n_words = np.maximum(np.diff(tokens.offsets), 1)
    n_bytes = np.maximum(np.diff(offsets), 1)
    token_rows = np.repeat(np.arange(len(n_words)), np.diff(tokens.offsets))
    unique_entries = distinct(_entries(token_rows, tokens.codes))
    rows = (unique_entries >> np.uint64(32)).astype(np.int64)
    codes = unique_entries.astype(np.uint32)
    terms = pc.utf8_trim(tokens.vocabulary, _SENTENCE_PUNCTUATION)
    stems = pc.dictionary_encode(pc.utf8_slice_codeunits(terms, 0, _STEM_LENGTH))
    repeat_rows = token_rows[1:][
        (tokens.codes[1:] == tokens.codes[:-1]) & (token_rows[1:] == token_rows[:-1])
    ]
    ratios = {
        "capitals": _byte_counts(data, offsets, range(ord("A"), ord("Z") + 1))
        / n_bytes,
        "digits": _byte_counts(data, offsets, range(ord("0"), ord("9") + 1)) / n_bytes,
        "symbols": _byte_counts(data, offsets, _SYMBOLS) / n_bytes,
        "distinct words": np.bincount(rows, minlength=len(n_words)) / n_words,
        "echoed words": np.bincount(repeat_rows, minlength=len(n_words)) / n_words,
    }
    entries = [
        _entries(rows, (hashes(terms) % FEATURES)[codes]),
        _entries(
            rows, (hashes(stems.dictionary) % FEATURES)[stems.indices.to_numpy()][codes]
        ),
        *(
            _bucketize_feature(name, ratio, _RATIO_BINS)
            for name, ratio in ratios.items()
        ),
    ]
    return _pack_feature_sets(entries, len(n_words))


def _build_page_view(
    metadata: pa.ListArray,
    tokens: TokenizedTexts,
    data: np.ndarray,
    offsets: np.ndarray,
) -> pa.Array:
    """Build features from the metadata columns and the layout: line and word counts and average lengths."""
    n_words = np.diff(tokens.offsets)
    n_lines = _byte_counts(data, offsets, b"\n") + 1
    rows = np.repeat(np.arange(len(n_words)), pc.list_value_length(metadata).to_numpy())
    entries = [
        _entries(rows, metadata.flatten().to_numpy() % FEATURES),
        _bucketize_feature("words", n_words, _COUNT_BINS),
        _bucketize_feature("lines", n_lines, _COUNT_BINS),
        _bucketize_feature("words per line", n_words / n_lines, _COUNT_BINS),
        _bucketize_feature(
            "bytes per word",
            np.diff(offsets) / np.maximum(n_words, 1),
            _WORD_LENGTH_BINS,
        ),
    ]
    return _pack_feature_sets(entries, len(n_words))


def _metadata_feature(documents: DataFrame, name: str) -> Column:
    """Hash a column's name and value. Numeric values are first bucketed on a log scale."""
    value = column(name)
    if isinstance(documents.select(value).schema[0].dataType, NumericType):
        value = F.floor(F.log2(F.abs(value.cast("double")) + 1) * 2)
    return F.xxhash64(F.lit(name), value)


def build_document_views(
    documents: DataFrame, key: Column, text_col: str, metadata_cols: Sequence[str]
) -> DataFrame:
    """Return each document's `key` and its two `VIEWS`, encoded as binary arrays of sorted feature indices."""

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            text_inputs = (
                split_words(batch["text"]),
                *get_string_buffers(batch["text"]),
            )
            views = [
                _build_content_view(*text_inputs),
                _build_page_view(batch["metadata"], *text_inputs),
            ]
            yield pa.record_batch([batch["key"], *views], ["key", *VIEWS])

    metadata_hashes = F.array(
        *[_metadata_feature(documents, name) for name in metadata_cols]
    ).cast("array<bigint>")
    input_df = documents.select(
        key.alias("key"),
        column(text_col).alias("text"),
        metadata_hashes.alias("metadata"),
    )
    return input_df.mapInArrow(
        extract_features, f"key {input_df.dtypes[0][1]}, content binary, page binary"
    )
