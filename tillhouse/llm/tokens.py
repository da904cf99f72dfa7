"""Tokenize whole documents and split them into chunks that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from tillhouse.llm.batches import (
    to_binary_array,
    distinct,
    lengths_to_offsets,
    get_string_buffers,
    split_batches_by_bytes,
    from_binary_array,
)
from tillhouse.llm.columns import column

ID_TYPE = "<u4"
_BATCH_BYTES = 16 << 20
_WORDS_PER_CALL = 512
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class BatchEncoder:
    """Encode batches of text to the same ids as a `tokenizers` tokenizer, without adding special tokens.

    A plain byte-level tokenizer never merges across a space that is followed by a word. For these tokenizers, texts
    are split at such spaces and each distinct word in a batch is encoded once, which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                token.content.isascii() and " " not in token.content
                for token in added_tokens.values()
            )
            and not any(token.lstrip or token.rstrip for token in added_tokens.values())
        )
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._starts_word = np.arange(256) > ord(" ")
        self._starts_word[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added_tokens.values()),
            ]
        ] = False

    def _encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        encoded = [
            np.array(encode([text], add_special_tokens=False)[0].ids, ID_TYPE)
            for text in texts
        ]
        return np.concatenate([np.zeros(0, ID_TYPE), *encoded]), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset. Nulls are treated as empty."""
        data, offsets = get_string_buffers(texts)
        if not self._by_word or not len(data):
            return self._encode(texts.fill_null("").to_pylist())
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        word_boundaries = distinct(
            np.concatenate(
                [spaces[self._starts_word[data[spaces + 1]]], offsets]
            ).astype(np.int32)
        )
        words = pc.dictionary_encode(to_binary_array(data, word_boundaries))

        # Encode many distinct words per call, then recover the word boundaries from the byte lengths of the tokens.
        word_bytes, word_offsets = get_string_buffers(words.dictionary)
        second_bytes = word_bytes[
            np.minimum(word_offsets[:-1] + 1, len(word_bytes) - 1)
        ]
        can_concat = (
            (word_bytes[word_offsets[:-1]] == ord(" "))
            & self._starts_word[second_bytes]
            & (np.diff(word_offsets) > 1)
        )
        can_concat[::_WORDS_PER_CALL] = False
        call_offsets = list(chain(word_offsets[:-1][~can_concat], word_offsets[-1:]))
        ids, _ = self._encode(
            word_bytes[start:stop].tobytes().decode()
            for start, stop in zip(call_offsets, call_offsets[1:])
        )
        ids_by_word = to_binary_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets),
        )
        ids, token_offsets = from_binary_array(ids_by_word.take(words.indices), ID_TYPE)
        return ids, token_offsets[np.searchsorted(word_boundaries, offsets)]


def _tokenize_batch(
    batch: pa.RecordBatch, encoder: BatchEncoder, max_length: int, end_id: int
) -> pa.RecordBatch:
    ids, offsets = encoder.encode(batch["text"])
    ids = np.insert(ids, offsets[1:], end_id)
    doc_lengths = np.diff(offsets) + 1
    chunk_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(chunk_counts)[doc_indices]
    )
    stop = (
        doc_lengths[doc_indices]
        - (chunk_counts[doc_indices] - 1 - chunk_indices) * max_length
    )
    start = np.maximum(stop - max_length, 0)
    columns = [
        batch["doc_id"].take(doc_indices),
        chunk_indices.astype(np.int32),
        start,
        stop - start,
    ]
    return pa.record_batch(
        [*columns, to_binary_array(ids, lengths_to_offsets(stop - start))],
        ["doc_id", "piece", "start", "length", "ids"],
    )


def tokenize_into_chunks(
    documents: DataFrame,
    max_length: int = 2048,
    *,
    tokenizer: str | None = None,
    end_id: int = 0,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append the EOS token `end_id`, and split into chunks of at most `max_length` tokens.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length` and `ids` (binary,
    little-endian 32-bit). Only documents longer than `max_length` are split, and every chunk after the first is
    full. `tokenizer` is the path to a `tokenizers` file, which only needs to exist on the driver.

    A null or empty text produces only `end_id`. Every row is tokenized, even if its id is null or duplicated.
    """
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer or default_tokenizer()).read_text("utf-8")
    )

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = BatchEncoder(tokenizer_broadcast.value)
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            yield _tokenize_batch(batch, encoder, max_length, end_id)

    texts = documents.select(column(id).alias("doc_id"), column(text).alias("text"))
    schema = f"doc_id {texts.dtypes[0][1]}, piece int, start bigint, length bigint, ids binary"
    return texts.mapInArrow(tokenize_partition, schema)
