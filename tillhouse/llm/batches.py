"""Arrow and NumPy helpers for the steps that run on batches of text inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], name: str, most_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about `most_bytes` of column `name`, or one row that is larger."""
    for batch in batches:
        lengths = pc.binary_length(batch[name]).fill_null(0).to_numpy().astype(np.int64)
        parts = -(-int(lengths.sum() + 1) // most_bytes)
        part = (np.cumsum(lengths) - lengths) * parts // (lengths.sum() + 1)
        cuts = [*np.flatnonzero(mark_run_starts(part)), len(lengths)]
        for start, stop in zip(cuts, cuts[1:]):
            yield batch.slice(start, stop - start)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, ascending. For hashes this is several times faster than `np.unique`."""
    ordered = np.sort(values)
    return ordered[mark_run_starts(ordered)]


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def union_components(roots: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Join the groups of each pair, leaving every entry of `roots` at its group's smallest member."""
    while (apart := roots[one] != roots[other]).any():
        one = roots[one[apart]]
        other = roots[other[apart]]
        roots[np.maximum(one, other)] = np.minimum(one, other)
        while ((higher := roots[roots]) != roots).any():
            roots[:] = higher


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts back to back, and each text's offset in them. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The runs of `values` between `offsets`, each as one binary value, without copying them."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of `blobs`."""
    data, offsets = get_string_buffers(
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def hashes(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts: text i has the `vocabulary` entries `codes[offsets[i]:offsets[i + 1]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split at ASCII white space, with A to Z in lower case. A null text has no words."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = pc.dictionary_encode(lists.flatten())
    counts = pc.list_value_length(lists).fill_null(0).to_numpy()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(counts)
    )
