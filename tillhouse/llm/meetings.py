"""Task-local verification of near-duplicate candidates: filter by odd sketch, then confirm on the full shingle sets.

Candidates arrive in bounded-size comparison units, identified by the `meeting` column. Each row also has a `side`, its
set's `class`, `size` and `sketch`, and a `group` shared only by connected sets. A two-sided unit compares one side with
the other; a one-sided unit compares its rows pairwise. Pairs are generated as indices in bounded batches and never
leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tillhouse.llm.batches import (
    lengths_to_offsets,
    mark_run_starts,
    from_binary_array,
    union_components,
)
from tillhouse.llm.odd_sketch import Sketcher, hamming_distance

_PAIRS_PER_BATCH = 1 << 15
_WORDS_PER_BATCH = 1 << 18


def _build_comparison_ranges(
    table: pa.Table,
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the table sorted by `meeting` and `side`, and the range of later rows to compare each row with."""
    table = table.sort_by([("meeting", "ascending"), ("side", "ascending")])
    is_unit_start = mark_run_starts(table["meeting"].to_numpy())

    def find_run_ends(is_start: np.ndarray) -> np.ndarray:
        return np.append(np.flatnonzero(is_start), len(is_start))[np.cumsum(is_start)]

    stop = find_run_ends(is_unit_start)
    side_end = find_run_ends(is_unit_start | mark_run_starts(table["side"].to_numpy()))
    is_one_sided = (side_end == stop)[is_unit_start][np.cumsum(is_unit_start) - 1]
    return table, np.where(is_one_sided, np.arange(len(table)) + 1, side_end), stop


def _build_shared_token_bitmaps(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a bitmap per set over the tokens found in multiple sets. The AND of two rows is their intersection."""
    _, token_ids, token_counts = np.unique(
        tokens[offsets[0] : offsets[-1]], return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    set_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[
        is_shared[token_ids]
    ]
    bit_idx = (np.cumsum(is_shared) - 1)[token_ids[is_shared[token_ids]]]
    bitmaps = np.zeros((len(offsets) - 1, int(is_shared.sum()) // 64 + 1), np.uint64)
    np.add.at(
        bitmaps.ravel(),
        set_idx * bitmaps.shape[1] + (bit_idx >> 6),
        np.uint64(1) << (bit_idx & 63).astype(np.uint64),
    )
    return bitmaps


@dataclass(frozen=True)
class JaccardVerifier:
    """Links sets with Jaccard similarity of at least `threshold`, skipping pairs estimated below `least_estimate`."""

    sketcher: Sketcher
    threshold: Fraction
    least_estimate: float

    def reaches(
        self, overlap: np.ndarray | Column, size_sum: np.ndarray | Column
    ) -> np.ndarray | Column:
        return (
            overlap * self.threshold.denominator
            >= (size_sum - overlap) * self.threshold.numerator
        )

    def _close_pairs(
        self, table: pa.Table, start: np.ndarray, stop: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield cross-group row pairs that pass the size and sketch filters, ordered by left row index."""
        group = table["group"].to_numpy()
        size = table["size"].to_numpy()
        sketches = from_binary_array(table["sketch"], np.uint64)[0].reshape(
            len(table), -1
        )
        is_close_by_distance = (
            self.sketcher.similarity(np.arange(self.sketcher.bits + 1))
            >= self.least_estimate
        )
        pair_offsets = lengths_to_offsets(stop - start)
        for batch in np.split(
            np.arange(len(table)),
            np.flatnonzero(mark_run_starts(pair_offsets[:-1] // _PAIRS_PER_BATCH)),
        )[1:]:
            left = np.repeat(batch, stop[batch] - start[batch])
            right = (
                np.arange(pair_offsets[batch[0]], pair_offsets[batch[-1] + 1])
                - pair_offsets[left]
                + start[left]
            )
            passes_size_filter = self.reaches(
                np.minimum(size[left], size[right]), size[left] + size[right]
            )
            is_candidate = passes_size_filter & (group[left] != group[right])
            left = left[is_candidate]
            right = right[is_candidate]
            is_close = is_close_by_distance[
                hamming_distance(
                    sketches.take(left, axis=0), sketches.take(right, axis=0)
                )
            ]
            yield left[is_close], right[is_close]

    def visits(self, table: pa.Table) -> pa.Table:
        """Pair each `class` with every `other` block containing a likely match. Requires a `block` input column."""
        table, start, stop = _build_comparison_ranges(table)
        classes, class_idx = np.unique(table["class"].to_numpy(), return_inverse=True)
        blocks, block_idx = np.unique(table["block"].to_numpy(), return_inverse=True)
        encoded_pairs = [
            np.unique(
                np.append(
                    class_idx[left] * len(blocks) + block_idx[right],
                    class_idx[right] * len(blocks) + block_idx[left],
                )
            )
            for left, right in self._close_pairs(table, start, stop)
        ]
        matched_class_idx, matched_block_idx = np.divmod(
            np.unique(np.concatenate(encoded_pairs)), len(blocks)
        )
        return pa.table(
            {"class": classes[matched_class_idx], "other": blocks[matched_block_idx]}
        )

    def links(self, table: pa.Table) -> pa.Table:
        """Pair each `class` with one it is `linked_to`, directly or transitively, verified on the full `tokens` sets."""
        table, start, stop = _build_comparison_ranges(table)
        tokens = table["tokens"].combine_chunks().flatten().to_numpy()
        size = table["size"].to_numpy()
        offsets = lengths_to_offsets(size)
        roots = np.arange(len(table))
        unit_start = 0
        unit_end = 0
        for left_indices, right_indices in self._close_pairs(table, start, stop):
            boundaries = np.flatnonzero(mark_run_starts(stop[left_indices]))
            for left, right in zip(
                np.split(left_indices, boundaries)[1:],
                np.split(right_indices, boundaries)[1:],
            ):
                if stop[left[0]] != unit_end:
                    unit_start = np.searchsorted(stop, stop[left[0]])
                    unit_end = stop[left[0]]
                    bitmaps = _build_shared_token_bitmaps(
                        tokens, offsets[unit_start : unit_end + 1]
                    )
                    local_roots = np.arange(unit_end - unit_start)
                self._confirm(
                    bitmaps,
                    size[unit_start:unit_end],
                    local_roots,
                    left - unit_start,
                    right - unit_start,
                )
                roots[unit_start:unit_end] = local_roots + unit_start
        classes = table["class"].to_numpy()
        linked_idx = np.flatnonzero(roots != np.arange(len(table)))
        return pa.table(
            {"class": classes[linked_idx], "linked_to": classes[roots[linked_idx]]}
        )

    def _confirm(
        self,
        bitmaps: np.ndarray,
        size: np.ndarray,
        roots: np.ndarray,
        left_indices: np.ndarray,
        right_indices: np.ndarray,
    ) -> None:
        """Union the pairs that meet the threshold, skipping those already in the same component."""
        batch_size = _WORDS_PER_BATCH // bitmaps.shape[1] + 1
        for offset in range(0, len(left_indices), batch_size):
            left = left_indices[offset : offset + batch_size]
            right = right_indices[offset : offset + batch_size]
            is_disconnected = roots[left] != roots[right]
            left = left[is_disconnected]
            right = right[is_disconnected]
            overlap = np.bitwise_count(bitmaps[left] & bitmaps[right]).sum(
                axis=1, dtype=np.int64
            )
            is_match = self.reaches(overlap, size[left] + size[right])
            union_components(roots, left[is_match], right[is_match])
