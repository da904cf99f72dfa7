"""Signature trees and dual-tree traversal for the token sets within one task.

A leaf is one set's bitmap. An internal node holds the OR and the AND of its leaves' bitmaps and the range of their
sizes. For two nodes, the intersection of the ORs gives an upper bound on every overlap, used to prune the pair. The
intersection of the ANDs gives a lower bound, used to accept the pair without visiting its leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tillhouse.llm.batches import lengths_to_offsets, union_components

_FAN_OUT = 4
# Number of bitmap words per batch of node comparisons, sized to fit in the CPU cache.
_WORDS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class TreeLevel:
    """The nodes at one height of the tree. Node i covers the leaves from `starts[i]` up to `starts[i + 1]`."""

    in_any: np.ndarray
    in_all: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.smallest)

    def parents(self) -> TreeLevel:
        first_children = np.arange(0, len(self), _FAN_OUT)
        return TreeLevel(
            np.bitwise_or.reduceat(self.in_any, first_children),
            np.bitwise_and.reduceat(self.in_all, first_children),
            np.minimum.reduceat(self.smallest, first_children),
            np.maximum.reduceat(self.largest, first_children),
            np.append(self.starts[first_children], self.starts[-1]),
        )


def _shared_bits(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count(one & other).sum(axis=1, dtype=np.int64)


def _traverse(
    left: TreeLevel, right: TreeLevel, threshold: Fraction
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield leaf ranges (left start, left stop, right start, right stop) where every left set matches every right set.

    If `left` is `right`, each pair of ranges is yielded in one order only, and a range may be paired with itself.
    """
    is_self_join = left is right
    levels = [(left, right)]
    while max(map(len, levels[-1])) > 1:
        left_children, right_children = levels[-1]
        left_parents = left_children.parents()
        levels.append(
            (left_parents, left_parents if is_self_join else right_children.parents())
        )

    def meets_threshold(overlap: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return (
            overlap * (threshold.numerator + threshold.denominator)
            >= sizes * threshold.numerator
        )

    batch_size = max(1, _WORDS_PER_BATCH // left.in_any.shape[1])
    row, col = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        height, i, j = stack.pop()
        a, b = levels[height]
        max_overlap = np.minimum(
            _shared_bits(a.in_any[i], b.in_any[j]),
            np.minimum(a.largest[i], b.largest[j]),
        )
        may_match = meets_threshold(max_overlap, a.smallest[i] + b.smallest[j])
        i, j = i[may_match], j[may_match]
        if height == 0:
            yield a.starts[i], a.starts[i + 1], b.starts[j], b.starts[j + 1]
            continue
        all_match = meets_threshold(
            _shared_bits(a.in_all[i], b.in_all[j]), a.largest[i] + b.largest[j]
        )
        if all_match.any():
            yield a.starts[i[all_match]], a.starts[i[all_match] + 1], b.starts[
                j[all_match]
            ], b.starts[j[all_match] + 1]
        i, j = (i[~all_match, None] * _FAN_OUT + row).ravel(), (
            j[~all_match, None] * _FAN_OUT + col
        ).ravel()
        a, b = levels[height - 1]
        is_valid = (i < len(a)) & (j < len(b)) & ((i <= j) | (not is_self_join))
        i, j = i[is_valid], j[is_valid]
        stack += [
            (height - 1, i[start : start + batch_size], j[start : start + batch_size])
            for start in range(0, len(i), batch_size)
        ]


def cluster_similar_sets(
    tokens: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    weights: np.ndarray,
    right_mask: np.ndarray | None,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each set, the representative of its connected component and the total weight of its matches.

    Set i has `sizes[i]` tokens, of which `tokens[offsets[i]:offsets[i + 1]]` may also occur in other sets. Two sets match
    if their Jaccard similarity is at least `threshold`. With `right_mask`, only sets on opposite sides are compared.
    """
    num_sets = len(sizes)
    components = np.arange(num_sets)
    match_weights = np.zeros(num_sets, np.int64)
    set_ids = np.repeat(components, np.diff(offsets))
    is_right = np.zeros(num_sets, bool) if right_mask is None else right_mask

    # Assign bits only to tokens that can contribute to an overlap here. One bit per token keeps both bounds exact.
    _, token_codes, token_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    right_counts = np.bincount(
        token_codes[is_right[set_ids]], minlength=len(token_counts)
    )
    is_shared = (
        token_counts > 1
        if right_mask is None
        else (right_counts > 0) & (right_counts < token_counts)
    )
    set_ids = set_ids[is_shared[token_codes]]
    bit_indices = (np.cumsum(is_shared) - 1)[token_codes[is_shared[token_codes]]]
    candidates = np.flatnonzero(
        np.bincount(set_ids, minlength=num_sets) * threshold.denominator
        >= sizes * threshold.numerator
    )
    num_left = int((~is_right[candidates]).sum())
    if len(candidates) < 2 or (
        right_mask is not None and num_left in (0, len(candidates))
    ):
        return components, match_weights
    bitmaps = np.zeros((num_sets, -(-int(is_shared.sum()) // 64)), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (set_ids, bit_indices >> 6),
        np.uint64(1) << (bit_indices & 63).astype(np.uint64),
    )

    # Bits are in hash order, so a set's lowest bit is a MinHash. Sorting by it groups similar sets under one node.
    min_hashes = np.full(num_sets, len(token_counts))
    np.minimum.at(min_hashes, set_ids, bit_indices)
    order = candidates[
        np.lexsort((sizes[candidates], min_hashes[candidates], is_right[candidates]))
    ]

    def build_leaves(start: int, stop: int) -> TreeLevel:
        leaf_bitmaps = bitmaps[order[start:stop]]
        leaf_sizes = sizes[order[start:stop]]
        return TreeLevel(
            leaf_bitmaps,
            leaf_bitmaps,
            leaf_sizes,
            leaf_sizes,
            np.arange(start, stop + 1),
        )

    left = build_leaves(0, num_left)
    right = left if right_mask is None else build_leaves(num_left, len(order))
    weight_prefix_sums = lengths_to_offsets(weights[order])
    roots = np.arange(len(order))
    # Use difference arrays over the leaves so that a range update only touches its two endpoints.
    weight_diff, self_match_diff, adjacency_diff = np.zeros(
        (3, len(order) + 1), np.int64
    )
    for left_start, left_stop, right_start, right_stop in _traverse(
        left, right, threshold
    ):
        is_off_diagonal = left_start != right_start
        for range_start, range_stop, added_weight in (
            (
                left_start,
                left_stop,
                weight_prefix_sums[right_stop] - weight_prefix_sums[right_start],
            ),
            (
                right_start,
                right_stop,
                (weight_prefix_sums[left_stop] - weight_prefix_sums[left_start])
                * is_off_diagonal,
            ),
        ):
            np.add.at(weight_diff, range_start, added_weight)
            np.add.at(weight_diff, range_stop, -added_weight)
            np.add.at(adjacency_diff, range_start + 1, 1)
            np.add.at(adjacency_diff, range_stop, -1)
        np.add.at(self_match_diff, left_start[~is_off_diagonal], 1)
        np.add.at(self_match_diff, left_stop[~is_off_diagonal], -1)
        union_components(roots, left_start, right_start)
    linked_to_previous = np.flatnonzero(np.cumsum(adjacency_diff)[:-1])
    union_components(roots, linked_to_previous, linked_to_previous - 1)
    components[order] = order[roots]
    match_weights[order] = (
        np.cumsum(weight_diff)[:-1] - np.cumsum(self_match_diff)[:-1] * weights[order]
    )
    return components, match_weights
