"""Range filters that cover a batch's string keys and can be pushed down to Parquet page statistics.

Transaction IDs are prefixed by date and voucher codes by campaign, so a batch's keys cluster into a few ranges.
In files sorted by key, pages outside those ranges can be skipped.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# With more ranges than this, the filter's generated code would be too long for the JVM to compile.
MAX_RANGES = 32
_PREFIX_LENGTHS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 16, 24)
_MAX_PREFIXES = 4096
_GAP_BYTES = 32


class KeyRange(NamedTuple):
    """An inclusive key range. Bounds are bytes to match the sort order of Spark and Parquet."""

    low: bytes
    high: bytes


def _key_to_int(key: bytes) -> int:
    return int.from_bytes(key[:_GAP_BYTES].ljust(_GAP_BYTES, b"\0"))


def merge_ranges(ranges: Sequence[KeyRange], most: int) -> list[KeyRange]:
    """Merge `ranges` into at most `most` sorted, disjoint ranges, preserving the widest gaps."""
    merged: list[KeyRange] = []
    for key_range in sorted(ranges):
        if merged and key_range.low <= merged[-1].high:
            merged[-1] = KeyRange(merged[-1].low, max(merged[-1].high, key_range.high))
        else:
            merged.append(key_range)
    if len(merged) <= most:
        return merged
    gaps_by_width = sorted(
        range(1, len(merged)),
        key=lambda i: _key_to_int(merged[i - 1].high) - _key_to_int(merged[i].low),
    )
    split_points = [0, *sorted(gaps_by_width[: most - 1]), len(merged)]
    return [
        KeyRange(merged[start].low, merged[stop - 1].high)
        for start, stop in pairwise(split_points)
    ]


def compute_covering_ranges(
    df: DataFrame, key: str, most: int = MAX_RANGES
) -> list[KeyRange]:
    """Compute at most `most` ranges that cover every non-null `key` in `df`, without shuffling input rows.

    The first pass finds the longest prefix with at most a few thousand distinct values. The second finds the min
    and max key per prefix. Randomly distributed keys therefore yield ranges that cover almost the whole key space.
    """
    keys_df = df.select(key).dropna()
    prefixes = [F.substring(key, 1, length) for length in _PREFIX_LENGTHS]
    counts = keys_df.agg(*map(F.approx_count_distinct, prefixes)).first()
    candidates = [
        F.lit(""),
        *[
            prefix
            for prefix, count in zip(prefixes, counts, strict=True)
            if count <= _MAX_PREFIXES
        ],
    ]
    bounds_df = keys_df.groupBy(candidates[-1]).agg(
        F.min(key).cast("binary"), F.max(key).cast("binary")
    )
    return merge_ranges(
        [KeyRange(bytes(low), bytes(high)) for _, low, high in bounds_df.collect()],
        most,
    )


def in_ranges(key: str, ranges: Sequence[KeyRange]) -> Column:
    """Build a predicate that uses binary search to test whether `key` is within the ascending `ranges`.

    If any bound is not valid UTF-8, all keys match, because the bound would be altered when pushed down to Parquet.
    """

    def exclude_gaps(gaps: Sequence[tuple[str, str]]) -> Column:
        if not gaps:
            return F.lit(True)
        mid = len(gaps) // 2
        is_below = F.col(key) <= gaps[mid][0]
        is_above = F.col(key) >= gaps[mid][1]
        return (is_below & exclude_gaps(gaps[:mid])) | (
            is_above & exclude_gaps(gaps[mid + 1 :])
        )

    try:
        bounds = [bound.decode() for key_range in ranges for bound in key_range]
    except UnicodeDecodeError:
        return F.lit(True)
    if not bounds:
        return F.lit(False)
    return F.col(key).between(bounds[0], bounds[-1]) & exclude_gaps(
        list(zip(bounds[1::2], bounds[2::2]))
    )
