"""Split conversations of any length into rows of bounded size.

A *segment* is a run of consecutive turns in one conversation. It starts after `base` turns, and `stem` is the hash of
that prefix, so two segments start at the same trie node if and only if their prefix hashes are equal. Most
conversations are a single segment with an empty prefix hash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.ranking import with_cumulative_sums
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.scratch import materialize

MAX_SEGMENT_TURNS = 10_000
# A prefix hash uses 128 bits of SHA-256, split into four words of this many hexadecimal digits.
_WORD_DIGITS = 8
_PREFIX_HASH_WORDS = 4


def _split_by_length(
    turns: DataFrame, order_cols: Sequence[str], max_turns: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `turns` into conversations of at most `max_turns` and longer ones (None if there are none).

    Turns of longer conversations get a `depth`, computed with a range-partitioned running count.
    """
    long_conv_ids = materialize(
        turns.groupBy("conv_id")
        .count()
        .filter(F.col("count") > max_turns)
        .select("conv_id")
    )
    if long_conv_ids.isEmpty():
        return turns, None
    # The row id only breaks ties so that equal turns can span ranges. Materializing keeps it stable across task retries.
    with_row_ids = lookup_join(turns, long_conv_ids, "conv_id", "left_semi").withColumn(
        "row", F.monotonically_increasing_id()
    )
    long_turns = with_cumulative_sums(
        materialize(with_row_ids),
        ["conv_id"],
        list(map(F.col, [*order_cols, "row"])),
        depth=F.lit(1),
    )
    return lookup_join(turns, long_conv_ids, "conv_id", "left_anti"), long_turns.select(
        *turns.columns, "depth"
    )


def with_depths(
    turns: DataFrame,
    order_cols: Sequence[str],
    max_segment_turns: int = MAX_SEGMENT_TURNS,
) -> DataFrame:
    """Add a 1-based `depth` ordered by `order_cols` within each `conv_id`. Long conversations are spread across tasks."""
    short_turns, long_turns = _split_by_length(turns, order_cols, max_segment_turns)
    depth = (
        F.row_number()
        .over(Window.partitionBy("conv_id").orderBy(*order_cols))
        .cast("bigint")
    )
    return (
        short_turns.withColumn("depth", depth)
        if long_turns is None
        else union_by_name([short_turns.withColumn("depth", depth), long_turns])
    )


def _gathered(turns: DataFrame, segment_offset: Column) -> DataFrame:
    turn_struct = F.when(
        F.col("turn_id").isNotNull(), F.struct("turn", "turn_id", "tokens")
    )
    grouped = turns.groupBy("conv_id", segment_offset.cast("bigint").alias("base"))
    segments = grouped.agg(F.sort_array(F.collect_list(turn_struct)).alias("steps"))
    return segments.select(
        "conv_id",
        "base",
        F.unhex(F.array_join("steps.turn_id", "")).alias("path"),
        "steps.tokens",
    )


def _compute_prefix_hashes(segments: DataFrame) -> DataFrame:
    """Compute each segment's `stem`. Digests include their offset, so they can be XORed instead of chained sequentially."""
    digests = segments.select(
        "conv_id",
        "base",
        F.sha2(F.concat_ws(":", "base", F.hex("path")), 256).alias("digest"),
    )
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("base")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def compute_hash_word(index: int) -> Column:
        digest_word = F.conv(
            F.substring("digest", index * _WORD_DIGITS + 1, _WORD_DIGITS), 16, 10
        ).cast("bigint")
        return F.lpad(
            F.hex(F.bit_xor(digest_word).over(preceding_window)), _WORD_DIGITS, "0"
        )

    return digests.select(
        "conv_id",
        "base",
        F.unhex(
            F.concat_ws("", *map(compute_hash_word, range(_PREFIX_HASH_WORDS)))
        ).alias("stem"),
    )


def split_into_segments(
    turns: DataFrame, conv_ids: DataFrame | None, max_segment_turns: int
) -> DataFrame:
    """Return one row per segment with `conv_id`, `base`, `stem`, its turn ids as one binary `path`, and their `tokens`.

    `turns` has `conv_id`, `turn`, a hexadecimal `turn_id` and `tokens`. Each segment holds up to `max_segment_turns`
    turns. A conversation in `conv_ids` with no turns gets an empty segment. So does one that ends with a full segment,
    so that all members of a trie node share its prefix hash. Paths sort in the same order as their turns.
    """
    short_turns, long_turns = _split_by_length(
        turns, ["turn", "turn_id"], max_segment_turns - 1
    )
    first_segment_dfs = [short_turns.withColumn("depth", F.lit(1))]
    if conv_ids is not None:
        first_segment_dfs.append(conv_ids.withColumn("depth", F.lit(1)))
    if long_turns is None:
        return _gathered(union_by_name(first_segment_dfs), F.lit(0)).withColumn(
            "stem", F.lit(b"")
        )
    depth = F.col("depth")
    placeholders = long_turns.filter(depth % max_segment_turns == 0).select(
        "conv_id", (depth + 1).alias("depth")
    )
    segments = materialize(
        _gathered(
            union_by_name([*first_segment_dfs, long_turns, placeholders]),
            depth - 1 - (depth - 1) % max_segment_turns,
        )
    )
    segments_to_hash = segments.filter(
        (F.col("base") > 0) | (F.size("tokens") == max_segment_turns)
    )
    later_segments = segments.filter(F.col("base") > 0).join(
        _compute_prefix_hashes(segments_to_hash), ["conv_id", "base"]
    )
    return union_by_name(
        [
            segments.filter(F.col("base") == 0).withColumn("stem", F.lit(b"")),
            later_segments,
        ]
    )
