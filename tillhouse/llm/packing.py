"""Best-fit-decreasing bin packing of pieces into sequences, with certificates that bound the optimality gap.

Pieces are hashed into partitions of bounded size. Each partition is packed and compared with a lower bound from dual
feasible functions (Fekete and Schepers, 2001). A partition that meets its bound is final. The others keep their
full sequences and reshuffle the rest for repacking. A new packing is accepted only if it uses fewer bins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.llm.batches import lengths_to_offsets, mark_run_starts
from tillhouse.llm.columns import attach, unused
from tillhouse.operators.frames import union_by_name
from tillhouse.sources.scratch import materialize

_PLACEMENT_SCHEMA = "key bigint, length bigint, sequence_id bigint, offset bigint, fill bigint, part int, bins bigint, bound bigint"
_NUM_STEP_FUNCTIONS = 20
_MAX_CUTOFFS = 1024


@dataclass(frozen=True)
class PackingResult:
    """The placed `pieces`, and `certificates` with the `bins` used and their lower `bound` per `round` and `part`."""

    pieces: DataFrame
    certificates: DataFrame


def compute_bin_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack `lengths`.

    A dual feasible function maps lengths so that any set that fit in a bin still fits, so the mapped total bounds
    the bin count. Here, lengths within a cutoff of 0 or `capacity` are rounded to those values, then passed through
    either the identity or a step function that rounds down to multiples of 1/k.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    cutoffs = np.concatenate(
        [[0], sizes[sizes * 2 <= capacity][-_MAX_CUTOFFS:], [capacity // 2]]
    )
    low = np.searchsorted(sizes, cutoffs)
    high = np.searchsorted(sizes, capacity - cutoffs, side="right")
    full_bins = counts.sum() - lengths_to_offsets(counts)[high]
    best_bound = 0
    for k in range(_NUM_STEP_FUNCTIONS + 1):
        # Mapped lengths are integer multiples of 1 / unit.
        unit = capacity * max(k, 1)
        steps, remainders = np.divmod(sizes * (k + 1), capacity)
        mapped = np.where(remainders, steps * capacity, sizes * k) if k else sizes
        prefix_sums = lengths_to_offsets(mapped * counts)
        best_bound = max(
            best_bound,
            int((full_bins - (prefix_sums[low] - prefix_sums[high]) // unit).max()),
        )
    return best_bound


def pack_best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each length, in input order, to the fullest bin it fits in or to a new bin, and return the bin ids."""
    bins_by_free_space: dict[int, list[int]] = {}
    # Bit r of the mask is set while some bin has exactly r units of free space.
    free_space_mask, n_bins, assignments = 0, 0, []
    for length in lengths.tolist():
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins_by_free_space.setdefault(free_space - length, []).append(bin_id)
        free_space_mask |= 1 << (free_space - length)
        assignments.append(bin_id)
    return np.array(assignments, np.int64)


def _pack_partition(partition: pa.Table, capacity: int) -> pa.Table:
    """Pack one partition, using the key of each sequence's first piece as its `sequence_id`."""
    partition = partition.sort_by([("length", "descending"), ("key", "ascending")])
    keys = partition["key"].to_numpy()
    lengths = partition["length"].to_numpy()
    bins = pack_best_fit(lengths, capacity)
    if "sequence_id" in partition.column_names:
        _, previous_bins = np.unique(
            partition["sequence_id"].to_numpy(), return_inverse=True
        )
        bins = min(previous_bins, bins, key=np.max)
    order = np.argsort(bins, kind="stable")
    keys = keys[order]
    lengths = lengths[order]
    bins = bins[order]
    bin_starts = np.flatnonzero(mark_run_starts(bins))
    offsets = lengths_to_offsets(lengths)
    placements = {
        "key": keys,
        "length": lengths,
        "sequence_id": keys[bin_starts][bins],
        "offset": offsets[:-1] - offsets[bin_starts][bins],
        "fill": np.add.reduceat(lengths, bin_starts)[bins],
        "part": partition["part"],
        "bins": np.full(len(keys), len(bin_starts)),
        "bound": np.full(len(keys), compute_bin_lower_bound(lengths, capacity)),
    }
    return pa.table(placements)


def _materialize_with_counts(
    df: DataFrame, **conditions: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize `df` and count the rows matching each condition in the same pass."""
    metrics = Observation()
    result = materialize(
        df.observe(
            metrics,
            *[F.count_if(cond).alias(name) for name, cond in conditions.items()],
        )
    )
    return result, {name: metrics.get.get(name, 0) for name in conditions}


def pack(
    pieces: DataFrame,
    capacity: int = 2048,
    *,
    part_pieces: int = 50_000,
    exchanges: int = 3,
) -> PackingResult:
    """Pack pieces by `length` into sequences of at most `capacity`, assigning each a `sequence_id` and `offset`.

    Each task packs about `part_pieces` lengths and never receives the other columns. Repacking runs up to `exchanges`
    times, for as long as several partitions miss their bound and the previous round reduced the sequence count.

    Duplicate pieces are placed individually. Pieces with a null, zero or negative length are left unassigned, a
    length above `capacity` raises ValueError, and empty input returns no rows.
    """
    (key_col,) = unused(pieces, "key")
    length = F.col("length")
    # Materialize once so that the generated keys are stable across later stages and retries.
    keyed, counts = _materialize_with_counts(
        pieces.withColumn(key_col, F.monotonically_increasing_id()),
        too_long=length > capacity,
        loose=length.between(1, capacity - 1),
    )
    if counts["too_long"]:
        raise ValueError(f"{counts['too_long']} pieces are longer than {capacity}")
    items = keyed.select(
        F.col(key_col).alias("key"), length.cast("bigint").alias("length")
    )
    finalized = [
        items.filter(length == capacity).select(
            "key", F.col("key").alias("sequence_id"), F.lit(0).alias("offset")
        )
    ]
    pending = items.filter(length.between(1, capacity - 1))
    shuffle_key = "key"
    certificates = []

    needs_repack = (F.col("bins") > F.col("bound")) & (F.col("fill") < capacity)
    is_sequence_start = F.col("offset") == 0
    for round_no in range(exchanges + 1):
        n_parts = max(1, -(-counts["loose"] // part_pieces))
        prev_n_sequences = counts.get("loose_sequences")
        partitioned = pending.withColumn(
            "part",
            F.pmod(F.xxhash64(F.lit(round_no), shuffle_key), F.lit(n_parts)).cast(
                "int"
            ),
        )
        packed = partitioned.groupBy("part").applyInArrow(
            lambda part: _pack_partition(part, capacity), _PLACEMENT_SCHEMA
        )
        placed, counts = _materialize_with_counts(
            packed,
            loose=needs_repack,
            sequences=is_sequence_start,
            loose_sequences=needs_repack & is_sequence_start,
        )
        certificates.append(
            placed.select(
                F.lit(round_no).alias("round"), "part", "bins", "bound"
            ).distinct()
        )
        if (
            not counts["loose"]
            or n_parts == 1
            or counts["sequences"] == prev_n_sequences
            or round_no == exchanges
        ):
            finalized.append(placed)
            break
        finalized.append(placed.filter(~needs_repack))
        pending = placed.filter(needs_repack).select("key", "length", "sequence_id")
        shuffle_key = "sequence_id"

    placements = union_by_name(finalized).select("key", "sequence_id", "offset")
    return PackingResult(
        attach(keyed, F.col(key_col), placements).drop(key_col),
        union_by_name(certificates),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate the packed `ids` of each `sequence_id` into one binary value, with its `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = (
        pieces.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            F.col("pieces.ids"), F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
