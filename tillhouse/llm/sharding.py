"""Uniformly shuffle rows into shards of exact sizes using a hypergeometric communication matrix.

Based on Gustedt, "Efficient sampling of random permutations" (2008): if the number of rows that each source block
sends to each target follows the multivariate hypergeometric distribution, then permuting before and after the exchange
makes every global row order equally likely. No step sorts more than one block or one part of a shard.

The matrix is sampled from coarse to fine. It starts as one cell, and tasks alternately split its rows and columns,
keeping only nonzero cells. It therefore stays distributed, and the block size is independent of the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.columns import column, unused
from tillhouse.sources.scratch import materialize, materialized

_FAN_OUT = 64
_AXES = ("block", "target")


def sample_multivariate_hypergeometric(
    rng: np.random.Generator, category_counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Return the count per category in a random sample of `sample_size` items, drawn without replacement.

    Items are independently added or removed until the sample has the right size. All items are treated alike, so the
    result is exactly hypergeometric, even beyond the one-billion-item limit of NumPy's own sampler.
    """
    sampled = np.zeros_like(category_counts)
    while deficit := sample_size - int(sampled.sum()):
        pool = category_counts - sampled if deficit > 0 else sampled
        sampled = sampled + np.sign(deficit) * rng.binomial(
            pool, abs(deficit) / pool.sum()
        )
    return sampled


def sample_contingency_rows(
    rng: np.random.Generator, row_sums: np.ndarray, column_sums: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the rows of a contingency table with the given margins, as induced by a uniformly random permutation."""
    remaining = column_sums.copy()
    for row_sum in row_sums:
        yield (row := sample_multivariate_hypergeometric(rng, remaining, int(row_sum)))
        remaining -= row


def _make_rng(seed: int, *place: int) -> np.random.Generator:
    """Create a separate generator for the draw identified by `place`, so task retries are deterministic."""
    return np.random.default_rng([seed % 2**64, len(place), *place])


def _refine_groups(
    cells: DataFrame, sizes: DataFrame, axis: int, level: int, seed: int
) -> DataFrame:
    """Split each group of blocks or targets into the groups of the next finer `level`."""
    split_axis = _AXES[axis]
    other_axis = _AXES[1 - axis]

    def split_group(key: tuple, coarse_cells: pa.Table, parts: pa.Table) -> pa.Table:
        coarse_cells = coarse_cells.sort_by(other_axis)
        parts = parts.sort_by("part")
        rng = _make_rng(seed, axis, level, key[0].as_py())
        matrix_rows = sample_contingency_rows(
            rng, parts["rows"].to_numpy(), coarse_cells["rows"].to_numpy()
        )
        tables = []
        for part, counts in zip(parts["part"], matrix_rows):
            nonzero = np.flatnonzero(counts)
            columns = {
                split_axis: pa.repeat(part, len(nonzero)),
                other_axis: coarse_cells[other_axis].take(nonzero),
                "rows": counts[nonzero],
            }
            tables.append(pa.table(columns))
        return pa.concat_tables(tables)

    subgroup_sizes = sizes.groupBy(
        F.expr(f"number div {_FAN_OUT**level}").alias("part")
    ).agg(F.sum("rows").alias("rows"))
    cogrouped = cells.groupBy(split_axis).cogroup(
        subgroup_sizes.withColumn(split_axis, F.expr(f"part div {_FAN_OUT}")).groupBy(
            split_axis
        )
    )
    return cogrouped.applyInArrow(
        split_group, "block bigint, target bigint, rows bigint"
    )


def communication_matrix(
    blocks: DataFrame, targets: DataFrame, total_rows: int, index_bound: int, seed: int
) -> DataFrame:
    """Sample the number of `rows` that each `block` sends to each `target`, omitting zero cells.

    Both inputs have a `number` below `index_bound` and a positive `rows` count. The counts in each sum to `total_rows`.
    """
    cells = blocks.sparkSession.range(min(total_rows, 1)).selectExpr(
        "id AS block", "id AS target", f"{total_rows}L AS rows"
    )
    num_levels = next(count for count in range(1, 64) if _FAN_OUT**count >= index_bound)
    for level in reversed(range(num_levels)):
        cells = _refine_groups(
            _refine_groups(cells, blocks, 0, level, seed), targets, 1, level, seed
        )
    return cells


def _assign_targets(cells: DataFrame, seed: int) -> DataFrame:
    """Return the `targets` of each block's rows in random order. This is the permutation before the exchange."""

    def permute_targets(key: tuple, block_cells: pa.Table) -> pa.Table:
        block = key[0].as_py()
        block_cells = block_cells.sort_by("target")
        targets = np.repeat(
            block_cells["target"].to_numpy(), block_cells["rows"].to_numpy()
        )
        return pa.table(
            {"block": [block], "targets": [_make_rng(seed, block).permutation(targets)]}
        )

    return cells.groupBy("block").applyInArrow(
        permute_targets, "block bigint, targets array<bigint>"
    )


def shuffle_into_shards(
    rows: DataFrame,
    num_shards: int,
    *,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
    block_rows: int = 4096,
) -> DataFrame:
    """Assign each row a random `shard` below `num_shards` and a consecutively numbered `slot` within it.

    Shard sizes differ by at most one row. The result depends only on the rows and `seed`, not on files, partitioning or
    retries. Rows are assigned to blocks by hashing the `key` columns, which should be nearly unique, and each block
    holds about `block_rows` rows regardless of input size. Rows with null or duplicate keys, including exact duplicates,
    are handled like any other, whatever their length. Empty input gives empty output, and with fewer rows than shards
    the last shards stay empty. Existing `shard` and `slot` columns are overwritten; other columns pass through.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    block_col, rank_col, route_col, target_col = unused(
        rows, "block", "rank", "route", "target"
    )
    total_rows = rows.count()
    num_blocks = max(1, -(-total_rows // block_rows))
    # Split each shard into consecutive parts so that a single task does not have to process a whole shard.
    parts_per_shard = -(-num_blocks // num_shards)

    def get_shard(part_col: str) -> Column:
        return F.expr(f"{part_col} div {parts_per_shard}")

    def get_part_start(part_col: str, offset: int = 0) -> Column:
        shard_size = F.lit(total_rows // num_shards) + (
            get_shard(part_col) < total_rows % num_shards
        ).cast("bigint")
        return F.call_function(
            "div",
            shard_size * (F.col(part_col) % parts_per_shard + offset),
            F.lit(parts_per_shard),
        )

    bucketed = rows.withColumn(
        block_col, F.pmod(F.xxhash64(F.lit(seed), *map(column, key)), F.lit(num_blocks))
    )
    part_sizes = rows.sparkSession.range(num_shards * parts_per_shard).select(
        "id", get_part_start("id", 1) - get_part_start("id")
    )
    with materialized(
        bucketed.groupBy(block_col).count().toDF("number", "rows")
    ) as block_sizes:
        nonempty_parts = part_sizes.toDF("number", "rows").filter("rows > 0")
        routes = materialize(
            _assign_targets(
                communication_matrix(
                    block_sizes,
                    nonempty_parts,
                    total_rows,
                    num_shards * parts_per_shard,
                    seed,
                ),
                seed,
            )
        )

    hashable_cols = [
        column(name)
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    content_hash = F.xxhash64(
        *[expr for col in hashable_cols for expr in (col.isNull(), col)]
    )
    ranked = bucketed.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(block_col).orderBy(content_hash)) - 1,
    )
    routed = ranked.join(
        routes.toDF(block_col, route_col).hint("merge"), block_col
    ).withColumn(target_col, F.get(route_col, rank_col))
    sort_key = F.xxhash64(F.lit(seed), target_col, block_col, rank_col)
    position = (
        F.row_number().over(
            Window.partitionBy(target_col).orderBy(sort_key, block_col, rank_col)
        )
        - 1
    )
    output_cols = {
        "shard": get_shard(target_col).cast("int"),
        "slot": get_part_start(target_col) + position,
    }
    return (
        routed.drop(route_col)
        .withColumns(output_cols)
        .drop(block_col, rank_col, target_col)
    )
