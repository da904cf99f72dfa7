"""Build the trie nodes for one sorted range of conversations from padded matrices of turn ids.

Once the conversations are sorted, a node is a run of consecutive conversations at one depth. A run starts wherever a
conversation differs from the previous one at that depth or earlier. Every node statistic is then a sum or a minimum
over its run, of values that depend only on a conversation and its predecessor. The partial aggregates of a node that
spans several shards can therefore be merged, provided each shard also sees the last conversation of the previous shard.

To avoid padding every conversation to the length of the longest, depths are processed in bands of doubling width, and a
band's matrix holds only the conversations that reach it. A very long conversation arrives as several segments, each a
separate input row whose first matrix entry is its `stem`, which identifies the preceding prefix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import lengths_to_offsets, from_binary_array

TURN_ID_BYTES = 16
PARTIAL_NODES_SCHEMA = (
    "shard bigint, depth bigint, conv_id bigint, seam binary, parent_conv_id bigint, parent_seam binary, "
    "n_convs bigint, n_children bigint, n_forks bigint, saved_tokens bigint, ending array<bigint>"
)
SEGMENT_SUMS_SCHEMA = "conv_id bigint, base bigint, saved bigint, forks bigint"

_INITIAL_BAND_WIDTH = 8
_MAX_BAND_WIDTH = 1024
_NO_BOUNDARY = -1


@dataclass(frozen=True)
class _Band:
    """A depth range of the sorted conversations in `rows`. Matrices have a row per depth and a column per conversation.

    The last matrix row belongs to the next band and is included only to identify the children of the previous depth.
    """

    depth: int
    rows: np.ndarray
    tokens: np.ndarray
    present: np.ndarray
    changed: np.ndarray

    def per_run(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce `values`, given per cell or per conversation, over each run at each of the band's own depths."""
        run_starts = self.changed[:-1]
        return ufunc.reduceat(
            np.broadcast_to(values, run_starts.shape).astype(np.int64).ravel(),
            np.flatnonzero(run_starts),
        )

    def run_numbers(self) -> np.ndarray:
        run_starts = self.changed[:-1]
        return (np.cumsum(run_starts) - 1).reshape(run_starts.shape)


def _iter_bands(shard: pa.Table) -> Iterator[_Band]:
    """Yield the depth bands. Turn ids are positive and 0 is padding. The `borrowed` row sorts first among equal prefixes."""
    digests, offsets = from_binary_array(shard["path"], f"S{TURN_ID_BYTES}")
    turn_ids = np.append(0, np.unique(digests, return_inverse=True)[1] + 1)
    tokens = np.append(0, shard["tokens"].combine_chunks().flatten().to_numpy())
    tiebreak_ranks = np.argsort(
        np.lexsort([shard["conv_id"].to_numpy(), ~shard["borrowed"].to_numpy()])
    )
    rows = np.arange(len(tiebreak_ranks))
    depth = 0
    width = _INITIAL_BAND_WIDTH
    prefix_ranks = (
        pc.rank(shard["stem"].combine_chunks(), tiebreaker="dense")
        .to_numpy()
        .astype(np.int64)
    )
    while len(rows):
        depths = np.arange(depth, depth + width + 1)[:, None]
        starts = offsets[rows]
        turn_indices = np.where(
            (depths > 0) & (starts + depths <= offsets[rows + 1]), starts + depths, 0
        )
        matrix = turn_ids[turn_indices]
        # The first matrix row encodes the entire prefix up to this depth.
        matrix[0] = prefix_ranks
        order = np.lexsort([tiebreak_ranks[rows], *matrix[::-1]])
        rows, matrix = rows[order], matrix[:, order]
        changed = np.ones(matrix.shape, bool)
        changed[:, 1:] = np.logical_or.accumulate(
            matrix[:, 1:] != matrix[:, :-1], axis=0
        )
        yield _Band(depth, rows, tokens[turn_indices[:, order]], matrix > 0, changed)
        reaches_next_band = matrix[-1] > 0
        rows = rows[reaches_next_band]
        prefix_ranks = np.cumsum(changed[-1])[reaches_next_band]
        depth = depth + width
        width = min(2 * width, _MAX_BAND_WIDTH)


def _prefix_digests(stem: bytes, path: bytes) -> Iterator[bytes]:
    """Yield a shard-independent digest for each node along `path`, starting at `stem`."""
    hasher = hashlib.blake2b(key=stem, digest_size=TURN_ID_BYTES)
    for offset in range(0, len(path) + 1, TURN_ID_BYTES):
        yield hasher.digest()
        hasher.update(path[offset : offset + TURN_ID_BYTES])


def _reverse_cumsum(
    cells: np.ndarray, carry: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return each conversation's suffix sums over depth, updating `carry` in place to pass totals between bands."""
    sums = np.cumsum(cells[::-1], axis=0)[::-1] + carry[rows]
    carry[rows] = sums[0]
    return sums


def _subtree_sums(
    bands: list[_Band], is_owned: np.ndarray, carry: np.ndarray
) -> list[dict[str, np.ndarray]]:
    """Compute the additive node statistics per band and run. A fork is any child other than its parent's first.

    `carry` holds each conversation's saved tokens and forks beyond these bands. Those within them are added in place.
    """
    saved_tokens, forks = carry
    sums = []
    for band in reversed(bands):
        starts_node = band.present & band.changed
        shares_node = band.present & ~band.changed
        follows_sibling = shares_node[:-1] & np.roll(band.present[1:], 1, axis=1)
        metrics = {
            "n_convs": is_owned[band.rows],
            "n_children": starts_node[1:] & is_owned[band.rows],
            "n_forks": _reverse_cumsum(
                starts_node[1:] & follows_sibling, forks, band.rows
            ),
            "saved_tokens": _reverse_cumsum(
                (band.tokens * shares_node)[:-1], saved_tokens, band.rows
            ),
        }
        sums.append(
            {name: band.per_run(np.add, values) for name, values in metrics.items()}
        )
    return sums[::-1]


def leg_sums(shard: pa.Table) -> pa.Table:
    """Return each segment's contribution to the subtree totals of its ancestors, as `SEGMENT_SUMS_SCHEMA` rows."""
    is_owned = ~shard["borrowed"].to_numpy()
    sums = np.zeros((2, len(shard)), np.int64)
    _subtree_sums(list(_iter_bands(shard)), is_owned, sums)
    return pa.table(
        [shard["conv_id"], shard["base"], *sums], ["conv_id", "base", "saved", "forks"]
    ).filter(is_owned)


def node_parts(shard: pa.Table) -> pa.Table:
    """Build `PARTIAL_NODES_SCHEMA` rows from segments. Nodes that may span shards have a boundary digest in `seam`.

    Each segment also has its `shard`, and the totals of its conversation's later segments in `saved` and `forks` (null for
    the last segment). The `borrowed` segment is copied from the previous shard and is not counted. The `lent` segment
    is this shard's last and is copied to the next. A segment's root node is emitted without a parent.
    """
    conv_ids = shard["conv_id"].to_numpy()
    is_owned = ~shard["borrowed"].to_numpy()
    base_depths = shard["base"].to_numpy()
    lengths = pc.list_value_length(shard["tokens"]).to_numpy()
    is_last = shard["saved"].is_null().to_numpy()
    carry = np.stack(
        [shard[name].fill_null(0).to_numpy() * is_owned for name in ("saved", "forks")]
    )
    bands = list(_iter_bands(shard))

    boundary_rows = np.flatnonzero(~is_owned | shard["lent"].to_numpy())
    boundary_segments = shard.select(["stem", "path"]).take(boundary_rows).to_pylist()
    boundary_digests = pa.array(
        [
            digest
            for segment in boundary_segments
            for digest in _prefix_digests(**segment)
        ],
        pa.binary(),
    )
    root_digest_offsets = np.full(len(conv_ids), _NO_BOUNDARY)
    root_digest_offsets[boundary_rows] = lengths_to_offsets(lengths[boundary_rows] + 1)[
        :-1
    ]

    def get_boundary_digests(root_offsets: np.ndarray, depths: np.ndarray) -> pa.Array:
        return boundary_digests.take(
            pa.array(root_offsets + depths, mask=root_offsets == _NO_BOUNDARY)
        )

    # A run is keyed by its smallest conversation id and its boundary segment. `prev_keys` has both for the previous band.
    owned_ids = np.where(is_owned, conv_ids, np.iinfo(np.int64).max)
    prev_keys = np.full((2, len(conv_ids)), _NO_BOUNDARY)
    partial_nodes = []
    for band, sums in zip(bands, _subtree_sums(bands, is_owned, carry), strict=True):
        rows, run_ids, (depth_offsets, run_starts) = (
            band.rows,
            band.run_numbers(),
            np.nonzero(band.changed[:-1]),
        )
        boundary_offsets = np.where(
            band.present[:-1], root_digest_offsets[rows], _NO_BOUNDARY
        )
        node_keys = np.stack(
            [
                band.per_run(np.minimum, owned_ids[rows]),
                band.per_run(np.maximum, boundary_offsets),
            ]
        )
        parent_keys = np.where(
            depth_offsets > 0,
            node_keys[:, run_ids[depth_offsets - 1, run_starts]],
            prev_keys[:, rows[run_starts]],
        )
        prev_keys[:, rows] = node_keys[:, run_ids[-1]]

        depths = band.depth + depth_offsets
        end_cells = np.nonzero(
            (is_owned & is_last)[rows]
            & (lengths[rows] == band.depth + np.arange(len(run_ids))[:, None])
        )
        end_offsets = lengths_to_offsets(
            np.bincount(run_ids[end_cells], minlength=len(depth_offsets))
        ).astype(np.int32)
        columns = {
            "shard": np.full(len(depth_offsets), shard["shard"][0].as_py()),
            "depth": base_depths[rows[run_starts]] + depths,
            "conv_id": node_keys[0],
            "seam": get_boundary_digests(node_keys[1], depths),
            "parent_conv_id": pa.array(parent_keys[0], mask=depths == 0),
            "parent_seam": get_boundary_digests(parent_keys[1], depths - 1),
            **sums,
            "ending": pa.ListArray.from_arrays(
                end_offsets, conv_ids[rows[end_cells[1]]]
            ),
        }
        partial_nodes.append(
            pa.table(columns).filter(
                band.present[depth_offsets, run_starts] & (sums["n_convs"] > 0)
            )
        )
    return pa.concat_tables(partial_nodes)
