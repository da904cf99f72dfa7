"""A split-block Bloom filter stored as a table, so that it scales to any number of keys.

Each key hashes to one row, a block of eight 64-bit words, and sets one bit in each word. At 40 keys per block
this uses under two bytes per key, with a false positive rate of about 0.3%. Blocks are merged with bitwise OR.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.skew import estimate_size_bytes
from tillhouse.schema import Table
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import WriteTransaction, Snapshot

# Session config: history up to this many bytes is too small to justify an index or counting batch keys for a filter.
BLOOM_THRESHOLD_CONF = "spark.tillhouse.screenAboveBytes"
_DEFAULT_BLOOM_THRESHOLD_BYTES = 256 * 1024 * 1024
# A Bloom filter for this many keys takes 180 MB, the largest size we broadcast.
_MOST_BROADCAST_KEYS = 100_000_000
# A Bloom filter needs two extra passes over the batch, which only pays off if history is several times larger.
_LEAST_HISTORY_BYTES_PER_KEY = 100
# Below this history size, a direct join is cheaper than the two jobs that build a Bloom filter.
_MIN_PREFILTER_BYTES = 1024 * 1024

_KEYS_PER_BLOCK = 40
# Each word uses six bits of the key's `_choice` hash as its bit position.
_BIT_MASKS = {
    f"word{i}": f"shiftleft(1L, INT(shiftright(_choice, {6 * i}) & 63))"
    for i in range(8)
}


def _hashes(keys: Sequence[str], blocks: int) -> list[Column]:
    return [
        F.pmod(F.xxhash64(*keys), F.lit(blocks)).alias("_block"),
        F.xxhash64(F.lit(1), *keys).alias("_choice"),
    ]


def _build_filter_blocks(
    rows: DataFrame, keys: Sequence[str], blocks: int
) -> DataFrame:
    # Keys within a task rarely share a block, so shuffling their hashes is cheaper than shuffling partial blocks.
    hashes = rows.select(*_hashes(keys, blocks)).repartition("_block")
    return hashes.groupBy("_block").agg(
        *[F.expr(f"bit_or({mask}) AS {word}") for word, mask in _BIT_MASKS.items()]
    )


def _all_bits_set() -> Column:
    return F.expr(
        " AND ".join(f"({word} & {mask}) != 0" for word, mask in _BIT_MASKS.items())
    )


def _bloom_filter_table(table: Table) -> Table:
    return Table.plain(
        f"{table.name}_key_screen",
        _block="bigint",
        **dict.fromkeys(_BIT_MASKS, "bigint"),
    )


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter over key columns, with no false negatives. Input DataFrames should have few rows per key."""

    words: DataFrame
    keys: tuple[str, ...]
    blocks: int

    @classmethod
    def build(
        cls, rows: DataFrame, keys: Sequence[str], capacity: int
    ) -> KeyBloomFilter:
        """Build a filter over `keys`. Exceeding `capacity` causes more false positives, but never false negatives."""
        blocks = capacity // _KEYS_PER_BLOCK + 1
        return cls(_build_filter_blocks(rows, keys, blocks), tuple(keys), blocks)

    @classmethod
    def load(cls, snapshot: Snapshot, table: Table) -> KeyBloomFilter:
        filter_table = _bloom_filter_table(table)
        return cls(
            snapshot.read(filter_table), (table.key,), snapshot.notes[filter_table.name]
        )

    def save(self, txn: WriteTransaction, table: Table) -> None:
        """Save the filter alongside the table whose primary keys it covers."""
        filter_table = _bloom_filter_table(table)
        txn.replace(filter_table, self.words)
        txn.notes[filter_table.name] = self.blocks

    def extended(self, rows: DataFrame) -> KeyBloomFilter:
        """Return a new filter with the keys of `rows` added, without rescanning the existing keys."""
        combined = union_by_name(
            [self.words, _build_filter_blocks(rows, self.keys, self.blocks)]
        )
        merged = combined.groupBy("_block").agg(
            *[F.bit_or(word).alias(word) for word in _BIT_MASKS]
        )
        return KeyBloomFilter(merged, self.keys, self.blocks)

    def flag(self, rows: DataFrame, name: str, *, broadcast: bool = False) -> DataFrame:
        """Add a boolean column `name` that is false only for keys that are definitely not in the filter."""
        words = F.broadcast(self.words) if broadcast else self.words
        probed = rows.select("*", *_hashes(self.keys, self.blocks)).join(
            words, "_block", "left"
        )
        return probed.select(
            *rows.columns, F.coalesce(_all_bits_set(), F.lit(False)).alias(name)
        )


def get_bloom_threshold_bytes(spark: SparkSession) -> int:
    return int(
        spark.conf.get(BLOOM_THRESHOLD_CONF, str(_DEFAULT_BLOOM_THRESHOLD_BYTES))
    )


def apply_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], count: int | None = None
) -> DataFrame:
    """Prefilter `rows` to keys that may be in `lookup`. Follow with an exact join to remove false positives.

    A broadcast Bloom filter is applied during the scan. If there are too many keys for one broadcast, they are split
    into hash buckets, with one pass per bucket. Fact tables avoid those passes by using their key index.
    `lookup` should be materialized unless `count`, its row count or an upper bound on it, is given.
    """
    count = lookup.count() if count is None else count
    passes = max(1, -(-count // _MOST_BROADCAST_KEYS))

    def filter_bucket(bucket: int) -> DataFrame:
        in_bucket = (
            F.pmod(F.xxhash64(F.lit(2), *keys), F.lit(passes)) == bucket
            if passes > 1
            else F.lit(True)
        )
        bloom = KeyBloomFilter.build(lookup.filter(in_bucket), keys, count // passes)
        candidates = (
            bloom.flag(rows.filter(in_bucket), "_suspect", broadcast=True)
            .filter("_suspect")
            .drop("_suspect")
        )
        # Materialize each pass to release its Bloom filter before the next one is built.
        return materialize(candidates) if passes > 1 else candidates

    return union_by_name(map(filter_bucket, range(passes)))


def sifted(
    history: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    batch_rows: int | None = None,
) -> DataFrame:
    """Prefilter `history` with a Bloom filter of the keys in `incoming`, if that is cheaper than shuffling it.

    Counting the batch's keys is only worthwhile when `history` exceeds the size threshold. A smaller history can
    still be prefiltered if the caller passes `batch_rows`, an upper bound on the batch's row count.
    """
    size = estimate_size_bytes(history)
    types = dict(history.dtypes)
    # Equal keys only produce the same hash if their types match.
    lookup = incoming.select(*[F.col(key).cast(types[key]) for key in keys])
    if size <= get_bloom_threshold_bytes(history.sparkSession):
        use_bloom = batch_rows is not None and size >= max(
            batch_rows * _LEAST_HISTORY_BYTES_PER_KEY, _MIN_PREFILTER_BYTES
        )
        return (
            apply_bloom_filter(history, lookup, keys, batch_rows)
            if use_bloom
            else history
        )
    lookup = materialize(lookup.distinct())
    return (
        history
        if size < lookup.count() * _LEAST_HISTORY_BYTES_PER_KEY
        else apply_bloom_filter(history, lookup, keys)
    )


def filter_by_keys(
    history: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the rows of `history` whose keys occur in `incoming`. Both should have few rows per key."""
    return sifted(history, incoming, keys).join(
        incoming.select(*keys), list(keys), "left_semi"
    )
