"""Hashed word shingle sets, and a lossless prefilter for sets with too many unique shingles to match another."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    to_binary_array,
    distinct,
    hashes,
    lengths_to_offsets,
    mark_run_starts,
    split_batches_by_bytes,
    split_words,
    from_binary_array,
)
from tillhouse.operators.skew import estimate_size_bytes
from tillhouse.sources.scratch import materialize, materialized

_KEY_DDL = "key struct<id: bigint, content: bigint>"
_BATCH_BYTES = 8 << 20
_INPUT_BYTES_PER_BUCKET = 4 << 20
_MAX_BUCKETS = 1 << 24
# Few shingles recur across batches, so one task can aggregate the results of many buckets.
_BUCKETS_PER_GROUP = 8
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The prefilter samples this multiple of the largest fraction of unique shingles that a matching set can have.
_SCREEN_MARGIN = 2
_NO_OWNER = -(2**63)


def _combine_hashes(hash_arrays: list[np.ndarray]) -> np.ndarray:
    """Combine the aligned `hash_arrays` element-wise into one hash per position."""
    combined = np.zeros_like(hash_arrays[0])
    for hash_array in hash_arrays:
        combined += hash_array
        combined *= _ODD_MULTIPLIER
        combined ^= combined >> np.uint64(29)
    return combined


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes, in a flat array with offsets.

    A text with fewer than `width` words forms a single shingle. A text without words has no shingles.
    """
    words = split_words(texts)
    word_hashes = hashes(words.vocabulary)[words.codes]
    window_hashes = _combine_hashes(
        [
            word_hashes[shift:][: max(0, len(word_hashes) - width + 1)]
            for shift in range(width)
        ]
    )
    shingle_sets = []
    for start, stop in zip(words.offsets, words.offsets[1:]):
        if stop - start >= width:
            shingle_sets.append(distinct(window_hashes[start : stop - width + 1]))
        else:
            shingle_sets.append(
                _combine_hashes(list(word_hashes[start:stop, None]))
                if stop > start
                else window_hashes[:0]
            )
    return np.concatenate([window_hashes[:0], *shingle_sets]), lengths_to_offsets(
        [len(shingles) for shingles in shingle_sets]
    )


def with_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Map `key` and `text` to `key`, the shingle set's `size` and `tokens`, and a `digest` shared by equal sets."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            tokens, offsets = build_shingle_sets(batch["text"], width)
            digests = [
                xxhash.xxh3_128_digest(tokens[start:stop])
                for start, stop in zip(offsets, offsets[1:])
            ]
            token_lists = pa.ListArray.from_arrays(
                offsets.astype(np.int32), tokens.view(np.int64)
            )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "size": np.diff(offsets),
                    "digest": digests,
                    "tokens": token_lists,
                }
            )

    return texts.mapInArrow(
        shingle_batches, f"{_KEY_DDL}, size bigint, digest binary, tokens array<bigint>"
    )


def _group_by_bucket(bucket_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort `bucket_ids` and the offsets of the buckets in that order."""
    order = np.argsort(bucket_ids, kind="stable")
    return order, np.append(
        np.flatnonzero(mark_run_starts(bucket_ids[order])), len(order)
    )


def _sample_shingles(
    batch: pa.RecordBatch, width: int, sample_fraction: float, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a row per text counting its batch-unique sampled shingles, and a row of packed shingles per bucket."""
    tokens, offsets = build_shingle_sets(batch["text"], width)
    sampled_indices = np.flatnonzero(
        tokens <= np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))
    )
    row_indices = np.searchsorted(offsets, sampled_indices, side="right") - 1
    tokens = tokens[sampled_indices]
    order = np.argsort(tokens)
    run_starts = mark_run_starts(tokens[order])
    is_first, is_unique = np.zeros((2, len(tokens)), bool)
    is_first[order], is_unique[order] = (
        run_starts,
        run_starts & np.append(run_starts[1:], True)[: len(run_starts)],
    )
    owners = np.where(
        is_unique,
        batch["key"].field("id").fill_null(_NO_OWNER).to_numpy()[row_indices],
        _NO_OWNER,
    )
    unique_counts = np.bincount(row_indices[is_unique], minlength=len(batch))

    # Emit each shingle once, truncated to 32 bits within its bucket. A collision can only make it look shared.
    tokens = tokens[is_first]
    owners = owners[is_first]
    bucket_ids = ((tokens >> np.uint64(32)) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order, bucket_offsets = _group_by_bucket(bucket_ids)
    summaries = {"key": batch["key"], "size": np.diff(offsets), "own": unique_counts}
    bucket_rows = {
        "bucket": bucket_ids[order][bucket_offsets[:-1]].astype(np.int32),
        "tokens": to_binary_array(tokens[order].astype(np.uint32), bucket_offsets),
        "owners": to_binary_array(owners[order], bucket_offsets),
    }
    yield from pa.concat_tables(
        [pa.table(summaries), pa.table(bucket_rows)], promote_options="default"
    ).to_batches()


def _count_cross_batch_matches(parcels: pa.Table, num_groups: int) -> pa.Table:
    """Count each id's batch-unique shingles that also occur in another batch. Return one packed row per id group."""
    _, token_codes, token_counts = np.unique(
        from_binary_array(parcels["tokens"], np.uint32)[0],
        return_inverse=True,
        return_counts=True,
    )
    owners = from_binary_array(parcels["owners"], np.int64)[0][
        token_counts[token_codes] > 1
    ]
    ids, match_counts = np.unique(owners[owners != _NO_OWNER], return_counts=True)
    group_ids = (_combine_hashes([ids.view(np.uint64)]) % np.uint64(num_groups)).astype(
        np.int32
    )
    order, offsets = _group_by_bucket(group_ids)
    return pa.table(
        {
            "group": group_ids[order][offsets[:-1]],
            "ids": to_binary_array(ids[order], offsets),
            "met": to_binary_array(match_counts[order], offsets),
        }
    )


def _sum_match_counts(parcels: pa.Table) -> pa.Table:
    ids, id_codes = np.unique(
        from_binary_array(parcels["ids"], np.int64)[0], return_inverse=True
    )
    return pa.table(
        {
            "id": ids,
            "met": np.bincount(
                id_codes, from_binary_array(parcels["met"], np.int64)[0]
            ).astype(np.int64),
        }
    )


def prefilter_candidates(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Map `key` and `text` to `key`, the shingle set's `size`, and a `suspect` flag for near-duplicate candidates.

    A matching set shares at least `threshold` of its shingles, so a set is safely ruled out if more than 1 - `threshold`
    of them occur in no other text. Sampling one fixed hash range is enough to prove this for most texts.
    """
    spark = texts.sparkSession
    sample_fraction = float(_SCREEN_MARGIN * (1 - threshold))
    buckets_by_size = (
        estimate_size_bytes(texts.select("text")) // _INPUT_BYTES_PER_BUCKET
    )
    num_buckets = min(
        max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), buckets_by_size),
        _MAX_BUCKETS,
    )

    def sample_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            yield from _sample_shingles(batch, width, sample_fraction, num_buckets)

    schema = (
        f"{_KEY_DDL}, size bigint, own bigint, bucket int, tokens binary, owners binary"
    )
    with materialized(texts.mapInArrow(sample_batches, schema)) as sampled:
        bucket_rows = sampled.filter(F.col("bucket").isNotNull()).select(
            "bucket", "tokens", "owners"
        )
        num_groups = num_buckets // _BUCKETS_PER_GROUP + 1
        match_schema = "group int, ids binary, met binary"
        match_counts = bucket_rows.groupBy("bucket").applyInArrow(
            lambda bucket: _count_cross_batch_matches(bucket, num_groups), match_schema
        )
        match_totals = match_counts.groupBy("group").applyInArrow(
            _sum_match_counts, "id bigint, met bigint"
        )
        summaries = sampled.filter(F.col("bucket").isNull()).join(
            match_totals, F.col("key.id") == F.col("id"), "left"
        )
        # Rows with the same id share one match total, which is conservative: it can only add candidates.
        unique_count = F.when(
            F.col("key.id") > _NO_OWNER, F.col("own") - F.coalesce("met", F.lit(0))
        ).otherwise(0)
        can_meet_threshold = (
            F.col("size") - unique_count
        ) * threshold.denominator >= F.col("size") * threshold.numerator
        return materialize(
            summaries.select(
                "key",
                "size",
                (can_meet_threshold & (F.col("size") > 0)).alias("suspect"),
            )
        )
