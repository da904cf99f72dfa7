"""Near-duplicate removal with MinHash LSH, using odd sketches to filter candidates before shuffling their shingle sets.

1. Compute each text's band keys and odd sketch in one pass. Collapse identical sets into one equivalence class.
2. Treat classes that share an LSH bucket as candidates. Each takes the best-connected class in its buckets as leader.
3. Compare each leader with its followers in bounded-size blocks. Matching followers form its group and need no
   pairwise comparison, so a cluster of near-duplicates of any size is resolved in linear time.
4. In oversized buckets, prune classes with too many unique shingles to match there, also in linear time.
5. Partition the buckets that still span multiple groups, and compare the partitions using sketches only.
6. Shuffle a class's full set only to the blocks containing a similar sketch, and verify the links there.

Buckets are never capped and candidate pairs are never materialized. The only superlinear work is for classes in an
oversized bucket that neither match their leader nor can be pruned: their sketches are compared with all others in the
bucket, with the work distributed evenly across executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import to_binary_array, split_batches_by_bytes
from tillhouse.llm.columns import (
    ARROW_BATCH_BYTES_KEY,
    SHUFFLE_CLEANUP_KEY,
    column,
    row_key,
    setting,
)
from tillhouse.llm.dealing import group_by_udf_batch, assign_udf_batches
from tillhouse.llm.meetings import JaccardVerifier
from tillhouse.llm.odd_sketch import Sketcher
from tillhouse.llm.shingles import build_shingle_sets
from tillhouse.operators.bloom import apply_bloom_filter
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.skew import skew_join
from tillhouse.sources.scratch import materialize, materialized

_KEY_FIELD = "key struct<id: bigint, content: bigint>"
_BATCH_BYTES = 4 << 20
# Approximate size of a row with a sketch, measured in shingles.
_SKETCH_WEIGHT = 16


def _compute_sketches(
    texts: DataFrame, shingle_words: int, sketcher: Sketcher
) -> DataFrame:
    """Map `key` and `text` to `key` and the shingle set's `size`, content `digest`, LSH `buckets` and `sketch`."""

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            tokens, offsets = build_shingle_sets(batch["text"], shingle_words)
            band_keys, sketches = sketcher.fold(sketcher.minima(tokens, offsets))
            row_offsets = np.arange(len(offsets), dtype=np.int32)
            columns = {
                "key": batch["key"],
                "size": np.diff(offsets),
                "digest": [
                    xxhash.xxh3_128_digest(tokens[start:stop])
                    for start, stop in zip(offsets, offsets[1:])
                ],
                "buckets": pa.ListArray.from_arrays(
                    row_offsets * sketcher.bands, band_keys.ravel()
                ),
                "sketch": to_binary_array(
                    sketches.ravel(), row_offsets * sketches.shape[1]
                ),
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        sketch_batches,
        f"{_KEY_FIELD}, size bigint, digest binary, buckets array<bigint>, sketch binary",
    )


def _shingle_candidates(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute `tokens` for each candidate `class`, so that shingles of non-candidates are never stored."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            tokens, offsets = build_shingle_sets(batch["text"], shingle_words)
            token_lists = pa.ListArray.from_arrays(
                offsets.astype(np.int32), tokens.view(np.int64)
            )
            yield pa.record_batch({"class": batch["class"], "tokens": token_lists})

    candidate_keys = candidates.select("key", "class")
    candidate_texts = (
        apply_bloom_filter(texts, candidate_keys, ["key"])
        .dropDuplicates(["key"])
        .join(candidate_keys, "key")
    )
    return candidate_texts.select("class", "text").mapInArrow(
        shingle_batches, "class bigint, tokens array<bigint>"
    )


def _hash_partition_id(n_partitions: Column) -> Column:
    return F.pmod(F.xxhash64("class"), n_partitions)


def _find_multi_group_buckets(entries: DataFrame) -> DataFrame:
    """Return multi-group buckets with their row count (`rows`), `smallest` set size and largest group (`main`)."""
    groups = entries.groupBy("bucket", "group").agg(
        F.count("*").alias("count"), F.min("size").alias("size")
    )
    largest_group = F.max(F.struct("count", "group")).alias("main")
    row_count = F.sum("count").alias("rows")
    return (
        groups.groupBy("bucket")
        .agg(largest_group, row_count, F.min("size").alias("smallest"))
        .filter("rows > main.count")
    )


@dataclass(frozen=True)
class _Linker:
    """Finds links between classes. Materialized intermediate results remain available until `scratch` is closed."""

    verifier: JaccardVerifier
    block_weight: int
    part_rows: int
    scratch: ExitStack

    def keep(self, df: DataFrame) -> DataFrame:
        return self.scratch.enter_context(materialized(df))

    def candidates(self, classes: DataFrame) -> DataFrame:
        """Return the classes that share a bucket, with only their shared `buckets` and their `leader`."""
        entries = classes.select("class", F.explode("buckets").alias("bucket"))
        shared_buckets = self.keep(
            entries.groupBy("bucket").count().filter(F.col("count") > 1)
        )
        buckets_by_class = skew_join(
            self.keep(apply_bloom_filter(entries, shared_buckets, ["bucket"])),
            shared_buckets,
            "bucket",
        ).groupBy("class")
        connectivity = F.struct(F.sum("count").alias("meets"), "class").alias(
            "standing"
        )
        scored_classes = self.keep(
            buckets_by_class.agg(
                F.collect_list("bucket").alias("buckets"), connectivity
            )
        )

        entries = scored_classes.select(
            "class", "standing", F.explode("buckets").alias("bucket")
        )
        bucket_leaders = self.keep(
            entries.groupBy("bucket").agg(F.max("standing").alias("head"))
        )
        leaders_by_class = skew_join(
            entries.drop("standing"), bucket_leaders, "bucket"
        ).groupBy("class")
        with_leader = leaders_by_class.agg(
            F.collect_list("bucket").alias("buckets"),
            F.max("head")["class"].alias("leader"),
        )
        return self.keep(
            with_leader.join(classes.select("class", "key", "size", "sketch"), "class")
        )

    def links_to_leaders(
        self, candidates: DataFrame, shingle_sets: DataFrame
    ) -> DataFrame:
        """Return the followers that match their leader. The leader sorts first, so it becomes their `linked_to`."""
        followers = self._in_blocks(
            candidates.filter(F.col("class") != F.col("leader")), F.col("leader")
        )
        leaders = followers.selectExpr(
            "block AS meeting", "leader AS class", "0 AS side"
        ).distinct()
        assignments = union_by_name(
            [leaders, followers.selectExpr("block AS meeting", "class", "1 AS side")]
        )
        class_sketches = candidates.selectExpr(
            "class", "class AS group", "size", "sketch"
        )
        return self._confirmed(assignments.join(class_sketches, "class"), shingle_sets)

    def links_between_groups(
        self, grouped: DataFrame, shingle_sets: DataFrame
    ) -> DataFrame:
        """Find the remaining links. A leader's group gets its own blocks, which are never compared with each other."""
        with_block = self.keep(
            self._in_blocks(
                grouped, F.xxhash64("leader", F.col("group") == F.col("leader"))
            )
        )
        unit_id = F.xxhash64(
            F.least("block", "other"), F.greatest("block", "other")
        ).alias("meeting")
        assignments = (
            self.visits(self._open_entries(with_block, shingle_sets))
            .join(with_block, "class")
            .withColumn("side", F.col("block"))
        )
        return self._confirmed(
            assignments.select(unit_id, "side", "class", "group", "size", "sketch"),
            shingle_sets,
        )

    def visits(self, entries: DataFrame) -> DataFrame:
        """Pair each `class` with every block (`other`, possibly its own) that has a similar sketch in a shared bucket.

        A bucket's largest group gets its own partitions, numbered last, which are never compared with each other.
        """
        multi_group_buckets = self.keep(_find_multi_group_buckets(entries))
        in_main_group = F.col("group") == F.col("main.group")
        n_main_parts = F.ceil(F.col("main.count") / self.part_rows)
        n_other_parts = F.ceil((F.col("rows") - F.col("main.count")) / self.part_rows)
        side = F.when(
            in_main_group, n_other_parts + _hash_partition_id(n_main_parts)
        ).otherwise(_hash_partition_id(n_other_parts))
        other_side = F.explode(
            F.sequence(
                F.lit(0).cast("bigint"),
                F.when(in_main_group, n_other_parts).otherwise(
                    n_other_parts + n_main_parts
                )
                - 1,
            )
        )
        assignments = (
            skew_join(entries, multi_group_buckets, "bucket")
            .withColumn("side", side)
            .withColumn("faced", other_side)
        )
        unit_id = F.xxhash64(
            "bucket", F.least("side", "faced"), F.greatest("side", "faced")
        ).alias("meeting")
        assignments = self._with_calls(
            assignments.select(
                unit_id, "side", "class", "group", "block", "size", "sketch"
            ),
            F.lit(0),
        )
        return self._held(
            assignments, self.verifier.visits, "class bigint, other bigint"
        ).distinct()

    def _in_blocks(self, classes: DataFrame, blocking_key: Column) -> DataFrame:
        """Assign a `block` within each `blocking_key`, limited to about `block_weight` shingles and `part_rows` sets."""
        keyed = classes.withColumn("kin", blocking_key)
        n_blocks = F.ceil(
            F.greatest(F.sum("size") / self.block_weight, F.count("*") / self.part_rows)
        ).alias("blocks")
        hot_keys = self.keep(
            keyed.groupBy("kin").agg(n_blocks).filter(F.col("blocks") > 1)
        )
        block_id = F.xxhash64("kin", _hash_partition_id(F.coalesce("blocks", F.lit(1))))
        return skew_join(keyed, hot_keys, "kin", "left").select(
            *classes.columns, block_id.alias("block")
        )

    def _open_entries(self, classes: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Return one row per class and `bucket` in which it could still match another `group`.

        Classes with the same leader share many buckets, so they count as one group in those buckets and are compared
        with each other in one additional bucket.
        """
        class_cols = ("class", "block", "size", "sketch")
        lsh_entries = classes.select(
            F.explode("buckets").alias("bucket"),
            F.col("leader").alias("group"),
            *class_cols,
        )
        entries = union_by_name(
            [
                lsh_entries,
                classes.select(
                    F.xxhash64("leader").alias("bucket"), "group", *class_cols
                ),
            ]
        )
        entries = self.keep(
            skew_join(entries, self.keep(_find_multi_group_buckets(entries)), "bucket")
        )

        # A shingle unique to one class in an oversized bucket cannot contribute to any overlap in that bucket.
        is_oversized = F.col("rows") > self.part_rows
        oversized_bucket_sets = shingle_sets.join(
            entries.filter(is_oversized).select("class").distinct(), "class"
        )
        classes_by_token = oversized_bucket_sets.select(
            "class", F.explode("tokens").alias("token")
        ).groupBy("token")
        unique_tokens = classes_by_token.agg(
            F.min("class").alias("class"), F.count("*").alias("holders")
        ).filter(F.col("holders") == 1)
        with_unique_counts = entries.join(
            self.keep(unique_tokens.groupBy("class").agg(F.count("*").alias("own"))),
            "class",
            "left",
        )
        max_overlap = F.col("size") - F.coalesce("own", F.lit(0))
        min_other_size = F.col("smallest")
        can_match = self.verifier.reaches(
            max_overlap, F.col("size") + F.greatest(min_other_size, max_overlap)
        )
        return self.keep(
            with_unique_counts.filter(~is_oversized | can_match).select(
                "bucket", "group", *class_cols
            )
        )

    def _confirmed(self, assignments: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        assignments = self._with_calls(self.keep(assignments), F.col("size")).join(
            shingle_sets, "class"
        )
        return self.keep(
            self._held(
                assignments, self.verifier.links, "class bigint, linked_to bigint"
            )
        )

    def _with_calls(self, assignments: DataFrame, n_shingles: Column) -> DataFrame:
        """Batch the mostly tiny comparison units per UDF `call`, up to one block's weight or one task's share if less."""
        return assign_udf_batches(
            assignments, ["meeting"], n_shingles + _SKETCH_WEIGHT, self.block_weight
        )

    @staticmethod
    def _held(
        assignments: DataFrame, compare_fn: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        return group_by_udf_batch(assignments).applyInArrow(
            lambda table: compare_fn(table), schema
        )


def find_minhash_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sketcher: Sketcher = Sketcher(),
    risk: float = 1e-6,
    block_weight: int = 500_000,
    part_rows: int = 128,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, `n_shingles`, `component_id`, `is_first` and `key` per document.

    Text is split on ASCII whitespace, with A to Z lowercased. Two documents are linked if the Jaccard similarity of
    their shingle sets is at least `threshold`. `component_id` is the smallest integer id in the connected component
    and `is_first` flags its row; use `deduplicate_by_group` to apply the result to the documents.

    Every link is verified on the full sets of 64-bit shingle hashes, so there are no false positives. The false
    negative probability is below `risk` at the threshold and far lower for more similar pairs. A `sketcher` whose bands
    cannot guarantee this is rejected. Each side of a comparison unit is limited to about `part_rows` sets and
    `block_weight` shingles.

    Texts are never truncated. A text with fewer than `shingle_words` words has one shingle; a null or blank text has
    none and matches nothing. Rows with null or duplicate ids are processed normally, and null ids sort last. Duplicate
    rows get the same result. Empty input returns no rows, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie above 0 and be at most 1")
    if sketcher.band_risk(threshold) > risk / 2:
        raise ValueError(
            f"These bands overlook too many pairs at {threshold}; take more bands or shorter ones"
        )
    verifier = JaccardVerifier(
        sketcher, Fraction(str(threshold)), sketcher.least_estimate(threshold, risk / 2)
    )
    texts = documents.select(
        row_key(column(id).cast("bigint"), column(text)).alias("key"),
        column(text).alias("text"),
    )
    min_key = F.min(F.struct(F.col("key.id").isNull(), "key"))["key"]

    with (
        setting(documents.sparkSession, SHUFFLE_CLEANUP_KEY, "true"),
        setting(documents.sparkSession, ARROW_BATCH_BYTES_KEY, str(_BATCH_BYTES)),
        ExitStack() as scratch,
    ):
        linker = _Linker(verifier, block_weight, part_rows, scratch)
        sketches = linker.keep(_compute_sketches(texts, shingle_words, sketcher))
        class_aggs = [
            F.first(name).alias(name) for name in ("size", "buckets", "sketch")
        ]
        by_digest = sketches.filter(F.col("size") > 0).groupBy("digest")
        by_digest = by_digest.agg(
            min_key.alias("key"), F.count("*").alias("copies"), *class_aggs
        )
        classes = linker.keep(
            by_digest.withColumn("class", F.monotonically_increasing_id())
        )

        candidates = linker.candidates(classes)
        shingle_sets = linker.keep(
            _shingle_candidates(texts, candidates, shingle_words)
        )
        leader_links = linker.links_to_leaders(candidates, shingle_sets)
        grouped = candidates.join(leader_links, "class", "left").withColumn(
            "group", F.coalesce("linked_to", "class")
        )
        links = union_by_name(
            [
                leader_links,
                linker.links_between_groups(
                    linker.keep(grouped.drop("linked_to", "key")), shingle_sets
                ),
            ]
        )

        with_component = classes.join(
            connected_components(links).toDF("class", "component"), "class", "left"
        )
        duplicates = with_component.filter(
            F.col("component").isNotNull() | (F.col("copies") > 1)
        )
        duplicates = linker.keep(
            duplicates.select(
                "digest", "key", F.coalesce("component", "class").alias("component")
            )
        )
        canonical_keys = linker.keep(
            duplicates.groupBy("component").agg(min_key.alias("first"))
        )
        canonical_by_digest = linker.keep(
            skew_join(duplicates, canonical_keys, "component").select("digest", "first")
        )
        annotated = skew_join(
            sketches.select("key", "size", "digest"),
            canonical_by_digest,
            "digest",
            "left",
        )
        canonical_key = F.coalesce("first", "key")
        return materialize(
            annotated.select(
                F.col("key.id").alias("doc_id"),
                F.col("size").alias("n_shingles"),
                canonical_key["id"].alias("component_id"),
                (F.col("key") == canonical_key).alias("is_first"),
                "key",
            )
        )
