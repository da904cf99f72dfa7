"""Queries that run the corpus operators on the full tables of a data folder, using the project's parameters."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.centroids import cluster_vectors
from tillhouse.llm.columns import null_to_empty
from tillhouse.llm.cotraining import classify_quality
from tillhouse.llm.jaccard import find_jaccard_groups
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.line_rules import apply_line_rules
from tillhouse.llm.minhash import find_minhash_groups
from tillhouse.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix, count_words
from tillhouse.llm.packing import pack
from tillhouse.llm.prefix_trie import build_prefix_trie
from tillhouse.llm.sharding import shuffle_into_shards
from tillhouse.llm.simhash import (
    to_hex,
    hamming_similarity,
    nearest_neighbours,
    simhash,
)
from tillhouse.llm.tokens import tokenize_into_chunks
from tillhouse.llm.warc import read_archive, write_archive
from tillhouse.operators.skew import estimate_size_bytes
from tillhouse.sources.scratch import materialize, new_scratch_path

SEQUENCE_TOKENS = 2048
SHARDS = 16
WEIGHT_CYCLE = (1, 2, 3)

_MIN_TASK_BYTES = 1_500_000
_MAX_READ_PARTITIONS = 64
_DIGEST_BATCH_SIZE = 10_000
_QUERY_SAMPLE_INTERVAL = 100


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from `folder`. A single small file is repartitioned so it does not run as one task."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    n_partitions = estimate_size_bytes(df) // _MIN_TASK_BYTES
    if 1 < n_partitions <= _MAX_READ_PARTITIONS and len(df.inputFiles()) == 1:
        return df.repartition(min(n_partitions, spark.sparkContext.defaultParallelism))
    return df


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize and pack the documents, returning each piece's token id checksum and training sequence position."""
    pieces = tokenize_into_chunks(
        read_table(spark, folder, "documents"), SEQUENCE_TOKENS
    )
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    ).pieces


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license notices with their spans, and the license with the highest coverage."""
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id", "license", "coverage", "notices"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities, per view and combined, and its `kept` flag."""
    scored = classify_quality(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    view_score_cols = [
        f"{target}_{view}_score"
        for target in ("quality", "toxic")
        for view in ("content", "page")
    ]
    return scored.select(
        "doc_id", "quality_score", "toxic_score", "kept", *view_score_cols
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's duplicate group and link count, at a Jaccard threshold of 0.85 on 4-word shingles."""
    groups = find_jaccard_groups(
        read_table(spark, folder, "documents"), shingle_words=4, threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def fingerprint_report(documents: DataFrame) -> DataFrame:
    """Compare each document's SimHash fingerprint with those of its `edited` text and of the document `next_id`.

    Every hundredth `doc_id` is also used as a nearest-neighbour query over all documents. `n_matches` counts the
    other documents matched, and `nearest_doc_id` is the closest, at Hamming distance `nearest_distance`. Rows are
    joined by id, so ids must be unique and rows with a null id are dropped.
    """
    versions = documents.select(
        "doc_id", F.posexplode(F.array("text", "edited")).alias("version", "text")
    )
    pivot_cols = [
        F.max(F.when(F.col("version") == version, F.col("fingerprint"))).alias(name)
        for version, name in enumerate(("own", "changed"))
    ]
    fingerprints = (
        simhash(versions, ("doc_id", "version")).groupBy("doc_id").agg(*pivot_cols)
    )
    metadata = documents.select(
        "doc_id",
        "next_id",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
    )
    fingerprinted = materialize(metadata.join(fingerprints, "doc_id"))

    corpus = fingerprinted.select("doc_id", F.col("own").alias("fingerprint"))
    neighbours = materialize(
        nearest_neighbours(corpus, F.col("doc_id") % _QUERY_SAMPLE_INTERVAL == 0)
    )
    next_fingerprints = corpus.toDF("next_id", "following")
    return (
        fingerprinted.join(next_fingerprints, "next_id")
        .join(neighbours, "doc_id", "left")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            to_hex(F.col("own")).alias("fingerprint"),
            to_hex(F.col("changed")).alias("edited_fingerprint"),
            hamming_similarity(F.col("own"), F.col("changed")).alias("near_edited"),
            hamming_similarity(F.col("own"), F.col("following")).alias("near_next"),
            "n_matches",
            "nearest_doc_id",
            "nearest_distance",
        )
    )


def line_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, the amount of per-source boilerplate removed, and its `kept` flag."""
    evaluated = apply_line_rules(read_table(spark, folder, "documents"))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "reason",
        "n_removed_lines",
        "n_removed_words",
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle, with the output text's size and checksum."""
    sharded = shuffle_into_shards(
        read_table(spark, folder, "documents").select("doc_id", "text"), SHARDS
    )
    content = null_to_empty(F.col("text")).cast("binary")
    return sharded.select(
        "doc_id",
        (F.length(content).cast("bigint") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to a WARC archive in the shared scratch folder and return the records read back from it."""
    archive_path = new_scratch_path(spark, "archive")
    write_archive(read_table(spark, folder, "pages"), archive_path)
    records = read_archive(spark, archive_path)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "file",
        "offset",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words each document adds to a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    sizes = count_words(read_table(spark, folder, "documents"))
    mixed = apply_mix(
        sizes, plan_mix(sizes, assign_cyclic_weights(sizes, WEIGHT_CYCLE))
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def _hash_terminal_ids(endings: DataFrame) -> DataFrame:
    """Compute the SHA-256 of the conversation ids that end at each node.

    Partial SHA-256 digests cannot be merged, so each node's id lists are streamed through one hasher in order.
    """

    def compute_digests(rows: Iterable[tuple]) -> Iterator[dict]:
        for (conv_id, depth), node_rows in groupby(rows, lambda row: row[:2]):
            hasher = hashlib.sha256(next(node_rows)[2])
            for *_, ids in node_rows:
                hasher.update(b"," + ids)
            yield {
                "conv_id": conv_id,
                "depth": depth,
                "ends_sha256": hasher.hexdigest(),
            }

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk))
            for chunk in batched(compute_digests(rows), _DIGEST_BATCH_SIZE)
        )

    ids = (
        F.array_join(F.col("ending").cast("array<string>"), ",")
        .cast("binary")
        .alias("ids")
    )
    sorted_endings = endings.repartition("conv_id", "depth").sortWithinPartitions(
        "conv_id", "depth", "shard"
    )
    schema = "conv_id bigint, depth bigint, ends_sha256 string"
    return sorted_endings.select("conv_id", "depth", ids).mapInArrow(
        hash_partition, schema
    )


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return every prefix trie node with a checksum of the ids of the conversations that end at it."""
    trie = build_prefix_trie(turns, conversations)
    nodes = trie.nodes.join(
        _hash_terminal_ids(trie.endings), ["conv_id", "depth"], "left"
    )
    return nodes.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def minhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's MinHash group and `kept` flag, at a Jaccard threshold of 0.8 on 4-word shingles."""
    groups = find_minhash_groups(
        read_table(spark, folder, "documents"), shingle_words=4, threshold=0.8
    )
    return groups.select(
        "doc_id", "n_shingles", "component_id", F.col("is_first").alias("kept")
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each embedding to one of 16 clusters, with its distance, the inertias and a centroid checksum."""
    result = cluster_vectors(
        read_table(spark, folder, "embeddings"),
        clusters=16,
        rounds=3,
        dimensions=64,
        scale=64,
    )
    digest = F.sha2(
        F.array_join(F.col("centroid").cast("array<string>"), ","), 256
    ).alias("centroid_sha256")
    inertia = F.lit(result.inertia).cast("bigint").alias("inertia")
    clusters = result.clusters.select("cluster", "cluster_inertia", inertia, digest)
    enriched = result.vectors.select("vec_id", "cluster", "distance").join(
        F.broadcast(clusters), "cluster"
    )
    return enriched.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
