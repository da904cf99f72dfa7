"""SimHash fingerprints (Charikar, 2002) and Hamming distance search with permuted block tables (Manku et al., 2007)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.columns import (
    column,
    array_literal,
    row_key,
    with_column_no_pushdown,
    words,
)

BITS = 128
# Texts whose shingles have a Jaccard similarity of 0.8 differ in about 19 bits, and unrelated texts in about 64. The tables
# find every fingerprint within this radius and, counting candidates beyond it, 95% of such near-duplicates.
RADIUS = 18
BLOCKS = 6
# Maximum distance at which a candidate is accepted as a match. One unrelated text in 150 million is this close.
REACH = 32

_HALVES = ("low", "high")
_HALF_BITS = BITS // 2
_LANE_BITS = 32


def simhash(
    df: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    *,
    text: str = "text",
    shingle_words: int = 5,
) -> DataFrame:
    """Return each row's `keys` and the 128-bit `fingerprint` of its full text, split into `low` and `high` halves.

    Terms are shingles of lowercased words; a text shorter than one shingle is a single term. Each occurrence votes for
    the set bits of its hash and against the unset bits, weighted by byte length because longer words are rarer.
    Ties resolve to 0, so null and blank texts have fingerprint 0.

    Keys may be null or repeated. Rows with equal keys and text are deduplicated, and empty input gives empty output.
    Other columns are ignored. Votes are aggregated map-side, so only one row per document is shuffled. Each 64-bit sum
    packs two counters, which supports texts of up to 400 MB.
    """
    key_aliases = [f"key_{n}" for n in range(len(keys))]
    content_hash = row_key(F.lit(0), column(text))["content"]
    keyed = df.select(
        *[column(key).alias(alias) for key, alias in zip(keys, key_aliases)],
        content_hash.alias("content"),
        column(text).alias("text"),
    )
    tokenized = with_column_no_pushdown(keyed, "words", words(F.lower("text")))
    num_shingles = F.greatest(F.size("words") - shingle_words + 1, F.lit(1))
    word_cols = [f"word_{n}" for n in range(shingle_words)]
    shifted_words = [
        F.slice("words", n + 1, num_shingles).alias(word_col)
        for n, word_col in enumerate(word_cols)
    ]
    terms = tokenized.select(
        *key_aliases, "content", F.inline_outer(F.arrays_zip(*shifted_words))
    )

    weight = sum(
        F.coalesce(F.octet_length(word_col), F.lit(0)) for word_col in word_cols
    )
    hashes = [
        F.xxhash64(*word_cols).alias("low"),
        F.xxhash64(F.xxhash64(*word_cols)).alias("high"),
    ]
    hashed = terms.select(
        *key_aliases, "content", *hashes, weight.cast("bigint").alias("weight")
    )
    bit_vote_sums = [
        F.expr(
            f"sum((shiftrightunsigned({half}, {bit}) & {1 + 2**_LANE_BITS}L) * weight) AS {half}_{bit}"
        )
        for half in _HALVES
        for bit in range(_LANE_BITS)
    ]
    vote_totals = hashed.groupBy(*key_aliases, "content").agg(
        F.sum("weight").alias("votes"), *bit_vote_sums
    )
    fingerprint = F.struct(*map(_majority_vote_bits, _HALVES)).alias("fingerprint")
    return vote_totals.select(
        *[F.col(alias).alias(key) for key, alias in zip(keys, key_aliases)], fingerprint
    )


def _majority_vote_bits(half: str) -> Column:
    """Build one half of a fingerprint, setting each bit that has a majority of the weighted votes."""

    def extract_votes(bit: int) -> str:
        return f"(shiftright({half}_{bit % _LANE_BITS}, {bit - bit % _LANE_BITS}) & {2**_LANE_BITS - 1}L)"

    bits = (
        f"shiftleft(CAST({extract_votes(bit)} * 2 > votes AS BIGINT), {bit})"
        for bit in range(_HALF_BITS)
    )
    return F.expr(" | ".join(bits)).alias(half)


def halves(bits: int) -> tuple[int, int]:
    """Split a 128-bit integer into the signed `low` and `high` halves of a fingerprint."""
    low, high = ((part + 2**63) % 2**64 - 2**63 for part in (bits, bits >> _HALF_BITS))
    return low, high


def distance(left: Column, right: Column, mask: int = 2**BITS - 1) -> Column:
    """Return the Hamming distance between two fingerprints over the bits in `mask`."""
    low, high = (
        left[half].bitwiseXOR(right[half]).bitwiseAND(half_mask)
        for half, half_mask in zip(_HALVES, halves(mask))
    )
    return F.bit_count(low) + F.bit_count(high)


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of bits on which two fingerprints agree: 1 for equal texts, about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / BITS


def to_hex(fingerprint: Column) -> Column:
    return F.lower(
        F.concat(
            *[
                F.lpad(F.hex(fingerprint[half]), _HALF_BITS // 4, "0")
                for half in reversed(_HALVES)
            ]
        )
    )


def plan_block_tables(radius: int, num_blocks: int) -> list[tuple[int, int]]:
    """Return each permuted table's key mask and tolerance, the number of key bits in which a match may differ.

    With more blocks than the radius, each combination of all but `radius` blocks keys a table with zero tolerance.
    Otherwise each block keys one table, and it takes `radius` + 1 differing bits to exceed every table's tolerance.
    """
    if radius < 0 or not 0 < num_blocks <= BITS:
        raise ValueError(
            "The radius cannot be negative, and there must be from one block to as many as bits"
        )
    boundaries = [-(-BITS * n // num_blocks) for n in range(num_blocks + 1)]
    block_masks = [(1 << stop) - (1 << start) for start, stop in pairwise(boundaries)]
    if radius < num_blocks:
        return [
            (sum(subset), 0)
            for subset in combinations(block_masks, num_blocks - radius)
        ]
    return [(mask, (radius - n) // num_blocks) for n, mask in enumerate(block_masks)]


def _bit_flip_masks(mask: int, max_flips: int) -> list[int]:
    """Return every submask of `mask` with at most `max_flips` bits set."""
    bits = [1 << bit for bit in range(BITS) if mask >> bit & 1]
    return [
        sum(subset)
        for count in range(max_flips + 1)
        for subset in combinations(bits, count)
    ]


def find_within_radius(
    queries: DataFrame,
    corpus: DataFrame,
    radius: int = RADIUS,
    num_blocks: int = BLOCKS,
    reach: int = 0,
) -> DataFrame:
    """Pair each `query` fingerprint with every `match` in the corpus at a Hamming `distance` of at most `radius`.

    Both inputs need a `fingerprint` column; pass the same DataFrame twice for a self-join. Any pair within the radius is
    within some table's tolerance, and a query probes every key within that tolerance, so there are no false negatives.
    More distant candidates found by these probes also match, up to `reach` bits. The defaults build 6 tables, in which
    a query probes 2,976 keys of 21 or 22 bits and so retrieves fewer than one in 1,000 unrelated fingerprints.

    Fingerprints are deduplicated and nulls are dropped before the search. Each pair is reported only by the first table
    that finds it. Spark's adaptive skew join splits hot keys across tasks.
    """
    tables = plan_block_tables(radius, num_blocks)
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def explode_join_keys(
        df: DataFrame, alias: str, key_specs: Sequence[tuple[int, int, int]]
    ) -> DataFrame:
        # Spark cannot estimate how many keys each row explodes into, so prevent partition coalescing and broadcasting.
        fingerprints = (
            df.select(F.col("fingerprint").alias(alias))
            .dropna()
            .distinct()
            .repartition(num_partitions, alias)
        )
        columns = zip(
            *[(table, *halves(mask), *halves(flip)) for table, mask, flip in key_specs]
        )
        spec_array = F.arrays_zip(
            *[array_literal(values, "bigint") for values in columns]
        )
        exploded = fingerprints.select(
            alias,
            F.inline(spec_array).alias(
                "table", "low_mask", "high_mask", "low_flip", "high_flip"
            ),
        )
        key_exprs = [
            f"({alias}.{half} & {half}_mask) ^ {half}_flip AS {half}"
            for half in _HALVES
        ]
        return exploded.selectExpr(alias, "table", *key_exprs).hint("merge")

    index_specs = [(n, mask, 0) for n, (mask, _) in enumerate(tables)]
    probe_specs = [
        (n, mask, flip)
        for n, (mask, tolerance) in enumerate(tables)
        for flip in _bit_flip_masks(mask, tolerance)
    ]
    query, match = F.col("query"), F.col("match")
    within_tolerance = [
        distance(query, match, mask) <= tolerance for mask, tolerance in tables
    ]
    first_table = reduce(
        lambda acc, n: acc.when(within_tolerance[n], n),
        range(1, len(tables)),
        F.when(within_tolerance[0], 0),
    )
    candidates = explode_join_keys(queries, "query", probe_specs).join(
        explode_join_keys(corpus, "match", index_specs), ["table", *_HALVES]
    )
    matches = candidates.filter(
        (distance(query, match) <= max(radius, reach))
        & (F.col("table") - first_table == 0)
    )
    return matches.select("query", "match", distance(query, match).alias("distance"))


def count_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    radius: int = RADIUS,
    num_blocks: int = BLOCKS,
) -> DataFrame:
    """Count the corpus rows within `radius` of each query `fingerprint` as `n_within_radius`, omitting zero counts."""
    fingerprint_counts = corpus.groupBy(F.col("fingerprint").alias("match")).count()
    matches = find_within_radius(queries, corpus, radius, num_blocks).join(
        fingerprint_counts, "match"
    )
    return matches.groupBy(F.col("query").alias("fingerprint")).agg(
        F.sum("count").alias("n_within_radius")
    )


def nearest_neighbours(
    corpus: DataFrame,
    query_filter: Column,
    radius: int = RADIUS,
    num_blocks: int = BLOCKS,
    reach: int = REACH,
) -> DataFrame:
    """Return `n_matches`, `nearest_doc_id` and `nearest_distance` for each row selected by `query_filter`.

    Matches come from `find_within_radius` and exclude the row itself. The corpus has one `fingerprint` per `doc_id`. Ties
    go to the smaller id. Rows without matches have a null nearest neighbour, and rows with a null fingerprint are dropped.
    """
    queries = corpus.filter(query_filter).select("doc_id", "fingerprint")
    doc_id = F.col("doc_id")
    fingerprint_stats = corpus.groupBy("fingerprint").agg(
        F.count("*").alias("count"), F.min(doc_id).alias("first")
    )
    # Spark applies the rank limit before the shuffle, so one task does not receive all duplicates of a text.
    rank = F.row_number().over(Window.partitionBy("fingerprint").orderBy(doc_id))
    first_two_docs = corpus.select("doc_id", "fingerprint", rank.alias("rank")).filter(
        F.col("rank") <= 2
    )
    id_pairs = first_two_docs.groupBy("fingerprint").agg(
        F.min(doc_id).alias("first"), F.max(doc_id).alias("second")
    )
    duplicates = id_pairs.filter(F.col("first") < F.col("second"))
    fingerprint_pairs = find_within_radius(queries, corpus, radius, num_blocks, reach)
    matches = fingerprint_pairs.join(
        fingerprint_stats.toDF("match", "count", "first"), "match"
    )
    neighbour_stats = matches.groupBy(F.col("query").alias("fingerprint")).agg(
        F.sum("count").alias("count"),
        F.min(F.when(F.col("distance") > 0, F.struct("distance", "first"))).alias(
            "unequal"
        ),
    )
    duplicate_id = F.when(doc_id == F.col("first"), F.col("second")).otherwise(
        F.col("first")
    )
    return (
        queries.join(neighbour_stats, "fingerprint")
        .join(duplicates, "fingerprint", "left")
        .select(
            "doc_id",
            (F.col("count") - 1).alias("n_matches"),
            F.coalesce(duplicate_id, "unequal.first").alias("nearest_doc_id"),
            F.when(duplicate_id.isNotNull(), 0)
            .otherwise(F.col("unequal.distance"))
            .alias("nearest_distance"),
        )
    )
