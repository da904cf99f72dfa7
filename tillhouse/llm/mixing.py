"""Mix sources to target weights by hash-based sampling, with thresholds computed from histograms to avoid a sort.

Each document gets a sampling hash (`draw`) from its id. A source is repeated for as many full epochs as fit its target,
and the remainder is filled with the documents whose hash is below a threshold. The hash is independent of the budget,
so a smaller mix is always a subset of a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tillhouse.llm.columns import column, unused, words
from tillhouse.operators.ranking import with_cumulative_sums
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.scratch import materialize

_SAMPLING_HASH_BITS = 60
_HISTOGRAM_BITS = 12


def _sampling_hash(identifier: Column, seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), identifier), 64 - _SAMPLING_HASH_BITS
    )


def _source_join_key(source: Column) -> Column:
    """Build a null-safe join key, so that documents with a null source are treated as a separate source."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def count_words(
    documents: DataFrame,
    *,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Return each document's `doc_id`, `source` and word count (`size`), materialized so that texts are read once.

    Null and blank texts have size 0.
    """
    size = F.size(words(column(text))).cast("bigint")
    return materialize(
        documents.select(
            column(id).alias("doc_id"),
            column(source).alias("source"),
            size.alias("size"),
        )
    )


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, ordering sources by code point with null last."""
    ranked = with_cumulative_sums(
        sizes.select("source").distinct(),
        [],
        [F.asc_nulls_last("source")],
        place=F.lit(1),
    )
    weights = F.lit([float(weight) for weight in cycle])
    return ranked.select(
        "source",
        weights[((F.col("place") - 1) % len(cycle)).cast("int")].alias("weight"),
    )


def _allocate_budgets(
    sizes: DataFrame, weights: DataFrame, shares: Sequence[float], max_epochs: float
) -> DataFrame:
    """Allocate each budget by weight, redistributing the excess from capped sources (water-filling).

    Each target is min(cap, level * weight). With sources sorted by cap / weight, the level that exhausts
    the budget is the maximum obtained by capping a prefix of the sources and leaving the rest uncapped.
    """
    source_weights = weights.groupBy(
        _source_join_key(F.col("source")).alias("key")
    ).agg(F.sum("weight").alias("weight"))
    sources = (
        sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "key", "left")
    )
    sources = sources.withColumns(
        {
            "weight": F.greatest(F.col("weight").cast("double"), F.lit(0.0)),
            "cap": F.col("source_size") * max_epochs,
        }
    )
    sort_keys = [F.try_divide("cap", "weight").asc_nulls_last(), F.col("key")]
    ranked = with_cumulative_sums(
        sources,
        [],
        sort_keys,
        caps=F.col("cap"),
        weights=F.col("weight"),
        sizes=F.col("source_size"),
    )
    uncapped_weight = F.col("weights_total") - F.col("weights") + F.col("weight")
    remaining_budgets = [
        F.col("sizes_total") * share - F.col("caps") + F.col("cap") for share in shares
    ]
    levels = ranked.agg(
        *[
            F.max(F.when(F.col("weight") > 0, remaining / uncapped_weight))
            for remaining in remaining_budgets
        ]
    ).first()
    budgets = [
        F.struct(
            F.lit(float(share)).alias("share"),
            F.least("cap", F.col("weight") * (level or 0.0)).alias("target"),
        )
        for share, level in zip(shares, levels, strict=True)
    ]
    return ranked.select("key", "source_size", F.inline(F.array(*budgets)))


def _find_boundary_buckets(
    sizes: DataFrame, ranges: DataFrame, shift: int
) -> DataFrame:
    """Narrow each hash range to the histogram bucket where the cumulative size reaches `need`."""
    docs_in_range = lookup_join(sizes, ranges, "key").filter(
        F.col("draw").between(F.col("low"), F.col("high"))
    )
    histogram = docs_in_range.groupBy(
        "key", "share", "need", F.shiftright("draw", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("held"),
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
    )
    # Each window partition is a single histogram, so it has at most 4096 rows.
    preceding_size = F.sum("held").over(
        Window.partitionBy("key", "share").orderBy("bucket")
    ) - F.col("held")
    remainders = histogram.withColumn("need", F.col("need") - preceding_size)
    return remainders.filter(
        (F.col("need") > 0) & (F.col("need") <= F.col("held"))
    ).drop("bucket")


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    *,
    shares: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the `target` size, full `epochs` and partial-epoch hash `threshold` for each source and budget.

    `sizes` has `doc_id`, `source` and `size` in any unit (see `count_words`) and is scanned once per refinement pass.
    `weights` has `source` and `weight`. `shares` gives the budgets as fractions of the total size. Each source is
    sampled at most `max_epochs` times, and its sampled size is within half a document of the target.

    Null is treated as a separate source, null sizes count as 0, and sources without a positive weight are not sampled.
    Rows with duplicate or null ids get the same hash, so they are included or excluded together. Documents are never
    truncated, and a boundary document is included on a tie. Empty input returns an empty plan.
    """
    size = F.coalesce(F.col("size"), F.lit(0)).alias("size")
    hashed_docs = sizes.select(
        _source_join_key(F.col("source")).alias("key"),
        size,
        _sampling_hash(F.col("doc_id"), seed).alias("draw"),
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = materialize(
        _allocate_budgets(
            hashed_docs, weights, sorted(set(shares)), float(max_epochs)
        ).withColumn("epochs", epochs)
    )

    remainder = F.col("target") - F.col("epochs") * F.col("source_size")
    ranges = targets.select(
        "key",
        "share",
        remainder.alias("need"),
        F.lit(0).alias("low"),
        F.lit(2**_SAMPLING_HASH_BITS).alias("high"),
    )
    for shift in range(_SAMPLING_HASH_BITS - _HISTOGRAM_BITS, -1, -_HISTOGRAM_BITS):
        observation = Observation()
        narrowed = _find_boundary_buckets(
            hashed_docs, ranges.select("key", "share", "need", "low", "high"), shift
        )
        ranges = materialize(
            narrowed.observe(
                observation, F.count_if(F.col("low") < F.col("high")).alias("open")
            )
        )
        if not observation.get.get("open"):
            break
    # One document remains at each boundary. Include it if that brings the total closer to the target.
    threshold = F.col("low") + (F.col("need") * 2 >= F.col("held")).cast("int")
    thresholds = ranges.select("key", "share", threshold.alias("threshold"))
    plan = targets.join(thresholds, ["key", "share"], "left").fillna({"threshold": 0})
    return materialize(plan.withColumn("seed", F.lit(seed)))


def apply_mix(
    df: DataFrame,
    plan: DataFrame,
    *,
    share: float = 1.0,
    id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add each row's number of `copies`, `source_size` and `target` according to the plan for budget `share`.

    Rows whose source is missing from the plan get 0 copies. Other columns pass through unless they collide with an
    output column.
    """
    key_col, plan_col = unused(df, "key", "terms")
    selected_plan = plan.filter(F.col("share") == share).select(
        F.col("key").alias(key_col), F.struct("*").alias(plan_col)
    )
    joined = lookup_join(
        df.withColumn(key_col, _source_join_key(column(source))),
        selected_plan,
        key_col,
        "left",
    )
    source_plan = F.col(plan_col)
    extra_copy = (
        _sampling_hash(column(id), source_plan["seed"]) < source_plan["threshold"]
    ).cast("int")
    copies = F.coalesce(source_plan["epochs"] + extra_copy, F.lit(0))
    result_columns = {
        "source_size": source_plan["source_size"],
        "target": source_plan["target"],
        "copies": copies,
    }
    return joined.withColumns(result_columns).drop(key_col, plan_col)


def repeat_rows(df: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Repeat each row by the count in `copies_col`, replacing that column with a zero-based copy index."""
    sampled = df.filter(column(copies_col) > 0)
    return sampled.withColumn(
        copies_col, F.explode(F.sequence(F.lit(0), column(copies_col) - 1))
    )
