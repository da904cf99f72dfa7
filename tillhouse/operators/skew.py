"""Joins that handle skewed keys.

Spark's AQE skew handling requires both join inputs to come directly from a shuffle, so it misses the
common case where one side is aggregated on the join key. `skew_join` salts hot keys explicitly instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_by_name

# Session config: minimum row count for a hot key. Smaller keys are not worth splitting.
HOT_KEY_ROWS_CONF = "spark.tillhouse.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 10_000
# Session config: target rows per task for operations that hold several copies of each row.
TASK_ROWS_CONF = "spark.tillhouse.taskRows"
_DEFAULT_TASK_ROWS = 200_000
# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
_SKETCH_COUNTERS = 8_192
_LOOKUP_BYTES = 10 * 1024 * 1024


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the most frequent values of `columns`. Affects only partitioning, never results."""

    columns: tuple[str, ...]
    hashes: tuple[int, ...]
    # Approximate row count of the most frequent hot key.
    most_rows: int = 0
    # Total row count across all keys.
    all_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def matches(self) -> Column:
        return F.expr(
            f"xxhash64({', '.join(self.columns)}) IN ({', '.join(f'{key_hash}L' for key_hash in self.hashes)})"
        )


def frequent_items(value: Column, k: int) -> Column:
    """Build an approximate top-`k` aggregate of (item, count). Count error is within 0.05% of the total row count."""
    return F.call_function("approx_top_k", value, F.lit(k), F.lit(_SKETCH_COUNTERS))


def get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(df: DataFrame, *columns: str) -> HotKeys:
    """Detect hot keys with a single-pass frequency sketch, without shuffling input rows. Null counts as a key."""
    threshold = get_hot_key_threshold(df.sparkSession)
    top_keys = frequent_items(F.xxhash64(*columns), _MAX_HOT_KEYS)
    hot_key_counts, total_rows = df.agg(
        F.filter(top_keys, lambda key: key["count"] >= threshold), F.count("*")
    ).first()
    max_key_rows = max((count for _, count in hot_key_counts), default=0)
    return HotKeys(
        columns,
        tuple(sorted(key_hash for key_hash, _ in hot_key_counts)),
        max_key_rows,
        total_rows,
    )


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the number of partitions needed to stay within the rows per task set by `TASK_ROWS_CONF`."""
    return -(-row_count // int(spark.conf.get(TASK_ROWS_CONF, str(_DEFAULT_TASK_ROWS))))


def spread(df: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Repartition by `keys` into at least `tasks` partitions and at least one per core. No-op if `tasks` <= 1.

    Otherwise Spark would size tasks by compressed bytes and cap their number at the shuffle partition count.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(tasks, num_cores), *keys) if tasks > 1 else df


def aggregate_skewed(
    df: DataFrame, hot: HotKeys, agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `agg_fn`, which must group by `hot.columns`, with the partition count sized for `hot.all_rows`.

    Hot keys skip the repartition and are aggregated separately, so their rows are combined map-side before the shuffle.
    """
    tasks = estimate_num_partitions(df.sparkSession, hot.all_rows)
    if tasks <= 1 or not hot:
        return agg_fn(spread(df, tasks, *hot.columns))
    non_skewed_df = spread(df.filter(~hot.matches), tasks, *hot.columns)
    return union_by_name([agg_fn(non_skewed_df), agg_fn(df.filter(hot.matches))])


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark's planner uses for broadcast decisions: file size for a scan, more after joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    *,
    tasks: int = 1,
) -> DataFrame:
    """Join a possibly skewed `left` to `right`, which must have few rows per key.

    Hot keys are salted across all shuffle partitions, and their rows in `right` are replicated for each salt.
    The salt depends only on a row's values and input partition, so it is deterministic across task retries.
    Pass `hot` if it is already known or is cheaper to compute upstream of `left`.
    Unless `right` is broadcast, the join uses at least `tasks` partitions (see `spread`).
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the copied rows of the right side")
    join_keys = [on] if isinstance(on, str) else list(on)
    spark = left.sparkSession
    if (
        estimate_size_bytes(right)
        <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    ):
        return left.join(right, join_keys, how)
    hot = find_hot_keys(left, *join_keys) if hot is None else hot
    if not hot:
        return spread(left, tasks, *join_keys).join(right, join_keys, how)

    num_salts = max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    left_salt = F.pmod(F.hash(*left.columns, F.spark_partition_id()), F.lit(num_salts))
    right_salts = F.when(
        hot.matches, F.sequence(F.lit(0), F.lit(num_salts - 1))
    ).otherwise(F.array(F.lit(0)))
    # Align the key types, since equal values of different types hash differently.
    right = right.withColumns(
        {key: F.col(key).cast(left.schema[key].dataType) for key in join_keys}
    )
    salted_df = spread(
        left.withColumn("_salt", F.when(hot.matches, left_salt).otherwise(0)),
        tasks,
        *join_keys,
        "_salt",
    )
    return salted_df.join(
        right.withColumn("_salt", F.explode(right_salts)), [*join_keys, "_salt"], how
    ).drop("_salt")


def lookup_join(
    left: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join to a lookup table, falling back to `skew_join` if the table is too large."""
    if estimate_size_bytes(lookup) <= _LOOKUP_BYTES:
        return left.join(
            F.broadcast(lookup), on if isinstance(on, str) else list(on), how
        )
    return skew_join(left, lookup, on, how)
