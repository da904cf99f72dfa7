"""Balance groups of rows across tasks by weight. Hash partitioning can put several heavy groups in the same task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.operators.ranking import with_cumulative_sums


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def assign_udf_batches(
    df: DataFrame, group_cols: Sequence[str], weight: Column, target_weight: int
) -> DataFrame:
    """Add a UDF batch id, `call`, packing whole groups up to `target_weight` or one task's share, whichever is less.

    The last group in a batch may push it over that weight. `df` is read twice, so it should be narrow.
    """
    group_weights = df.groupBy(*group_cols).agg(F.sum(weight).alias("weight"))
    cumulative_weights = with_cumulative_sums(
        group_weights, [], list(map(F.col, group_cols)), upto=F.col("weight")
    )
    batch_id_expr = f"int((upto - weight) div least({target_weight}, upto_total div {_get_shuffle_partitions(df)} + 1)) AS call"
    return df.join(
        cumulative_weights.selectExpr(*group_cols, batch_id_expr), list(group_cols)
    )


def group_by_udf_batch(df: DataFrame, *group_cols: str) -> GroupedData:
    """Distribute UDF batches round-robin across partitions, then group by `call` and `group_cols`."""
    return df.repartitionById(_get_shuffle_partitions(df), "call").groupBy(
        "call", *group_cols
    )
