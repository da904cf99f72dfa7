"""Table-wide rankings that avoid a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1 in `rank_col`.

    Spark keeps only `n` rows per group in each task before the shuffle, so large groups are safe.
    """
    ranked_df = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked_df.filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("bigint")
    )


def with_cumulative_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    **values: Column,
) -> DataFrame:
    """Add each value's cumulative sum as `<name>` and its group total as `<name>_total`. `order_by` must have no ties.

    Rows are range-partitioned and summed in parallel, then offset by the totals of the preceding partitions.
    Range bounds come from a sample, so the partitioned data is materialized before it is read twice.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    # These windows contain only one row per range partition.
    group_window = Window.partitionBy(*group_cols)
    sums_df = partitioned_df.groupBy(*group_cols, "_range").agg(
        *[F.sum(value).alias(name) for name, value in values.items()]
    )
    offsets_df = sums_df.select(
        *group_cols,
        "_range",
        *[
            (F.sum(name).over(group_window.orderBy("_range")) - F.col(name)).alias(name)
            for name in values
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in values],
    )
    local_window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_sums = {
        name: F.col(name) + F.sum(value).over(local_window)
        for name, value in values.items()
    }
    return (
        partitioned_df.join(offsets_df, [*group_cols, "_range"])
        .withColumns(cumulative_sums)
        .drop("_range")
    )


def compute_quantile_bounds(
    df: DataFrame, group_col: str, value_col: str, num_buckets: int
) -> DataFrame:
    """Compute each group's exact quantile bounds as a `limits` array; see `assign_quantile_bucket`.

    A row with w strictly lower values out of n falls in bucket 1 + floor(num_buckets * w / n). That exceeds k
    exactly when its value exceeds the ceil(k * n / num_buckets)-th smallest, so those values are the bounds.
    """
    counts_df = df.groupBy(group_col, value_col).agg(F.count("*").alias("_rows"))
    cumulative_df = with_cumulative_sums(
        counts_df, [group_col], [F.col(value_col)], _upto=F.col("_rows")
    )
    quantile_conditions = [
        F.col("_upto") * num_buckets >= F.col("_upto_total") * k
        for k in range(1, num_buckets)
    ]
    bounds = [
        F.min(F.when(condition, F.col(value_col))) for condition in quantile_conditions
    ]
    return cumulative_df.groupBy(group_col).agg(F.array(*bounds).alias("limits"))


def assign_quantile_bucket(value: Column, bounds: Column, num_buckets: int) -> Column:
    """Return the quantile bucket of `value`, from 1 to `num_buckets`. Equal values share a bucket."""
    return sum(
        ((value > bounds[k]).cast("int") for k in range(num_buckets - 1)), F.lit(1)
    )
