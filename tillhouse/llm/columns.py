"""Column expressions and DataFrame helpers shared by the corpus operators.

Operators preserve unrelated input columns. Temporary columns get non-conflicting names, and an
output column overwrites any input column of the same name.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# When every step writes its output to a table, this lets Spark clean up each step's shuffle files immediately.
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Arrow batches are held both off-heap in the JVM and in the Python worker, so they count twice toward executor memory.
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unused(df: DataFrame, *names: str) -> list[str]:
    """Prefix each name with enough underscores to avoid collisions with the columns of `df`."""
    existing_names = {name.lower() for name in df.columns}
    prefix = "_"
    while any(prefix + name in existing_names for name in names):
        prefix += "_"
    return [prefix + name for name in names]


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config for jobs run within the block. Use only for configs that cannot affect results."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def null_to_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """Tokenize on ASCII whitespace, returning an empty array for null."""
    # Splitting on a single literal character is much faster than splitting on a regex.
    return F.array_remove(
        F.split(F.regexp_replace(null_to_empty(text), r"[\x09-\x0D]", " "), " "), ""
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it repeatedly or inside lambdas."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column while preventing the optimizer from inlining its expensive expression into downstream filters."""
    return df.withColumn(name, F.explode_outer(F.array(value)))


def row_key(id_col: Column, *content_cols: Column) -> Column:
    """Build an (id, content hash) key to distinguish rows with repeated or null ids. Equal keys indicate duplicates."""
    content_hash = F.xxhash64(
        *[expr for col in content_cols for expr in (col.isNull(), col)]
    )
    return F.struct(id_col.alias("id"), content_hash.alias("content"))


def attach(df: DataFrame, key: Column, results_df: DataFrame) -> DataFrame:
    """Left join the non-key columns of `results_df` onto `df`. `results_df` must have at most one row per `key`."""
    key_col, result_col = unused(df, "own", "found")
    # Project the join key before the join so the columns it is derived from need not be shuffled.
    joined_df = df.withColumn(key_col, key).join(
        results_df.select(F.struct("*").alias(result_col)),
        F.col(key_col) == F.col(result_col)["key"],
        "left",
    )
    return joined_df.withColumns(
        {name: F.col(result_col)[name] for name in results_df.columns if name != "key"}
    ).drop(key_col, result_col)


def array_literal(values: Sequence[int] | Sequence[str], element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def with_range_bucket(
    df: DataFrame, name: str, key: Column, bounds: Column, num_bounds: int
) -> DataFrame:
    """Add a bucket index, using binary search to count the ascending `bounds` that are less than or equal to `key`."""
    df = df.withColumn(name, F.lit(0))
    for bit in reversed(range(num_bounds.bit_length())):
        candidate = F.col(name) + (1 << bit)
        df = df.withColumn(
            name,
            F.when(F.get(bounds, candidate - 1) <= key, candidate).otherwise(
                F.col(name)
            ),
        )
    return df
