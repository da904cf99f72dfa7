"""Map codes to labels and filter rows using lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.skew import lookup_join


def decode(
    df: DataFrame,
    column: str,
    mapping: DataFrame,
    *,
    strict: bool = False,
    fault: str | None = None,
) -> DataFrame:
    """Replace the codes in `column` with their labels from `mapping`, a DataFrame of (code, label) pairs.

    Null and unmapped codes both decode to null. `fault` names an optional error column that reports them as
    'missing' and 'unknown' respectively. In strict mode either fails the job, whichever columns are read downstream.
    """
    code, label = F.col(column), F.col("_label")
    labelled = lookup_join(df, mapping.toDF(column, "_label"), column, "left")
    if strict:
        message = F.concat(
            F.lit(f"No label for {column} "),
            F.coalesce(code.cast("string"), F.lit("null")),
        )
        labelled = labelled.filter(F.assert_true(label.isNotNull(), message).isNull())
    error_reason = F.when(code.isNull(), "missing").when(label.isNull(), "unknown")
    output_cols = [label.alias(name) if name == column else name for name in df.columns]
    return labelled.select(
        *output_cols, *([error_reason.alias(fault)] if fault else [])
    )


def filter_by_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose `key` is in `lookup`, unchanged."""
    lookup_keys = lookup.select(F.col(key).cast(df.schema[key].dataType))
    return lookup_join(df, lookup_keys, key, "left_semi").select(*df.columns)


def right_join_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the result of `filter_by_lookup`, plus a null-padded row for each unmatched lookup key.

    A right join gives the same rows but cannot broadcast the lookup, so it would shuffle all of `df`.
    """
    matched = filter_by_lookup(df, lookup, key)
    return union_by_name(
        [
            matched,
            lookup.select(key).join(matched.select(key).distinct(), key, "left_anti"),
        ]
    )
