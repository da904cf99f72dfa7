"""Conform DataFrames to a table's schema, following the semantics of INSERT by column name."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import timestamp
from tillhouse.schema import BATCH_DATE, Field, Table


def current_load_time() -> datetime:
    """Return the current UTC time. It is captured once per load, so retried tasks write the same timestamp."""
    return datetime.now(UTC).replace(tzinfo=None)


def match_columns(
    df: DataFrame, table: Table, ignore: Collection[str] = ()
) -> DataFrame:
    """Rename columns to the table's names, ignoring case. Raise `ValueError` for duplicate or unknown names."""
    names = [name.lower() for name in df.columns]
    if len(set(names)) < len(names):
        raise ValueError(
            f"Columns for {table.name} repeat a name: {', '.join(df.columns)}"
        )
    if unknown := set(names) - set(table.columns) - set(ignore):
        raise ValueError(f"{table.name} has no column {', '.join(sorted(unknown))}")
    return df.toDF(*names)


def rename_by_position(df: DataFrame, table: Table) -> DataFrame:
    """Rename columns by position to the table's leading columns, as INSERT ... VALUES does."""
    if len(df.columns) > len(table.columns):
        raise ValueError(f"{table.name} has only {len(table.columns)} columns")
    return df.toDF(*table.columns[: len(df.columns)])


def conform_to_schema(
    df: DataFrame,
    table: Table,
    load_time: datetime | None = None,
    ignore: Collection[str] = (),
) -> DataFrame:
    """Reorder and cast `df` to the table's schema, dropping extra columns in `ignore`. Facts keep their batch date.

    An omitted column gets its default, or null if it has none; an explicit null stays null.
    Validate the values first: a value that is invalid for its target type cannot be cast.
    """
    matched = match_columns(df, table, ignore)
    input_cols = set(matched.columns)
    load_ts = timestamp(load_time or current_load_time())

    def resolve(field: Field) -> Column:
        if field.name in input_cols:
            return F.col(field.name)
        return load_ts if field.defaults_to_load_time else F.lit(None)

    batch_cols = input_cols & {BATCH_DATE} & {table.filed_by}
    return matched.select(
        *[resolve(field).cast(field.type).alias(field.name) for field in table.fields],
        *batch_cols,
    )
