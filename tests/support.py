"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import bloom
from tillhouse.operators.frames import create_dataframe
from tillhouse.operators.skew import HOT_KEY_ROWS_CONF
from tillhouse.schema import (
    CAMPAIGNS,
    FEED_REPAIRS,
    FEEDS,
    MONEY,
    REVIEWS,
    SOURCE_LINES,
    TABLES,
    TIMESTAMP,
    VOUCHER_TRIAL,
    Table,
)

# The exported campaigns table has only the four source columns.
EXPORTED_TABLES = (
    *[
        Table(table.name, table.fields[:4]) if table == CAMPAIGNS else table
        for table in TABLES
    ],
    *[feed.staged for feed in FEEDS],
    FEED_REPAIRS,
    REVIEWS,
    VOUCHER_TRIAL,
    SOURCE_LINES,
)
LOAD_TIME = datetime(2024, 4, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    TIMESTAMP: pa.timestamp("us"),
    MONEY: pa.decimal128(12, 2),
}


def day(day_of_month: int) -> date:
    return date(2024, 3, day_of_month)


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp)


def create_table_df(
    spark: SparkSession, table: Table, rows: Iterable[Sequence]
) -> DataFrame:
    return create_dataframe(spark, table.ddl, rows)


def _normalize_value(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.12g}")
    return value


def to_multiset(rows: DataFrame | pa.Table | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset, treating NaNs as equal and rounding doubles to 12 significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns], strict=True)
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def write_parquet(path: Path, table: Table, rows: Iterable[Sequence]) -> None:
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in table.fields]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(table.columns, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_export(
    export_dir: Path, rows_by_table: Mapping[str, Sequence[Sequence]], files: int = 1
) -> str:
    """Write an export, splitting each table's rows round-robin across `files` files. Omitted tables are empty."""
    for table in EXPORTED_TABLES:
        rows = rows_by_table.get(table.name, [])
        for part in range(files):
            write_parquet(
                export_dir / f"{table.name}.parquet" / f"part-{part}.parquet",
                table,
                rows[part::files],
            )
    return str(export_dir)


def write_files(root: Path, files: Mapping[str, Sequence[str]]) -> None:
    for name, lines in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )


def get_file_mtimes(root: Path) -> dict[str, int]:
    """Map each file under `root` to its modification time in nanoseconds."""
    return {
        str(file): file.stat().st_mtime_ns for file in root.rglob("*") if file.is_file()
    }


def run_sql(export_dir: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB, with each table in `export_dir` registered as a view."""
    with duckdb.connect() as connection:
        for table in EXPORTED_TABLES:
            path = Path(export_dir) / f"{table.name}.parquet"
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame | pa.Table, export_dir: str, sql: str) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(export_dir, sql)
    assert actual.column_names == expected.column_names
    assert to_multiset(actual) == to_multiset(expected)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def like_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Disable auto-broadcast and lower the skew and Bloom thresholds so tiny inputs use the large-data code paths."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        HOT_KEY_ROWS_CONF: "12",
        bloom.BLOOM_THRESHOLD_CONF: "0",
    }
    with settings(spark, overrides), patch.object(
        bloom, "_LEAST_HISTORY_BYTES_PER_KEY", 0
    ):
        yield


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
