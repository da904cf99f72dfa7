"""Change sets: ordered inserts, updates, deletes and key updates applied as one atomic transaction."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame

from tillhouse.operators.bloom import sifted
from tillhouse.operators.cascade import drafting
from tillhouse.operators.conform import current_load_time
from tillhouse.schema import Table
from tillhouse.sources.lake import Lake
from tillhouse.sources.sql_tables import SQL_NAMES
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Insert:
    """Insert rows by case-insensitive column name. Omitted columns get their defaults; explicit nulls are kept."""

    table: Table
    rows: DataFrame


@dataclass(frozen=True)
class Update:
    """Update rows that satisfy `where` and match a row of `among`. `values` are evaluated against the old row."""

    table: Table
    values: Mapping[str, Column]
    where: Column | None = None
    among: DataFrame | None = None


@dataclass(frozen=True)
class Delete:
    """Delete rows that satisfy `where` and match a row of `among` on all of its columns."""

    table: Table
    where: Column | None = None
    among: DataFrame | None = None


@dataclass(frozen=True)
class UpdateKeys:
    """Update keys simultaneously from an old-to-new key mapping. Old keys missing from the table are ignored."""

    table: Table
    new_keys: DataFrame


def apply_changes(
    warehouse: Warehouse,
    changes: Iterable[Insert | Update | Delete | UpdateKeys],
    load_time: datetime | None = None,
) -> None:
    """Apply the changes in order and commit them atomically, or raise `ChangeRejectedError` and write nothing.

    Deletes and key updates cascade immediately, through any number of tables. Keys must be unique at every step, but
    foreign key checks are deferred to the end, so a child row may reference a parent added later in the change set.
    Only values written by the change set are validated or modified, and only folders with changed rows are rewritten.
    """
    load_time = load_time or current_load_time()
    with warehouse.change() as txn, drafting(txn) as draft:
        for change in changes:
            match change:
                case Insert(table, rows):
                    draft.insert(table, rows, load_time)
                case Update(table, values, where, among):
                    draft.update(table, values, where, among)
                case Delete(table, where, among):
                    draft.delete(table, where, among)
                case UpdateKeys(table, new_keys):
                    draft.change_keys(table, new_keys)
                case _:
                    raise TypeError(f"Not a change: {change!r}")
        draft.check()


def commit_sql_inserts(lake: Lake) -> None:
    """Validate rows inserted through plain SQL and commit them to the warehouse as one change set.

    Until then, the rows are visible only to SQL. Rows already committed by an interrupted call are skipped on retry.
    """
    sql_tables = lake.sql_tables
    snapshot = lake.warehouse.snapshot()
    sql_tables.follow(snapshot)
    pending_partitions = {
        table: partitions
        for table in SQL_NAMES
        if (partitions := sql_tables.inserted(table))
    }

    def build_insert(table: Table) -> Insert:
        df = sql_tables.read(table, pending_partitions[table])
        return Insert(
            table,
            df.subtract(
                sifted(snapshot.filed(table), df, [table.key]).select(*df.columns)
            ),
        )

    apply_changes(lake.warehouse, map(build_insert, pending_partitions))
    for table, partitions in pending_partitions.items():
        sql_tables.release(table, partitions)
