"""Stage and validate inserts, updates, deletes and key changes, including cascades, before writing anything.

Only affected rows are staged. Stored tables are scanned to find them, but are never copied or cached.
When rows are selected by key and the table has a key index, the scan is pruned to the matching partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.functions.times import day_of, timestamp
from tillhouse.operators.bloom import get_bloom_threshold_bytes, filter_by_keys
from tillhouse.operators.conform import match_columns
from tillhouse.operators.constraints import (
    ConstraintError,
    broken_rules,
    domain_rules,
    find_orphans,
    required_rules,
    row_key,
    violation_report,
)
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.newest import find_duplicate_keys
from tillhouse.operators.skew import estimate_size_bytes, lookup_join
from tillhouse.schema import BATCH_DATE, TABLES, Field, Table
from tillhouse.session import run_concurrently
from tillhouse.sources.key_index import read_pruned_by_index, find_existing_keys
from tillhouse.sources.scratch import materialize, materialized
from tillhouse.sources.warehouse import FOLDER, WriteTransaction

# Change-tracking columns added to each staged row, with their initial values. `_origin` is set only on deleted rows.
_TRACKING_COLUMNS = {
    "_origin": "string(NULL)",
    "_changed": "false",
    "_written": "CAST(array() AS array<string>)",
    "_unconverted": "CAST(array() AS array<string>)",
}
_Step = Callable[[DataFrame], DataFrame]


class ChangeRejectedError(ConstraintError):
    """A change violates constraints. `violations` lists each one's table_name, rule_name, column_name and row_key."""

    def __init__(self, violations: DataFrame):
        self.violations = violations
        counts = sorted(
            violations.groupBy("table_name", "column_name", "rule_name")
            .count()
            .collect()
        )
        super().__init__(
            "; ".join(
                f"{table}.{column}: {count} {rule}"
                for table, column, rule, count in counts
            )
        )


class _Delta(NamedTuple):
    """A table's staged rows, and the partition folders that the changed rows came from."""

    rows: DataFrame
    folders: list[str]

    @property
    def alive(self) -> DataFrame:
        return self.rows.filter("_origin IS NULL")


def _find_referencing_fields(table: Table) -> list[tuple[Table, Field]]:
    return [
        (child, field)
        for child in TABLES
        for field in child.foreign_keys
        if field.parent == table
    ]


def _apply_assignments(
    df: DataFrame, table: Table, values: Mapping[str, Column]
) -> DataFrame:
    """Assign `values` to the rows flagged `_hit`. All expressions are evaluated against the pre-update row."""
    matched, changed = F.col("_hit"), F.lit(False)
    typed = {name: value.try_cast(table.types[name]) for name, value in values.items()}
    for name, value in typed.items():
        changed |= ~value.eqNullSafe(F.col(name))
    failed_casts = F.array(
        *[
            F.when(values[name].isNotNull() & typed[name].isNull(), name)
            for name in values
        ]
    )
    tracking = {
        "_changed": F.col("_changed") | changed,
        "_written": F.array_union("_written", F.lit(list(values))),
        "_unconverted": F.concat(
            F.array_except("_unconverted", F.lit(list(values))),
            F.array_compact(failed_casts),
        ),
    }
    return df.withColumns(
        {
            name: F.when(matched, new).otherwise(F.col(name))
            for name, new in (typed | tracking).items()
        }
    )


def _mark_deleted(df: DataFrame, origin: Column) -> DataFrame:
    return df.withColumns(
        {
            "_origin": F.when(F.col("_hit"), origin),
            "_changed": F.expr("_changed OR _hit"),
        }
    )


class PendingChanges:
    """Changes staged on the `change` transaction. Each operation sees earlier ones and cascades immediately.

    An operation that produces a null key, or duplicates a key or unique value, raises `ChangeRejectedError`
    immediately. All other constraints are deferred to `check`, which validates the final state.
    """

    def __init__(self, change: WriteTransaction, scratch: ExitStack):
        self._change, self._scratch = change, scratch
        self._deltas: dict[Table, _Delta] = {}

    def insert(self, table: Table, df: DataFrame, load_time: datetime) -> None:
        """Insert by case-insensitive column name. Omitted columns get defaults. Fact rows may supply a batch date."""
        is_batched = table.filed_by == BATCH_DATE
        source = match_columns(df, table, [BATCH_DATE] * is_batched)
        defaults = {
            field.name: timestamp(load_time)
            for field in table.fields
            if field.defaults_to_load_time
        }
        values = dict.fromkeys(table.columns, F.lit(None)) | defaults
        values |= {name: F.col("_given")[name] for name in source.columns}
        batch = values.pop(BATCH_DATE, F.col("modifieddate"))

        initial = {
            name: f"CAST(NULL AS {dtype})" for name, dtype in table.types.items()
        }
        initial |= {
            "_stored_key": initial[table.key],
            "_key_before": initial[table.key],
            FOLDER: "string(NULL)",
        }
        initial |= _TRACKING_COLUMNS | {"_changed": "true", "_hit": "true"}
        base = source.selectExpr(
            "struct(*) AS _given",
            *[f"{value} AS {name}" for name, value in initial.items()],
        )
        inserted = (
            _apply_assignments(base, table, values)
            .withColumns({BATCH_DATE: day_of(batch)} if is_batched else {})
            .drop("_given")
        )
        staged = (
            [self._deltas[table].rows.withColumn("_hit", F.lit(False))]
            if table in self._deltas
            else []
        )
        if self._record(table, [inserted, *staged]):
            self._check_keys(table, table.columns)

    def update(
        self,
        table: Table,
        values: Mapping[str, Column],
        where: Column | None = None,
        lookup: DataFrame | None = None,
    ) -> None:
        """Update rows that satisfy `where` and match a row of `lookup` on all its columns. Key changes cascade."""
        if unknown := values.keys() - set(table.columns):
            raise ValueError(f"{table.name} has no column {', '.join(sorted(unknown))}")
        lookup = self._listed(lookup)
        self._set(table, self._chooser(where, lookup), values, lookup)

    def change_keys(self, table: Table, new_keys: DataFrame) -> None:
        """Update primary keys from (old, new) pairs. All updates apply simultaneously, so keys can be swapped."""
        key_map = self._keep(new_keys.toDF(table.key, "_new_key").distinct())
        self._set(
            table,
            lambda df: self._matched(df, key_map, [table.key]),
            {table.key: F.col("_new_key")},
            key_map,
        )

    def delete(
        self, table: Table, where: Column | None = None, lookup: DataFrame | None = None
    ) -> None:
        """Delete rows, selected as in `update`, and cascade to referencing rows. Null foreign keys never match."""
        lookup = self._listed(lookup)
        matcher = self._chooser(where, lookup)
        if self._edit(
            table,
            lambda df: _mark_deleted(matcher(df), F.col(table.key).cast("string")),
            lookup,
        ):
            self._cascade_deletions(table)

    def deletions(self) -> list[DataFrame]:
        """Return each affected table's deleted rows as table_name, row_key and `origin`, the cascade's root key."""
        return [
            delta.rows.filter("_origin IS NOT NULL").select(
                F.lit(table.name).alias("table_name"),
                row_key(table.key),
                F.col("_origin").alias("origin"),
            )
            for table, delta in self._deltas.items()
        ]

    def check(self) -> None:
        """Raise `ChangeRejectedError` if an inserted or updated value is invalid or is an orphaned foreign key.

        Existing violations in values that these changes did not write are ignored.
        """
        reports = []
        for table, delta in self._deltas.items():
            df = delta.alive
            violations = broken_rules(
                df, required_rules(df, table) + domain_rules(df, table)
            )
            new_violations = violations.filter(
                "array_contains(array_except(_written, _unconverted), column_name)"
            )
            failed_casts = df.withColumn("column_name", F.explode("_unconverted"))
            reports += [
                violation_report(
                    new_violations,
                    table,
                    F.col("rule_name"),
                    F.col("column_name"),
                    table.key,
                ),
                violation_report(
                    failed_casts, table, "bad_value", F.col("column_name"), table.key
                ),
                *[self._dangling(table, field) for field in table.foreign_keys],
            ]
        self._reject(reports)

    def write(self) -> None:
        """Rewrite the partitions that contain changed rows. Updated fact rows stay in their original batch."""

        def rewrite(table: Table) -> None:
            delta = self._deltas[table]
            old_keys = delta.rows.filter(f"_changed AND {FOLDER} IS NOT NULL").select(
                F.col("_stored_key").alias(table.key)
            )
            upserts = delta.alive.filter("_changed")
            if delta.folders or not upserts.isEmpty():
                self._change.rewrite(table, delta.folders, old_keys, upserts)

        run_concurrently(self._change.spark, rewrite, self._deltas)

    def _keep(self, df: DataFrame) -> DataFrame:
        return self._scratch.enter_context(materialized(df))

    def _untouched(self, table: Table, stored: DataFrame, stored_key: str) -> DataFrame:
        """Return the `stored` rows that have no staged version. `stored_key` is the column with their original key."""
        if table not in self._deltas:
            return stored
        staged_keys = (
            self._deltas[table]
            .rows.select(F.col("_stored_key").alias(stored_key))
            .dropna()
        )
        return stored.join(staged_keys, stored_key, "left_anti")

    @staticmethod
    def _matched(df: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
        joined = lookup_join(df, lookup.withColumn("_hit", F.lit(True)), on, "left")
        return joined.withColumn("_hit", F.col("_hit").isNotNull())

    def _listed(self, lookup: DataFrame | None) -> DataFrame | None:
        return None if lookup is None else self._keep(lookup.distinct())

    def _chooser(self, where: Column | None, lookup: DataFrame | None) -> _Step:
        predicate = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
        if lookup is None:
            return lambda df: df.withColumn("_hit", predicate)
        return lambda df: self._matched(df, lookup, lookup.columns).withColumn(
            "_hit", F.col("_hit") & predicate
        )

    def _edit(
        self, table: Table, transform: _Step, lookup: DataFrame | None = None
    ) -> bool:
        """Apply `transform`, which flags its matches as `_hit`, to all non-deleted rows. Return whether any matched.

        Pass `lookup` to prune the scan if `transform` only affects rows that match it.
        """
        tracking = {name: F.expr(sql) for name, sql in _TRACKING_COLUMNS.items()}
        tracking |= dict.fromkeys(("_stored_key", "_key_before"), F.col(table.key))
        stored = (
            self._change.filed(table)
            if lookup is None
            else read_pruned_by_index(self._change, table, lookup)
        )
        if estimate_size_bytes(stored) > get_bloom_threshold_bytes(stored.sparkSession):
            # Find the matching partitions using only the filter columns, so other columns are read only from those.
            partitions = (
                transform(stored.withColumns(tracking))
                .filter("_hit")
                .select(FOLDER)
                .distinct()
            )
            stored = self._change.filed(
                table, [folder for (folder,) in partitions.collect()]
            )
        matched = (
            transform(stored.withColumns(tracking))
            .filter("_hit")
            .select(*stored.columns, *tracking, "_hit")
        )
        dfs = [self._untouched(table, matched, "_stored_key")]
        if delta := self._deltas.get(table):
            staged = transform(
                delta.alive.drop("_hit").withColumn("_key_before", F.col(table.key))
            )
            deleted = delta.rows.filter("_origin IS NOT NULL").withColumn(
                "_hit", F.lit(False)
            )
            dfs += [staged.select(*deleted.columns), deleted]
        return self._record(table, dfs)

    def _record(self, table: Table, dfs: Sequence[DataFrame]) -> bool:
        metrics = Observation()
        folders = F.collect_set(F.when(F.col("_changed"), F.col(FOLDER))).alias(
            "folders"
        )
        staged = self._keep(
            union_by_name(dfs).observe(
                metrics, F.count_if("_hit").alias("hits"), folders
            )
        )
        if has_matches := bool(metrics.get.get("hits")):
            self._deltas[table] = _Delta(staged, list(metrics.get["folders"]))
        return has_matches

    def _set(
        self,
        table: Table,
        matcher: _Step,
        values: Mapping[str, Column],
        lookup: DataFrame | None,
    ) -> None:
        if not self._edit(
            table, lambda df: _apply_assignments(matcher(df), table, values), lookup
        ):
            return
        self._check_keys(table, list(values))
        rekeyed = self._deltas[table].rows.filter(
            f"_hit AND _key_before != {table.key}"
        )
        for child, field in (
            _find_referencing_fields(table) if table.key in values else ()
        ):
            self._repoint(
                child,
                field,
                rekeyed.selectExpr(
                    f"_key_before AS {field.name}", f"{table.key} AS _new_key"
                ),
            )

    def _repoint(self, child: Table, field: Field, key_map: DataFrame) -> None:
        values = {field.name: F.col("_new_key")}
        self._edit(
            child,
            lambda df: _apply_assignments(
                self._matched(df, key_map, [field.name]), child, values
            ),
        )

    def _cascade_deletions(self, table: Table) -> None:
        deleted = self._deltas[table].rows.filter("_hit")
        for child, field in _find_referencing_fields(table):
            self._delete_children(
                child,
                field,
                deleted.selectExpr(f"{table.key} AS {field.name}", "_origin AS _cause"),
            )

    def _delete_children(self, child: Table, field: Field, parents: DataFrame) -> None:
        if self._edit(
            child,
            lambda df: _mark_deleted(
                self._matched(df, parents, [field.name]), F.col("_cause")
            ),
        ):
            self._cascade_deletions(child)

    def _check_keys(self, table: Table, written_cols: Sequence[str]) -> None:
        """Validate primary key and unique constraints on the columns written by the latest operation."""
        matched = self._deltas[table].rows.filter("_hit")
        unique_cols = [
            table.key,
            *[field.name for field in table.fields if field.unique],
        ]
        reports = [
            report
            for name in unique_cols
            if name in written_cols
            for report in self._repeats(table, name)
        ]
        if table.key in written_cols:
            ambiguous_keys = find_duplicate_keys(
                matched.select("_key_before").dropna(), ["_key_before"]
            )
            reports += [
                violation_report(
                    matched.filter(F.isnull(table.key)),
                    table,
                    "null_required",
                    table.key,
                    "_key_before",
                ),
                violation_report(
                    ambiguous_keys, table, "several_new_keys", table.key, "_key_before"
                ),
            ]
        self._reject(reports)

    def _repeats(self, table: Table, column: str) -> list[DataFrame]:
        grouped = self._deltas[table].alive.dropna(subset=column).groupBy(column)
        values = self._keep(
            grouped.agg(
                F.count("*").alias("rows"), F.bool_or("_hit").alias("new")
            ).filter("new")
        )
        if column == table.key:
            stored = find_existing_keys(self._change, table, values)
        else:
            stored = filter_by_keys(
                self._change.read(table).dropna(subset=column), values, [column]
            )
        return [
            violation_report(
                values.filter("rows > 1"), table, "repeated_key", column, column
            ),
            violation_report(
                self._untouched(table, stored, table.key),
                table,
                "already_stored",
                column,
                column,
            ),
        ]

    def _dangling(self, table: Table, field: Field) -> DataFrame:
        df = self._deltas[table].alive.filter(F.array_contains("_written", field.name))
        key = field.parent.key
        stored = find_existing_keys(
            self._change,
            field.parent,
            df.select(F.col(field.name).alias(key)).distinct(),
        )
        parents = [self._untouched(field.parent, stored, key)]
        parents += (
            [self._deltas[field.parent].alive.select(key)]
            if field.parent in self._deltas
            else []
        )
        orphans = find_orphans(df, field, lambda _: union_by_name(parents))
        return violation_report(
            orphans, table, f"unknown_{field.parent.noun}", field.name, table.key
        )

    def _reject(self, reports: Sequence[DataFrame]) -> None:
        if reports and not (violations := self._keep(union_by_name(reports))).isEmpty():
            raise ChangeRejectedError(materialize(violations))


@contextmanager
def drafting(change: WriteTransaction) -> Iterator[PendingChanges]:
    """Yield a `PendingChanges` and write it to the `change` transaction on exit, unless the block raises."""
    with ExitStack() as scratch:
        yield (pending := PendingChanges(change, scratch))
        pending.write()
