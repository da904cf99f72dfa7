"""Table constraint checks as DataFrame operations, to catch rows a database would reject before writing them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import is_in_money_range, is_finite
from tillhouse.functions.text import stored_length
from tillhouse.operators.bloom import filter_by_keys, sifted
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.newest import find_duplicate_keys
from tillhouse.operators.skew import lookup_join, skew_join, spread
from tillhouse.schema import MONEY, Field, Table
from tillhouse.sources.key_index import KeyIndex

# Returns a table's rows, either as stored or as they will be after the current load.
TableReader = Callable[[Table], DataFrame]

# Maps rule names to the coarser rejection reasons recorded on invalid rows.
_REASON_BY_RULE = {"not_finite": "bad_amount", "overflow": "bad_amount"}


class ConstraintError(ValueError):
    """Raised when a change would violate a constraint. No part of the change is written."""


@dataclass(frozen=True)
class Rule:
    """A row-level check on one column. `length` is the string length being checked, if any."""

    name: str
    column: str
    broken: Column
    length: Column | None = None


def row_key(key: str) -> Column:
    """Cast a key to string so that violations from different tables share one report schema."""
    return F.col(key).cast("string").alias("row_key")


def required_rules(df: DataFrame, table: Table) -> list[Rule]:
    """Build NOT NULL rules for required columns. A missing column fails for every row."""
    input_columns = set(df.columns)
    return [
        Rule(
            "null_required",
            field.name,
            F.col(field.name).isNull() if field.name in input_columns else F.lit(True),
        )
        for field in table.fields
        if field.required
    ]


def domain_rules(df: DataFrame, table: Table) -> list[Rule]:
    """Build rules that check values against the table's column types. Nulls pass."""
    input_types = dict(df.dtypes)
    rules = []
    for field in (field for field in table.fields if field.name in input_types):
        value = F.col(field.name)
        if field.max_length:
            length = stored_length(value.cast("string"))
            rules.append(
                Rule("too_long", field.name, length > field.max_length, length)
            )
        elif input_types[field.name] == field.type:
            continue
        elif field.type == MONEY and input_types[field.name] == "double":
            rules.append(Rule("not_finite", field.name, ~is_finite(value)))
            rules.append(
                Rule(
                    "overflow", field.name, is_finite(value) & ~is_in_money_range(value)
                )
            )
        else:
            rules.append(
                Rule(
                    "bad_value",
                    field.name,
                    value.isNotNull() & value.try_cast(field.type).isNull(),
                )
            )
    return rules


def padding_rules(df: DataFrame, table: Table) -> list[Rule]:
    """Build extra rules for trailing spaces, which a database trims from overlong strings and ignores in keys."""
    text_fields = [
        field for field in table.fields if field.max_length and field.name in df.columns
    ]
    rules = [
        Rule("too_long", field.name, F.length(field.name) > field.max_length)
        for field in text_fields
    ]
    return rules + [Rule("padded_key", table.key, F.col(table.key).endswith(" "))] * (
        table.fields[0] in text_fields
    )


def broken_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per input row and violated rule, adding `rule_name`, `column_name` and `text_length`."""

    def evaluate_rule(rule: Rule) -> Column:
        length = F.lit(None) if rule.length is None else rule.length
        return F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.lit(rule.column).alias("column_name"),
            length.cast("bigint").alias("text_length"),
            rule.broken.alias("_broken"),
        )

    has_violation = F.lit(False)
    for rule in rules:
        has_violation |= rule.broken
    results_df = df.filter(has_violation).select(
        "*", F.inline(F.array(*map(evaluate_rule, rules)))
    )
    return results_df.filter("_broken").drop("_broken")


def join_parent(
    df: DataFrame, field: Field, parent_df: DataFrame, how: str
) -> DataFrame:
    """Join `df` to its parent table on the foreign key `field`."""
    join = lookup_join if field.parent.is_lookup else skew_join
    return join(
        df, parent_df.withColumnRenamed(field.parent.key, field.name), field.name, how
    )


def find_orphans(df: DataFrame, field: Field, read_table: TableReader) -> DataFrame:
    """Return rows whose foreign key `field` has no match in the parent table. Nulls are ignored."""
    parent_df = read_table(field.parent).select(field.parent.key)
    return join_parent(
        df.filter(F.col(field.name).isNotNull()), field, parent_df, "left_anti"
    )


def mark_existing_keys(
    incoming_df: DataFrame,
    key: str,
    existing: DataFrame | KeyIndex,
    source: DataFrame | None = None,
    *,
    tasks: int = 1,
    batch_rows: int | None = None,
) -> DataFrame:
    """Add a boolean `held` column indicating whether each key is in the `existing` table or key index.

    `incoming_df` must have few rows per key, as must `source`, an optional DataFrame with the same keys that is
    cheaper to recompute. Rows are repartitioned into at least `tasks` partitions (see `spread`) for the join and
    for downstream operations on the same key. `batch_rows` is an upper bound on the incoming row count, which
    allows an unindexed table to be prefiltered (see `sifted`) instead of shuffled.
    """
    batch_df = incoming_df if source is None else source
    if not isinstance(existing, KeyIndex):
        incoming_df = spread(incoming_df, tasks, key)
        keys_df = sifted(existing.select(key), batch_df, [key], batch_rows)
    elif tasks <= existing.buckets:
        incoming_df = existing.aligned(incoming_df)
        keys_df = existing.keys_near(batch_df)
    else:
        # The index has too few buckets for this many rows, so look up only the keys and join the matches back.
        incoming_df = spread(incoming_df, tasks, key)
        keys_df = spread(existing.keys_among(batch_df), tasks, key)
    flagged_df = incoming_df.join(keys_df.withColumn("held", F.lit(True)), key, "left")
    return flagged_df.withColumn("held", F.col("held").isNotNull())


def with_rejection_reason(
    df: DataFrame,
    table: Table,
    read_table: TableReader,
    extra_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Add a `reason` column with the first row-level check that fails, or null if the row is valid.

    Checks run in order: 'null_required', then 'too_long', 'bad_amount' or 'bad_value' by column, then
    'unknown_<parent>' for a dangling foreign key. Key uniqueness is not checked here.
    """
    rules = [*required_rules(df, table), *domain_rules(df, table), *extra_rules]
    joined_df = df
    for field in (field for field in table.foreign_keys if field.name in df.columns):
        has_parent_col = f"_has_{field.name}"
        parent_df = read_table(field.parent).select(
            field.parent.key, F.lit(True).alias(has_parent_col)
        )
        joined_df = join_parent(joined_df, field, parent_df, "left")
        is_orphan = F.col(field.name).isNotNull() & F.col(has_parent_col).isNull()
        rules.append(Rule(f"unknown_{field.parent.noun}", field.name, is_orphan))
    reason = F.coalesce(
        *[
            F.when(rule.broken, _REASON_BY_RULE.get(rule.name, rule.name))
            for rule in rules
        ]
    )
    return joined_df.select(*df.columns, reason.alias("reason"))


def violation_report(
    invalid_df: DataFrame,
    table: Table,
    rule: Column | str,
    column: Column | str,
    key: str,
) -> DataFrame:
    """Format each row of `invalid_df` as (table_name, rule_name, column_name, row_key), using `key` as row_key."""
    labels = {"table_name": table.name, "rule_name": rule, "column_name": column}
    return invalid_df.select(
        *[F.lit(value).alias(name) for name, value in labels.items()], row_key(key)
    )


def violations(
    df: DataFrame,
    table: Table,
    read_table: TableReader,
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Return all constraint violations in `df` as (table_name, rule_name, column_name, row_key).

    Pass the table's stored rows as `existing_df` to also check unique columns against existing values.
    Each duplicate or already stored value is reported once, with the value as `row_key`. Nulls never conflict.
    """
    row_violations_df = broken_rules(
        df, required_rules(df, table) + domain_rules(df, table)
    )
    reports = [
        violation_report(
            row_violations_df,
            table,
            F.col("rule_name"),
            F.col("column_name"),
            table.key,
        )
    ]
    for field in (field for field in table.fields if field.name in df.columns):
        name = field.name
        if field.parent:
            rule_name = f"unknown_{field.parent.noun}"
            reports.append(
                violation_report(
                    find_orphans(df, field, read_table),
                    table,
                    rule_name,
                    name,
                    table.key,
                )
            )
        if field.unique or name == table.key:
            values_df = df.select(F.col(name).try_cast(field.type).alias(name)).dropna()
            reports.append(
                violation_report(
                    find_duplicate_keys(values_df, [name]),
                    table,
                    "repeated_key",
                    name,
                    name,
                )
            )
            if existing_df is not None:
                conflicts_df = filter_by_keys(
                    existing_df.select(name).dropna(), values_df.distinct(), [name]
                )
                reports.append(
                    violation_report(conflicts_df, table, "already_stored", name, name)
                )
    return union_by_name(reports)
