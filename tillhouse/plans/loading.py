"""Load staged batches into the warehouse and quarantine rejected rows."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.functions.text import stored_length
from tillhouse.functions.times import is_in_dates
from tillhouse.operators.admission import (
    deduplicate_records,
    judge_keys,
    validate_marked_keys,
)
from tillhouse.operators.bloom import sifted
from tillhouse.operators.codes import decode
from tillhouse.operators.conform import conform_to_schema, current_load_time
from tillhouse.operators.constraints import (
    TableReader,
    mark_existing_keys,
    padding_rules,
    with_rejection_reason,
)
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.skew import (
    HotKeys,
    estimate_size_bytes,
    find_hot_keys,
    get_hot_key_threshold,
    lookup_join,
)
from tillhouse.plans.lookups import seed
from tillhouse.plans.staging import (
    resolve_source_files,
    get_staged_delivery,
    write_by_delivery,
)
from tillhouse.schema import BATCH_DATE, GENDER_CODES, TABLES, USERS, Feed, Table
from tillhouse.session import run_concurrently
from tillhouse.sources.days import DatePartitionedTable
from tillhouse.sources.key_index import get_key_lookup
from tillhouse.sources.lake import Lake
from tillhouse.sources.ledger import BatchCounts, Deliveries, Delivery, Ledger
from tillhouse.sources.scratch import materialized
from tillhouse.sources.warehouse import FOLDER, WriteTransaction, regrouped
from tillhouse.transforms.users import merge_changes, newest_profiles, repeated_users

LoadResult = dict[Feed, dict[date, BatchCounts]]
# Receives the rows that a load writes to a table. It may receive them again if an interrupted load is retried.
Sink = Callable[[Table, DataFrame], None]

_DUPLICATE_USERS_SCHEMA = "batch_date date, userid bigint, rows_before bigint, rows_after bigint, still_repeated boolean, batch_rows bigint"
_MAX_LABEL_LENGTH = next(
    field.max_length for field in USERS.fields if field.name == "gender"
)


@dataclass(frozen=True)
class ValidationOptions:
    """Options for how strictly strings are validated against table constraints."""

    # Whether to reject a user whose gender label is too long for the users table.
    labels: bool = True
    # Whether trailing spaces count towards lengths and are disallowed in keys, as a database requires.
    padding: bool = False

    def length(self, text: Column) -> Column:
        return F.length(text) if self.padding else stored_length(text)


@dataclass(frozen=True)
class _ValidationResult:
    """The result of validating one feed: its counts, the rows to load, and the quarantine and report rows."""

    counts: dict[date, BatchCounts]
    accepted: DataFrame
    findings: dict[DatePartitionedTable, DataFrame]
    # Partition folders containing the existing rows that the accepted rows replace.
    folders: Collection[str] = ()

    def with_files(self, deliveries: Mapping[date, Delivery]) -> _ValidationResult:
        """Return a copy that counts unparseable lines as read and includes batches whose files produced no rows."""
        counts = dict(self.counts)
        for day, delivery in deliveries.items():
            if delivery.files or delivery.unreadable:
                rows_read, rows_valid, rows_written = counts.get(day, BatchCounts())
                counts[day] = BatchCounts(
                    rows_read + delivery.unreadable, rows_valid, rows_written
                )
        return replace(self, counts=counts)


def duplicate_users_report(lake: Lake) -> DatePartitionedTable:
    return DatePartitionedTable(
        lake.spark, lake.report_path("repeated_users"), _DUPLICATE_USERS_SCHEMA
    )


def validate_user_updates(
    updates: DataFrame,
    read_table: TableReader,
    checks: ValidationOptions = ValidationOptions(),
) -> DataFrame:
    """Apply `with_rejection_reason` to user updates, whose gender is still a code and must exist in the lookup."""
    coded_df = updates.withColumnRenamed("gender", "gender_code")
    label_fits = (
        checks.length(F.col("gendername")) <= _MAX_LABEL_LENGTH
        if checks.labels
        else F.lit(True)
    )
    gender_codes = read_table(GENDER_CODES).select(
        F.col("gender").alias("gender_code"), label_fits.alias("fits")
    )
    checked_df = lookup_join(
        with_rejection_reason(coded_df, USERS, read_table),
        gender_codes,
        "gender_code",
        "left",
    )
    reason = F.coalesce(
        "reason",
        F.when(F.col("fits").isNull(), "unknown_gender").when(
            ~F.col("fits"), "too_long"
        ),
    )
    return checked_df.withColumnRenamed("gender_code", "gender").select(
        *updates.columns, reason.alias("reason")
    )


def count_by_day(rows: DataFrame) -> dict[date, BatchCounts]:
    sums = [F.coalesce(F.sum(name), F.lit(0)) for name in BatchCounts._fields]
    return {
        day: BatchCounts(*counts)
        for day, *counts in rows.groupBy(BATCH_DATE).agg(*sums).collect()
    }


@dataclass(frozen=True)
class _FeedValidator:
    """Validates a feed against the tables in a transaction. Results are readable only while `scratch` is open.

    A `small` batch has fewer rows than the hot key threshold. It runs in a single task to avoid shuffles.
    """

    lake: Lake
    change: WriteTransaction
    read: TableReader
    checks: ValidationOptions
    scratch: ExitStack
    small: bool

    def upserts(self, feed: Feed, rows: DataFrame) -> _ValidationResult:
        checked_df = validate_user_updates(rows, self.read, self.checks)
        is_valid = F.col("reason").isNull()
        # Three steps read the checked rows. For a small batch, materializing them is cheaper than recomputing them.
        checked_df = self._keep(checked_df) if self.small else checked_df
        hot_keys = (
            HotKeys(("userid",), ()) if self.small else find_hot_keys(rows, "userid")
        )
        batch_rows = (
            get_hot_key_threshold(self.lake.spark) if self.small else hot_keys.all_rows
        )
        existing_df = sifted(self.change.filed(USERS), rows, ["userid"], batch_rows)
        observation = Observation()
        changes_df = merge_changes(
            checked_df.filter(is_valid),
            existing_df,
            carry=["vouchercode", FOLDER],
            hot=hot_keys,
        )
        upserts_df = changes_df.filter(F.col("merge_action").isin("insert", "update"))
        profiles_df = upserts_df.select(
            "userid", "profile.*", "updatedtime", BATCH_DATE, "vouchercode", FOLDER
        )
        decoded_df = decode(profiles_df, "gender", self.read(GENDER_CODES))
        upserts_df = self._keep(
            decoded_df.observe(
                observation, F.collect_set(FOLDER).alias("folders")
            ).drop(FOLDER)
        )
        count_dfs = [
            checked_df.selectExpr(
                BATCH_DATE, "1 AS rows_read", "INT(reason IS NULL) AS rows_valid"
            ),
            upserts_df.selectExpr(BATCH_DATE, "1 AS rows_written"),
        ]
        findings = {
            self.lake.refused_rows(feed): deduplicate_records(
                checked_df.filter(~is_valid)
            ),
            duplicate_users_report(self.lake): repeated_users(
                self._gathered(rows), hot_keys
            ),
        }
        counts = count_by_day(self._gathered(union_by_name(count_dfs)))
        # Each user is written at most once per day, so no hot keys remain.
        accepted_df = newest_profiles(upserts_df, replace(hot_keys, hashes=()))
        return _ValidationResult(
            counts, accepted_df, findings, observation.get.get("folders", ())
        )

    def appends(self, feed: Feed, rows: DataFrame) -> _ValidationResult:
        extra_rules = padding_rules(rows, feed.target) if self.checks.padding else ()
        checked_df = with_rejection_reason(rows, feed.target, self.read, extra_rules)
        is_valid = F.col("reason").isNull()
        existing_keys = get_key_lookup(
            self.change, feed.target, batch_bytes=estimate_size_bytes(rows)
        )
        if self.small:
            checked_df = self._keep(
                mark_existing_keys(
                    checked_df,
                    feed.key,
                    existing_keys,
                    rows,
                    batch_rows=get_hot_key_threshold(self.lake.spark),
                )
            )
            valid_df = validate_marked_keys(
                checked_df.filter(is_valid).drop("reason"), feed.key
            )
        else:
            valid_df = judge_keys(
                checked_df.filter(is_valid).drop("reason"), feed.key, existing_keys
            )
        invalid_df = deduplicate_records(checked_df.filter(~is_valid).drop("held"))
        classified_df = union_by_name(
            [valid_df.withColumn("rows_valid", F.col("copies")), invalid_df]
        )
        classified_df = (
            self._gathered(classified_df) if self.small else self._keep(classified_df)
        )
        counts_df = classified_df.selectExpr(
            BATCH_DATE,
            "copies AS rows_read",
            "rows_valid",
            "INT(reason IS NULL) AS rows_written",
        )
        counts = count_by_day(counts_df)
        quarantine = self.lake.refused_rows(feed)
        all_accepted = all(
            day_counts.rows_read == day_counts.rows_written
            for day_counts in counts.values()
        )
        findings = (
            {}
            if all_accepted and counts.keys().isdisjoint(quarantine.days())
            else {quarantine: classified_df.filter(~is_valid).drop("rows_valid")}
        )
        accepted_df = classified_df.filter(is_valid).select(*rows.columns)
        return _ValidationResult(
            counts,
            regrouped(feed.target, accepted_df) if len(counts) > 1 else accepted_df,
            findings,
        )

    def _gathered(self, rows: DataFrame) -> DataFrame:
        return rows.coalesce(1) if self.small else rows

    def _keep(self, rows: DataFrame) -> DataFrame:
        return self._gathered(self.scratch.enter_context(materialized(rows)))


def load_batches(
    lake: Lake,
    batches: Mapping[Feed, DataFrame],
    *,
    load_time: datetime | None = None,
    lookups: Mapping[Table, DataFrame] | None = None,
    deliveries: Deliveries | None = None,
    checks: ValidationOptions = ValidationOptions(),
    sink: Sink | None = None,
    one_run: bool = False,
) -> LoadResult:
    """Load staged rows for any number of days, as if batch by batch in date order, and return per-batch counts.

    Users are upserted, keeping the latest update; promotions and transactions are appended once per key.
    All feeds are validated before anything is written, and rejected rows are quarantined. The tables and the
    ledger are then updated in one commit. Deliveries already in the ledger are skipped, so a retry is safe.

    `lookups` are new lookup rows inserted with the load; foreign keys may already reference them.
    `deliveries` identifies the source of each day's rows; without an entry they count as that day's first delivery.
    A `sink` also receives the written rows, parent tables first and before the commit. With `one_run`, all days
    share one run number in the ledger.
    """
    load_time, deliveries = load_time or current_load_time(), deliveries or {}
    feeds = sorted(batches, key=lambda feed: TABLES.index(feed.target))
    with lake.warehouse.change() as txn, ExitStack() as scratch:
        ledger = Ledger(txn)
        # Materialize new lookup rows so that Spark knows their true size and can broadcast them like existing ones.
        lookups = {
            table: scratch.enter_context(materialized(rows))
            for table, rows in (lookups or {}).items()
        }

        def read_with_new_lookups(table: Table) -> DataFrame:
            existing_df = txn.read(table)
            if table not in lookups:
                return existing_df
            incoming_df = conform_to_schema(lookups[table], table, load_time)
            return union_by_name(
                [existing_df, incoming_df.join(existing_df, table.key, "left_anti")]
            )

        def validate_feed(feed: Feed) -> _ValidationResult:
            feed_deliveries = deliveries.get(feed, {})
            loaded_days = ledger.done(feed, feed_deliveries)
            rows = (
                batches[feed]
                .select(*feed.staged.columns)
                .filter(~is_in_dates(BATCH_DATE, loaded_days))
            )
            batch_sizes = [delivery.staged for delivery in feed_deliveries.values()]
            is_small = (
                bool(batch_sizes)
                and None not in batch_sizes
                and sum(batch_sizes) < get_hot_key_threshold(lake.spark)
            )
            validator = _FeedValidator(
                lake, txn, read_with_new_lookups, checks, scratch, is_small
            )
            result = (
                validator.upserts(feed, rows)
                if feed.target == USERS
                else validator.appends(feed, rows)
            )
            return result.with_files(
                {
                    day: delivery
                    for day, delivery in feed_deliveries.items()
                    if day not in loaded_days
                }
            )

        validation_results = dict(
            zip(feeds, run_concurrently(lake.spark, validate_feed, feeds), strict=True)
        )
        load_result = {
            feed: result.counts for feed, result in validation_results.items()
        }
        output_dfs = {
            feed: conform_to_schema(
                result.accepted, feed.target, load_time, ignore=[BATCH_DATE]
            )
            for feed, result in validation_results.items()
            if any(counts.rows_written for counts in result.counts.values())
        }

        def write_to_table(feed: Feed) -> None:
            if folders := validation_results[feed].folders:
                txn.rewrite(
                    feed.target, folders, gone=output_dfs[feed], rows=output_dfs[feed]
                )
            else:
                txn.append(feed.target, output_dfs[feed])

        def write_to_ledger() -> None:
            sources = {feed: dict(deliveries.get(feed, {})) for feed in feeds}
            for feed, feed_deliveries in sources.items():
                if unresolved_counts := {
                    day: counts.rows_read
                    for day, counts in load_result[feed].items()
                    if day not in feed_deliveries
                }:
                    feed_deliveries |= resolve_source_files(
                        lake, feed, unresolved_counts
                    )
            ledger.record(
                txn,
                load_result,
                load_time,
                ledger.next_run_no() if one_run else None,
                sources,
            )

        def write_to_sink() -> None:
            for feed, rows in output_dfs.items():
                sink(feed.target, rows.drop(BATCH_DATE))

        writes = [
            *[partial(write_to_table, feed) for feed in output_dfs],
            partial(seed, txn, lookups, load_time),
            write_to_ledger,
        ]
        writes += [write_to_sink] * bool(sink)
        for feed, result in validation_results.items():
            delivery_names = {
                day: deliveries.get(feed, {}).get(day, Delivery()).name
                for day in result.counts
            }
            for target, rows in result.findings.items():
                writes.append(
                    partial(
                        write_by_delivery,
                        target,
                        rows,
                        delivery_names,
                        regroup=len(delivery_names) > 1,
                    )
                )
        run_concurrently(lake.spark, lambda write: write(), writes)
    return load_result


def load_days(
    lake: Lake,
    days: Mapping[Feed, Collection[date]],
    load_time: datetime | None = None,
    **options,
) -> LoadResult:
    """Run `load_batches` on each feed's given staged days. A day that was never staged has no rows to load."""
    staging = {feed: lake.staging(feed) for feed in days}
    deliveries = {
        feed: {day: get_staged_delivery(staging[feed], day) for day in days[feed]}
        for feed in days
    }
    batches = {feed: staging[feed].read(days[feed]) for feed in days}
    return load_batches(
        lake, batches, load_time=load_time, deliveries=deliveries, **options
    )
