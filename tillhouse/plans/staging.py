"""Stage source files as Parquet, partitioned by feed and day."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.functions.parsing import cast_lossless
from tillhouse.functions.times import is_in_dates
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.skew import lookup_join, skew_join
from tillhouse.schema import BATCH_DATE, Feed
from tillhouse.session import run_concurrently
from tillhouse.sources.days import DatePartitionedTable
from tillhouse.sources.feed_files import REJECTED_LINES, parse_records
from tillhouse.sources.inference import infer_column_types, cast_records
from tillhouse.sources.lake import Lake
from tillhouse.sources.ledger import FIRST, Delivery, Ledger
from tillhouse.sources.raw_files import SourceFile
from tillhouse.sources.scratch import materialize, materialized

log = logging.getLogger(__name__)

# Below this size, reparsing the well-formed files is cheaper than the extra job needed to skip them.
_MIN_SKIPPED_BYTES = 4 * 1024 * 1024
_TOMBSTONE_DIR = "barred"


class StagingCounts(NamedTuple):
    """Counts of staged and rejected record lines for one day."""

    rows: int = 0
    rejected: int = 0


def _find_deliveries(
    lake: Lake, feed: Feed, days: Collection[date] | None
) -> dict[date, Delivery]:
    deliveries = {}
    for day in lake.source.dated_folders(feed) if days is None else sorted(days):
        if files := lake.source.day_data(feed, day):
            deliveries[day] = Delivery(files=tuple(files))
        else:
            log.warning("Skipped %s for %s: no data file was delivered", feed.name, day)
    return deliveries


def write_by_delivery(
    target: DatePartitionedTable,
    rows: DataFrame,
    names: Mapping[date, str],
    *,
    regroup: bool = True,
) -> None:
    """Write each day's rows under its delivery name. A first delivery overwrites the partition; later ones append."""
    later_names = {day: name for day, name in names.items() if name != FIRST}
    if later_names:
        target.add(
            rows.filter(is_in_dates(BATCH_DATE, later_names)),
            later_names,
            regroup=regroup,
        )
    if overwrite_days := names.keys() - later_names.keys():
        target.write(
            (
                rows.filter(is_in_dates(BATCH_DATE, overwrite_days))
                if later_names
                else rows
            ),
            overwrite_days,
            regroup=regroup,
        )


def read_delivery_rows(
    staging: DatePartitionedTable, deliveries: Mapping[date, Delivery]
) -> DataFrame:
    """Read only the staged rows that belong to the given deliveries."""
    later_names = {
        day: delivery.name
        for day, delivery in deliveries.items()
        if delivery.name != FIRST
    }
    return staging.read_deliveries(
        deliveries.keys() - later_names.keys(), later_names.items()
    )


def is_loaded(
    staging: DatePartitionedTable,
    day: date,
    loaded_files: Mapping[str, set[SourceFile]],
) -> bool:
    """Return True if the day is not staged, or the files it was last staged from are known to be in `loaded_files`."""
    staged_files = set(get_staged_delivery(staging, day).files)
    return (
        staged_files <= set().union(*loaded_files.values())
        if staged_files
        else not staging.has(day)
    )


def _digest_store(
    lake: Lake, feed: Feed, subdir: str = "delivered"
) -> DatePartitionedTable:
    return DatePartitionedTable(
        lake.spark,
        f"{lake.root}/{subdir}/{feed.name}",
        f"digest binary, {BATCH_DATE} date",
    )


def _digest(*values: Column) -> Column:
    return F.unhex(
        F.md5(F.to_json(F.array(*[value.cast("string") for value in values])))
    ).alias("digest")


def _row_digest(feed: Feed, source_types: Mapping[str, str]) -> Column:
    """Hash a row after casting it from `source_types` to the feed's declared types. Treats -0.0 as 0.0."""

    def canonicalize(name: str, dtype: str) -> Column:
        value = (
            cast_lossless(F.col(name), source_types[name], dtype)
            if name in source_types
            else F.lit(None)
        )
        return value + 0.0 if dtype == "double" else value

    return _digest(
        *[canonicalize(name, feed.staged.types[name]) for name in feed.header]
    )


def _get_digest_columns(lake: Lake, feed: Feed) -> dict[DatePartitionedTable, Column]:
    """Map the feed's staging and rejected-line tables to content digests that do not depend on the source file."""
    line_digest = _digest(F.col("reason"), F.col("line_text"))
    return {
        lake.staging(feed): _row_digest(feed, feed.staged.types),
        lake.rejected_lines(feed): line_digest,
    }


def write_tombstones(lake: Lake, feed: Feed, rows: DataFrame) -> None:
    """Save digests of `rows`, in declared or inferred types, as tombstones so any restaging of their day skips them."""
    with materialized(
        rows.select(_row_digest(feed, dict(rows.dtypes)), BATCH_DATE).distinct()
    ) as digests_df:
        if not digests_df.isEmpty():
            digests_df.write.partitionBy(BATCH_DATE).mode("append").parquet(
                _digest_store(lake, feed, _TOMBSTONE_DIR).path
            )


def drop_tombstoned_rows(
    lake: Lake,
    feed: Feed,
    rows: DataFrame,
    days: Collection[date],
    among: Column | None = None,
) -> DataFrame:
    """Drop the `rows` that `write_tombstones` recorded for `days`. If `among` is given, rows not matching it are kept."""
    tombstones = _digest_store(lake, feed, _TOMBSTONE_DIR)
    if not (affected_days := set(tombstones.days()).intersection(days)):
        return rows
    digest = _row_digest(feed, dict(rows.dtypes))
    join_key = digest if among is None else F.when(among, digest).alias("digest")
    hashed_df = rows.select(F.struct("*").alias("row"), join_key, BATCH_DATE)
    return lookup_join(
        hashed_df, tombstones.read(affected_days), ["digest", BATCH_DATE], "left_anti"
    ).select("row.*")


def _save_loaded_digests(lake: Lake, feed: Feed, days: Collection[date]) -> None:
    """Save digests of the data already loaded for these days, before restaging overwrites it. Safe to rerun."""
    loaded_files = Ledger(lake.warehouse.snapshot()).files(feed, days)
    staging = lake.staging(feed)
    if loaded_deliveries := [(day, name) for day in days for name in loaded_files[day]]:
        first_delivery_days = [
            day
            for day in days
            if loaded_files[day] and is_loaded(staging, day, loaded_files[day])
        ]
        digests_df = union_by_name(
            table.read_deliveries(first_delivery_days, loaded_deliveries).select(
                digest, BATCH_DATE
            )
            for table, digest in _get_digest_columns(lake, feed).items()
        )
        digests_df.write.partitionBy(BATCH_DATE).mode("append").parquet(
            _digest_store(lake, feed).path
        )


@contextmanager
def undelivered(
    lake: Lake, feed: Feed, days: Collection[date]
) -> Iterator[tuple[DataFrame, dict[date, int]]]:
    """Yield the rows and per-day malformed line counts of restaged days, excluding anything an earlier load processed.

    A single anti join filters both. A load reads its rows several times, so they are materialized for the `with` block.
    """
    (staging, row_digest), (quarantine, line_digest) = _get_digest_columns(
        lake, feed
    ).items()
    staged_df = staging.read(days).select("*", row_digest)
    malformed_df = quarantine.read(days).select(BATCH_DATE, "reason", line_digest)
    digests_df = _digest_store(lake, feed).read(days).distinct()
    observation = Observation()
    count_exprs = [
        F.expr(
            f"count_if({BATCH_DATE} = DATE '{day}' AND reason IS NOT NULL) AS `{day}`"
        )
        for day in days
    ]
    new_df = skew_join(
        union_by_name([staged_df, malformed_df]),
        digests_df,
        ["digest", BATCH_DATE],
        "left_anti",
    ).observe(observation, *count_exprs)
    with materialized(
        new_df.filter(F.col("reason").isNull()).select(*feed.staged.columns)
    ) as new_rows_df:
        malformed_counts = observation.get
        yield new_rows_df, {day: malformed_counts.get(str(day), 0) for day in days}


@contextmanager
def _reread_malformed_files(
    lake: Lake,
    feed: Feed,
    records: DataFrame,
    files: Collection[SourceFile],
    faulty_paths: Collection[str],
) -> Iterator[DataFrame]:
    """Yield the subset of `records` from `files` that is cheapest to reread and includes every malformed record."""
    malformed_files = [file for file in files if file.path in faulty_paths]
    malformed_bytes, total_bytes = (
        sum(file.size for file in group) for group in (malformed_files, files)
    )
    if not faulty_paths:
        yield records.limit(0)
    elif len(malformed_files) < len(
        faulty_paths
    ) or total_bytes - malformed_bytes < max(malformed_bytes, _MIN_SKIPPED_BYTES):
        yield records
    else:
        with lake.source.read_files(malformed_files) as text_files:
            yield parse_records(text_files, feed)


def stage_records(
    lake: Lake, feed: Feed, records: DataFrame, deliveries: Mapping[date, Delivery]
) -> dict[date, StagingCounts]:
    """Write the output of `parse_records` to staging and quarantine any malformed records. Nothing is cached.

    The staging write collects the paths of files with malformed lines, so the quarantine write can skip the others.
    """
    is_parsed = F.col("reason").isNull()
    delivery_names = {day: delivery.name for day, delivery in deliveries.items()}
    counts_by_day, malformed_paths = {}, set()
    for group in (
        {
            day: name
            for day, name in delivery_names.items()
            if (name == FIRST) == is_first
        }
        for is_first in (True, False)
    ):
        if not group:
            continue
        observation = Observation()
        count_exprs = [
            F.expr(
                f"count_if({BATCH_DATE} = DATE '{day}' AND reason IS {null_check}) AS `{day} {null_check}`"
            )
            for day in group
            for null_check in ("NULL", "NOT NULL")
        ]
        group_df = drop_tombstoned_rows(
            lake,
            feed,
            records.filter(is_in_dates(BATCH_DATE, group)),
            group,
            among=is_parsed,
        )
        paths_expr = F.collect_set(F.when(~is_parsed, F.col("file_path"))).alias(
            "faulty"
        )
        parsed_df = (
            group_df.observe(observation, paths_expr, *count_exprs)
            .filter(is_parsed)
            .select(*feed.staged.columns)
        )
        write_by_delivery(lake.staging(feed), parsed_df, group, regroup=False)
        counts_by_day |= {
            day: StagingCounts(
                observation.get.get(f"{day} NULL", 0),
                observation.get.get(f"{day} NOT NULL", 0),
            )
            for day in group
        }
        malformed_paths.update(observation.get.get("faulty", ()))
    quarantine = lake.rejected_lines(feed)
    if malformed_paths or delivery_names.keys() & set(quarantine.days()):
        files = [file for delivery in deliveries.values() for file in delivery.files]
        with _reread_malformed_files(
            lake, feed, records, files, malformed_paths
        ) as reread_df:
            write_by_delivery(
                quarantine,
                reread_df.filter(~is_parsed).select(*REJECTED_LINES.columns),
                delivery_names,
                regroup=False,
            )
    return counts_by_day


def stage_files(
    lake: Lake, feed: Feed, deliveries: Mapping[date, Delivery]
) -> dict[date, StagingCounts]:
    """Stage exactly the files in each day's delivery. First deliveries also save metadata for `get_staged_delivery`."""
    if not deliveries:
        return {}
    _save_loaded_digests(
        lake,
        feed,
        [day for day, delivery in deliveries.items() if delivery.name == FIRST],
    )
    with lake.source.read_files(
        [file for delivery in deliveries.values() for file in delivery.files]
    ) as text_files:
        counts_by_day = stage_records(
            lake, feed, parse_records(text_files, feed), deliveries
        )
    staging = lake.staging(feed)
    for day, delivery in deliveries.items():
        if delivery.name == FIRST:
            staging.annotate(
                day, {"files": delivery.files, **counts_by_day[day]._asdict()}
            )
    return counts_by_day


def get_staged_delivery(staging: DatePartitionedTable, day: date) -> Delivery:
    """Return the source files a day was staged from, with their staged and rejected line counts."""
    metadata = staging.note(day)
    row_count = (
        metadata["rows"] - metadata.get("dropped", 0) if "rows" in metadata else None
    )
    return Delivery(
        FIRST,
        tuple(map(SourceFile._make, metadata.get("files", ()))),
        metadata.get("rejected", 0),
        staged=row_count,
    )


def resolve_source_files(
    lake: Lake, feed: Feed, rows_read: Mapping[date, int]
) -> dict[date, Delivery]:
    """Look up source files for a load given only rows, for each day whose staged row count matches `rows_read`."""
    staging = lake.staging(feed)
    deliveries = {
        day: get_staged_delivery(staging, day)
        for day in rows_read.keys() & set(staging.days())
    }
    return {
        day: Delivery(files=deliveries[day].files)
        for day in deliveries
        if deliveries[day].staged == rows_read[day]
    }


def stage_feed(
    lake: Lake, feed: Feed, days: Collection[date] | None = None
) -> dict[date, StagingCounts]:
    """Stage the given days (all by default) with the feed's declared schema, and quarantine malformed lines.

    Each day's partition is overwritten, even if it now has no rows. A day without
    files is logged, left unchanged and omitted from the result.
    """
    return stage_files(lake, feed, _find_deliveries(lake, feed, days))


def inferred_folder(lake: Lake, feed: Feed) -> str:
    return f"{lake.root}/inferred/{feed.name}"


def stage_inferred(
    lake: Lake,
    days: Mapping[Feed, Collection[date] | None],
    string_columns: Collection[str] = (),
) -> DataFrame:
    """Stage each feed's given days (all if None), inferring the schema separately for each day.

    Use this for feeds with an unknown or evolving schema. Schemas vary by day, so partitions are written to
    `inferred/` and read individually. Columns in `string_columns` always stay strings, e.g. to preserve leading zeros
    in codes. Returns each staged column with its type and the source files' counts, including tombstoned rows.
    """
    deliveries = {
        feed: _find_deliveries(lake, feed, requested_days)
        for feed, requested_days in days.items()
    }
    with lake.source.read_files(
        [
            file
            for by_day in deliveries.values()
            for day in by_day
            for file in by_day[day].files
        ]
    ) as text_files:
        column_type = F.when(
            F.col("column_name").isin(*string_columns), "string"
        ).otherwise(F.col("column_type"))
        columns_df = materialize(
            infer_column_types(text_files).withColumn("column_type", column_type)
        )
    schemas: dict[tuple[str, date], dict[str, str]] = defaultdict(dict)
    for column in columns_df.collect():
        schemas[column.feed, column.batch_date][column.column_name] = column.column_type

    # Days with the same inferred schema share one write, which rereads only their files.
    days_by_schema = defaultdict(list)
    for feed in deliveries:
        for day in deliveries[feed]:
            days_by_schema[feed, tuple(sorted(schemas[feed.name, day].items()))].append(
                day
            )

    def write_schema_group(group: tuple[Feed, tuple]) -> None:
        feed, dtypes = group
        with lake.source.read_files(
            [
                file
                for day in days_by_schema[group]
                for file in deliveries[feed][day].files
            ]
        ) as text_files:
            # Parquet requires at least one column, even for a day with no usable files.
            typed_df = cast_records(text_files, dict(dtypes) or {feed.key: "string"})
            target = DatePartitionedTable(
                lake.spark, inferred_folder(lake, feed), typed_df.schema.toDDL()
            )
            target.write(
                drop_tombstoned_rows(lake, feed, typed_df, days_by_schema[group]),
                days_by_schema[group],
                regroup=False,
            )
        for day in days_by_schema[group]:
            target.annotate(
                day, {"files": deliveries[feed][day].files, "ddl": target.ddl}
            )

    run_concurrently(lake.spark, write_schema_group, days_by_schema)
    return columns_df
