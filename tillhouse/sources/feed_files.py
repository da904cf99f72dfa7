"""Parsing and validation of feed files: a header row followed by tab-separated, unquoted records."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse, split_tsv_line
from tillhouse.functions.text import join_names
from tillhouse.schema import BATCH_DATE, FEEDS, PROMO_FEED, Feed, Table
from tillhouse.sources.deliveries import filter_data_files
from tillhouse.sources.text import TextFiles

REJECTED_LINES = Table.plain(
    "rejected_lines",
    file_path="string",
    line_no="bigint",
    reason="string",
    column_name="string",
    line_text="string",
    batch_date="date",
)


def parse_header_names() -> Column:
    """Split the `header` column into lowercase column names, without trimming whitespace."""
    return split_tsv_line(F.lower("header"))


def has_duplicates(names: Column) -> Column:
    return F.size(F.array_distinct(names)) < F.size(names)


def place_of(name: str) -> Column:
    """Return the zero-based index of `name` in the `names` array column, or -1 if it is absent."""
    return (F.array_position("names", name) - 1).cast("int")


def _literal_array(names: Sequence[str]) -> Column:
    return F.array(*map(F.lit, names))


def _map_names(
    names: Column, pairs: Iterable[tuple[str, str]], default: Column | None = None
) -> Column:
    """Map each name using `pairs`. Unmapped names become `default` if given, and are otherwise unchanged."""
    mapping = F.create_map(*[F.lit(item) for pair in pairs for item in pair])
    return F.transform(
        names,
        lambda name: F.coalesce(
            F.try_element_at(mapping, name), name if default is None else default
        ),
    )


def _is_readable(names: Column, expected: Column) -> Column:
    return (F.size(F.array_except(names, expected)) == 0) & ~has_duplicates(names)


def check_headers(headers_df: DataFrame) -> DataFrame:
    """Compare each file's `header` with its feed's expected header and report whether the file is still readable.

    Some promotions files name their `promotime` column `time`. This check accepts that; staging handles it as an alias.
    """
    names = F.col("names")
    expected = F.col("expected")
    header_by_feed = F.create_map(
        *[
            item
            for feed in FEEDS
            for item in (F.lit(feed.name), _literal_array(feed.header))
        ]
    )
    duplicate_names = F.array_distinct(
        F.filter(names, lambda name, index: F.array_position(names, name) <= index)
    )
    promo_names = F.when(
        F.col("feed") == PROMO_FEED.name,
        _map_names(parse_header_names(), [("time", "promotime")]),
    )
    files_df = filter_data_files(headers_df).withColumns(
        {
            "names": F.coalesce(promo_names, parse_header_names()),
            "expected": header_by_feed[F.col("feed")],
        }
    )
    return files_df.select(
        "file_path",
        "feed",
        join_names(F.sort_array(F.array_except(expected, names))).alias(
            "missing_names"
        ),
        join_names(F.sort_array(F.array_except(names, expected))).alias(
            "unknown_names"
        ),
        join_names(F.sort_array(duplicate_names)).alias("repeated_names"),
        (names == expected).alias("as_expected"),
        _is_readable(names, expected).alias("readable"),
    )


def resolve_file_columns(
    text_files: TextFiles, feed: Feed, *, by_position: bool = False
) -> DataFrame:
    """Return the feed's files with their resolved column `names` and a `readable` flag for valid headers."""
    expected = _literal_array(feed.header)
    header_names = (
        _map_names(parse_header_names(), feed.aliases)
        if feed.aliases
        else parse_header_names()
    )
    files_df = filter_data_files(text_files.files).filter(F.col("feed") == feed.name)
    resolved_df = files_df.withColumn(
        "names", expected if by_position else header_names
    )
    return resolved_df.withColumn("readable", _is_readable(F.col("names"), expected))


def parse_records(
    text_files: TextFiles, feed: Feed, *, by_position: bool = False
) -> DataFrame:
    """Parse the feed's records into typed columns, with a rejection `reason` for each invalid line.

    Columns are matched by name, and those missing from a file are null. The reasons are 'bad_header' for
    every line of a file with an unknown or duplicate column name, 'field_count', and 'bad_value' with the
    leftmost invalid column in `column_name`. With `by_position`, headers are ignored and the default order applies.
    """
    positions = {f"{name}_at": place_of(name) for name in feed.header}
    files_df = resolve_file_columns(
        text_files, feed, by_position=by_position
    ).withColumns(positions)

    # Split lines before joining to their files; otherwise a filter on `reason` would repeat the split for every field.
    fields_df = text_files.with_line_column(
        "fields", split_tsv_line(F.col("line_text"))
    ).records(files_df)
    raw_df = fields_df.withColumns(
        {f"{name}_text": F.get("fields", f"{name}_at") for name in feed.header}
    )
    parsed_df = raw_df.withColumns(
        {
            name: parse(F.col(f"{name}_text"), feed.staged.types[name])
            for name in feed.header
        }
    )
    error_positions = [
        F.expr(f"IF({name}_text != '' AND {name} IS NULL, {name}_at, NULL)")
        for name in feed.header
    ]
    reason = (
        F.when(~F.col("readable"), "bad_header")
        .when(F.size("fields") != F.size("names"), "field_count")
        .when(F.col("bad_at").isNotNull(), "bad_value")
    )
    return (
        parsed_df.withColumn("bad_at", F.least(*error_positions))
        .withColumn("reason", reason)
        .select(
            *feed.staged.columns,
            "file_path",
            "line_no",
            "reason",
            F.when(F.col("reason") == "bad_value", F.get("names", "bad_at")).alias(
                "column_name"
            ),
            F.when(F.col("reason").isNotNull(), F.col("line_text")).alias("line_text"),
        )
    )


def find_malformed(text_files: TextFiles) -> DataFrame:
    """Find records in any feed that cannot be parsed as the types declared for their header's columns.

    Unlike `parse_records`, this also checks files with an invalid header, to report the errors that would
    remain once it is fixed. Columns that no feed declares are treated as strings.
    """
    declared_types = {
        name: feed.staged.types[name] for feed in FEEDS for name in feed.header
    }
    header_types = _map_names(
        parse_header_names(), declared_types.items(), default=F.lit("string")
    )
    files_df = filter_data_files(text_files.files).withColumns(
        {"names": parse_header_names(), "kinds": header_types}
    )

    # A line with the wrong field count explodes to a single row with a null position.
    fields = F.col("fields")
    position = F.col("place")
    cell = F.col("cell")
    cells_df = (
        text_files.records(files_df)
        .withColumn("fields", split_tsv_line(F.col("line_text")))
        .select(
            "*",
            F.posexplode_outer(F.when(F.size(fields) == F.size("names"), fields)).alias(
                "place", "cell"
            ),
        )
    )
    is_unparsable = F.coalesce(
        *[
            F.when(
                F.get("kinds", position) == data_type, parse(cell, data_type).isNull()
            )
            for data_type in sorted(set(declared_types.values()))
        ]
    )
    return (
        cells_df.filter(position.isNull() | ((cell != "") & is_unparsable))
        .groupBy("feed", BATCH_DATE, "file_path", "line_no", "line_text")
        .agg(
            F.when(F.count(position) == 0, "field_count")
            .otherwise("bad_value")
            .alias("reason"),
            F.min_by(F.get("names", position), position).alias("column_name"),
        )
        .select("feed", *REJECTED_LINES.columns)
    )
