"""Schema inference for feed files: each batch's column types are inferred from its values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.parsing import matches_type_format, parse, split_tsv_line
from tillhouse.operators.frames import union_by_name
from tillhouse.schema import BATCH_DATE, TIMESTAMP
from tillhouse.sources.deliveries import filter_data_files
from tillhouse.sources.feed_files import has_duplicates, parse_header_names, place_of
from tillhouse.sources.text import TextFiles

# One bit per type, narrowest first. A value's bitmask has a bit set for every compatible type.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8, "timestamp": 16}


def _filter_usable_files(text_files: TextFiles) -> DataFrame:
    return (
        filter_data_files(text_files.files)
        .withColumn("names", parse_header_names())
        .filter(~has_duplicates(F.col("names")))
    )


def _filter_complete_records(text_files: TextFiles, files_df: DataFrame) -> DataFrame:
    """Keep records whose field count matches their header, and split them into `fields`."""
    line = F.col("line_text")
    tab_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit("\t")))
    return (
        text_files.records(files_df)
        .filter(tab_count + 1 == F.size("names"))
        .withColumn("fields", split_tsv_line(line))
    )


def _compatible_type_mask(cell: Column, integer_value: Column) -> Column:
    def build_mask(*data_types: str) -> int:
        return sum(_TYPE_BITS[data_type] for data_type in data_types)

    return (
        F.when(
            integer_value.between(-(2**31), 2**31 - 1),
            build_mask("int", "bigint", "double"),
        )
        .when(integer_value.isNotNull(), build_mask("bigint", "double"))
        .when(matches_type_format(cell, "double"), build_mask("double"))
        .when(parse(cell, TIMESTAMP).isNotNull(), build_mask("timestamp"))
        .when(parse(cell, "date").isNotNull(), build_mask("date", "timestamp"))
        .when(cell != "", 0)
    )


def infer_column_types(text_files: TextFiles) -> DataFrame:
    """Infer the narrowest compatible type and count the non-empty values for each feed, batch and column.

    Files with duplicate column names and lines with the wrong field count are skipped. A header-only
    file still contributes its columns.
    """
    files_df = _filter_usable_files(text_files)
    batch_keys = ["feed", BATCH_DATE]
    cell = F.col("cell")
    cells_df = (
        _filter_complete_records(text_files, files_df)
        .select(*batch_keys, "names", F.posexplode("fields").alias("place", "cell"))
        .withColumn("integer", parse(cell, "bigint"))
        .withColumns(
            {
                "column_name": F.get("names", "place"),
                "fits": _compatible_type_mask(cell, F.col("integer")),
            }
        )
        .select(*batch_keys, "column_name", "place", "fits")
    )
    column_stats_df = (
        union_by_name(
            [
                cells_df,
                files_df.select(*batch_keys, F.explode("names").alias("column_name")),
            ]
        )
        .groupBy(*batch_keys, "column_name")
        .agg(
            F.count("fits").alias("value_count"),
            F.bit_and("fits").alias("fits"),
            F.count_if(F.col("place") == 0).alias("rows_led"),
        )
    )
    candidate_types = [
        F.when(F.col("fits").bitwiseAND(bit) > 0, data_type)
        for data_type, bit in _TYPE_BITS.items()
    ]
    return column_stats_df.select(
        *batch_keys,
        "column_name",
        F.coalesce(*candidate_types, F.lit("string")).alias("column_type"),
        # Every record has exactly one column at position 0, so these counts sum to the batch's row count.
        F.sum("rows_led").over(Window.partitionBy(*batch_keys)).alias("row_count"),
        "value_count",
    )


def cast_records(text_files: TextFiles, column_types: Mapping[str, str]) -> DataFrame:
    """Cast records to the inferred `column_types` and include their `batch_date`."""
    records_df = _filter_complete_records(
        text_files,
        _filter_usable_files(text_files).withColumn(
            "places", F.array(*map(place_of, column_types))
        ),
    )

    def cast_column(index: int, name: str) -> Column:
        cell = F.get("fields", F.col("places")[index])
        value = F.when(cell != "", cell).cast(
            TIMESTAMP if column_types[name] == "timestamp" else column_types[name]
        )
        # batch_date is reserved for the folder's date, so prefix a source column with the same name.
        return value.alias(f"file_{name}" if name == BATCH_DATE else name)

    return records_df.select(
        *[cast_column(index, name) for index, name in enumerate(column_types)],
        BATCH_DATE,
    )
