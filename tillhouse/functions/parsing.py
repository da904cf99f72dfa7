"""Strict parsing of raw feed values.

Spark's casts are lenient: they trim whitespace and accept "1e3", "2024-3" or a time zone suffix. Feed
values must match the expected format exactly, so strings are validated with a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schema import TIMESTAMP

_INTEGER_PATTERN = r"-?[0-9]+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"

_PATTERNS_BY_TYPE = {
    "bigint": _INTEGER_PATTERN,
    "double": rf"{_INTEGER_PATTERN}(\.[0-9]+)?",
    "date": _DATE_PATTERN,
    TIMESTAMP: f"{_DATE_PATTERN} {_TIME_PATTERN}",
}


def matches_type_format(text: Column, data_type: str) -> Column:
    """Check whether `text` matches the format of `data_type`. The value may still be out of range."""
    return text.rlike(rf"\A{_PATTERNS_BY_TYPE[data_type]}\z")


def parse(text: Column, data_type: str) -> Column:
    """Parse `text` as `data_type`, returning null if it is empty or invalid."""
    if data_type == "string":
        return F.when(text != "", text)
    return F.when(matches_type_format(text, data_type), text.try_cast(data_type))


def cast_lossless(value: Column, source_type: str, target_type: str) -> Column:
    """Cast `value` to `target_type`, returning null for lossy casts. Strings are parsed like raw feed values."""
    if source_type == "string":
        return parse(value, target_type)
    if source_type == target_type or (
        source_type in ("int", "bigint") and target_type in ("bigint", "double")
    ):
        return value.cast(target_type)
    if (source_type, target_type) == ("double", "bigint"):
        return F.when(
            (value % 1 == 0) & (value >= -(2.0**63)) & (value < 2.0**63),
            value.cast(target_type),
        )
    if {source_type, target_type} == {"date", TIMESTAMP}:
        return F.when(
            value.cast("date").cast(source_type) == value, value.cast(target_type)
        )
    return F.lit(None).cast(target_type)


def split_tsv_line(line: Column) -> Column:
    """Split a tab-separated line without unquoting or trimming, preserving trailing empty fields."""
    return F.split(line, "\t", -1)
