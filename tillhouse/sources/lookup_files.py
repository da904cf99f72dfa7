"""Parse the manually maintained lookup files. Each uses one of three layouts and starts with a header line."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse
from tillhouse.operators.frames import union_by_name
from tillhouse.schema import (
    CAMPAIGNS,
    GENDER_CODES,
    MERCHANTS,
    PROFILE_LEVELS,
    TRANS_TYPES,
    Field,
    Table,
)
from tillhouse.sources.text import TextFiles

# Each layout is a regex that matches a whole line, with one capture group per column.
_TAB_SEPARATED_PATTERN = r"([^\t]*)\t([^\t]*)"
_SPACE_ALIGNED_PATTERN = r"([^ ]*) +([^ ].*)"
_QUOTED_LINE_PATTERN = r'"([^\t]*)\t([^\t]*)\t([^\t]*)\t([^\t]*)"'


@dataclass(frozen=True)
class LookupFile:
    """A file under the source folder that contains the first `width` columns of a lookup table."""

    path: str
    table: Table
    layout: str
    width: int = 2

    @property
    def fields(self) -> tuple[Field, ...]:
        return self.table.fields[: self.width]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]


CODE_FILES = (
    LookupFile("mapping/gender.csv", GENDER_CODES, _TAB_SEPARATED_PATTERN),
    LookupFile("mapping/profileLevel.csv", PROFILE_LEVELS, _TAB_SEPARATED_PATTERN),
    LookupFile("mapping/transtype.csv", TRANS_TYPES, _TAB_SEPARATED_PATTERN),
    LookupFile("mapping/appid.csv", MERCHANTS, _SPACE_ALIGNED_PATTERN),
)
CAMPAIGN_FILE = LookupFile(
    "configs/campaign.csv", CAMPAIGNS, _QUOTED_LINE_PATTERN, width=4
)
LOOKUP_FILES = (*CODE_FILES, CAMPAIGN_FILE)


def _parse_lines(text_files: TextFiles, file: LookupFile) -> DataFrame:
    pattern = rf"(?s)\A{file.layout}\z"
    parsed_cols: dict[str, Column] = {}
    is_valid = F.col("line_text").rlike(pattern)
    for group_index, field in enumerate(file.fields, start=1):
        raw_value = F.regexp_extract("line_text", pattern, group_index)
        parsed_cols[field.name] = value = parse(raw_value, field.type)
        is_valid &= (
            value.isNotNull()
            if field.required
            else value.isNotNull() | (raw_value == "")
        )
        if field.max_length:
            is_valid &= F.length(raw_value) <= field.max_length
    data_lines_df = text_files.lines().filter(
        (F.col("file_path") == file.path) & ~F.col("is_header")
    )
    return data_lines_df.withColumns({**parsed_cols, "usable": is_valid})


def parse_lookup_file(text_files: TextFiles, file: LookupFile) -> DataFrame:
    """Parse the file into typed rows and deduplicate by key, keeping the last valid line."""
    key, *value_cols = file.columns
    last_values = F.max_by(F.struct(*value_cols), "line_no").alias("last")
    return (
        _parse_lines(text_files, file)
        .filter("usable")
        .groupBy(key)
        .agg(last_values)
        .select(key, "last.*")
    )


def lookup_issues(text_files: TextFiles, file: LookupFile) -> DataFrame:
    """Report invalid lines as 'skipped_line' and the retained line of each duplicate key as 'repeated_code'."""
    parsed_df = _parse_lines(text_files, file)
    duplicates_df = (
        parsed_df.filter("usable")
        .groupBy("file_path", file.table.key)
        .agg(
            F.count("*").alias("lines"),
            F.max(F.struct("line_no", "line_text")).alias("last"),
        )
        .filter(F.col("lines") > 1)
        .select("file_path", "last.*")
    )
    issues = {
        "skipped_line": parsed_df.filter(~F.col("usable")),
        "repeated_code": duplicates_df,
    }
    return union_by_name(
        issue_df.select(
            "file_path", "line_no", F.lit(issue).alias("issue"), "line_text"
        )
        for issue, issue_df in issues.items()
    )
