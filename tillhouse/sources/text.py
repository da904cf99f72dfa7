"""Read text feeds as numbered lines paired with their file's header.

Spark's CSV reader is unsuitable for these feeds: it matches columns by position, skips tab-only lines
and cannot report the line number of a malformed record.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.skew import lookup_join
from tillhouse.sources.scratch import materialize, materialized


@dataclass(frozen=True)
class TextFiles:
    """A set of text files, with file-level metadata stored separately from the lines.

    `files` has `file_path` and `header`, with one row per file or per block of a large file. Apply path
    and header transformations there so that they are not evaluated for every line.
    """

    files: DataFrame
    _body: DataFrame
    _link: tuple[str, ...]

    def with_line_column(self, name: str, value: Column) -> TextFiles:
        """Return a copy with a column computed from `line_text` before the join with the file metadata."""
        return replace(self, _body=self._body.withColumn(name, value))

    def lines(self, files: DataFrame | None = None) -> DataFrame:
        """Return each line's `line_no`, `line_text` and `is_header`, joined with its file metadata.

        Pass a filtered or enriched `files` DataFrame to restrict the files or include extra columns.
        """
        joined_df = lookup_join(
            self._body, self.files if files is None else files, self._link
        )
        line_no = F.col("_position") + F.col("_shift")
        return joined_df.withColumns(
            {"line_no": line_no, "is_header": line_no == F.col("_header_no")}
        )

    def records(self, files: DataFrame | None = None) -> DataFrame:
        """Return `lines` without headers or empty lines."""
        return self.lines(files).filter(
            ~F.col("is_header") & (F.col("line_text") != "")
        )


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Extract each file's first line as `header` from a DataFrame of (file_path, line_no, line_text)."""
    # The first line numbers can be found without reading the text, and let the header scan skip nearly all of it.
    first_line_nos_df = lines.groupBy("file_path").agg(F.min("line_no").alias("start"))
    candidates_df = lines.filter(
        F.col("line_no") <= first_line_nos_df.agg(F.max("start")).scalar()
    )
    return candidates_df.groupBy("file_path").agg(
        F.min_by("line_text", "line_no").alias("header"),
        F.min("line_no").alias("_header_no"),
    )


def text_files_from_lines(lines: DataFrame) -> TextFiles:
    """Build `TextFiles` from a DataFrame of (file_path, line_no, line_text)."""
    files_df = materialize(extract_file_headers(lines)).withColumn("_shift", F.lit(0))
    return TextFiles(
        files_df, lines.withColumnRenamed("line_no", "_position"), ("file_path",)
    )


def with_block_metadata(scan_df: DataFrame) -> DataFrame:
    """Select each line of a batch or streaming text scan with its source file URI and block offset."""
    return scan_df.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    ).toDF("_uri", "_block", "line_text")


def _pin_splits(scan_df: DataFrame) -> DataFrame:
    """Pin the scan's input splits. Otherwise Spark recomputes them on every pass based on the available cores."""
    spark = scan_df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(scan_df._jdf.rdd(), scan_df._jdf.schema()),
        spark,
    )


@contextmanager
def text_of_blocks(
    lines: DataFrame, file_path: Column, *, small: bool = False
) -> Iterator[TextFiles]:
    """Yield `TextFiles` for the output of `with_block_metadata`, valid only inside the context.

    `file_path` is an expression that derives a file's path from its `_uri`.

    Large files are read in parallel without shuffling or persisting lines. A line's number is its position in its
    block plus the line counts of the preceding blocks, which a first pass computes along with the headers. Set
    `small` if all the files fit in one task to avoid the shuffle in that pass too.
    """
    body_df = _pin_splits(lines).withColumn(
        "_position", F.monotonically_increasing_id()
    )
    blocks_df = (
        (body_df.coalesce(1) if small else body_df)
        .groupBy("_uri", "_block")
        .agg(
            F.count("*").alias("size"),
            F.min("_position").alias("start"),
            F.min_by("line_text", "_position").alias("opening"),
        )
    )
    file_window = Window.partitionBy("_uri").orderBy("_block")
    files_df = blocks_df.select(
        "_uri",
        "_block",
        file_path.alias("file_path"),
        F.first("opening").over(file_window).alias("header"),
        (F.sum("size").over(file_window) - F.col("size") - F.col("start") + 1).alias(
            "_shift"
        ),
    )
    with materialized(files_df) as materialized_df:
        yield TextFiles(
            materialized_df.withColumn("_header_no", F.lit(1)),
            body_df,
            ("_uri", "_block"),
        )
