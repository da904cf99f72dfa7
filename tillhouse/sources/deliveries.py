"""The source folder: `<feed>/<yyyy-MM-dd>/<name>.csv` files and manually maintained lookup files."""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, suppress
from datetime import date
from functools import cached_property, partial
from threading import Lock
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse
from tillhouse.operators.frames import create_dataframe, union_by_name
from tillhouse.schema import BATCH_DATE, FEEDS, Feed
from tillhouse.sources.raw_files import (
    LISTING_SCHEMA,
    OPEN_COST_BYTES,
    LineSource,
    RawFolder,
    SourceFile,
    list_paths,
)
from tillhouse.sources.storage import ANY_FILE_AGE, Storage, escape_glob
from tillhouse.sources.text import TextFiles, text_of_blocks, with_block_metadata

DATA_SUFFIX = ".csv"

_BATCH_FILE_PATTERN = rf"\A({'|'.join(feed.name for feed in FEEDS)})/([^/]+)/[^/]+\z"
# File names that Spark's built-in readers neither skip nor fail on, regardless of the JVM locale.
_SAFE_NAME_PATTERN = r"[A-Za-z0-9][A-Za-z0-9 ._+%~-]*"
_RELATIVE_PATH_PREFIX = "./"
_MIN_SPLIT_BYTES = 4 * 1024 * 1024

_prepared_sessions: WeakSet[SparkSession] = WeakSet()
_session_setup_lock = Lock()


def filter_batch_files(files_df: DataFrame) -> DataFrame:
    """Keep rows whose `file_path` is directly under a feed's date folder, adding `feed` and `batch_date`."""
    path_columns = {
        "feed": F.regexp_extract("file_path", _BATCH_FILE_PATTERN, 1),
        BATCH_DATE: parse(
            F.regexp_extract("file_path", _BATCH_FILE_PATTERN, 2), "date"
        ),
    }
    return files_df.withColumns(path_columns).filter(F.col(BATCH_DATE).isNotNull())


def is_data_file() -> Column:
    return F.col("file_path").endswith(DATA_SUFFIX)


def filter_data_files(files_df: DataFrame) -> DataFrame:
    """Apply `filter_batch_files` and exclude non-data files such as notes and incomplete uploads."""
    return filter_batch_files(files_df).filter(is_data_file())


def has_safe_name() -> Column:
    return F.col("file_path").rlike(rf"/{_SAFE_NAME_PATTERN}\z")


class SourceFolder:
    """The landing folder for source files, on a file system accessible to both Spark and PyArrow.

    Data files are identified by suffix only. Files with safe names use Spark's text reader and all others
    use `LineSource`. In both cases they are read in splits on the executors.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    @cached_property
    def _location(self) -> str:
        return Storage(self.spark, self.root).absolute(self.root)

    @cached_property
    def _raw(self) -> RawFolder:
        return RawFolder(self._location)

    def day_folder(self, feed: Feed, day: date) -> str:
        return f"{feed.name}/{day}"

    def dated_folders(self, feed: Feed) -> list[date]:
        """List the feed's folder dates in ascending order, regardless of folder contents."""
        days = []
        for name in self._raw.names(feed.name):
            if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", name):
                with suppress(ValueError):
                    days.append(date.fromisoformat(name))
        return days

    def day_data(self, feed: Feed, day: date) -> list[SourceFile]:
        """List the feed's data files for `day` in sorted order."""
        return [
            file
            for file in self._data(self.day_folder(feed, day))
            if file.path.count("/") == 2
        ]

    def delivered(self, feed: Feed, days: Iterable[date]) -> Iterator[date]:
        """Yield the dates in `days` whose folder contains a data file. Folders are listed lazily."""
        return (day for day in days if self.day_data(feed, day))

    def day_listing(self, days_by_feed: Mapping[Feed, Collection[date]]) -> DataFrame:
        """List the given dates' data files on the executors: `file_path`, `size`, `modified`, `feed` and `batch_date`."""
        folders = [
            (self.day_folder(feed, day),)
            for feed in days_by_feed
            for day in days_by_feed[feed]
        ]
        return filter_data_files(
            self._listing(create_dataframe(self.spark, "file_path string", folders))
        )

    def look_up(self, paths_df: DataFrame) -> DataFrame:
        """Return the paths that point to a file, with its `size` and `modified` time, without listing any folders."""
        return self._listing(
            paths_df.repartition(self.spark.sparkContext.defaultParallelism),
            descend=False,
        )

    def files(self) -> DataFrame:
        """Return the `file_path` of every non-empty file under the root, without reading file contents."""
        children_by_entry = {
            entry: self._raw.names(entry) for entry in self._raw.names("")
        }
        paths = [
            (path,)
            for entry, names in children_by_entry.items()
            for path in [f"{entry}/{name}" for name in names] or [entry]
        ]
        return (
            self._listing(create_dataframe(self.spark, "file_path string", paths))
            .filter("size > 0")
            .select("file_path")
        )

    def read(self, paths: Sequence[str]) -> AbstractContextManager[TextFiles]:
        """Return a context manager that reads the data files at or under the relative `paths`, ignoring missing paths."""
        return self.read_files([file for path in paths for file in self._data(path)])

    def read_files(
        self, files: Collection[SourceFile]
    ) -> AbstractContextManager[TextFiles]:
        safe_files = {
            file
            for file in files
            if all(
                re.fullmatch(_SAFE_NAME_PATTERN, name) for name in file.path.split("/")
            )
        }
        scans = [
            with_block_metadata(
                self.spark.read.text(
                    [
                        escape_glob(f"{self.root}/{file.path}")
                        for file in sorted(safe_files)
                    ]
                )
            )
        ]
        if fallback_files := sorted(set(files) - safe_files):
            scans.append(self._raw_scan(fallback_files))
        is_relative = F.col("_uri").startswith(_RELATIVE_PATH_PREFIX)
        relative_path = F.when(
            is_relative, F.substr("_uri", F.lit(len(_RELATIVE_PATH_PREFIX) + 1))
        ).otherwise(self._relative("_uri"))
        return text_of_blocks(
            union_by_name(scans),
            relative_path,
            small=_estimate_read_cost(files) <= _MIN_SPLIT_BYTES,
        )

    def watch(self, feed: Feed, max_files_per_trigger: int) -> DataFrame:
        """Stream the `file_path` of each of the feed's data files that has a safe name, without opening the files."""
        folder = f"{self.root}/{feed.name}"
        Storage(self.spark, folder).make_folder(folder)
        reader = self.spark.readStream.format("binaryFile").options(
            **ANY_FILE_AGE,
            recursiveFileLookup=True,
            maxFilesPerTrigger=max_files_per_trigger,
        )
        files_df = reader.schema(
            self.spark.read.format("binaryFile").load([]).schema
        ).load(escape_glob(folder))
        paths_df = files_df.select(
            self._relative("_metadata.file_path").alias("file_path")
        )
        return paths_df.filter(is_data_file() & has_safe_name())

    def prepare_session(self) -> None:
        """Register `LineSource` with the session. Streaming queries clone the session, so call this before starting one."""
        with _session_setup_lock:
            if self.spark not in _prepared_sessions:
                self.spark.dataSource.register(LineSource)
                _prepared_sessions.add(self.spark)

    def _listing(self, paths_df: DataFrame, *, descend: bool = True) -> DataFrame:
        list_files = partial(list_paths, location=self._location, descend=descend)
        return paths_df.select("file_path").mapInArrow(list_files, LISTING_SCHEMA)

    def _data(self, path: str) -> list[SourceFile]:
        return [
            file for file in self._raw.files(path) if file.path.endswith(DATA_SUFFIX)
        ]

    def _raw_scan(self, files: Sequence[SourceFile]) -> DataFrame:
        """Read files into the `with_block_metadata` schema, sizing splits as Spark's built-in readers do."""
        self.prepare_session()
        max_partition_bytes = (
            self.spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        split_bytes = min(
            max_partition_bytes,
            max(
                _MIN_SPLIT_BYTES,
                _estimate_read_cost(files)
                // self.spark.sparkContext.defaultParallelism,
            ),
        )
        reader = self.spark.read.format(LineSource.name())
        lines_df = reader.options(
            location=self._location, files=json.dumps(files), split_bytes=split_bytes
        ).load()
        return lines_df.selectExpr(
            f"'{_RELATIVE_PATH_PREFIX}' || file_path AS _uri",
            "block_start AS _block",
            "string(line) AS line_text",
        )

    def _relative(self, uri_col: str) -> Column:
        relative_path_pattern = rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{Storage(self.spark, self.root).depth(self.root)}}}/(.*)"
        # Escape "+", which is literal in a URI but which url_decode would convert to a space.
        return F.url_decode(
            F.replace(
                F.regexp_extract(uri_col, relative_path_pattern, 1),
                F.lit("+"),
                F.lit("%2B"),
            )
        )


def _estimate_read_cost(files: Iterable[SourceFile]) -> int:
    return sum(file.size + OPEN_COST_BYTES for file in files)
