"""List and read files with arbitrary names using PyArrow file systems.

Spark skips file names starting with _ or a dot, and Hadoop cannot open names containing a colon. Upstream producers
are unaware of these restrictions, so a Python data source reads such files in parallel as byte-range splits.
"""

from __future__ import annotations

import errno
import json
import re
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

# Pickle this module by value so that the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = "file_path string, size bigint, modified bigint"

_LINE_BREAK_PATTERN = re.compile(rb"\r\n?|\n")
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode()
_PROBE_BYTES = 64 * 1024
_CHUNK_BYTES = 8 * 1024 * 1024
# Estimated cost of opening a file, in bytes read. Limits the number of small files per task.
OPEN_COST_BYTES = 64 * 1024


class SourceFile(NamedTuple):
    """A file version: path relative to the source folder, size in bytes and modification time in nanoseconds."""

    path: str
    size: int
    modified: int


class RawFolder:
    """Read access to the folder at `location`, a fully qualified Hadoop path."""

    def __init__(self, location: str):
        scheme, authority, path = re.fullmatch(
            r"([^:]+):(?://([^/]*))?(.*)", location, re.DOTALL
        ).groups("")
        self._system, root = FileSystem.from_uri(
            f"{re.sub('^s3[an]$', 's3', scheme)}://{authority}{quote(path)}"
        )
        self._prefix = f"{root.rstrip('/')}/"

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
        return sorted(
            info.base_name for info in self._below(self._info(folder), recursive=False)
        )

    def files(self, path: str, *, descend: bool = True) -> list[SourceFile]:
        """List the file at `path` or, if `descend` is set, all files under it recursively, in sorted order."""
        info = self._info(path)
        file_infos = (
            entry
            for entry in (info, *(self._below(info, recursive=True) if descend else ()))
            if entry.is_file
        )
        return sorted(
            SourceFile(
                entry.path.removeprefix(self._prefix), entry.size, entry.mtime_ns
            )
            for entry in file_infos
        )

    def lines(self, file: SourceFile, start: int, stop: int) -> Iterator[list[bytes]]:
        """Yield chunks of the lines that start within a byte range, split the same way as in Spark's text reader."""
        with self._system.open_input_file(self._prefix + file.path) as handle:
            position, end = (
                _find_line_start(handle, offset, file.size) for offset in (start, stop)
            )
            while position < end:
                chunk_end = _find_line_start(
                    handle, min(position + _CHUNK_BYTES, end), file.size
                )
                chunk = handle.read_at(chunk_end - position, position)
                yield (
                    chunk if position else chunk.removeprefix(_BYTE_ORDER_MARK)
                ).splitlines()
                position = chunk_end

    def _info(self, path: str) -> FileInfo:
        """Return the metadata for `path`, treating names that are too long or contain a null byte as not found."""
        try:
            if "\0" not in path:
                return self._system.get_file_info((self._prefix + path).rstrip("/"))
        except OSError as error:
            if error.errno != errno.ENAMETOOLONG:
                raise
        return FileInfo(path, FileType.NotFound)

    def _below(self, info: FileInfo, *, recursive: bool) -> list[FileInfo]:
        is_folder = info.type == FileType.Directory
        return (
            self._system.get_file_info(FileSelector(info.path, True, recursive))
            if is_folder
            else []
        )


def _find_line_start(handle: pa.NativeFile, offset: int, size: int) -> int:
    """Return the first line start at or after `offset`, or the file size if there is none."""
    while 0 < offset < size:
        # Read one extra byte to detect a CRLF that spans the probe boundary.
        match = _LINE_BREAK_PATTERN.search(handle.read_at(_PROBE_BYTES + 1, offset - 1))
        if match and match.start() < _PROBE_BYTES:
            return min(offset - 1 + match.end(), size)
        offset += _PROBE_BYTES
    return min(offset, size)


def list_paths(
    batches: Iterable[pa.RecordBatch], location: str, descend: bool
) -> Iterator[pa.RecordBatch]:
    """Map batches of paths to file listings matching `LISTING_SCHEMA`, for use with `mapInArrow`."""
    folder = RawFolder(location)
    for batch in batches:
        if files := [
            file
            for path in batch[0].to_pylist()
            for file in folder.files(path, descend=descend)
        ]:
            yield pa.record_batch(
                [pa.array(column) for column in zip(*files)],
                ["file_path", "size", "modified"],
            )


class LineSource(DataSource):
    """Data source that reads lines from `files` (a JSON list) under `location`, about `split_bytes` per task."""

    @classmethod
    def name(cls) -> str:
        return "tillhouse_lines"

    def schema(self) -> str:
        return "file_path string, block_start bigint, line binary"

    def reader(self, schema: StructType) -> DataSourceReader:
        files = [SourceFile(*entry) for entry in json.loads(self.options["files"])]
        return _LineReader(
            self.options["location"], files, int(self.options["split_bytes"])
        )


class _LineReader(DataSourceReader):
    def __init__(self, location: str, files: list[SourceFile], split_bytes: int):
        self.location = location
        self.files = files
        self.split_bytes = split_bytes

    def partitions(self) -> list[InputPartition]:
        """Split large files into byte ranges and pack small files into shared partitions."""
        tasks, remaining_bytes = [], 0
        for file in self.files:
            for start in range(0, file.size, self.split_bytes):
                stop = min(start + self.split_bytes, file.size)
                if stop - start > remaining_bytes:
                    tasks.append([])
                    remaining_bytes = self.split_bytes
                tasks[-1].append((file, start, stop))
                remaining_bytes -= stop - start + OPEN_COST_BYTES
        return [InputPartition(ranges) for ranges in tasks or [[]]]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        folder = RawFolder(self.location)
        for file, start, stop in partition.value:
            for lines in folder.lines(file, start, stop):
                columns = [
                    pa.repeat(file.path, len(lines)),
                    pa.repeat(start, len(lines)),
                    pa.array(lines, pa.binary()),
                ]
                yield pa.record_batch(columns, ["file_path", "block_start", "line"])
