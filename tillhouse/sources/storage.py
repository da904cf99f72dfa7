"""Folder listing and small-file I/O on any file system that Spark supports."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import SparkSession

# By default, a file stream ignores files over a week older than the newest one, which could drop late-arriving data.
ANY_FILE_AGE = {"maxFileAge": "36500d"}
# Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Storage:
    """Wraps the Hadoop FileSystem for `root`, giving uniform access to local folders, HDFS and object stores."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(root).getFileSystem(self._settings)
        self._jvm = spark._jvm

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def depth(self, path: str) -> int:
        """Return the number of components in the absolute form of `path`."""
        return self._system.makeQualified(self._path(path)).depth()

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def remove(self, folder: str) -> None:
        """Delete `folder` recursively. Use only on a uniquely named scratch folder that the caller just created."""
        self._system.delete(self._path(folder), True)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically, raising `FileExistsError` instead of overwriting an existing one."""
        temp_path = self._path(f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)
