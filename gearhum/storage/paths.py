"""File utilities for any Hadoop-compatible file system accessible to the cluster."""

import re
import threading
import uuid
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession

_CREATE_LOCK = threading.Lock()


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers match ``path`` literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


class SharedPath:
    """A file or directory, accessed through the session's Hadoop FileSystem API.

    Intended for metadata files only. Table data is always read and written by Spark.
    """

    def __init__(self, spark: SparkSession, location: object):
        self.spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, child: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self._location}/{child}")

    @property
    def name(self) -> str:
        return self._location.rpartition("/")[2]

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._location)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> "SharedPath":
        """Return the fully qualified path, including the file system scheme."""
        return SharedPath(self.spark, self._fs.makeQualified(self._path).toString())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def count_files(self, pattern: str) -> int:
        """Count the entries in this directory that match the glob pattern."""
        return len(self._fs.globStatus((self / pattern)._path) or ())

    def children(self, pattern: str) -> list["SharedPath"]:
        """List the entries in this directory that match the glob pattern."""
        statuses = self._fs.globStatus((self / pattern)._path) or ()
        return [self / status.getPath().getName() for status in statuses]

    def total_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def count_row_groups(self) -> int:
        """Return the row group count from this Parquet file's footer."""
        reader_class = getattr(
            self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        with closing(reader_class.open(self._fs.getConf(), self._path)) as reader:
            return reader.getRowGroups().size()

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, text: str) -> bool:
        """Create this file atomically. Return False if it already exists.

        A lock serializes threads within one application. Across applications, this relies on the
        file system rejecting a rename onto an existing file, as HDFS does.
        """
        tmp_path = (
            SharedPath(self.spark, self._path.getParent().toString())
            / f".{uuid.uuid4().hex}"
        )
        with closing(self._fs.create(tmp_path._path)) as stream:
            stream.write(text.encode())
        with _CREATE_LOCK:
            created = not self.exists() and self._fs.rename(tmp_path._path, self._path)
        if not created:
            self._fs.delete(tmp_path._path, False)
        return created

    def last_in_series(self, pattern: str, known: int = -1) -> int:
        """Return the last index of the consecutive files ``pattern.format(0)``, ...; -1 if none.

        Galloping search from ``known`` avoids listing a directory that grows with every commit.
        """
        step = 1
        while step:
            if (self / pattern.format(known + step)).exists():
                known, step = known + step, step * 2
            else:
                step //= 2
        return known


class TemporaryFolder(SharedPath):
    """A uniquely named temporary directory, scoped to a ``with`` block or to the application."""

    def __init__(self, parent: SharedPath):
        super().__init__(parent.spark, parent / f"gearhum-{uuid.uuid4().hex}")

    def keep_until_exit(self) -> None:
        """Create the directory and mark it for deletion when the application exits."""
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._fs.delete(self._path, True)
