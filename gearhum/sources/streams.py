"""Structured Streaming file sources for directories of incoming Parquet files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader

from gearhum.storage.paths import SharedPath, escape_glob

# Cap the micro-batch size so that a failure reprocesses only a bounded part of a backlog.
BATCH_BYTES = 256 * 1024**3
# By default, Spark ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def stream_rows(
    source: SharedPath, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the rows of every file in ``source``, starting from the earliest file.

    Paths must not contain glob characters such as ``[``, or Spark reads the batch's files twice.
    """
    return (
        _build_stream_reader(source, files_per_batch)
        .schema(schema)
        .parquet(_glob_pattern(source))
    )


def stream_file_paths(
    source: SharedPath, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each file once, without opening it."""
    reader = (
        _build_stream_reader(source, files_per_batch)
        .format("binaryFile")
        .schema(_LISTING_SCHEMA)
    )
    return reader.load(_glob_pattern(source)).select("path")


def _build_stream_reader(
    source: SharedPath, files_per_batch: int | None
) -> DataStreamReader:
    reader = source.spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
    if files_per_batch is None:
        return reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.option("maxFilesPerTrigger", files_per_batch)


def _glob_pattern(source: SharedPath) -> str:
    """Return a glob for ``source``; file streams accept a directory or glob, not a single file."""
    escaped_path = escape_glob(str(source.qualified()))
    if not source.is_file():
        return escaped_path
    parent_dir, _, file_name = escaped_path.rpartition("/")
    return f"{parent_dir}/{{{file_name}}}"
