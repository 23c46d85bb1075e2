"""Helpers for starting, draining and stopping streaming queries.

Every ``start_`` function in this package returns a running query. By default the query processes
all available data and terminates; with ``follow=True`` it keeps polling for new data.
"""

import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gearhum.storage.compaction import MAX_SMALL_FILES, compact_if_needed
from gearhum.storage.paths import SharedPath
from gearhum.storage.versioned import StreamBatch, VersionedTable

IMMEDIATE_INTERVAL = "0 seconds"


def start_foreach_batch(
    stream_df: DataFrame,
    name: str,
    tables: Sequence[VersionedTable],
    write_batch: Callable[[DataFrame, StreamBatch], object],
    follow: bool = False,
    interval: str = IMMEDIATE_INTERVAL,
    max_small_files: int = MAX_SMALL_FILES,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` per micro-batch and compacts ``tables`` as needed.

    After a crash, Spark replays the last batch. Tables skip batches they have already committed,
    so writes are exactly-once as long as ``write_batch`` passes the batch to every commit.
    The checkpoint is stored with the first table and is used until that table is recreated.
    """
    name = f"{name}_{tables[0].version().created_no}"

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        write_batch(batch_df, StreamBatch(name, batch_no))
        for table in tables:
            compact_if_needed(table, max_small_files)

    return (
        _build_stream_writer(stream_df, name, tables[0].folder, follow, interval)
        .foreachBatch(process_batch)
        .start()
    )


@contextmanager
def stopped_at_exit(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield the query and stop it when the ``with`` block exits."""
    try:
        yield query
    finally:
        query.stop()


def drain(query: StreamingQuery) -> None:
    """Wait for the query to terminate, raising its exception if it failed."""
    with stopped_at_exit(query):
        query.awaitTermination()


def process_all_available(*queries: StreamingQuery) -> None:
    """Block until the running queries have processed all available data. List upstream first."""
    for query in queries:
        query.processAllAvailable()
        # The first call may return after a trigger that listed files before the new ones arrived.
        query.processAllAvailable()


def stop_all(spark: SparkSession) -> None:
    """Stop all active streaming queries in the session."""
    for query in spark.streams.active:
        query.stop()


def _build_stream_writer(
    stream_df: DataFrame, name: str, sink: SharedPath, follow: bool, interval: str
) -> DataStreamWriter:
    """Build a named writer whose checkpoint is in the sink folder, so it stays with the data."""
    writer = stream_df.writeStream.queryName(
        f"{name}_{zlib.crc32(str(sink).encode()):08x}"
    )
    writer = writer.option("checkpointLocation", str(sink / "positions" / name))
    return (
        writer.trigger(processingTime=interval)
        if follow
        else writer.trigger(availableNow=True)
    )
