"""Stream raw records through bronze, silver and gold. Each layer's table feeds the next layer."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gearhum.operators.cleansing import to_bronze, to_silver, validate_records
from gearhum.operators.enrichment import label_readings
from gearhum.operators.payload_audits import rescue_fields
from gearhum.schemas import (
    BRONZE_SCHEMA,
    GOLD_SCHEMA,
    QUARANTINE_SCHEMA,
    READING_COLUMNS,
    RECORD_ORIGIN,
    SILVER_SCHEMA,
)
from gearhum.session import run_steps_concurrently
from gearhum.sources.literals import empty_dataframe
from gearhum.storage.compaction import MAX_SMALL_FILES, compact_if_needed
from gearhum.storage.versioned import StreamBatch, VersionedTable
from gearhum.streaming.control import (
    IMMEDIATE_INTERVAL,
    process_all_available,
    drain,
    start_foreach_batch,
    stopped_at_exit,
)
from gearhum.workspace import Workspace

SILVER_INTERVAL = "2 seconds"
COMMITS_PER_BATCH = 64


@dataclass(frozen=True)
class LayerStreams:
    """Chained bronze, silver and gold queries that ingest ``records`` into a workspace.

    The records may come from any source that provides ``partition_key`` and ``payload`` columns.
    Readings are labelled from ``status``, which defaults to the workspace's status table. With
    ``keep_rejected``, records and fields dropped by cleansing are written to two side tables.

    Each table is compacted between batches once it exceeds ``max_small_files``. Downstream queries
    read the commit log rather than listing data files, so compaction doesn't cause reprocessing.
    """

    workspace: Workspace
    records: DataFrame
    status: DataFrame | None = None
    keep_rejected: bool = False
    max_small_files: int = MAX_SMALL_FILES
    commits_per_batch: int = COMMITS_PER_BATCH

    def start_bronze(self, follow: bool = False) -> StreamingQuery:
        """Ingest each record's key and raw text into bronze, with its source offset if present."""
        bronze = self.workspace.bronze
        bronze.create_if_missing(BRONZE_SCHEMA)
        origin_columns = [
            name for name in RECORD_ORIGIN if name in self.records.columns
        ]
        bronze_df = to_bronze(self.records, origin_columns)
        return start_foreach_batch(
            bronze_df,
            "bronze",
            [bronze],
            bronze.append,
            follow,
            max_small_files=self.max_small_files,
        )

    def start_silver(
        self, follow: bool = False, interval: str = SILVER_INTERVAL
    ) -> StreamingQuery:
        """Parse bronze records into readings, dropping those without a turbine ID."""
        bronze = self.workspace.bronze
        schemas = {self.workspace.silver: SILVER_SCHEMA}
        if self.keep_rejected:
            schemas[self.workspace.quarantine] = QUARANTINE_SCHEMA
            schemas[self.workspace.rescued] = _rescue_bronze_fields(
                empty_dataframe(bronze.spark, BRONZE_SCHEMA)
            ).schema
        for table, schema in {bronze: BRONZE_SCHEMA, **schemas}.items():
            table.create_if_missing(schema)
        return self._start_after(
            bronze, "silver", list(schemas), self._cleanse, follow, interval
        )

    def start_gold(self, follow: bool = False) -> StreamingQuery:
        """Label silver readings with their turbine's status and append them to gold."""
        silver = self.workspace.silver
        gold = self.workspace.gold
        status = self.workspace.status if self.status is None else self.status
        silver.create_if_missing(SILVER_SCHEMA)
        gold.create_if_missing(GOLD_SCHEMA)
        write_batch = partial(_append_labelled, status, gold)
        return self._start_after(
            silver, "gold", [gold], write_batch, follow, IMMEDIATE_INTERVAL
        )

    def drain_to_silver(self) -> None:
        drain(self.start_bronze())
        drain(self.start_silver())

    def drain(self) -> None:
        """Process all available data through to gold, one layer at a time, then stop."""
        self.drain_to_silver()
        drain(self.start_gold())

    def drain_together(self) -> None:
        """Like :meth:`drain`, but run the layers concurrently to pipeline the batches."""
        with (
            stopped_at_exit(
                self.start_silver(follow=True, interval=IMMEDIATE_INTERVAL)
            ) as silver_query,
            stopped_at_exit(self.start_gold(follow=True)) as gold_query,
        ):
            drain(self.start_bronze())
            process_all_available(silver_query, gold_query)

    @contextmanager
    def running(self) -> Iterator[list[StreamingQuery]]:
        """Start all three queries, yield them upstream first, and stop them on exit."""
        with ExitStack() as stack:
            start_fns = (self.start_bronze, self.start_silver, self.start_gold)
            yield [
                stack.enter_context(stopped_at_exit(start(follow=True)))
                for start in start_fns
            ]

    def _start_after(
        self,
        upstream: VersionedTable,
        name: str,
        tables: list[VersionedTable],
        write_batch: Callable[[DataFrame, StreamBatch], None],
        follow: bool,
        interval: str,
    ) -> StreamingQuery:
        def process_appends(appends_df: DataFrame, batch: StreamBatch) -> None:
            if (batch_df := upstream.read_appends(appends_df)) is not None:
                write_batch(batch_df, batch)

        stream_df = upstream.stream_appends(self.commits_per_batch)
        return start_foreach_batch(
            stream_df,
            name,
            tables,
            process_appends,
            follow,
            interval,
            self.max_small_files,
        )

    def _cleanse(self, bronze_df: DataFrame, batch: StreamBatch) -> None:
        workspace = self.workspace
        if not self.keep_rejected:
            workspace.silver.append(to_silver(bronze_df), batch)
            return
        validated_df = validate_records(bronze_df).persist()
        rejected_df = validated_df.filter("reason IS NOT NULL").drop(*READING_COLUMNS)
        try:
            workspace.silver.append(
                validated_df.filter("reason IS NULL").select(*READING_COLUMNS), batch
            )
            # Compaction uses few tasks, so write the side tables concurrently on the idle cores.
            run_steps_concurrently(
                workspace.spark,
                lambda: compact_if_needed(workspace.silver, self.max_small_files),
                lambda: workspace.quarantine.append(rejected_df, batch),
                lambda: workspace.rescued.append(
                    _rescue_bronze_fields(bronze_df), batch
                ),
            )
        finally:
            validated_df.unpersist()


def start_labelling(
    readings_df: DataFrame,
    status: DataFrame | VersionedTable,
    gold: VersionedTable,
    name: str = "gold",
    follow: bool = False,
) -> StreamingQuery:
    """Label a stream of readings and append it to gold, adding any new columns to its schema.

    A versioned status table is re-read for each batch, so updates take effect without a restart.
    """
    gold.create_if_missing(GOLD_SCHEMA)
    return start_foreach_batch(
        readings_df, name, [gold], partial(_append_labelled, status, gold), follow
    )


def _append_labelled(
    status: DataFrame | VersionedTable,
    gold: VersionedTable,
    rows: DataFrame,
    batch: StreamBatch,
) -> None:
    status_df = status.read() if isinstance(status, VersionedTable) else status
    gold.append(label_readings(rows, status_df), batch, add_columns=True)


def _rescue_bronze_fields(bronze_df: DataFrame) -> DataFrame:
    return rescue_fields(bronze_df.withColumnRenamed("record_value", "payload"))
