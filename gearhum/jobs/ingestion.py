"""Ingestion job that loads streaming raw records and status files into a corrected gold table."""

from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhum.functions.numbers import finite_or_null
from gearhum.operators.corrections import (
    restore_deleted_readings,
    remove_turbine,
    set_turbine_status,
)
from gearhum.schemas import DAMAGED
from gearhum.storage.compaction import MAX_SMALL_FILES
from gearhum.storage.paths import SharedPath
from gearhum.storage.versioned import VersionedTable
from gearhum.streaming.control import drain
from gearhum.streaming.corrections import start_correcting, start_status_reports
from gearhum.streaming.file_loads import StatusLoader
from gearhum.streaming.layers import COMMITS_PER_BATCH, LayerStreams
from gearhum.workspace import Workspace


@dataclass(frozen=True)
class GoldRepairs:
    """Repairs to apply to the gold table in field order, each as a separate commit."""

    delete_turbine: float | None = None
    merge_back: bool = False
    mark_damaged: float | None = None

    def apply(self, gold: VersionedTable) -> None:
        if self.delete_turbine is not None:
            remove_turbine(gold, self.delete_turbine)
        if self.merge_back:
            restore_deleted_readings(gold)
        if self.mark_damaged is not None:
            set_turbine_status(gold, self.mark_damaged, DAMAGED)


@dataclass(frozen=True)
class MaintenanceOptions:
    """Options for the table maintenance that runs alongside ingestion.

    The inspection ``reports`` stream is merged into the status table, and ``corrections`` into
    gold. The other fields are passed to :class:`~gearhum.streaming.layers.LayerStreams`.
    """

    reports: DataFrame | None = None
    corrections: DataFrame | None = None
    keep_rejected: bool = True
    max_small_files: int = MAX_SMALL_FILES
    commits_per_batch: int = COMMITS_PER_BATCH

    def layers(self, workspace: Workspace, records: DataFrame) -> LayerStreams:
        return LayerStreams(
            workspace,
            records,
            keep_rejected=self.keep_rejected,
            max_small_files=self.max_small_files,
            commits_per_batch=self.commits_per_batch,
        )


def run_ingestion(
    workspace: Workspace,
    records: DataFrame,
    status_files: SharedPath,
    repairs: GoldRepairs = GoldRepairs(),
    upkeep: MaintenanceOptions = MaintenanceOptions(),
) -> None:
    """Incrementally load new data and apply corrections to gold, leaving no streams running."""
    _update_status(workspace, status_files, upkeep)
    upkeep.layers(workspace, records).drain_together()
    if upkeep.corrections is not None:
        drain(start_correcting(upkeep.corrections, workspace.gold))
    repairs.apply(workspace.gold)


def follow_ingestion(
    workspace: Workspace,
    records: DataFrame,
    status_files: SharedPath,
    upkeep: MaintenanceOptions = MaintenanceOptions(),
) -> None:
    """Ingest continuously until interrupted or any stream terminates, then stop all streams."""
    layers = upkeep.layers(workspace, records)
    # Process backlogs in dependency order: statuses, then readings, then corrections.
    _update_status(workspace, status_files, upkeep)
    if upkeep.corrections is not None:
        layers.drain_together()
    workspace.spark.streams.resetTerminated()
    with ExitStack() as stack:
        stack.callback(
            StatusLoader(status_files, workspace.status).start(follow=True).stop
        )
        stack.enter_context(layers.running())
        if upkeep.reports is not None:
            stack.callback(
                start_status_reports(upkeep.reports, workspace.status, True).stop
            )
        if upkeep.corrections is not None:
            stack.callback(
                start_correcting(upkeep.corrections, workspace.gold, True).stop
            )
        workspace.spark.streams.awaitAnyTermination()


def build_ingestion_report(workspace: Workspace) -> DataFrame:
    """Return the row count and mean speed of each ingestion table, grouped by reason or status."""

    def summarize_table(name: str) -> DataFrame:
        df = workspace.tables[name].read()
        category = next(
            (c for c in ("reason", "status") if c in df.columns), "string(NULL)"
        )
        speed = (
            finite_or_null("speed")
            if "speed" in df.columns
            else F.lit(None).cast("double")
        )
        grouped = df.groupBy(
            F.lit(name).alias("table_name"), F.expr(f"{category} AS category")
        )
        return grouped.agg(
            F.count("*").alias("row_count"), F.avg(speed).alias("mean_speed")
        )

    table_names = ("bronze", "silver", "quarantine", "rescued", "status", "gold")
    return reduce(DataFrame.union, map(summarize_table, table_names))


def _update_status(
    workspace: Workspace, status_files: SharedPath, upkeep: MaintenanceOptions
) -> None:
    drain(StatusLoader(status_files, workspace.status).start())
    if upkeep.reports is not None:
        drain(start_status_reports(upkeep.reports, workspace.status))
