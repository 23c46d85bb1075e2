"""Load all four layers of a workspace and verify that they can be rebuilt from source data."""

from pyspark.sql import DataFrame

from gearhum.jobs.ingestion import run_ingestion
from gearhum.sources.literals import create_dataframe
from gearhum.storage.paths import SharedPath
from gearhum.streaming.control import drain, stopped_at_exit
from gearhum.streaming.file_loads import LabelledLoader
from gearhum.workspace import Workspace

# Rebuild verification phases as (name, should_reset, should_load).
_PHASES = (
    ("loaded", False, True),
    ("kept", False, True),
    ("reset", True, False),
    ("rebuilt", False, True),
)


def load_layers(
    workspace: Workspace,
    records: DataFrame,
    status_files: SharedPath,
    labelled_files: SharedPath,
) -> None:
    """Incrementally load new data into the bronze, silver, gold and labelled tables."""
    with stopped_at_exit(
        LabelledLoader(labelled_files, workspace.labelled).start()
    ) as query:
        run_ingestion(workspace, records, status_files)
        drain(query)


def verify_rebuild(
    root: SharedPath,
    user: str,
    records: DataFrame,
    status_files: SharedPath,
    labelled_files: SharedPath,
) -> DataFrame:
    """Load, reload, reset and rebuild a user's workspace, returning row counts for each phase.

    The counts show whether loading is idempotent and a rebuild is lossless.
    """
    counts = []
    for phase, should_reset, should_load in _PHASES:
        workspace = Workspace.set_up(root, user, should_reset)
        if should_load:
            load_layers(workspace, records, status_files, labelled_files)
        counts += [
            {
                "phase": phase,
                "layer": layer,
                "database_name": workspace.database,
                "row_count": row_count,
            }
            for layer, row_count in workspace.row_counts().items()
        ]
    schema = "phase string, layer string, database_name string, row_count bigint"
    return create_dataframe(root.spark, counts, schema)
