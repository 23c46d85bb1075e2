"""Per-user workspace: a database, a storage directory and their tables."""

import re
from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gearhum.functions.names import string_sql
from gearhum.learning.registry import DEFAULT_MODEL, ModelRegistry, NoModelError
from gearhum.learning.scoring import register_row_function, register_sql_function
from gearhum.learning.tracking import RunLog
from gearhum.operators.versions import register_version_views
from gearhum.storage.paths import SharedPath
from gearhum.storage.scratch import scratch_folder
from gearhum.storage.versioned import VersionedTable

_GENERATION = "generation-{:06d}"
_RESET_MARKER = "reset-{:06d}.txt"
# Parsing is far slower than ingestion, so even a batch of few files must split across all cores.
_BRONZE_ROW_GROUP_BYTES = 2 * 1024**2


def database_name(user: str) -> str:
    """Convert a user name to a database name, replacing each run of invalid characters with '_'."""
    if not user:
        raise ValueError("the user name is empty")
    return re.sub(r"\W+", "_", user, flags=re.ASCII)


class Workspace:
    """The tables under ``workspace_dir``, also queryable by name if ``database`` is set.

    The four layers are stored in a numbered generation directory with their stream checkpoints and
    schemas. A reset switches to the next generation, replacing all of these together: resetting a
    table without its checkpoint, or vice versa, would silently lose rows. The status table, the
    run log and the model registry persist across resets.
    """

    def __init__(self, workspace_dir: SharedPath, database: str | None = None):
        self.spark = workspace_dir.spark
        self.folder = workspace_dir
        self.database = database
        self.generation = workspace_dir / _GENERATION.format(
            _reset_count(workspace_dir)
        )

        self.bronze = self.table("bronze", row_group_bytes=_BRONZE_ROW_GROUP_BYTES)
        self.silver = self.table("silver")
        self.quarantine = self.table("quarantine")
        self.rescued = self.table("rescued")
        self.gold = self.table("gold", cluster_by=("turbine_id",))
        self.labelled = self.table("labelled")
        self.labelled_profile = self.table("labelled_profile")
        self.labelled_forecasts = self.table("labelled_forecasts")

        self.status = VersionedTable(workspace_dir / "status", self._name("status"))
        self.registry = ModelRegistry(workspace_dir / "registry")
        self.runs = RunLog(workspace_dir / "runs", self.registry)

    @classmethod
    def set_up(cls, root: SharedPath, user: str, reset: bool = False) -> "Workspace":
        """Open the user's workspace under ``root``, creating its database if needed.

        With ``reset``, the four layers start empty; stop their streams first. Their old files are
        no longer read but are not deleted; use :meth:`discarded` to locate them.
        """
        database = database_name(user)
        workspace_dir = root.qualified() / database
        location = string_sql(workspace_dir / "database")
        root.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {location}"
        )
        if reset:
            marker = workspace_dir / _RESET_MARKER.format(_reset_count(workspace_dir))
            marker.create(f"reset by {user} at {datetime.now(UTC).isoformat()}\n")
        workspace = cls(workspace_dir, database)
        for table in workspace.tables.values():
            table.publish()
        return workspace

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the shared scratch directory, without catalog entries."""
        return cls(scratch_folder(spark))

    @property
    def layers(self) -> dict[str, VersionedTable]:
        """The four tables that are loaded from the inputs."""
        return {
            "bronze": self.bronze,
            "silver": self.silver,
            "gold": self.gold,
            "labelled": self.labelled,
        }

    @property
    def tables(self) -> dict[str, VersionedTable]:
        """All tables that can be queried by name."""
        return self.layers | {
            "status": self.status,
            "quarantine": self.quarantine,
            "rescued": self.rescued,
            "labelled_profile": self.labelled_profile,
            "labelled_forecasts": self.labelled_forecasts,
        }

    def table(
        self,
        name: str,
        cluster_by: tuple[str, ...] = (),
        row_group_bytes: int | None = None,
    ) -> VersionedTable:
        """Return a handle to a versioned table in the current generation."""
        table_dir = self.generation / name
        clustered = bool(cluster_by)
        return VersionedTable(
            table_dir, self._name(name), cluster_by, clustered, row_group_bytes
        )

    def use(self, model_name: str = DEFAULT_MODEL) -> None:
        """Set the session's current database and register the model, if any, as ``predict``."""
        if self.database is None:
            raise ValueError("this workspace has no database")
        self.spark.catalog.setCurrentDatabase(f"`{self.database}`")
        with suppress(NoModelError):
            register_sql_function(
                self.spark, self.registry.catalog(model_name).in_stage().model
            )
            register_row_function(self.spark)

    def sql(self, statement: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
        """Call :meth:`use`, then run a SQL statement that may reference time-travel views.

        For example, ``gold_v3`` is version 3, ``gold_versions`` is all versions and
        ``gold_history`` is the commit history.
        """
        self.use(model_name)
        for name, table in self.tables.items():
            suffixes = set(
                re.findall(rf"\b{name}_(history|versions|v\d+)\b", statement.lower())
            )
            versions = {
                int(suffix[1:]) for suffix in suffixes - {"history", "versions"}
            }
            if "versions" in suffixes:
                versions.update(range(table.version().version_no + 1))
            if suffixes:
                register_version_views(table, name, sorted(versions))
        return self.spark.sql(statement)

    def discarded(self) -> dict[str, int]:
        """Map old generation directories to their size in bytes. They are safe to delete."""
        old_dirs = (
            self.folder / _GENERATION.format(n)
            for n in range(_reset_count(self.folder))
        )
        return {str(path): path.total_bytes() for path in old_dirs if path.exists()}

    def row_counts(self) -> dict[str, int]:
        """Return the row count of each layer, or 0 if its table doesn't exist."""
        return {
            layer: table.read().count() if table.exists() else 0
            for layer, table in self.layers.items()
        }

    def _name(self, table_name: str) -> str | None:
        return f"`{self.database}`.{table_name}" if self.database else None


def _reset_count(workspace_dir: SharedPath) -> int:
    return workspace_dir.last_in_series(_RESET_MARKER) + 1
