"""A versioned Parquet table that supports updates, deletes and time travel.

Every commit is a regular partitioned Spark write, followed by a commit log entry that lists the
partitions ("parts") of the new version. Readers resolve files through the log, so they never see a
partial write. Files are immutable and never deleted, and a commit rewrites only the affected parts.
"""

import threading
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gearhum.sources.literals import as_struct, empty_dataframe
from gearhum.sources.streams import UNLIMITED_FILE_AGE
from gearhum.storage.catalog import CatalogEntry
from gearhum.storage.history import ENTRY_SCHEMA, History, Part, Version
from gearhum.storage.paths import SharedPath

APPEND = "APPEND"
COMPACT = "COMPACT"
CREATE = "CREATE"
# Maximum number of parts per write, regardless of the number of write tasks.
PARTS_PER_WRITE = 128
# Column added by ``read_with_parts`` that holds each row's part ID.
PART = "_part"
_SLICE = "_slice"
_IS_INSERTED = "_is_inserted"
_PUBLISH_LOCK = threading.Lock()


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns or types don't match the table schema."""


class ConcurrentChangeError(RuntimeError):
    """Raised when a change conflicts with a commit made since its base version."""


class StreamBatch(NamedTuple):
    """Identifies a micro-batch of a named stream. A table commits each batch at most once."""

    stream: str
    batch_no: int


@dataclass(frozen=True)
class Change:
    """A pending commit that replaces ``replaced_parts`` with the ``kept`` and ``inserted`` rows."""

    operation: str
    detail: str = ""
    replaced_parts: Collection[str] = ()
    kept: DataFrame | None = None
    inserted: DataFrame | None = None
    rows_deleted: int = 0
    rows_updated: int = 0
    add_columns: bool = False
    batch: StreamBatch | None = None


class VersionedTable:
    """A versioned Parquet table stored in ``folder``.

    If ``name`` is set, a catalog view of that name tracks the latest version. Each file is sorted
    by the ``sort_by`` columns, so filters on them can skip most pages. If ``clustered`` is set, new
    rows are also shuffled by those columns. This co-locates equal values in a few parts, so a
    change to those rows rewrites only those parts.

    A Parquet row group is read by a single task. When per-row processing is expensive, a small
    ``row_group_bytes`` increases read parallelism, even if few tasks wrote the table.
    """

    def __init__(
        self,
        folder: SharedPath,
        name: str | None = None,
        sort_by: Sequence[str] = (),
        clustered: bool = False,
        row_group_bytes: int | None = None,
    ):
        self.spark = folder.spark
        self.folder = folder
        self.name = name
        self.sort_by = tuple(sort_by)
        self.clustered = clustered
        self._write_options = (
            {"parquet.block.size": row_group_bytes} if row_group_bytes else {}
        )
        self._data = folder / "data"
        self._history = History(folder / "history")
        self._catalog = CatalogEntry(name, self._data) if name else None

    def side_table(
        self, name: str, sort_by: Sequence[str] = (), clustered: bool = False
    ) -> "VersionedTable":
        """Return a table that is nested in this table's folder and shares its lifecycle."""
        return VersionedTable(self.folder / name, sort_by=sort_by, clustered=clustered)

    def exists(self) -> bool:
        return self.version().version_no >= 0

    def version(self, version_no: int | None = None) -> Version:
        """Return the commit log entry for ``version_no``, defaulting to the latest."""
        return (
            self._history.latest()
            if version_no is None
            else self._history.get(version_no)
        )

    def history(self) -> DataFrame:
        """Return one row per version with its user, operation, timestamp and row counts."""
        return self.spark.read.schema(ENTRY_SCHEMA).json(str(self._history.folder))

    def read(self, version: Version | int | None = None) -> DataFrame:
        """Read a snapshot of a version, by default the latest. Later commits don't affect it."""
        version = self._resolve(version)
        return self.read_parts(version, version.parts)

    def read_if_exists(self, schema: StructType | str) -> DataFrame:
        """Read the latest version, or return an empty DataFrame with ``schema`` if none exists."""
        return self.read() if self.exists() else empty_dataframe(self.spark, schema)

    def read_with_parts(self, version: Version) -> DataFrame:
        """Like :meth:`read`, with each row's part ID in the ``PART`` column."""
        path = F.col("_metadata.file_path") if version.parts else F.lit("")
        return self.read(version).withColumn(
            PART, F.substring_index(relative_file_path(path), "/", 2)
        )

    def read_parts(self, version: Version, part_ids: Collection[str]) -> DataFrame:
        """Read the given parts using the schema of ``version``."""
        if not part_ids:
            return empty_dataframe(self.spark, version.schema)
        return self.spark.read.schema(version.schema).parquet(
            *self._locations(part_ids)
        )

    def files(self, version: Version | int | None = None) -> DataFrame:
        """List ``file_name`` and ``size_bytes`` for a version's data files without opening them."""
        version = self._resolve(version)
        if not version.parts:
            return empty_dataframe(self.spark, "file_name string, size_bytes bigint")
        files_df = self.spark.read.format("binaryFile").load(
            self._locations(version.parts)
        )
        return files_df.select(
            relative_file_path("path"), F.col("length").alias("size_bytes")
        )

    def stream_appends(self, commits_per_batch: int) -> DataFrame:
        """Stream the ``new_parts`` of each append commit, skipping corrections and compactions."""
        reader = self.spark.readStream.schema(
            "operation string, new_parts array<string>"
        )
        reader = reader.options(
            maxFilesPerTrigger=commits_per_batch, maxFileAge=UNLIMITED_FILE_AGE
        )
        appends_df = reader.json(str(self._history.folder)).filter(
            F.col("operation") == APPEND
        )
        return appends_df.select("new_parts")

    def read_appends(self, appends_df: DataFrame) -> DataFrame | None:
        """Read the parts listed in a :meth:`stream_appends` batch; return None if it lists none."""
        part_ids = [
            part_id for (new_parts,) in appends_df.collect() for part_id in new_parts
        ]
        return self.read_parts(self.version(), part_ids) if part_ids else None

    def create(self, schema: StructType | str) -> Version:
        """Create or replace the table with an empty one. Earlier versions stay readable.

        Streams that start writing to the table afterwards begin from their earliest input.
        """
        columns = _column_types(as_struct(schema))
        return self._switch_to(Version(columns=columns), CREATE)

    def create_if_missing(self, schema: StructType | str) -> None:
        if not self.exists():
            self.create(schema)

    def overwrite(self, df: DataFrame) -> Version:
        """Commit a version that replaces the table's contents with ``df``."""
        columns = _column_types(df.schema)
        parts, row_count = self._write(Change("WRITE", inserted=df), columns)
        return self._switch_to(
            Version(columns=columns, parts=parts, row_count=row_count), "WRITE"
        )

    def restore(self, version_no: int) -> Version:
        """Restore an earlier version with a metadata-only commit that reuses its data files."""
        return self._switch_to(
            self.version(version_no), "RESTORE", f"version {version_no}"
        )

    def append(
        self, df: DataFrame, batch: StreamBatch | None = None, add_columns: bool = False
    ) -> Version:
        """Append rows. ``add_columns`` allows new columns, which are null for existing rows."""
        detail = f"{batch.stream} batch {batch.batch_no}" if batch else ""
        change = Change(
            APPEND, detail, inserted=df, add_columns=add_columns, batch=batch
        )
        return self.commit(self.version(), change)

    def commit(self, base: Version, change: Change) -> Version:
        """Write a change computed against ``base`` and commit it as the next version.

        Appends never cause write conflicts: a correction is serialized before any concurrent
        appends. A compaction loses to any change to the same parts. For any other two changes
        with the same base version, the later one is rejected.
        """
        if _is_batch_committed(base, change.batch):
            return base
        columns = _resolve_columns(base, change)
        new_parts, rows_inserted = self._write(change, columns)

        def build_entry(latest: Version) -> Version | None:
            if _is_batch_committed(latest, change.batch):
                return None
            if _has_write_conflict(change, base, latest) or _has_schema_conflict(
                columns, latest.columns
            ):
                raise ConcurrentChangeError(
                    f"{self.folder} changed during {change.operation}"
                )
            return replace(
                latest,
                operation=change.operation,
                operation_detail=change.detail,
                rows_inserted=rows_inserted,
                rows_deleted=change.rows_deleted,
                rows_updated=change.rows_updated,
                row_count=latest.row_count + rows_inserted - change.rows_deleted,
                columns=latest.columns | columns,
                parts=self._remaining_parts(base, latest, set(change.replaced_parts))
                | new_parts,
                new_parts=list(new_parts),
                last_batches=latest.last_batches
                | dict([change.batch] if change.batch else []),
            )

        return self._record(build_entry)

    def publish(self) -> None:
        """Sync the catalog with the latest version. No-op for unnamed tables."""
        if self._catalog is None:
            return
        with _PUBLISH_LOCK:
            if self.exists():
                self._catalog.show(self.version())
            else:
                self._catalog.withdraw()

    def _locations(self, part_ids: Collection[str]) -> list[str]:
        return [str(self._data / part_id) for part_id in part_ids]

    def _remaining_parts(
        self, base: Version, latest: Version, replaced_ids: set
    ) -> dict[str, Part]:
        """Return the latest parts minus the replaced ones, reverting any compactions of those."""
        parts = latest.parts
        if not replaced_ids <= parts.keys():
            parts = dict(base.parts)
            for entry in map(
                self.version, range(base.version_no + 1, latest.version_no + 1)
            ):
                if entry.operation == APPEND:
                    parts |= {
                        part_id: entry.parts[part_id] for part_id in entry.new_parts
                    }
        return {
            part_id: part
            for part_id, part in parts.items()
            if part_id not in replaced_ids
        }

    def _resolve(self, version: Version | int | None) -> Version:
        version = version if isinstance(version, Version) else self.version(version)
        if version.version_no < 0:
            raise LookupError(f"there is no table in {self.folder}")
        return version

    def _write(
        self, change: Change, columns: dict[str, str]
    ) -> tuple[dict[str, Part], int]:
        """Write the change's rows as new parts and return the parts and the inserted row count."""
        inserted_df = change.inserted
        if inserted_df is not None and self.clustered:
            # Unlike repartition, rebalance splits a skewed key across several tasks.
            inserted_df = _align_columns(inserted_df, columns).hint(
                "rebalance", *self.sort_by
            )
        input_dfs = [
            _align_columns(df, columns).withColumn(_IS_INSERTED, F.lit(is_inserted))
            for df, is_inserted in ((change.kept, False), (inserted_df, True))
            if df is not None
        ]
        if not input_dfs:
            return {}, 0
        df = reduce(DataFrame.union, input_dfs)
        df = df.withColumn(_SLICE, F.spark_partition_id() % PARTS_PER_WRITE)
        df = df.sortWithinPartitions(_SLICE, *self.sort_by)

        # Observe in the write stage so that retried tasks aren't double-counted.
        observation = Observation()
        df = df.observe(observation, F.count_if(_IS_INSERTED).alias("inserted"))
        folder = self._data / uuid.uuid4().hex
        writer = df.drop(_IS_INSERTED).write.options(**self._write_options)
        writer.partitionBy(_SLICE).parquet(str(folder))
        parts = {
            f"{folder.name}/{part.name}": Part(
                part.count_files("part-*"), part.total_bytes()
            )
            for part in folder.children(f"{_SLICE}=*")
        }
        return parts, observation.get["inserted"] if parts else 0

    def _switch_to(
        self, snapshot: Version, operation: str, detail: str = ""
    ) -> Version:
        """Replace the table's contents with those of ``snapshot``."""
        return self._record(
            lambda latest: replace(
                snapshot,
                operation=operation,
                operation_detail=detail,
                rows_inserted=snapshot.row_count,
                rows_deleted=latest.row_count,
                rows_updated=0,
                new_parts=[],
                last_batches=latest.last_batches,
            )
        )

    def _record(self, build_entry: Callable[[Version], Version | None]) -> Version:
        """Commit an entry built from the latest one, retrying if another writer commits first."""
        while True:
            latest = self.version()
            entry = build_entry(latest)
            if entry is None:
                return latest
            version_no = latest.version_no + 1
            now = datetime.now(UTC).isoformat(timespec="microseconds")
            preserves_rows = entry.operation in (APPEND, COMPACT)
            entry = replace(
                entry,
                version_no=version_no,
                committed_at=max(now, latest.committed_at),
                committed_by=self.spark.sparkContext.sparkUser(),
                last_change_no=latest.last_change_no if preserves_rows else version_no,
                created_no=(
                    version_no if entry.operation == CREATE else latest.created_no
                ),
            )
            if self._history.add(entry):
                self.publish()
                return entry


def relative_file_path(path: Column | str) -> Column:
    """Return a data file's path within its table, as ``<part ID>/<file name>``."""
    return F.substring_index(path, "/", -3).alias("file_name")


def _has_write_conflict(change: Change, base: Version, latest: Version) -> bool:
    if change.operation == COMPACT:
        return not latest.parts.keys() >= set(change.replaced_parts)
    return change.operation != APPEND and latest.last_change_no > base.version_no


def _has_schema_conflict(proposed: dict[str, str], latest: dict[str, str]) -> bool:
    """Return True if neither schema is a subset of the other."""
    return not (
        proposed.items() <= latest.items() or latest.items() <= proposed.items()
    )


def _is_batch_committed(version: Version, batch: StreamBatch | None) -> bool:
    return (
        batch is not None
        and version.last_batches.get(batch.stream, -1) >= batch.batch_no
    )


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _resolve_columns(base: Version, change: Change) -> dict[str, str]:
    """Validate the change against the table schema and return the resulting column types."""
    columns = dict(base.columns)
    for df in (change.kept, change.inserted):
        for name, data_type in (
            _column_types(df.schema).items() if df is not None else ()
        ):
            if name not in columns and base.columns and not change.add_columns:
                raise SchemaMismatchError(f"the table has no column {name}")
            if columns.setdefault(name, data_type) != data_type:
                raise SchemaMismatchError(
                    f"column {name} is {columns[name]}, not {data_type}"
                )
    return columns


def _align_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Select columns in table order, filling missing ones with nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            (
                f"`{name}`"
                if name in existing_columns
                else f"CAST(NULL AS {data_type}) AS `{name}`"
            )
            for name, data_type in columns.items()
        )
    )
