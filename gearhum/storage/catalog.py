"""Catalog registration of versioned tables, for access by name from SQL and ``spark.table``."""

import zlib
from collections.abc import Collection

from gearhum.functions.names import quoted, string_sql
from gearhum.storage.history import Version
from gearhum.storage.paths import SharedPath


class CatalogEntry:
    """A view called ``name``, backed by an external table with one partition per table part.

    Each commit adds its own partitions and redefines the view, which avoids listing existing
    files. Dropping an external table or partition does not delete the data files.
    """

    def __init__(self, name: str, data_path: SharedPath):
        self._spark = data_path.spark
        self._data = data_path
        self._view, self._table = name, f"{name}__parts"
        self._shown = Version()

    def show(self, version: Version) -> None:
        """Sync the partitions and point the view at the given version."""
        if version.columns != self._shown.columns:
            self._declare(version)
            self._shown = Version()
        if added := version.parts.keys() - self._shown.parts:
            clauses = (
                f"{_partition_spec(p)} LOCATION {string_sql(self._data / p)}"
                for p in added
            )
            self._spark.sql(
                f"ALTER TABLE {self._table} ADD IF NOT EXISTS {' '.join(clauses)}"
            )
        columns = ", ".join(map(quoted, version.columns))
        view_query = f"SELECT {columns} FROM {self._table} WHERE {_parts_predicate(version.parts)}"
        self._spark.sql(f"CREATE OR REPLACE VIEW {self._view} AS {view_query}")
        if removed := self._shown.parts.keys() - version.parts:
            partition_specs = ", ".join(map(_partition_spec, removed))
            self._spark.sql(
                f"ALTER TABLE {self._table} DROP IF EXISTS {partition_specs}"
            )
        self._shown = version

    def withdraw(self) -> None:
        """Drop the view and its external table from the catalog."""
        self._drop("VIEW", self._view, "VIEW")
        self._drop("TABLE", self._table, "EXTERNAL")
        self._shown = Version()

    def _declare(self, version: Version) -> None:
        """Create or replace the external table, unless its location and schema already match."""
        catalog = self._spark.catalog
        checksum = f"layout {zlib.crc32(f'{self._data} {version.schema}'.encode()):08x}"
        if (
            catalog.tableExists(self._table)
            and catalog.getTable(self._table).description == checksum
        ):
            return
        self._drop("TABLE", self._table, "EXTERNAL")
        self._spark.sql(
            f"CREATE TABLE {self._table} ({version.schema}, _part string) USING parquet "
            f"PARTITIONED BY (_part) LOCATION {string_sql(self._data)} COMMENT '{checksum}'"
        )

    def _drop(self, keyword: str, name: str, expected_type: str) -> None:
        if self._spark.catalog.tableExists(name):
            if self._spark.catalog.getTable(name).tableType != expected_type:
                raise ValueError(f"the name {name} is taken by another table")
            self._spark.sql(f"DROP {keyword} {name}")


def _partition_spec(part_id: str) -> str:
    return f"PARTITION (_part = '{part_id}')"


def _parts_predicate(part_ids: Collection[str]) -> str:
    return f"_part IN ({', '.join(map(string_sql, part_ids))})" if part_ids else "false"
