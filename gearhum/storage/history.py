"""Table commit log: one small JSON entry per version, listing its Parquet directories."""

import json
from dataclasses import asdict, dataclass, field

from gearhum.storage.paths import SharedPath

# The log entry fields that are exposed when the history is read as a DataFrame.
ENTRY_SCHEMA = (
    "version_no bigint, operation string, rows_inserted bigint, rows_deleted bigint, "
    "rows_updated bigint, row_count bigint, committed_at timestamp, committed_by string, "
    "operation_detail string"
)
_ENTRY_FILE = "{:012d}.json"


@dataclass(frozen=True)
class Part:
    """One of the few data directories produced by a Spark write, always replaced as a unit."""

    file_count: int
    size_bytes: int


@dataclass(frozen=True)
class Version:
    """Commit metadata and the resulting table snapshot. Defaults represent a nonexistent table."""

    version_no: int = -1
    operation: str = ""
    operation_detail: str = ""
    rows_inserted: int = 0
    rows_deleted: int = 0
    rows_updated: int = 0
    row_count: int = 0
    committed_at: str = ""
    committed_by: str = ""
    columns: dict[str, str] = field(default_factory=dict)
    parts: dict[str, Part] = field(default_factory=dict)
    new_parts: list[str] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)
    last_change_no: int = -1
    created_no: int = 0

    @property
    def schema(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    @property
    def file_count(self) -> int:
        return sum(part.file_count for part in self.parts.values())


class History:
    """A directory of numbered commit log entries. A version is committed once its entry exists."""

    def __init__(self, log_dir: SharedPath):
        self.folder = log_dir
        self._latest = Version()

    def latest(self) -> Version:
        latest = self._latest
        version_no = self.folder.last_in_series(_ENTRY_FILE, known=latest.version_no)
        if version_no != latest.version_no:
            latest = self._latest = self.get(version_no)
        return latest

    def get(self, version_no: int) -> Version:
        path = self.folder / _ENTRY_FILE.format(version_no)
        if not path.exists():
            raise LookupError(f"there is no version {version_no} in {self.folder}")
        entry = json.loads(path.read_text())
        entry["parts"] = {
            part_id: Part(**part) for part_id, part in entry["parts"].items()
        }
        return Version(**entry)

    def add(self, version: Version) -> bool:
        """Write the log entry. Return False if another writer already committed this version."""
        path = self.folder / _ENTRY_FILE.format(version.version_no)
        return path.create(json.dumps(asdict(version)))
