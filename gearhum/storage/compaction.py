"""Small-file compaction for versioned tables."""

import math
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhum.storage.history import Part, Version
from gearhum.storage.versioned import (
    COMPACT,
    Change,
    ConcurrentChangeError,
    VersionedTable,
    relative_file_path,
)

TARGET_FILE_BYTES = 256 * 1024**2
MAX_SMALL_FILES = 128
# Auto-compaction between batches only merges files up to this size, to avoid rewriting bulk loads.
TINY_FILE_BYTES = 16 * 1024**2


class CompactionResult(NamedTuple):
    files_before: int
    files_after: int


def compact(
    table: VersionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Compact small files into files of about ``target_bytes`` in a single commit.

    Candidates are files of at most half the target size, or else the two smallest if together they
    fit the target. Cost scales with the data appended since the last compaction, not table size.
    """
    base = table.version()
    candidates = _find_small_file_parts(base, target_bytes // 2)
    if _file_count(candidates) == 1:
        two_smallest = dict(
            sorted(base.parts.items(), key=lambda item: item[1].size_bytes)[:2]
        )
        candidates = two_smallest if _size(two_smallest) <= target_bytes else candidates
    return _merge(table, base, candidates, target_bytes)


def compact_if_needed(
    table: VersionedTable, max_small_files: int = MAX_SMALL_FILES
) -> None:
    """Compact tiny files once their count exceeds ``max_small_files``.

    The check reads only the latest commit log entry. If a correction commits concurrently, the
    compaction is skipped and retried on the next call.
    """
    base = table.version()
    candidates = _find_small_file_parts(base, TINY_FILE_BYTES)
    if _file_count(candidates) > max_small_files:
        with suppress(ConcurrentChangeError):
            _merge(table, base, candidates, TARGET_FILE_BYTES)


def file_report(
    table: VersionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Return each data file's size, row count and eligibility for compaction."""
    version = table.version()
    path_col = F.col("_metadata.file_path") if version.parts else F.lit("")
    row_counts_df = table.read(version).groupBy(relative_file_path(path_col)).count()
    return (
        table.files(version)
        .join(row_counts_df, "file_name", "left")
        .select(
            "file_name",
            "size_bytes",
            F.coalesce("count", F.lit(0)).alias("row_count"),
            (F.col("size_bytes") <= target_bytes / 2).alias("is_small"),
        )
    )


def _find_small_file_parts(base: Version, max_mean_bytes: int) -> dict[str, Part]:
    return {
        part_id: part
        for part_id, part in base.parts.items()
        if part.size_bytes <= part.file_count * max_mean_bytes
    }


def _file_count(parts: dict[str, Part]) -> int:
    return sum(part.file_count for part in parts.values())


def _size(parts: dict[str, Part]) -> int:
    return sum(part.size_bytes for part in parts.values())


def _merge(
    table: VersionedTable, base: Version, parts: dict[str, Part], target_bytes: int
) -> CompactionResult:
    if _file_count(parts) < 2:
        return CompactionResult(base.file_count, base.file_count)
    file_count = math.ceil(_size(parts) / target_bytes)
    change = Change(
        COMPACT,
        f"{_file_count(parts)} files into {file_count}",
        replaced_parts=parts,
        kept=_repartition_for_write(
            table.read_parts(base, parts), file_count, table.sort_by
        ),
    )
    return CompactionResult(base.file_count, table.commit(base, change).file_count)


def _repartition_for_write(
    df: DataFrame, file_count: int, sort_by: tuple[str, ...]
) -> DataFrame:
    """Create one partition per output file, shuffling only to range-partition or add partitions."""
    if sort_by and file_count > 1:
        # The partition ID acts as a salt, so a skewed turbine can be split across ranges.
        return df.repartitionByRange(file_count, *sort_by, F.spark_partition_id())
    if df.rdd.getNumPartitions() >= file_count:
        return df.coalesce(file_count)
    return df.repartition(file_count)
