"""Common data corrections for the gold and status tables."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhum.functions.numbers import all_finite, double_sql
from gearhum.operators import table_changes
from gearhum.operators.enrichment import (
    REPORT_ORDER,
    filter_complete_reports,
    get_latest_reports,
)
from gearhum.operators.matching import anti_join, null_safe_join_condition
from gearhum.operators.versions import find_version_before
from gearhum.schemas import FEATURES, MEASURES, READING_KEY
from gearhum.storage.history import Version
from gearhum.storage.scratch import staged
from gearhum.storage.versioned import VersionedTable

IS_VALID_CHANGE = "turbine_id IS NOT NULL AND reading_ts IS NOT NULL AND change_kind IN ('upsert', 'delete')"
MAX_INCOMPLETE_SHARE = 0.25


class MergeOutcome(NamedTuple):
    version: Version
    invalid_changes: int


def turbine_predicate(turbine_id: float) -> str:
    """Return a SQL predicate that selects one turbine's rows."""
    return f"turbine_id = {double_sql(turbine_id)}"


def remove_turbine(gold: VersionedTable, turbine_id: float) -> Version:
    """Delete a turbine's rows. They remain readable in the previous table version."""
    return table_changes.delete(gold, turbine_predicate(turbine_id))


def set_turbine_status(gold: VersionedTable, turbine_id: float, status: str) -> Version:
    """Update the status of all rows for a turbine."""
    return table_changes.update(gold, {"status": status}, turbine_predicate(turbine_id))


def restore_deleted_readings(gold: VersionedTable) -> Version:
    """Reinsert missing readings from the table version before the last delete.

    Unlike a rollback, this preserves rows appended since. Readings with a null timestamp never
    match, so any that were not deleted are duplicated.
    """
    snapshot = gold.read(find_version_before(gold, "DELETE"))
    return table_changes.insert_missing(gold, snapshot, READING_KEY)


def insert_new_readings(gold: VersionedTable, replayed: DataFrame) -> Version:
    """Insert the replayed rows that are not already in gold.

    Rows with a null timestamp are skipped: they never match, so every replay would reinsert them.
    """
    with staged(replayed.filter("reading_ts IS NOT NULL")) as source:
        return table_changes.insert_missing(gold, source, READING_KEY)


def apply_corrections(gold: VersionedTable, corrections: DataFrame) -> MergeOutcome:
    """Merge each reading's latest valid change into gold, and count the invalid changes."""
    invalid_count = corrections.filter(f"({IS_VALID_CHANGE}) IS NOT TRUE").count()
    version = table_changes.merge(
        gold,
        corrections.filter(IS_VALID_CHANGE),
        READING_KEY,
        newest_by="change_id",
        delete_when="change_kind = 'delete'",
        update_columns=(*MEASURES, "status"),
        insert=True,
        detail=f"corrections on {', '.join(READING_KEY)}; {invalid_count} invalid and not applied",
    )
    return MergeOutcome(version, invalid_count)


def apply_correction_batches(
    gold: VersionedTable, corrections: DataFrame
) -> list[MergeOutcome]:
    """Merge the corrections in ascending batch order, committing one version per batch."""
    return [apply_corrections(gold, batch) for batch in _iter_batches(corrections)]


def apply_status_reports(status: VersionedTable, updates: DataFrame) -> Version:
    """Replace each inspected turbine's status rows with one row from its latest report.

    The table stores that report's ``reported_at`` and ``update_id``. Reports that are not newer
    by these two columns are late or duplicate and are ignored.
    """
    reports = get_latest_reports(updates)
    join_condition = null_safe_join_condition(["turbine_id"])
    if "update_id" in status.version().columns:
        current_status = status.read().filter("reported_at IS NOT NULL")
        is_stale = (
            f"{join_condition} AND (target.reported_at, target.update_id)"
            " <= (source.reported_at, source.update_id)"
        )
        reports = anti_join(reports, current_status, is_stale)
    with staged(reports) as latest_reports:
        return table_changes.replace_matching(
            status, latest_reports, join_condition, latest_reports, add_columns=True
        )


def relabel(gold: VersionedTable, updates: DataFrame) -> Version:
    """Update the status of all rows for each inspected turbine from its latest report."""
    return table_changes.merge(
        gold,
        filter_complete_reports(updates),
        ["turbine_id"],
        newest_by=REPORT_ORDER,
        update_columns=["status"],
        detail="status from the newest inspection report",
    )


def find_faulty_turbines(
    readings: DataFrame, max_share: float = MAX_INCOMPLETE_SHARE
) -> DataFrame:
    """Return turbines where over ``max_share`` of rows have a null or non-finite feature."""
    counts = readings.groupBy("turbine_id").agg(
        F.count("*").alias("rows"),
        F.count_if(~all_finite(FEATURES)).alias("incomplete"),
    )
    return counts.filter(F.col("incomplete") > F.col("rows") * max_share).select(
        "turbine_id"
    )


def purge_faulty(
    gold: VersionedTable, max_share: float = MAX_INCOMPLETE_SHARE
) -> Version:
    """Delete all rows of the faulty turbines, since their other values can't be trusted either."""
    return table_changes.merge(
        gold,
        find_faulty_turbines(gold.read(), max_share),
        ["turbine_id"],
        delete_when=table_changes.ALL_ROWS,
        detail=f"delete turbines with more than {max_share:.0%} incomplete rows",
    )


def _iter_batches(corrections: DataFrame) -> Iterator[DataFrame]:
    for (batch_no,) in sorted(corrections.select("batch_no").distinct().collect()):
        yield corrections.filter(F.col("batch_no") == batch_no)
