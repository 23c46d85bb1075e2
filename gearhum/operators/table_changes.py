"""Delete, update and merge operations on a versioned table, each as a single commit.

Changes are copy-on-write and run in two passes. The first reads only the columns needed to find
the affected rows and counts the matches per part. The second rewrites only those parts.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearhum.operators.matching import semi_join, anti_join, null_safe_join_condition
from gearhum.operators.ordering import deduplicate_by_rank
from gearhum.storage.history import Version
from gearhum.storage.scratch import staged
from gearhum.storage.versioned import (
    PART,
    Change,
    ConcurrentChangeError,
    SchemaMismatchError,
    StreamBatch,
    VersionedTable,
)

ALL_ROWS = "true"
MAX_ATTEMPTS = 4


def retried_on_conflict[**Arguments, Result](
    change: Callable[Arguments, Result],
) -> Callable[Arguments, Result]:
    """Retry ``change`` against the latest table version after a concurrent write conflict."""

    @wraps(change)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        for _ in range(MAX_ATTEMPTS - 1):
            with suppress(ConcurrentChangeError):
                return change(*args, **kwargs)
        return change(*args, **kwargs)

    return wrapper


@retried_on_conflict
def delete(table: VersionedTable, condition: str = ALL_ROWS) -> Version:
    """Delete rows matching the SQL condition. Rows where it evaluates to null are kept."""
    return _replace_where(table, "DELETE", condition, None)


@retried_on_conflict
def replace_where(table: VersionedTable, condition: str, rows: DataFrame) -> Version:
    """Overwrite the rows matching the condition with ``rows``, allowing idempotent loads."""
    return _replace_where(table, "WRITE", condition, rows)


@retried_on_conflict
def update(
    table: VersionedTable, values: Mapping[str, object], condition: str = ALL_ROWS
) -> Version:
    """Set columns to literals or Column expressions in rows matching the SQL condition."""
    snapshot = table.version()
    if unknown_columns := values.keys() - snapshot.columns.keys():
        raise SchemaMismatchError(
            f"the table has no column {', '.join(sorted(unknown_columns))}"
        )
    matches_by_part = _count_per_part(table.read_with_parts(snapshot).filter(condition))
    is_match = F.expr(condition)
    assignments = {
        name: F.when(is_match, F.lit(value).cast(snapshot.columns[name])).otherwise(
            F.col(name)
        )
        for name, value in values.items()
    }
    rewritten = (
        table.read_parts(snapshot, matches_by_part).withColumns(assignments)
        if matches_by_part
        else None
    )
    change = Change(
        "UPDATE",
        condition,
        matches_by_part,
        rewritten,
        rows_updated=sum(matches_by_part.values()),
    )
    return table.commit(snapshot, change)


@retried_on_conflict
def insert_missing(
    table: VersionedTable, source: DataFrame, keys: Sequence[str]
) -> Version:
    """Insert source rows whose key is not in the table, without rewriting existing parts.

    As in SQL MERGE, a key containing null never matches, and source rows that share a new key
    are all inserted. Only distinct keys are compared, so full rows are moved only if they are new.
    """
    snapshot = table.version()
    existing_keys = table.read(snapshot).select(*keys).distinct()
    missing_keys = (
        source.select(*keys).distinct().join(existing_keys, list(keys), "left_anti")
    )
    with staged(missing_keys) as staged_keys:
        inserted = semi_join(source, staged_keys, null_safe_join_condition(keys))
        detail = f"insert where no match on {', '.join(keys)}"
        return table.commit(snapshot, Change("MERGE", detail, inserted=inserted))


@retried_on_conflict
def merge(
    table: VersionedTable,
    changes: DataFrame,
    keys: Sequence[str],
    *,
    newest_by: str | None = None,
    delete_when: str = "false",
    update_columns: Sequence[str] = (),
    insert: bool = False,
    detail: str = "",
) -> Version:
    """Merge ``changes`` into the table, applying one change per key to all matching rows.

    A change that satisfies ``delete_when`` deletes the matching rows. Any other change overwrites
    their ``update_columns``, or is inserted if nothing matches and ``insert`` is set. Changes are
    deduplicated by the highest ``newest_by``; without it, duplicate keys raise ``ValueError``.
    """
    snapshot, keys = table.version(), list(keys)
    changes = changes.withColumns(
        {key: F.col(key).cast(snapshot.columns[key]) for key in keys}
    )
    if newest_by is not None:
        changes = deduplicate_by_rank(changes, keys, newest_by)
    typed_changes = changes.selectExpr(
        *keys,
        *(
            f"CAST({name} AS {snapshot.columns[name]}) AS {name}"
            for name in update_columns
        ),
        f"({delete_when}) IS TRUE AS _deletes",
    )
    with staged(typed_changes) as source:
        if newest_by is None:
            _require_unique_keys(source, keys)
        matched_rows = table.read_with_parts(snapshot).join(
            source.select(*keys, "_deletes"), keys
        )
        with staged(
            matched_rows.groupBy(PART, *keys, "_deletes").count()
        ) as matched_keys:
            counts = matched_keys.groupBy(PART, "_deletes").sum("count").collect()
            parts = {part for part, _, _ in counts}
            target = table.read_parts(snapshot, parts)
            unmatched = source.filter("NOT _deletes").join(
                matched_keys, keys, "left_anti"
            )
            change = Change(
                "MERGE",
                detail or f"on {', '.join(keys)}",
                replaced_parts=parts,
                kept=(
                    _apply_changes(target, source, keys, update_columns)
                    if parts
                    else None
                ),
                inserted=unmatched.drop("_deletes") if insert else None,
                rows_deleted=sum(count for _, is_delete, count in counts if is_delete),
                rows_updated=sum(
                    count for _, is_delete, count in counts if not is_delete
                ),
            )
            return table.commit(snapshot, change)


@retried_on_conflict
def replace_matching(
    table: VersionedTable,
    source: DataFrame,
    on: str,
    replacement: DataFrame | Callable[[DataFrame], DataFrame],
    *,
    within: Column | str = ALL_ROWS,
    regroup_by: Column | None = None,
    batch: StreamBatch | None = None,
    add_columns: bool = False,
) -> Version:
    """Delete the rows that match a source row and insert ``replacement``.

    ``on`` is a SQL join condition over ``target`` and ``source``. ``replacement`` may be a function
    of the deleted rows. ``within`` is a filter used for file skipping, and every matching row must
    satisfy it. The source is read several times and should be materialized.

    Unmatched rows in the affected parts are rewritten, clustered by ``regroup_by`` if given.
    Clustering by day moves cold rows out of the parts that later changes keep rewriting.
    """
    snapshot = table.version()
    matches_by_part = _count_per_part(
        semi_join(table.read_with_parts(snapshot).filter(within), source, on)
    )
    target = table.read_parts(snapshot, matches_by_part)
    if not isinstance(replacement, DataFrame):
        replacement = replacement(semi_join(target, source, on))
    retained = anti_join(target, source, on) if matches_by_part else None
    if retained is not None and regroup_by is not None:
        # Unlike repartition, rebalance splits a skewed group across several tasks.
        retained = (
            retained.withColumn("_group", regroup_by)
            .hint("rebalance", "_group")
            .drop("_group")
        )
    change = Change(
        "MERGE",
        f"replace on {on}",
        replaced_parts=matches_by_part,
        kept=retained,
        inserted=replacement,
        rows_deleted=sum(matches_by_part.values()),
        add_columns=add_columns,
        batch=batch,
    )
    return table.commit(snapshot, change)


def _replace_where(
    table: VersionedTable, operation: str, condition: str, rows: DataFrame | None
) -> Version:
    snapshot = table.version()
    matches_by_part = _count_per_part(table.read_with_parts(snapshot).filter(condition))
    retained = (
        table.read_parts(snapshot, matches_by_part).filter(f"({condition}) IS NOT TRUE")
        if matches_by_part
        else None
    )
    change = Change(
        operation,
        condition,
        matches_by_part,
        retained,
        rows,
        rows_deleted=sum(matches_by_part.values()),
    )
    return table.commit(snapshot, change)


def _count_per_part(rows: DataFrame) -> dict[str, int]:
    return dict(rows.groupBy(PART).count().collect())


def _require_unique_keys(source: DataFrame, keys: list[str]) -> None:
    duplicate_key = (
        source.groupBy(*keys).count().filter("count > 1").drop("count").first()
    )
    if duplicate_key is not None:
        raise ValueError(f"more than one change for the key {duplicate_key.asDict()}")


def _apply_changes(
    target: DataFrame, source: DataFrame, keys: list[str], update_columns: Sequence[str]
) -> DataFrame:
    joined = target.alias("stored").join(source.alias("source"), keys, "left")
    return joined.filter("_deletes IS NOT TRUE").selectExpr(
        *(
            (
                f"IF(_deletes IS NULL, stored.{name}, source.{name}) AS {name}"
                if name in update_columns
                else f"stored.{name}"
            )
            for name in target.columns
        )
    )
