"""Micro-batch upserts into tables that hold one row per key.

The target table serves as the streaming state, so arbitrarily late readings are accepted. A state
store would need either a watermark, which drops late data, or unbounded memory.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearhum.operators.matching import aliased_join, semi_join, null_safe_join_condition
from gearhum.operators.ordering import deduplicate_by_rank
from gearhum.operators.table_changes import replace_matching
from gearhum.storage.scratch import staged
from gearhum.storage.versioned import StreamBatch, VersionedTable

# Tables that grow over time are clustered by this date column, which is derived from the key.
# A batch then reads and rewrites only the dates it has rows for.
KEY_DATE = "key_date"
_MAX_DAY_RANGES = 32
# Flag column added by ``improvements``: true if the key already exists in the table.
IS_KNOWN = "_is_known"


def get_day_ranges(rows: DataFrame) -> list[tuple[int, int]]:
    """Cover the rows' dates with a bounded number of epoch-day ranges, split at the widest gaps."""
    days = sorted(
        day for (day,) in rows.select(F.unix_date(KEY_DATE)).distinct().collect()
    )
    gap_indices = sorted(range(1, len(days)), key=lambda i: days[i - 1] - days[i])
    split_indices = sorted(
        i for i in gap_indices[: _MAX_DAY_RANGES - 1] if days[i] > days[i - 1] + 1
    )
    return (
        [
            (days[start], days[end - 1])
            for start, end in pairwise([0, *split_indices, len(days)])
        ]
        if days
        else []
    )


def build_date_filter(rows: DataFrame) -> Column:
    """Build a date predicate selecting the target rows that could share a key with ``rows``."""
    if KEY_DATE not in rows.columns:
        return F.lit(True)
    predicates = (
        f"{KEY_DATE} BETWEEN date_from_unix_date({first}) AND date_from_unix_date({last})"
        for first, last in get_day_ranges(rows)
    )
    return F.expr(" OR ".join(predicates) or "false")


@contextmanager
def improvements(
    table: VersionedTable, rows: DataFrame, keys: Sequence[str], rank: str
) -> Iterator[DataFrame]:
    """Stage each key's highest-ranked row if the key is new or it outranks the existing row."""
    with staged(deduplicate_by_rank(rows, keys, rank)) as deduplicated:
        if not table.version().row_count:
            yield deduplicated.withColumn(IS_KNOWN, F.lit(False))
            return
        condition = null_safe_join_condition(keys)
        existing = (
            table.read()
            .filter(build_date_filter(deduplicated))
            .selectExpr(*keys, f"{rank} AS _stored_rank")
        )
        # Semi join first: unlike the outer join, it can broadcast a small batch.
        joined = aliased_join(
            deduplicated,
            semi_join(existing, deduplicated, condition),
            condition,
            "left",
        ).selectExpr(
            "target.*", "_stored_rank", f"_stored_rank IS NOT NULL AS {IS_KNOWN}"
        )
        changes = joined.filter(f"NOT {IS_KNOWN} OR {rank} > _stored_rank").drop(
            "_stored_rank"
        )
        with staged(changes) as staged_changes:
            yield staged_changes


def upsert(
    table: VersionedTable, changes: DataFrame, keys: Sequence[str], batch: StreamBatch
) -> None:
    """Upsert the output of :func:`improvements`, looking up only the keys flagged as existing."""
    rows = changes.drop(IS_KNOWN)
    if table.version().row_count:
        _replace(table, changes.filter(IS_KNOWN), keys, rows, batch)
    else:
        table.append(rows, batch)


def upsert_by_rank(
    table: VersionedTable,
    rows: DataFrame,
    keys: Sequence[str],
    rank: str,
    batch: StreamBatch,
) -> None:
    """Upsert ``rows``, keeping the row with the highest ``rank`` seen so far for each key."""
    if not table.version().row_count:
        table.append(deduplicate_by_rank(rows, keys, rank), batch)
        return
    with improvements(table, rows, keys, rank) as changes:
        upsert(table, changes, keys, batch)


def upsert_aggregates(
    table: VersionedTable,
    batch_totals: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    batch: StreamBatch,
) -> None:
    """Merge a batch's totals (one row per key) into the existing totals using ``agg_exprs``."""
    if not table.version().row_count:
        table.append(batch_totals, batch)
        return
    with staged(batch_totals) as staged_totals:

        def merge_totals(existing: DataFrame) -> DataFrame:
            return existing.unionByName(staged_totals).groupBy(*keys).agg(*agg_exprs)

        _replace(table, staged_totals, keys, merge_totals, batch)


def _replace(
    table: VersionedTable,
    rows: DataFrame,
    keys: Sequence[str],
    replacement: DataFrame | Callable[[DataFrame], DataFrame],
    batch: StreamBatch,
) -> None:
    replace_matching(
        table,
        rows,
        null_safe_join_condition(keys),
        replacement,
        within=build_date_filter(rows),
        regroup_by=F.col(KEY_DATE) if KEY_DATE in rows.columns else None,
        batch=batch,
    )
