"""Apply streams of corrections and status reports, handling duplicate and out-of-order events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gearhum.functions.clock import utc_date
from gearhum.operators.corrections import IS_VALID_CHANGE, apply_status_reports
from gearhum.operators.matching import null_safe_join_condition
from gearhum.operators.table_changes import replace_matching
from gearhum.operators.upserts import IS_KNOWN, KEY_DATE, improvements, upsert
from gearhum.schemas import LABELLED_COLUMNS, READING_KEY
from gearhum.storage.versioned import StreamBatch, VersionedTable
from gearhum.streaming.control import start_foreach_batch

_LEDGER_COLUMNS = (*READING_KEY, "change_id", KEY_DATE, IS_KNOWN)


def start_correcting(
    corrections_df: DataFrame, gold: VersionedTable, follow: bool = False
) -> StreamingQuery:
    """Apply each reading's latest change to gold: an upsert leaves one row, a delete leaves none.

    A ledger side table tracks the latest change per reading, including deletes, so that stale
    changes arriving late are ignored.
    """
    ledger = gold.side_table("applied_changes", sort_by=[KEY_DATE])

    def apply_changes(changes_df: DataFrame, batch: StreamBatch) -> None:
        with improvements(ledger, changes_df, READING_KEY, "change_id") as newer_df:
            upserts_df = newer_df.filter("change_kind = 'upsert'").select(
                *LABELLED_COLUMNS
            )
            replace_matching(
                gold,
                newer_df,
                null_safe_join_condition(READING_KEY),
                upserts_df,
                batch=batch,
            )
            # Commit the ledger last so that a replayed batch still treats its changes as new.
            upsert(ledger, newer_df.select(*_LEDGER_COLUMNS), READING_KEY, batch)

    valid_df = corrections_df.filter(IS_VALID_CHANGE).withColumns(
        {
            "turbine_id": F.col("turbine_id").cast("double"),
            KEY_DATE: utc_date("reading_ts"),
        }
    )
    return start_foreach_batch(
        valid_df, "corrections", [gold, ledger], apply_changes, follow
    )


def start_status_reports(
    reports_df: DataFrame, status: VersionedTable, follow: bool = False
) -> StreamingQuery:
    """Upsert each turbine's latest report into the status table. Batch replays are idempotent."""
    return start_foreach_batch(
        reports_df,
        "reports",
        [status],
        lambda batch_df, _: apply_status_reports(status, batch_df),
        follow,
    )
