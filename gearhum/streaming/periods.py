"""Maintain per-turbine status periods from a stream with late and duplicate reports."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gearhum.operators.enrichment import filter_complete_reports
from gearhum.operators.matching import semi_join, null_safe_join_condition
from gearhum.operators.periods import PERIOD_SCHEMA, REPORT_KEY, status_periods
from gearhum.operators.table_changes import replace_matching
from gearhum.operators.upserts import upsert_by_rank
from gearhum.storage.paths import SharedPath
from gearhum.storage.scratch import staged
from gearhum.storage.versioned import StreamBatch, VersionedTable
from gearhum.streaming.control import start_foreach_batch


class StatusPeriods:
    """Status history with one row per run of a turbine's consecutive same-status inspections.

    A late report can split a period or merge two, so a side table stores the deduplicated reports.
    Each micro-batch recomputes periods only for the turbines it contains.
    """

    def __init__(self, table_dir: SharedPath):
        self.table = VersionedTable(table_dir, sort_by=["turbine_id"], clustered=True)
        self._reports = self.table.side_table("reports", ["turbine_id"], clustered=True)

    def read(self) -> DataFrame:
        return self.table.read()

    def start(self, updates_df: DataFrame, follow: bool = False) -> StreamingQuery:
        reports_df = filter_complete_reports(updates_df)
        self.table.create_if_missing(PERIOD_SCHEMA)
        self._reports.create_if_missing(reports_df.schema)
        return start_foreach_batch(
            reports_df, "periods", [self.table, self._reports], self._add, follow
        )

    def _add(self, reports_df: DataFrame, batch: StreamBatch) -> None:
        upsert_by_rank(self._reports, reports_df, REPORT_KEY, "update_id", batch)
        join_condition = null_safe_join_condition(["turbine_id"])
        with staged(reports_df.select("turbine_id").distinct()) as turbines_df:
            periods_df = status_periods(
                semi_join(self._reports.read(), turbines_df, join_condition)
            )
            periods_df = periods_df.drop("previous_report_at")
            replace_matching(
                self.table, turbines_df, join_condition, periods_df, batch=batch
            )
