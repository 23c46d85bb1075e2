"""Load gold with a batch backfill before a cutover time and with a stream from then on."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gearhum.operators.cleansing import parse_readings
from gearhum.operators.enrichment import label_readings
from gearhum.operators.table_changes import replace_where
from gearhum.schemas import GOLD_SCHEMA
from gearhum.storage.history import Version
from gearhum.storage.versioned import VersionedTable
from gearhum.streaming.layers import start_labelling


class BackfillCutover:
    """Splits records between a batch backfill and a stream by arrival time.

    Both apply the same transformations and tag their rows with ``load_mode``, so the backfill can
    be rerun at any time without affecting rows written by the stream.
    """

    def __init__(self, gold: VersionedTable, status: DataFrame, cutover: datetime):
        self._gold = gold
        self._status = status
        self._is_past = F.col("arrived_at") < cutover
        gold.create_if_missing(f"{GOLD_SCHEMA}, load_mode string")

    def backfill(self, records_df: DataFrame) -> Version:
        """Load records that arrived before the cutover, replacing any previous backfill."""
        labelled_df = label_readings(
            _parse_with_load_mode(records_df.filter(self._is_past), "batch"),
            self._status,
        )
        return replace_where(self._gold, "load_mode = 'batch'", labelled_df)

    def start_stream(
        self, records_df: DataFrame, follow: bool = False
    ) -> StreamingQuery:
        """Start a query that appends records arriving at or after the cutover."""
        readings_df = _parse_with_load_mode(records_df.filter(~self._is_past), "stream")
        return start_labelling(
            readings_df, self._status, self._gold, "handover", follow
        )


def _parse_with_load_mode(records_df: DataFrame, load_mode: str) -> DataFrame:
    return parse_readings(records_df).withColumn("load_mode", F.lit(load_mode))
