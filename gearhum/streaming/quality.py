"""Streaming data quality counts for values that cleansing cannot use."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gearhum.operators.payload_audits import (
    QUALITY_COUNTS,
    QUALITY_KEY,
    count_field_quality,
)
from gearhum.operators.upserts import upsert_aggregates
from gearhum.storage.versioned import StreamBatch, VersionedTable
from gearhum.streaming.control import start_foreach_batch


def start_quality_counts(
    records_df: DataFrame, quality_table: VersionedTable, follow: bool = False
) -> StreamingQuery:
    """Start a stream counting missing, null and invalid values per declared field and arrival date."""

    def process_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        sum_exprs = [F.sum(name).alias(name) for name in QUALITY_COUNTS]
        upsert_aggregates(
            quality_table, count_field_quality(batch_df), QUALITY_KEY, sum_exprs, batch
        )

    payloads_df = records_df.select("arrived_at", "payload")
    quality_table.create_if_missing(count_field_quality(payloads_df).schema)
    return start_foreach_batch(
        payloads_df, "quality_counts", [quality_table], process_batch, follow
    )
