"""Raw sensor records, delivered as Parquet files by a message broker."""

from pyspark.sql import DataFrame

from gearhum.schemas import RECORD_SCHEMA
from gearhum.sources.spreading import repartition_for_parallelism
from gearhum.sources.streams import stream_rows
from gearhum.storage.paths import SharedPath, escape_glob

# Parsing is far more expensive than reading, so even this small an input justifies its own task.
_MIN_TASK_BYTES = 1024**2


def read_records(source: SharedPath) -> DataFrame:
    """Read all records from a file or directory."""
    records_df = source.spark.read.schema(RECORD_SCHEMA).parquet(
        escape_glob(str(source))
    )
    return repartition_for_parallelism(records_df, source, _MIN_TASK_BYTES)


def stream_records(source: SharedPath, files_per_batch: int | None = None) -> DataFrame:
    """Stream records from a file or directory, starting from the earliest file."""
    return repartition_for_parallelism(
        stream_rows(source, RECORD_SCHEMA, files_per_batch), source, _MIN_TASK_BYTES
    )


def replay(df: DataFrame, landing_dir: SharedPath, rows_per_file: int = 0) -> None:
    """Append archived records, unchanged, to a landing directory for its stream to ingest."""
    df.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(
        str(landing_dir)
    )
