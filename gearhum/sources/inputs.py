"""Readers for the input tables, each stored as ``NAME.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from gearhum import schemas
from gearhum.sources.streams import stream_rows
from gearhum.storage.paths import SharedPath, escape_glob

INPUT_SCHEMAS = {
    "stream_records": schemas.RECORD_SCHEMA,
    "turbine_status": f"{schemas.STATUS_SCHEMA}, source_file string",
    "status_updates": schemas.STATUS_UPDATE_SCHEMA,
    "labelled_readings": (
        f"{schemas.LABELLED_SCHEMA}, "
        "torque double, oil_temp double, inspector_note string, source_file string"
    ),
    "reading_corrections": schemas.CORRECTION_SCHEMA,
    "training_runs": schemas.RUN_SCHEMA,
    "model_versions": schemas.MODEL_VERSION_SCHEMA,
    "saved_models": schemas.SAVED_MODEL_SCHEMA,
}


def input_path(spark: SparkSession, data_dir: str, table_name: str) -> SharedPath:
    """Return the path of an input table, which may be a single file or a directory."""
    return SharedPath(spark, data_dir) / f"{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = input_path(spark, data_dir, table_name)
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(escape_glob(str(path)))


def stream_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a stream, starting from its earliest file."""
    return stream_rows(
        input_path(spark, data_dir, table_name), INPUT_SCHEMAS[table_name]
    )
