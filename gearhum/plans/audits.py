"""Plans for auditing raw data quality and reconciling the bronze, silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession

from gearhum.operators import layer_audits
from gearhum.operators.cleansing import recover_readings
from gearhum.operators.payload_audits import profile_payload_fields
from gearhum.operators.profiling import sketch_numeric_columns
from gearhum.plans.common import (
    derive_gold,
    read_readings,
    read_status,
    read_record_batch,
    read_record_stream,
)
from gearhum.streaming.control import drain
from gearhum.streaming.layers import LayerStreams
from gearhum.streaming.quality import start_quality_counts
from gearhum.workspace import Workspace


def gold_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row and turbine counts, time range and means per status from the raw records."""
    readings = read_readings(spark, data_dir, keys=("AN3", "SPEED"))
    return layer_audits.summarize_before_labelling(
        readings, read_status(spark, data_dir)
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile record counts from bronze to gold, per arrival date and shard."""
    records = read_record_batch(spark, data_dir)
    return layer_audits.reconcile_layers(records, read_status(spark, data_dir))


def status_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which turbines have missing labels, invalid labels or join fan-out in gold."""
    readings = read_readings(spark, data_dir, keys=())
    return layer_audits.audit_status_coverage(readings, read_status(spark, data_dir))


def duplicate_reading_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (turbine, timestamp) keys and classify their cause."""
    return layer_audits.find_duplicate_keys(
        read_readings(spark, data_dir, keep=["sequence_no"])
    )


def profile_gold_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the range, distinct count and quantiles of gold's numeric columns in one pass."""
    return sketch_numeric_columns(derive_gold(spark, data_dir))


def infer_payload_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the observed payload keys and types, and when each was first seen."""
    return profile_payload_fields(read_record_batch(spark, data_dir))


def rescue_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream unknown and unparseable payload values into the rescued data table and return it."""
    return _build_cleansed_workspace(spark, data_dir).rescued.read()


def quarantine_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each streamed record to silver or quarantine, and return the quarantine table."""
    return _build_cleansed_workspace(spark, data_dir).quarantine.read()


def recover_quarantined_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover readings from quarantined records that only have serialization errors."""
    return recover_readings(quarantine_rejected_records(spark, data_dir))


def sensor_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sensors with frequent missing values, per turbine, as candidates for replacement."""
    return layer_audits.find_failing_sensors(
        read_readings(spark, data_dir, keep=["arrived_at"])
    )


def payload_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, null and invalid values in the stream, per day and declared field."""
    quality_table = Workspace.scratch(spark).table("field_quality")
    drain(start_quality_counts(read_record_stream(spark, data_dir), quality_table))
    return quality_table.read()


def _build_cleansed_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = Workspace.scratch(spark)
    LayerStreams(
        workspace, read_record_stream(spark, data_dir), keep_rejected=True
    ).drain_to_silver()
    return workspace
