"""Plans for fleet monitoring: vibration levels, reporting gaps, arrival lag and current state."""

from pyspark.sql import DataFrame, SparkSession

from gearhum.jobs.monitoring import run_status_periods, run_rollup
from gearhum.operators import timeseries
from gearhum.operators.enrichment import label_as_of
from gearhum.plans.common import read_readings, read_record_stream
from gearhum.sources.inputs import read_input, stream_input
from gearhum.workspace import Workspace


def turbine_daily_vibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vibration level and peak per turbine, day and sensor."""
    return timeseries.daily_vibration(read_readings(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than one day in each turbine's readings."""
    return timeseries.find_gaps(read_readings(spark, data_dir, keys=()))


def arrival_lag_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag between event time and arrival time, per arrival date and shard."""
    readings = read_readings(spark, data_dir, keep=["arrived_at", "shard"], keys=())
    return timeseries.estimate_arrival_lag(readings)


def label_readings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading with the latest status reported as of its event time."""
    readings = read_readings(spark, data_dir, keep=["sequence_no"], keys=())
    return label_as_of(readings, read_input(spark, data_dir, "status_updates"))


def status_periods_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the inspection reports into a table of status validity periods per turbine."""
    return run_status_periods(
        Workspace.scratch(spark), stream_input(spark, data_dir, "status_updates")
    )


def dedupe_reading_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed readings by turbine and timestamp, and return the resulting table."""
    return _run_scratch_rollup("distinct_readings", spark, data_dir)


def latest_reading_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the records into a table of each turbine's most recent reading, and return it."""
    return _run_scratch_rollup("latest_readings", spark, data_dir)


def vibration_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream into vibration levels per turbine and 10-minute window."""
    return _run_scratch_rollup("vibration_windows", spark, data_dir)


def active_turbines_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream into approximate distinct turbine counts per hour and day."""
    return _run_scratch_rollup("active_turbines", spark, data_dir)


def _run_scratch_rollup(name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    return run_rollup(
        Workspace.scratch(spark), name, read_record_stream(spark, data_dir)
    )
