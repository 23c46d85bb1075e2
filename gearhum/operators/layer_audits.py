"""Reconciliation checks across layers. Readings are pre-aggregated per turbine before any join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhum.functions.clock import utc_date
from gearhum.functions.numbers import finite_or_null, is_finite_sql
from gearhum.operators.cleansing import extract_turbine_ids
from gearhum.operators.corrections import MAX_INCOMPLETE_SHARE
from gearhum.operators.enrichment import label_readings
from gearhum.schemas import FEATURES, MEASURES, READING_KEY, STATUSES

_AVERAGED_COLUMNS = ("an3", "speed")


def summarize_by_status(gold: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute row and turbine counts, time range and means per status and ``by`` columns."""
    return _aggregate_totals(
        _totals_per_turbine(gold, [*by, "status"]), [*by, "status"]
    )


def summarize_before_labelling(readings: DataFrame, status: DataFrame) -> DataFrame:
    """Compute what :func:`summarize_by_status` would return after labelling these readings.

    A label applies to a whole turbine, so only one aggregated row per turbine needs labelling.
    """
    return _aggregate_totals(
        label_readings(_totals_per_turbine(readings, []), status), ["status"]
    )


def reconcile_layers(records: DataFrame, status: DataFrame) -> DataFrame:
    """Count each layer's rows per arrival date and shard, with a breakdown of the differences."""
    parsed = extract_turbine_ids(records, keep=["arrived_at", "shard"])
    counts = parsed.groupBy(
        utc_date("arrived_at").alias("arrival_date"), "shard", "turbine_id"
    ).agg(F.count("*").alias("records"))
    joined = counts.join(_status_per_turbine(status), "turbine_id", "left").withColumn(
        "readings", F.expr("IF(turbine_id IS NULL, 0, records)")
    )
    return joined.groupBy("arrival_date", "shard").agg(
        F.expr("sum(records) AS bronze_rows"),
        F.expr("sum(records - readings) AS rejected_rows"),
        F.expr("sum(readings) AS silver_rows"),
        F.expr("sum(IF(status_rows IS NULL, readings, 0)) AS unmatched_rows"),
        F.expr("sum(readings * (coalesce(status_rows, 1) - 1)) AS multiplied_rows"),
        F.expr("sum(readings * coalesce(status_rows, 1)) AS gold_rows"),
    )


def audit_status_coverage(readings: DataFrame, status: DataFrame) -> DataFrame:
    """Return a ``finding`` per turbine: whether its readings would get exactly one valid label."""
    reading_counts = readings.groupBy("turbine_id").agg(
        F.count("*").alias("reading_count")
    )
    count_cols = ["reading_count", "status_rows", "distinct_statuses"]
    turbines = reading_counts.join(
        _status_per_turbine(status), "turbine_id", "full"
    ).fillna(0, count_cols)
    finding_sql = """CASE
        WHEN status_rows = 0 THEN 'no_status'
        WHEN reading_count = 0 THEN 'no_readings'
        WHEN distinct_statuses > 1 THEN 'conflicting'
        WHEN status_rows > 1 THEN 'repeated'
        WHEN proper_rows = 0 THEN 'bad_status'
        ELSE 'ok'
    END"""
    return turbines.select(
        "turbine_id", *count_cols, F.expr(finding_sql).alias("finding")
    )


def find_duplicate_keys(readings: DataFrame) -> DataFrame:
    """Return the (turbine, timestamp) keys with multiple readings. Requires ``sequence_no``.

    More readings than records indicates replays, more records than variants indicates retries,
    and multiple variants indicate conflicting values.
    """
    timestamped = readings.filter("reading_ts IS NOT NULL")
    # Copies of a record have the same values, so each record belongs to one variant.
    variants = timestamped.groupBy(*READING_KEY, *MEASURES).agg(
        F.count("*").alias("readings"), F.count_distinct("sequence_no").alias("records")
    )
    key_counts = variants.groupBy(*READING_KEY).agg(
        F.sum("readings").alias("reading_count"),
        F.sum("records").alias("record_count"),
        F.count("*").alias("variant_count"),
    )
    return key_counts.filter("reading_count > 1")


def find_failing_sensors(
    readings: DataFrame, max_share: float = MAX_INCOMPLETE_SHARE
) -> DataFrame:
    """Return vibration sensors with no finite value in over ``max_share`` of a turbine's readings.

    ``last_value_at`` is the ``arrived_at`` of the sensor's latest finite value, or null if none.
    """
    sensor_exprs = (
        f"""struct('{name}' AS feature, count(*) AS reading_count,
                   count_if(NOT {is_finite_sql(name)}) AS missing_count,
                   max(IF({is_finite_sql(name)}, arrived_at, NULL)) AS last_value_at)"""
        for name in FEATURES
    )
    per_turbine = readings.groupBy("turbine_id").agg(
        F.expr(f"array({', '.join(sensor_exprs)}) AS sensors")
    )
    per_sensor = per_turbine.select("turbine_id", F.inline("sensors"))
    return per_sensor.filter(
        F.col("missing_count") > F.col("reading_count") * max_share
    )


def _status_per_turbine(status: DataFrame) -> DataFrame:
    status_with_id = status.filter("turbine_id IS NOT NULL")
    return status_with_id.groupBy(F.expr("double(turbine_id) AS turbine_id")).agg(
        F.count("*").alias("status_rows"),
        F.count_distinct("status").alias("distinct_statuses"),
        F.count_if(F.col("status").isin(*STATUSES)).alias("proper_rows"),
    )


def _totals_per_turbine(readings: DataFrame, by: Sequence[str]) -> DataFrame:
    return readings.groupBy(*by, "turbine_id").agg(
        F.count("*").alias("row_count"),
        F.min("reading_ts").alias("first_ts"),
        F.max("reading_ts").alias("last_ts"),
        *(
            F.sum(finite_or_null(name)).alias(f"{name}_sum")
            for name in _AVERAGED_COLUMNS
        ),
        *(
            F.count(finite_or_null(name)).alias(f"{name}_count")
            for name in _AVERAGED_COLUMNS
        ),
    )


def _aggregate_totals(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    return totals.groupBy(*by).agg(
        F.sum("row_count").alias("row_count"),
        F.count_distinct("turbine_id").alias("turbine_count"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *(
            F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(
                f"mean_{name}"
            )
            for name in _AVERAGED_COLUMNS
        ),
    )
