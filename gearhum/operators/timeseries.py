"""Time series metrics for vibration levels, gaps between readings and arrival lag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearhum.functions.clock import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    micros_between,
    floor_timestamp,
    utc_date,
)
from gearhum.functions.numbers import finite_or_null
from gearhum.operators.sketches import sketch_values
from gearhum.schemas import FEATURES

_LAG_PERCENTILES = (50, 95, 99)


def daily_vibration(readings: DataFrame) -> DataFrame:
    """Compute the RMS and peak of each sensor's finite values per turbine and UTC reading date."""
    cleaned = readings.filter("reading_ts IS NOT NULL").withColumns(
        {name: finite_or_null(name) for name in FEATURES}
    )
    level_exprs = (
        f"""struct('{name}' AS feature, count({name}) AS value_count,
                   sqrt(avg({name} * {name})) AS rms_value, max(abs({name})) AS peak_value)"""
        for name in FEATURES
    )
    daily_stats = cleaned.groupBy(
        "turbine_id", utc_date("reading_ts").alias("reading_date")
    ).agg(F.expr(f"array({', '.join(level_exprs)}) AS levels"))
    return daily_stats.select("turbine_id", "reading_date", F.inline("levels")).filter(
        "value_count > 0"
    )


def find_gaps(
    readings: DataFrame, threshold_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between a turbine's consecutive readings.

    No such gap fits inside a time bucket of that length, so each bucket is first reduced to its
    first and last timestamp. The window then sorts only buckets, even for high-volume turbines.
    """
    timestamped = readings.filter("reading_ts IS NOT NULL")
    buckets = timestamped.groupBy(
        "turbine_id", floor_timestamp("reading_ts", threshold_seconds)
    ).agg(F.min("reading_ts").alias("first_ts"), F.max("reading_ts").alias("last_ts"))
    window = Window.partitionBy("turbine_id").orderBy("first_ts")
    candidate_gaps = buckets.select(
        "turbine_id",
        F.lag("last_ts").over(window).alias("gap_start"),
        F.col("first_ts").alias("gap_end"),
    )
    gap_micros = micros_between("gap_start", "gap_end")
    gaps = candidate_gaps.filter(gap_micros > threshold_seconds * MICROS_PER_SECOND)
    return gaps.withColumn("gap_seconds", gap_micros / MICROS_PER_SECOND)


def estimate_arrival_lag(readings: DataFrame) -> DataFrame:
    """Estimate percentiles of the lag from event time to arrival, per arrival date and shard."""
    lag_micros = micros_between("reading_ts", "arrived_at")
    timestamped = readings.filter("reading_ts IS NOT NULL").withColumn(
        "micros", lag_micros
    )
    # Use integer division: a faulty clock can produce a lag too large to be exact as a double.
    lag_ms = F.expr("(micros - pmod(micros, 1000)) div 1000")
    lags = timestamped.withColumns(
        {"arrival_date": utc_date("arrived_at"), "value": lag_ms}
    )
    fractions = [percent / 100 for percent in _LAG_PERCENTILES]
    return sketch_values(lags, ["arrival_date", "shard"], fractions).selectExpr(
        "arrival_date",
        "shard",
        "value_count AS reading_count",
        "max_value AS max_lag_ms",
        *(
            f"quantiles[{i}] AS p{percent}_lag_ms"
            for i, percent in enumerate(_LAG_PERCENTILES)
        ),
    )
