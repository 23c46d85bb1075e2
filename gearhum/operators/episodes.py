"""Sessionize each turbine's timestamps into episodes separated by long gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearhum.functions.clock import MICROS_PER_SECOND, micros_between, floor_timestamp

EPISODE_SCHEMA = "turbine_id double, episode_start timestamp, episode_end timestamp, damaged_count bigint"


def build_partial_episodes(timestamps: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Aggregate distinct timestamps into one partial episode per turbine and time bucket.

    Buckets are ``max_gap_seconds`` wide, so timestamps in a bucket always share an episode. The
    number of partial episodes per turbine is therefore bounded by elapsed time, not data volume.
    """
    partial_episodes = timestamps.groupBy(
        "turbine_id", floor_timestamp("reading_ts", max_gap_seconds)
    ).agg(
        F.min("reading_ts").alias("episode_start"),
        F.max("reading_ts").alias("episode_end"),
        F.count("*").alias("damaged_count"),
    )
    return partial_episodes.select(
        "turbine_id", "episode_start", "episode_end", "damaged_count"
    )


def merge_partial_episodes(
    partial_episodes: DataFrame, max_gap_seconds: int
) -> DataFrame:
    """Merge partial episodes that overlap or are at most ``max_gap_seconds`` apart.

    No timestamp may be counted in more than one partial episode.
    """
    turbine_window = Window.partitionBy("turbine_id").orderBy("episode_start")
    preceding_window = turbine_window.rowsBetween(Window.unboundedPreceding, -1)
    gap_micros = micros_between(
        F.max("episode_end").over(preceding_window), "episode_start"
    )
    flagged = partial_episodes.withColumn(
        "starts_anew", gap_micros > max_gap_seconds * MICROS_PER_SECOND
    )
    numbered = flagged.withColumn(
        "episode_no", F.count_if("starts_anew").over(turbine_window)
    )
    episodes = numbered.groupBy("turbine_id", "episode_no").agg(
        F.min("episode_start").alias("episode_start"),
        F.max("episode_end").alias("episode_end"),
        F.sum("damaged_count").alias("damaged_count"),
    )
    return episodes.drop("episode_no")
