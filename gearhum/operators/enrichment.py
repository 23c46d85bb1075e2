"""Enrich readings with their turbine's status."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearhum.functions.clock import SECONDS_PER_DAY, floor_timestamp
from gearhum.operators.matching import aliased_join, null_safe_join_condition
from gearhum.operators.ordering import deduplicate_by_rank, running
from gearhum.storage.scratch import materialized

# Break ties on reported_at in favour of the report received last.
REPORT_ORDER = "struct(reported_at, update_id)"
READINGS_PER_WINDOW = 1_000_000


def label_readings(readings: DataFrame, status: DataFrame) -> DataFrame:
    """Left join each reading to every status row of its turbine; unmatched readings get null.

    The status table grows with the fleet, so there is no broadcast hint. Spark broadcasts it while
    its files are under the threshold, and otherwise shuffles and splits skewed partitions.
    """
    labels = status.select(F.col("turbine_id").cast("double"), "status")
    return readings.join(labels, "turbine_id", "left").select(
        *readings.columns, "status"
    )


def filter_complete_reports(updates: DataFrame) -> DataFrame:
    """Return the inspection reports with a non-null turbine ID, status and timestamp."""
    reports = updates.select("turbine_id", "status", "reported_at", "update_id")
    return reports.filter(
        "turbine_id IS NOT NULL AND status IS NOT NULL AND reported_at IS NOT NULL"
    )


def get_latest_reports(updates: DataFrame) -> DataFrame:
    """Return the latest complete report for each turbine."""
    return deduplicate_by_rank(
        filter_complete_reports(updates), ["turbine_id"], REPORT_ORDER
    )


def label_as_of(
    readings: DataFrame,
    updates: DataFrame,
    readings_per_window: int = READINGS_PER_WINDOW,
) -> DataFrame:
    """Add the ``status`` and ``reported_at`` of the latest report at or before each reading.

    This as-of join forward-fills reports over a window partitioned by turbine and day. Each window
    is seeded with the latest report from earlier days, computed from the reports plus one row per
    day. Days with more than ``readings_per_window`` readings are salted across several windows,
    with the day's reports replicated to each.
    """
    day = floor_timestamp("reading_ts", SECONDS_PER_DAY).alias("day")
    keys = ["turbine_id", "day"]
    row_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    hashed_readings = materialized(readings).select("*", day, row_hash.alias("draw"))
    window_counts = hashed_readings.groupBy(*keys).agg(
        F.ceil(F.count("*") / readings_per_window).alias("windows")
    )
    window_counts = materialized(window_counts)
    reports = filter_complete_reports(updates).selectExpr(
        "double(turbine_id) AS turbine_id",
        "reported_at AS reading_ts",
        "struct(reported_at, update_id, status) AS report",
    )
    day_start_timeline = window_counts.withColumn(
        "reading_ts", F.col("day")
    ).unionByName(reports, True)
    seed_reports = running(
        day_start_timeline, ["reading_ts"], ["turbine_id"], maxima={"newest": "report"}
    )
    seed_reports = seed_reports.filter("windows IS NOT NULL").withColumn(
        "report", F.col("newest")
    )
    window_reports = (
        reports.select("*", day)
        .join(window_counts, keys)
        .unionByName(seed_reports.drop("newest"))
    )
    window_reports = window_reports.withColumn(
        "window_no", F.expr("explode(sequence(0, windows - 1))")
    )

    skewed_days = materialized(window_counts.filter("windows > 1"))
    salted_readings = aliased_join(
        hashed_readings, skewed_days, null_safe_join_condition(keys), "left"
    ).selectExpr(
        "target.*",
        "coalesce(pmod(draw, windows), 0) AS window_no",
        "true AS is_reading",
    )
    as_of_window = Window.partitionBy(*keys, "window_no").orderBy("reading_ts")
    timeline = salted_readings.unionByName(window_reports, True).withColumn(
        "newest", F.max("report").over(as_of_window)
    )
    labelled = timeline.filter("is_reading")
    return labelled.select(*readings.columns, "newest.status", "newest.reported_at")
