"""Turbine status periods and the lead times between alerts and reported damage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhum.functions.clock import MICROS_PER_SECOND, micros_between
from gearhum.operators.enrichment import filter_complete_reports, label_as_of
from gearhum.operators.matching import aliased_join, null_safe_join_condition
from gearhum.operators.ordering import deduplicate_by_rank, running
from gearhum.schemas import DAMAGED

REPORT_KEY = ("turbine_id", "reported_at")
PERIOD_SCHEMA = (
    "turbine_id bigint, valid_from timestamp, valid_to timestamp, status string, "
    "report_count bigint"
)
LEAD_TIME_SCHEMA = (
    "turbine_id bigint, found_at timestamp, previous_report_at timestamp, warning_count bigint, "
    "first_warning_at timestamp, lead_seconds double"
)


def status_periods(reports: DataFrame) -> DataFrame:
    """Collapse each turbine's consecutive reports with the same status into periods.

    Reports must be unique per turbine and timestamp. The latest period has a null ``valid_to``.
    ``previous_report_at`` is the time of the last report before a period. No step requires all of
    a turbine's reports in a single task.
    """
    one = F.lit(1)
    ranked = running(reports, ["reported_at"], ["turbine_id"], sums={"place": one})
    ranked = running(
        ranked, ["reported_at"], ["turbine_id", "status"], sums={"among_equal": one}
    )
    # Gaps and islands: the difference between the two row numbers is constant within a period.
    periods = ranked.groupBy("turbine_id", "status", F.expr("place - among_equal")).agg(
        F.min("reported_at").alias("valid_from"),
        F.max("reported_at").alias("last_report_at"),
        F.min("place").alias("first"),
        F.max("place").alias("last"),
    )
    next_periods = periods.selectExpr(
        "turbine_id", "first - 1 AS last", "valid_from AS valid_to"
    )
    previous_periods = periods.selectExpr(
        "turbine_id", "last + 1 AS first", "last_report_at AS before"
    )
    with_valid_to = periods.join(next_periods, ["turbine_id", "last"], "left")
    return with_valid_to.join(
        previous_periods, ["turbine_id", "first"], "left"
    ).selectExpr(
        "turbine_id",
        "valid_from",
        "valid_to",
        "status",
        "last - first + 1 AS report_count",
        "before AS previous_report_at",
    )


def compute_warning_lead_times(updates: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the alert count and the earliest alert's lead time for each damaged period.

    An alert counts if it started after the previous report and no later than the period's start.
    """
    reports = deduplicate_by_rank(
        filter_complete_reports(updates), REPORT_KEY, "update_id"
    )
    damaged_periods = status_periods(reports).filter(F.col("status") == DAMAGED)
    # As-of join each alert to the last report strictly before its start.
    alert_starts = alerts.selectExpr(
        "turbine_id",
        "episode_start",
        "episode_start - INTERVAL 1 MICROSECOND AS reading_ts",
    )
    labeled_alerts = label_as_of(alert_starts, reports).withColumnRenamed(
        "reported_at", "previous_report_at"
    )
    join_keys = ["turbine_id", "previous_report_at"]
    warning_stats = labeled_alerts.groupBy(*join_keys).agg(
        F.count("*").alias("warning_count"),
        F.min("episode_start").alias("first_warning_at"),
    )
    lead_seconds = micros_between("first_warning_at", "valid_from") / MICROS_PER_SECOND
    return aliased_join(
        damaged_periods, warning_stats, null_safe_join_condition(join_keys), "left"
    ).select(
        "target.turbine_id",
        F.col("valid_from").alias("found_at"),
        "target.previous_report_at",
        F.coalesce("warning_count", F.lit(0)).alias("warning_count"),
        "first_warning_at",
        lead_seconds.alias("lead_seconds"),
    )
