"""Score streaming readings and sessionize damage forecasts into alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gearhum.functions.clock import SECONDS_PER_DAY, SECONDS_PER_MINUTE, utc_date
from gearhum.learning.registry import PRODUCTION, ModelCatalog
from gearhum.learning.scoring import score
from gearhum.operators.cleansing import parse_readings
from gearhum.operators.episodes import (
    EPISODE_SCHEMA,
    build_partial_episodes,
    merge_partial_episodes,
)
from gearhum.operators.matching import semi_join, anti_join, null_safe_join_condition
from gearhum.operators.table_changes import replace_matching
from gearhum.operators.upserts import KEY_DATE, build_date_filter, get_day_ranges
from gearhum.schemas import DAMAGED, READING_KEY
from gearhum.storage.paths import SharedPath
from gearhum.storage.scratch import staged
from gearhum.storage.versioned import StreamBatch, VersionedTable
from gearhum.streaming.control import start_foreach_batch

MAX_PAUSE_SECONDS = SECONDS_PER_MINUTE
MIN_ALERT_READINGS = 5


def forecast_records(
    records_df: DataFrame, models: ModelCatalog, stage: str = PRODUCTION
) -> DataFrame:
    """Return one forecast per reading, using the model currently in ``stage``."""
    registered_model = models.in_stage(stage)
    return score(
        parse_readings(records_df, keep=["sequence_no"]), registered_model.model
    ).select(
        "sequence_no",
        *READING_KEY,
        F.lit(registered_model.version).cast("bigint").alias("model_version"),
        "status_forecast",
        "damage_probability",
    )


def start_forecasting(
    records_df: DataFrame,
    models: ModelCatalog,
    forecast_table: VersionedTable,
    follow: bool = False,
) -> StreamingQuery:
    """Start a query that appends a forecast for every reading.

    The production model is resolved at startup. To switch models, change the stage and restart:
    the query resumes from its checkpoint, and existing forecasts are left unchanged.
    """
    forecasts_df = forecast_records(records_df, models)
    forecast_table.create_if_missing(forecasts_df.schema)
    return start_foreach_batch(
        forecasts_df, "forecasts", [forecast_table], forecast_table.append, follow
    )


def find_alerts(
    forecasts_df: DataFrame,
    max_pause_seconds: int = MAX_PAUSE_SECONDS,
    min_readings: int = MIN_ALERT_READINGS,
) -> DataFrame:
    """Compute alerts from all forecasts. This is the batch equivalent of :class:`DamageAlerts`."""
    partial_episodes_df = build_partial_episodes(
        _damage_times(forecasts_df).distinct(), max_pause_seconds
    )
    return merge_partial_episodes(partial_episodes_df, max_pause_seconds).filter(
        F.col("damaged_count") >= min_readings
    )


class DamageAlerts:
    """Maintains one alert per episode of sustained damage forecasts for a turbine.

    Arbitrarily late readings can extend or merge episodes. Two side tables hold the state for this:
    the timestamps already counted, and all episodes, including those below the alert threshold.
    """

    def __init__(
        self,
        folder: SharedPath,
        max_pause_seconds: int = MAX_PAUSE_SECONDS,
        min_readings: int = MIN_ALERT_READINGS,
    ):
        self.table = VersionedTable(folder, sort_by=["episode_end"])
        self._episodes = self.table.side_table("episodes", sort_by=["episode_end"])
        self._counted_times = self.table.side_table("counted_times", sort_by=[KEY_DATE])
        self._max_pause = max_pause_seconds
        self._min_readings = min_readings

    def read(self) -> DataFrame:
        return self.table.read()

    def start(self, forecasts_df: DataFrame, follow: bool = False) -> StreamingQuery:
        """Start a query that updates the alerts from a stream of forecasts."""
        times_df = _damage_times(forecasts_df)
        self.table.create_if_missing(EPISODE_SCHEMA)
        self._episodes.create_if_missing(EPISODE_SCHEMA)
        self._counted_times.create_if_missing(times_df.schema)
        tables = [self.table, self._episodes, self._counted_times]
        return start_foreach_batch(
            times_df, "damage_alerts", tables, self._add_times, follow
        )

    def _add_times(self, times_df: DataFrame, batch: StreamBatch) -> None:
        with staged(times_df.distinct()) as distinct_df:
            counted_df = self._counted_times.read().filter(
                build_date_filter(distinct_df)
            )
            join_condition = null_safe_join_condition(READING_KEY)
            with staged(
                anti_join(
                    distinct_df,
                    semi_join(counted_df, distinct_df, join_condition),
                    join_condition,
                )
            ) as new_times_df:
                self._extend_episodes(new_times_df, batch)
                self._counted_times.append(new_times_df, batch)

    def _extend_episodes(self, new_times_df: DataFrame, batch: StreamBatch) -> None:
        """Merge new timestamps with adjacent stored episodes, reading only the affected days."""
        gap_interval = f"INTERVAL {self._max_pause} SECONDS"
        # Group by day so that one bad timestamp can't widen a range to a turbine's entire history.
        ranges_df = new_times_df.groupBy("turbine_id", KEY_DATE).agg(
            F.expr(f"min(reading_ts) - {gap_interval} AS earliest"),
            F.expr(f"max(reading_ts) + {gap_interval} AS latest"),
        )
        overlap_condition = (
            "target.turbine_id = source.turbine_id"
            " AND target.episode_end >= source.earliest AND target.episode_start <= source.latest"
        )
        date_filter = " OR ".join(
            f"(episode_end >= timestamp_seconds({first_day * SECONDS_PER_DAY - self._max_pause})"
            f" AND episode_start <= timestamp_seconds({(last_day + 1) * SECONDS_PER_DAY + self._max_pause}))"
            for first_day, last_day in get_day_ranges(new_times_df)
        )
        if not date_filter:
            return
        with staged(ranges_df) as staged_ranges_df:
            partial_episodes_df = build_partial_episodes(
                new_times_df, self._max_pause
            ).unionByName(
                semi_join(
                    self._episodes.read().filter(date_filter),
                    staged_ranges_df,
                    overlap_condition,
                )
            )
            with staged(
                merge_partial_episodes(partial_episodes_df, self._max_pause)
            ) as episodes_df:
                # Commit each table before the tables it is derived from, so that a batch
                # replayed after a crash produces the same data for the remaining commits.
                alerts_df = episodes_df.filter(
                    F.col("damaged_count") >= self._min_readings
                )
                end_date = utc_date("episode_end")
                for table, df in (
                    (self.table, alerts_df),
                    (self._episodes, episodes_df),
                ):
                    replace_matching(
                        table,
                        staged_ranges_df,
                        overlap_condition,
                        df,
                        within=date_filter,
                        regroup_by=end_date,
                        batch=batch,
                    )


def _damage_times(forecasts_df: DataFrame) -> DataFrame:
    # Use null-safe equality: plain equality adds an implicit null check that would score rows twice.
    damaged_df = forecasts_df.filter(F.col("status_forecast").eqNullSafe(DAMAGED))
    timestamped_df = damaged_df.filter("reading_ts IS NOT NULL")
    return timestamped_df.select(*READING_KEY, utc_date("reading_ts").alias(KEY_DATE))
