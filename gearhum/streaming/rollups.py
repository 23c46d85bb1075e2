"""Incremental rollups of the readings stream that stay correct with late or repeated readings."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gearhum.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    floor_timestamp,
    utc_date,
)
from gearhum.functions.numbers import finite_or_null
from gearhum.operators.cleansing import parse_readings
from gearhum.operators.sketches import DISTINCT_SKETCH_BITS
from gearhum.operators.upserts import KEY_DATE, upsert_aggregates, upsert_by_rank
from gearhum.schemas import FEATURES, MEASURES, READING_COLUMNS, READING_KEY
from gearhum.storage.paths import SharedPath
from gearhum.storage.versioned import StreamBatch, VersionedTable
from gearhum.streaming.control import start_foreach_batch

WINDOW_SECONDS = 10 * SECONDS_PER_MINUTE


class Rollup(ABC):
    """Base class for a table in ``table_dir`` updated from each micro-batch of raw records."""

    sort_by: tuple[str, ...] = (KEY_DATE,)
    clustered = False

    def __init__(self, table_dir: SharedPath):
        self.table = VersionedTable(
            table_dir, sort_by=self.sort_by, clustered=self.clustered
        )

    def start(self, records_df: DataFrame, follow: bool = False) -> StreamingQuery:
        prepared_df = self._prepare(records_df)
        self.table.create_if_missing(self._condense(prepared_df).schema)

        def process_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
            self._fold_in(self._condense(batch_df), batch)

        return start_foreach_batch(
            prepared_df, "rollup", [self.table], process_batch, follow
        )

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result without internal bookkeeping columns."""

    @abstractmethod
    def _prepare(self, records_df: DataFrame) -> DataFrame:
        """Apply the stateless, per-record transformations."""

    def _condense(self, batch_df: DataFrame) -> DataFrame:
        """Convert a batch of prepared rows to the target table's schema."""
        return batch_df

    @abstractmethod
    def _fold_in(self, batch_df: DataFrame, batch: StreamBatch) -> None:
        """Upsert the output of :meth:`_condense` into the table."""


class DistinctReadings(Rollup):
    """Readings deduplicated by turbine and timestamp, keeping the lowest sequence number.

    Readings with a null timestamp can only be identified as duplicates by their sequence number.
    """

    def read(self) -> DataFrame:
        return self.table.read().select("sequence_no", *READING_COLUMNS)

    def _prepare(self, records_df: DataFrame) -> DataFrame:
        return parse_readings(records_df, keep=["sequence_no", "arrived_at"]).select(
            "sequence_no",
            *READING_COLUMNS,
            F.expr("IF(reading_ts IS NULL, sequence_no, NULL) AS untimed_no"),
            F.coalesce(utc_date("reading_ts"), utc_date("arrived_at")).alias(KEY_DATE),
        )

    def _fold_in(self, batch_df: DataFrame, batch: StreamBatch) -> None:
        # Bitwise NOT reverses the sort order of any bigint without overflow.
        upsert_by_rank(
            self.table, batch_df, [*READING_KEY, "untimed_no"], "~sequence_no", batch
        )


class LatestReadings(Rollup):
    """The latest reading per turbine, ignoring those timestamped after arrival (clock skew)."""

    sort_by = ("turbine_id",)
    clustered = True

    def read(self) -> DataFrame:
        return self.table.read()

    def _prepare(self, records_df: DataFrame) -> DataFrame:
        readings_df = parse_readings(records_df, keep=["sequence_no", "arrived_at"])
        return readings_df.filter("reading_ts <= arrived_at").select(
            *READING_COLUMNS, "sequence_no"
        )

    def _fold_in(self, batch_df: DataFrame, batch: StreamBatch) -> None:
        upsert_by_rank(
            self.table,
            batch_df,
            ["turbine_id"],
            "struct(reading_ts, sequence_no)",
            batch,
        )


class VibrationWindows(Rollup):
    """Per-turbine speed and vibration level in ten-minute tumbling event-time windows.

    The table stores sums and counts so late readings can be merged in; means are computed on read.
    """

    _KEY = ("turbine_id", "window_start", KEY_DATE)
    _SUMS = ("reading_count", "speed_sum", "speed_count", "square_sum", "value_count")

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            "turbine_id",
            "window_start",
            "reading_count",
            "try_divide(speed_sum, speed_count) AS mean_speed",
            "sqrt(try_divide(square_sum, value_count)) AS rms_value",
            "peak_value",
        )

    def _prepare(self, records_df: DataFrame) -> DataFrame:
        timestamped_df = parse_readings(records_df).filter("reading_ts IS NOT NULL")
        windowed_df = timestamped_df.withColumns(
            {name: finite_or_null(name) for name in MEASURES}
            | {
                "window_start": floor_timestamp("reading_ts", WINDOW_SECONDS),
                KEY_DATE: utc_date("reading_ts"),
            }
        )
        return windowed_df.selectExpr(
            *self._KEY,
            "1 AS reading_count",
            "speed AS speed_sum",
            "int(speed IS NOT NULL) AS speed_count",
            f"{' + '.join(f'coalesce({name} * {name}, 0D)' for name in FEATURES)} AS square_sum",
            f"{' + '.join(f'int({name} IS NOT NULL)' for name in FEATURES)} AS value_count",
            f"greatest({', '.join(f'abs({name})' for name in FEATURES)}) AS peak_value",
        )

    def _condense(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*self._KEY).agg(*self._totals())

    def _fold_in(self, batch_df: DataFrame, batch: StreamBatch) -> None:
        upsert_aggregates(self.table, batch_df, self._KEY, self._totals(), batch)

    def _totals(self) -> list:
        sum_exprs = [F.sum(name).alias(name) for name in self._SUMS]
        return [*sum_exprs, F.max("peak_value").alias("peak_value")]


class ActiveTurbines(Rollup):
    """Reading counts and approximate distinct turbine counts per arrival hour and day.

    Each period stores a fixed-size HyperLogLog sketch that later batches are merged into.
    """

    _KEY = ("period_kind", "period_start", KEY_DATE)

    def read(self) -> DataFrame:
        estimate = F.hll_sketch_estimate("turbines").alias("approx_turbines")
        return self.table.read().select(
            "period_kind", "period_start", "reading_count", estimate
        )

    def _prepare(self, records_df: DataFrame) -> DataFrame:
        readings_df = parse_readings(records_df, keep=["arrived_at"], keys=())
        return readings_df.select(
            floor_timestamp("arrived_at", SECONDS_PER_HOUR).alias("hour"), "turbine_id"
        )

    def _condense(self, batch_df: DataFrame) -> DataFrame:
        hourly_df = batch_df.groupBy("hour").agg(
            F.count("*").alias("reading_count"),
            F.hll_sketch_agg(F.xxhash64("turbine_id"), DISTINCT_SKETCH_BITS).alias(
                "turbines"
            ),
        )
        dated_df = hourly_df.withColumns(
            {
                "day": floor_timestamp("hour", SECONDS_PER_DAY),
                KEY_DATE: utc_date("hour"),
            }
        )
        periods_df = dated_df.unpivot(
            [KEY_DATE, "reading_count", "turbines"],
            ["hour", "day"],
            "period_kind",
            "period_start",
        )
        return periods_df.groupBy(*self._KEY).agg(*self._totals())

    def _fold_in(self, batch_df: DataFrame, batch: StreamBatch) -> None:
        upsert_aggregates(self.table, batch_df, self._KEY, self._totals(), batch)

    def _totals(self) -> list:
        return [
            F.sum("reading_count").alias("reading_count"),
            F.hll_union_agg("turbines").alias("turbines"),
        ]
