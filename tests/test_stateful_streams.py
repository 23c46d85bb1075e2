"""Tests for stateful streams across micro-batches, restarts and crashes between commits."""

from contextlib import closing
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from gearhum.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from gearhum.operators.payload_audits import count_field_quality
from gearhum.schemas import CORRECTION_SCHEMA, RECORD_SCHEMA, STATUS_UPDATE_SCHEMA
from gearhum.sources.records import read_records, stream_records
from gearhum.sources.streams import stream_rows
from gearhum.storage.paths import SharedPath
from gearhum.storage.versioned import VersionedTable
from gearhum.streaming import rollups
from gearhum.streaming.control import drain
from gearhum.streaming.corrections import start_correcting
from gearhum.streaming.forecasting import DamageAlerts
from gearhum.streaming.layers import LayerStreams
from gearhum.streaming.periods import StatusPeriods
from gearhum.streaming.quality import start_quality_counts
from gearhum.workspace import Workspace
from tests.building import (
    NAN,
    at,
    make_correction,
    write_inbox_file,
    make_gold_df,
    to_compact_gold,
    make_payload,
    make_record,
)
from tests.comparing import assert_same_rows, to_sorted_rows

FORECAST_SCHEMA = "turbine_id double, reading_ts timestamp, status_forecast string"


@pytest.fixture
def drain_with_crash(monkeypatch):
    """Return a helper that crashes a stream right after its n-th commit, then restarts it."""

    def run(start_query, commits):
        original_commit = VersionedTable.commit
        countdown = iter(range(commits, 0, -1))

        def commit_and_maybe_crash(*args):
            version = original_commit(*args)
            if next(countdown, None) == 1:
                raise OSError("made-up crash")
            return version

        with monkeypatch.context() as patch:
            patch.setattr(VersionedTable, "commit", commit_and_maybe_crash)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                drain(start_query())
        drain(start_query())

    return run


@pytest.fixture
def roll_up(folder, inbox, drain_with_crash):
    """Return a helper that rolls up one micro-batch per record list, crashing after the second."""

    def run(rollup_cls, *batches):
        for batch in batches:
            write_inbox_file(inbox, RECORD_SCHEMA, batch)
        rollup = rollup_cls(folder / "rollup")
        drain_with_crash(lambda: rollup.start(stream_records(inbox, 1)), commits=2)
        return rollup.read()

    return run


def test_deduplication_keeps_lowest_sequence_no_when_out_of_order(roll_up):
    deduplicated_df = roll_up(
        rollups.DistinctReadings,
        [
            make_record(5, make_payload(1, 0)),
            make_record(6, make_payload(1, None)),
            make_record(7, make_payload(1, -400 * SECONDS_PER_DAY)),
        ],
        [
            make_record(6, make_payload(1, None)),
            make_record(8, make_payload(1, None)),
            make_record(9, make_payload(1, 0)),
        ],
        [
            make_record(2, make_payload(1, 0, SPEED=None)),
            make_record(10, make_payload(1, -400 * SECONDS_PER_DAY)),
        ],
        [make_record(11, None)],
    )
    assert to_sorted_rows(deduplicated_df.select("sequence_no", "speed")) == [
        (2, None),
        (6, 1),
        (7, 1),
        (8, 1),
    ]


def test_latest_readings_ignore_late_and_future_dated_records(roll_up):
    latest_df = roll_up(
        rollups.LatestReadings,
        [make_record(1, make_payload(1, 50)), make_record(2, make_payload(2, 10))],
        [
            make_record(3, make_payload(1, 20)),
            make_record(4, make_payload(2, 10, AN3=None)),
        ],
        [
            make_record(5, make_payload(1, 400 * SECONDS_PER_DAY)),
            make_record(6, make_payload(3, None)),
        ],
    )
    assert to_sorted_rows(latest_df.select("turbine_id", "sequence_no", "an3")) == [
        (1, 1, 1),
        (2, 4, None),
    ]


def test_late_readings_are_counted_once_in_event_time_window(roll_up):
    windows_df = roll_up(
        rollups.VibrationWindows,
        [
            make_record(1, make_payload(1, 0, SPEED=2)),
            make_record(2, make_payload(1, 600, SPEED=NAN)),
        ],
        [make_record(3, make_payload(1, 599.9, SPEED=4, AN3=-7, AN4=None))],
        [make_record(4, '{"ID":1,"TIMESTAMP":"2024-03-03T23:59:59Z"}')],
    )
    assert_same_rows(
        windows_df,
        [
            (1.0, at(-600), 1, None, None, None),
            (1.0, at(0), 2, 3.0, (63 / 15) ** 0.5, 7.0),
            (1.0, at(600), 1, None, 1.0, 1.0),
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_inactive_days_are_not_rewritten(folder, inbox):
    windows = rollups.VibrationWindows(folder / "windows")
    history = [
        make_record(0, make_payload(n, day * SECONDS_PER_DAY))
        for n in range(40)
        for day in (0, 1)
    ]
    today = [make_record(1, make_payload(n, SECONDS_PER_DAY)) for n in range(40)]
    for batch in (history, today, today):
        write_inbox_file(inbox, RECORD_SCHEMA, batch)
    drain(windows.start(stream_records(inbox, 1)))
    latest_version = windows.table.version()
    assert latest_version.row_count == 80
    assert (
        windows.table.read_parts(latest_version, latest_version.new_parts).count() == 40
    )


def test_active_turbines_are_counted_once_per_period(roll_up):
    active_df = roll_up(
        rollups.ActiveTurbines,
        [make_record(n, make_payload(n), arrived=0) for n in range(3000)],
        [
            make_record(n, make_payload(n), arrived=SECONDS_PER_HOUR)
            for n in range(2000, 4000)
        ],
        [
            make_record(n, make_payload(n), arrived=SECONDS_PER_HOUR - 1)
            for n in range(500)
        ],
    )
    assert to_sorted_rows(active_df) == [
        ("day", at(0), 5500, pytest.approx(4000, rel=0.05)),
        ("hour", at(0), 3500, pytest.approx(3000, rel=0.05)),
        ("hour", at(SECONDS_PER_HOUR), 2000, pytest.approx(2000, rel=0.05)),
    ]


def test_quality_counts_accumulate_across_batches(folder, inbox, drain_with_crash):
    for arrived, payload in (
        (0, make_payload(AN3=None)),
        (1, make_payload(AN3="x")),
        (SECONDS_PER_DAY, "{}"),
        (2, ""),
    ):
        write_inbox_file(
            inbox,
            RECORD_SCHEMA,
            [make_record(0, payload, arrived), make_record(1, make_payload(), arrived)],
        )
    quality = VersionedTable(folder / "quality")
    drain_with_crash(
        lambda: start_quality_counts(stream_records(inbox, 1), quality), commits=2
    )
    assert_same_rows(quality.read(), count_field_quality(read_records(inbox)))


def test_each_record_is_routed_to_silver_or_quarantine(folder, inbox, drain_with_crash):
    write_inbox_file(
        inbox,
        RECORD_SCHEMA,
        [make_record(0, make_payload(4)), make_record(1, "{}"), make_record(1, "{}")],
    )
    streams = LayerStreams(
        Workspace(folder / "own"), stream_records(inbox), keep_rejected=True
    )
    silver = streams.workspace.silver
    quarantine = streams.workspace.quarantine
    drain(streams.start_bronze())
    drain_with_crash(streams.start_silver, commits=1)
    assert to_sorted_rows(silver.read().select("turbine_id")) == [(4,)]
    assert (
        to_sorted_rows(quarantine.read().select("record_value", "reason"))
        == [("{}", "missing_id")] * 2
    )


@pytest.mark.parametrize("commits", [3, 4])
def test_stale_changes_are_ignored_even_after_delete(
    spark, folder, inbox, drain_with_crash, commits
):
    gold = VersionedTable(folder / "gold")
    gold.overwrite(make_gold_df(spark, [(n, 0, 1, "a") for n in (1, 2, 2, 3, 3)]))
    for batch in (
        [
            make_correction(5, "delete", 1, 0),
            make_correction(1, "upsert", 4, 0, speed=2),
        ],
        [
            make_correction(6, "upsert", 2, 0, speed=6),
            make_correction(7, "delete", 4, 0),
        ],
        [
            make_correction(2, "upsert", 1, 0, speed=9),
            make_correction(3, "delete", 2, 0),
            make_correction(8, "review", 3, 0),
        ],
    ):
        write_inbox_file(inbox, CORRECTION_SCHEMA, batch)
    changes_df = stream_rows(inbox, CORRECTION_SCHEMA, files_per_batch=1)
    drain_with_crash(lambda: start_correcting(changes_df, gold), commits)
    assert_same_rows(
        to_compact_gold(gold.read()), [(2, 0, 6, None), *[(3, 0, 1, "a")] * 2]
    )


@pytest.mark.parametrize("commits", [4, 5, 6])
def test_late_forecasts_merge_and_complete_episodes(
    folder, inbox, drain_with_crash, commits
):
    def make_damage_forecasts(turbine_id, *times):
        return [(turbine_id, at(time), "damaged") for time in times]

    for batch in (
        make_damage_forecasts(1, 0, 1, 2, 3, 4, 124, 125, 126, 127, 128)
        + make_damage_forecasts(2, 0, 60, 120, 180, None),
        make_damage_forecasts(1, 64, 4, 4)
        + make_damage_forecasts(2, 240.5, 60)
        + [(2, at(200), "healthy")],
        make_damage_forecasts(2, -60),
    ):
        write_inbox_file(inbox, FORECAST_SCHEMA, batch)
    alerts = DamageAlerts(folder / "alerts")
    forecasts_df = stream_rows(inbox, FORECAST_SCHEMA, files_per_batch=1)
    drain_with_crash(lambda: alerts.start(forecasts_df), commits)
    assert_same_rows(
        alerts.read(), [(1.0, at(0), at(128), 11), (2.0, at(-60), at(180), 5)]
    )


def test_batch_skips_episode_data_for_other_days(folder, inbox):
    alerts = DamageAlerts(folder / "alerts")
    forecasts_df = stream_rows(inbox, FORECAST_SCHEMA)

    def process_batch(*times):
        write_inbox_file(
            inbox, FORECAST_SCHEMA, [(1, at(time), "damaged") for time in times]
        )
        drain(alerts.start(forecasts_df))

    process_batch(*range(5))
    # Deliberately corrupt the Parquet pages so that only the file footers remain readable.
    for table in (alerts.table, alerts.table.side_table("episodes")):
        for file in Path(urlparse(str(table.folder)).path, "data").rglob("part-*"):
            content = file.read_bytes()
            with closing(
                folder._fs.create(SharedPath(folder.spark, file)._path)
            ) as output_stream:
                output_stream.write(content[:4] + b"\xff" * 60 + content[64:])
    process_batch(
        *range(3 * SECONDS_PER_DAY, 3 * SECONDS_PER_DAY + 5), -9000 * SECONDS_PER_DAY
    )
    assert alerts.table.version().row_count == 2
    with pytest.raises(StreamingQueryException):
        process_batch(30)


@pytest.mark.parametrize("commits", [3, 4])
def test_late_status_updates_split_and_merge_periods(
    folder, inbox, drain_with_crash, commits
):
    def make_status_updates(*rows):
        return [
            (update_id, turbine_id, status, at(time), None)
            for update_id, turbine_id, status, time in rows
        ]

    for batch in (
        make_status_updates(
            (1, 1, "a", 0),
            (2, 1, "a", 20),
            (3, 2, "a", 0),
            (5, 2, "b", 10),
            (6, 2, "a", 20),
        ),
        make_status_updates(
            (7, 1, "A", 10), (8, 2, "a", 10), (9, 3, None, 0), (10, 3, "a", None)
        ),
        make_status_updates((4, 2, "c", 10), (7, 1, "A", 10), (11, 1, "a", 30)),
    ):
        write_inbox_file(inbox, STATUS_UPDATE_SCHEMA, batch)
    periods = StatusPeriods(folder / "periods")
    drain_with_crash(
        lambda: periods.start(stream_rows(inbox, STATUS_UPDATE_SCHEMA, 1)), commits
    )
    assert to_sorted_rows(periods.read()) == [
        (1, at(0), at(10), "a", 1),
        (1, at(10), at(20), "A", 1),
        (1, at(20), None, "a", 2),
        (2, at(0), None, "a", 3),
    ]
