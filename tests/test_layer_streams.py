import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from gearhum.jobs.ingestion import follow_ingestion
from gearhum.operators.corrections import remove_turbine
from gearhum.schemas import RECORD_SCHEMA, STATUS_SCHEMA
from gearhum.sources.records import read_records, stream_records
from gearhum.storage.paths import SharedPath
from gearhum.streaming.control import process_all_available, drain, stop_all
from gearhum.streaming.handover import BackfillCutover
from gearhum.streaming.layers import LayerStreams
from gearhum.workspace import Workspace
from tests.building import (
    at,
    write_inbox_file,
    make_df,
    to_compact_gold,
    make_payload,
    make_record,
)
from tests.comparing import assert_same_rows, to_sorted_rows


@pytest.fixture
def workspace(spark, folder):
    workspace = Workspace(folder / "workspace")
    workspace.status.overwrite(make_df(spark, STATUS_SCHEMA, [(1, "healthy")]))
    return workspace


def test_restarted_streams_load_only_new_records(workspace, inbox):
    streams = LayerStreams(workspace, stream_records(inbox))
    streams.drain()
    assert workspace.gold.read().isEmpty()

    write_inbox_file(
        inbox,
        RECORD_SCHEMA,
        [*[make_record(0, make_payload(1, 0))] * 2, make_record(1, "")],
    )
    streams.drain()
    write_inbox_file(inbox, RECORD_SCHEMA, [make_record(2, make_payload(2, 5))])
    streams.drain()
    version_before_restart = workspace.gold.version()
    streams.drain()

    assert workspace.gold.version() == version_before_restart
    assert workspace.row_counts() == {
        "bronze": 4,
        "silver": 3,
        "gold": 3,
        "labelled": 0,
    }
    expected = [*[(1, 0, 1, "healthy")] * 2, (2, 5, 1, None)]
    assert_same_rows(to_compact_gold(workspace.gold.read()), expected)


def test_running_streams_reflect_corrections_and_status_changes(
    spark, workspace, inbox
):
    with LayerStreams(workspace, stream_records(inbox)).running() as queries:
        write_inbox_file(
            inbox,
            RECORD_SCHEMA,
            [make_record(0, make_payload(1, 0)), make_record(1, make_payload(2, 0))],
        )
        process_all_available(*queries)
        remove_turbine(workspace.gold, 2)
        workspace.status.overwrite(make_df(spark, STATUS_SCHEMA, [(1, "damaged")]))
        write_inbox_file(
            inbox,
            RECORD_SCHEMA,
            [make_record(2, make_payload(1, 5)), make_record(3, make_payload(2, 5))],
        )
        process_all_available(*queries)
    assert not spark.streams.active
    expected = [(1, 0, 1, "healthy"), (1, 5, 1, "damaged"), (2, 5, 1, None)]
    assert_same_rows(to_compact_gold(workspace.gold.read()), expected)


def test_follow_ingestion_stops_all_queries_when_one_terminates(
    spark, folder, inbox, tmp_path
):
    workspace = Workspace(folder / "followed")
    status_dir = SharedPath(spark, tmp_path / "status")
    status_dir.make_folder()
    write_inbox_file(status_dir, STATUS_SCHEMA, [(1, "damaged")])
    write_inbox_file(inbox, RECORD_SCHEMA, [make_record(0, make_payload(1, 0))])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            follow_ingestion, workspace, stream_records(inbox), status_dir
        )
        try:
            deadline = time.monotonic() + 120
            while (
                not workspace.gold.version().row_count and time.monotonic() < deadline
            ):
                time.sleep(0.2)
            spark.streams.active[0].stop()
            future.result(timeout=120)
            assert not spark.streams.active
        finally:
            stop_all(spark)
    assert_same_rows(to_compact_gold(workspace.gold.read()), [(1, 0, 1, "damaged")])


def test_compaction_limits_file_count_without_reprocessing_rows(workspace, inbox):
    bronze = workspace.bronze
    silver = workspace.silver
    streams = LayerStreams(
        workspace, stream_records(inbox, 1), max_small_files=2, commits_per_batch=1
    )
    for turbine_ids in (range(4), range(4, 8)):
        for turbine_id in turbine_ids:
            write_inbox_file(
                inbox,
                RECORD_SCHEMA,
                [make_record(turbine_id, make_payload(turbine_id))],
            )
        streams.drain_together()
        assert bronze.version().file_count <= 2 and silver.version().file_count <= 2
    assert bronze.history().filter("operation = 'COMPACT'").count() == 3
    assert to_sorted_rows(workspace.gold.read().select("turbine_id")) == [
        (n,) for n in range(8)
    ]


def test_backfill_switches_to_streaming_exactly_at_cutover(workspace, inbox):
    write_inbox_file(
        inbox,
        RECORD_SCHEMA,
        [make_record(n, make_payload(n, 50 - n), arrived=n) for n in (9, 10, 11)],
    )
    loader = BackfillCutover(workspace.gold, workspace.status.read(), cutover=at(10))
    loader.backfill(read_records(inbox))
    drain(loader.start_stream(stream_records(inbox)))
    loader.backfill(read_records(inbox))
    load_modes_df = workspace.gold.read().select("turbine_id", "load_mode")
    assert to_sorted_rows(load_modes_df) == [
        (9, "batch"),
        (10, "stream"),
        (11, "stream"),
    ]
