import json
from pathlib import Path

import pytest

from gearhum.schemas import LABELLED_SCHEMA, STATUS_SCHEMA
from gearhum.sources.parquet_files import StoredSchema
from gearhum.storage.versioned import VersionedTable
from gearhum.streaming.control import process_all_available, drain, stopped_at_exit
from gearhum.streaming.file_loads import LabelledLoader, StatusLoader
from tests.building import NAN, at, write_inbox_file, make_stump_model
from tests.comparing import assert_same_rows, to_sorted_rows

NARROW_SCHEMA = "turbine_id bigint, reading_ts timestamp, speed double"


@pytest.fixture
def status(folder, inbox):
    return StatusLoader(inbox, VersionedTable(folder / "status"))


@pytest.fixture
def labelled(folder, inbox):
    columns = ("turbine_id", "reading_ts", "speed")
    return LabelledLoader(inbox, VersionedTable(folder / "labelled"), columns)


def test_status_loader_skips_processed_files_but_keeps_duplicate_rows(status, inbox):
    rows = [(1, "healthy"), (1, "healthy"), (None, None)]
    write_inbox_file(inbox, STATUS_SCHEMA, rows)
    drain(status.start())
    write_inbox_file(inbox, "ID int, STATUS string", rows)
    drain(status.start())
    drain(status.start())
    assert_same_rows(status.table.read(), rows * 2)


def test_recreating_table_reloads_all_files(status, inbox):
    write_inbox_file(inbox, STATUS_SCHEMA, [(1, "healthy")])
    drain(status.start())
    status.table.create(STATUS_SCHEMA)
    drain(status.start())
    assert to_sorted_rows(status.table.read()) == [(1, "healthy")]


def test_status_loader_rejects_schema_mismatches_and_unreadable_files(status, inbox):
    write_inbox_file(inbox, STATUS_SCHEMA, [(1, "healthy")])
    write_inbox_file(
        inbox, "turbine_id string, status string", [("2", "healthy")], "mistyped"
    )
    write_inbox_file(inbox, "turbine_id bigint", [(3,)], "narrow")
    write_inbox_file(
        inbox, f"{STATUS_SCHEMA}, note string", [(4, "healthy", "")], "wide"
    )
    # Synthetic file that is not valid Parquet.
    Path(str(inbox), "text").write_text("turbine_id,status\n5,healthy\n")
    drain(status.start())
    assert to_sorted_rows(status.table.read()) == [(1, "healthy")]
    rejected_files = [
        Path(path).name for path, *_ in to_sorted_rows(status.refused.read())
    ]
    assert rejected_files == ["mistyped", "narrow", "text", "wide"]


def test_schema_is_inferred_from_first_files_and_persisted(folder, inbox):
    stored_schema = StoredSchema(folder / "schema.json")
    with pytest.raises(LookupError):
        stored_schema.load_or_infer(inbox)
    for schema in ("ID int", "ID bigint, AN3 double", "unsampled string"):
        write_inbox_file(inbox, schema, [])
    inferred_schema = stored_schema.load_or_infer(inbox, sample_files=2)
    assert inferred_schema.simpleString() == "struct<turbine_id:bigint,an3:double>"
    assert StoredSchema(folder / "schema.json").load_or_infer(inbox) == inferred_schema


def test_new_columns_and_changed_types_are_rescued(labelled, inbox):
    write_inbox_file(inbox, NARROW_SCHEMA, [(1, at(0), NAN)])
    drain(labelled.start())
    wider_rows = [(2, None, 1.0, 'a "b"\n}', NAN), (3, at(1), 2.0, None, None)]
    write_inbox_file(
        inbox, f"{NARROW_SCHEMA}, note string, `oil.temp` double", wider_rows, "wider"
    )
    write_inbox_file(inbox, "turbine_id bigint, speed string", [(4, "fast")], "retyped")
    drain(labelled.start())

    assert_same_rows(
        labelled.table.read(),
        [(1, at(0), NAN), (2, None, 1.0), (3, at(1), 2.0), (4, None, None)],
    )
    rescued_rows = [
        (*row, repr(json.loads(text)))
        for *row, text in to_sorted_rows(labelled.rescued.read())
    ]
    assert rescued_rows == [
        ("retyped", 4, None, "speed", repr({"speed": "fast"})),
        (
            "wider",
            2,
            None,
            "note,oil.temp",
            repr({"note": 'a "b"\n}', "oil.temp": NAN}),
        ),
    ]


def test_timestamp_ntz_is_read_as_utc(labelled, inbox):
    naive_ts = at(1.5).replace(tzinfo=None)
    write_inbox_file(
        inbox, "ID bigint, TIMESTAMP timestamp_ntz, SPEED float", [(1, naive_ts, 1.0)]
    )
    drain(labelled.start())
    assert to_sorted_rows(
        labelled.table.read().selectExpr("unix_millis(reading_ts)")
    ) == [(at(1.5).timestamp() * 1000,)]


def test_load_log_records_every_file_including_names_with_special_characters(
    labelled, inbox
):
    row_counts = {
        "a b+c%20.parquet": 2,
        "b[1]{x}.parquet": 1,
        "c-größe.parquet": 3,
        "d.parquet": 0,
    }
    for name, row_count in row_counts.items():
        write_inbox_file(inbox, NARROW_SCHEMA, [(1, at(0), 1.0)] * row_count, name)
    drain(labelled.start(files_per_batch=2))
    expected = [
        (name, row_count, n // 2)
        for n, (name, row_count) in enumerate(row_counts.items())
    ]
    assert to_sorted_rows(labelled.load_log.read()) == expected
    assert labelled.table.read().count() == 6


@pytest.mark.parametrize("files_per_batch", [1, 2])
def test_files_in_one_batch_can_use_different_column_aliases(
    labelled, inbox, files_per_batch
):
    write_inbox_file(inbox, NARROW_SCHEMA, [(1, at(1), 1.0)])
    write_inbox_file(
        inbox, "ID int, TIMESTAMP timestamp, SPEED double", [(2, at(2), 2.0)]
    )
    drain(labelled.start(files_per_batch))
    assert to_sorted_rows(labelled.table.read()) == [(1, at(1), 1.0), (2, at(2), 2.0)]
    assert labelled.rescued.read().isEmpty()


def test_second_column_alias_is_rescued_when_both_are_non_null(labelled, inbox):
    write_inbox_file(
        inbox, f"{NARROW_SCHEMA}, ID int", [(1, at(1), 1.0, 7), (None, at(2), 2.0, 8)]
    )
    drain(labelled.start())
    assert to_sorted_rows(labelled.table.read().select("turbine_id")) == [(1,), (8,)]
    assert to_sorted_rows(labelled.rescued.read().select("turbine_id", "rescued")) == [
        (1, '{"ID":7}')
    ]


def test_running_loader_evaluates_model_on_each_new_file(folder, inbox):
    def make_rows(*pairs):
        return [(1, at(0), an3, *[0.0] * 8, status) for an3, status in pairs]

    write_inbox_file(
        inbox,
        LABELLED_SCHEMA,
        make_rows((2, "damaged"), (2, "healthy"), (2, "Damaged")),
        "first",
    )
    loader = LabelledLoader(
        inbox, VersionedTable(folder / "labelled"), model=make_stump_model()
    )
    with stopped_at_exit(
        loader.start(follow=True, interval="100 milliseconds")
    ) as query:
        process_all_available(query)
        assert loader.checks.read().count() == 1
        write_inbox_file(inbox, LABELLED_SCHEMA, make_rows((NAN, "healthy")), "second")
        process_all_available(query)
    assert to_sorted_rows(loader.checks.read()) == [
        ("first", 3, 2, 0.5),
        ("second", 1, 0, None),
    ]
    assert loader.table.read().count() == 4
