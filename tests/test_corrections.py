import pytest
from pyspark.sql import functions as F

from gearhum.operators import corrections
from gearhum.schemas import (
    CORRECTION_SCHEMA,
    FEATURES,
    STATUS_SCHEMA,
    STATUS_UPDATE_SCHEMA,
)
from gearhum.storage.versioned import VersionedTable
from tests.building import (
    NAN,
    at,
    make_correction,
    make_df,
    make_gold_df,
    to_compact_gold,
)
from tests.comparing import assert_same_rows, to_sorted_rows

ROWS = [
    (1, 0, 1, "a"),
    (1, 0, 1, "b"),
    (1, None, 2, "a"),
    (2, 0, 3, None),
    (2.5, None, 4, None),
]


@pytest.fixture
def gold(spark, folder):
    table = VersionedTable(folder / "gold", sort_by=["turbine_id"])
    table.overwrite(make_gold_df(spark, ROWS))
    return table


def test_restore_recovers_deleted_turbine_and_keeps_later_appends(spark, gold):
    corrections.remove_turbine(gold, 1)
    gold.append(make_gold_df(spark, [(1, 9, 5, "new")]))
    corrections.restore_deleted_readings(gold)
    assert_same_rows(
        to_compact_gold(gold.read()), [*ROWS, (1, 9, 5, "new"), (2.5, None, 4, None)]
    )


def test_set_status_updates_only_target_turbine(gold):
    corrections.set_turbine_status(gold, 2, "damaged")
    assert_same_rows(
        to_compact_gold(gold.read()), [*ROWS[:3], (2, 0, 3, "damaged"), ROWS[4]]
    )
    assert_same_rows(to_compact_gold(gold.read(0)), ROWS)


@pytest.mark.usefixtures("as_if_large")
def test_merge_applies_latest_valid_change_idempotently(spark, gold):
    changes = [
        make_correction(1, "delete", 1, 0),
        *[make_correction(2, "upsert", 1, 0, speed=7)] * 2,
        make_correction(3, "DELETE", 1, 0),
        make_correction(4, "delete", 2, 0),
        make_correction(5, "upsert", 3, 0, speed=8),
        make_correction(6, "delete", 4, 0),
        make_correction(7, "delete", 1, None),
        make_correction(8, None, 3, 0),
    ]
    for _ in range(2):
        result = corrections.apply_corrections(
            gold, make_df(spark, CORRECTION_SCHEMA, changes)
        )
        assert (result.invalid_changes, result.version.row_count) == (3, 5)
        expected = [*[(1, 0, 7, None)] * 2, (3, 0, 8, None), ROWS[2], ROWS[4]]
        assert_same_rows(to_compact_gold(gold.read()), expected)


def test_noop_batch_still_commits_a_version(spark, gold):
    changes = [
        make_correction(1, "review", 1, 0, batch_no=7),
        make_correction(2, "delete", 1, 0, batch_no=3),
    ]
    corrections.apply_correction_batches(
        gold, make_df(spark, CORRECTION_SCHEMA, changes)
    )
    assert to_sorted_rows(gold.history().select("version_no", "row_count")) == [
        (0, 5),
        (1, 3),
        (2, 3),
    ]


def test_insert_new_readings_is_idempotent(spark, gold):
    replayed_df = make_gold_df(
        spark, [*ROWS, (2, 0, 9, "differs"), *[(3, 0, 1, None)] * 2]
    )
    assert corrections.insert_new_readings(gold, replayed_df).rows_inserted == 2
    assert corrections.insert_new_readings(gold, replayed_df).rows_inserted == 0


def test_late_report_does_not_overwrite_newer_status(spark, folder):
    status_table = VersionedTable(folder / "status")
    status_table.overwrite(
        make_df(spark, STATUS_SCHEMA, [(1, "a"), (1, "b"), (2, "c"), (None, "d")])
    )
    newer_updates = [(1, 1, "new", at(9), None)]
    late_updates = [(2, 1, "old", at(1), None), (3, 3, "first", at(2), None)]
    for updates in (newer_updates, late_updates, newer_updates):
        corrections.apply_status_reports(
            status_table, make_df(spark, STATUS_UPDATE_SCHEMA, updates)
        )
    assert_same_rows(
        status_table.read().drop("update_id"),
        [(1, "new", at(9)), (2, "c", None), (None, "d", None), (3, "first", at(2))],
    )


@pytest.mark.parametrize("batches", [[[1, 2], [1]], [[2], [1]], [[1], [2], [2]]])
def test_update_id_breaks_timestamp_ties_regardless_of_batching(spark, folder, batches):
    status_table = VersionedTable(folder)
    status_table.create(STATUS_SCHEMA)
    for update_ids in batches:
        reports = [
            (update_id, 1, f"report {update_id}", at(0), None)
            for update_id in update_ids
        ]
        corrections.apply_status_reports(
            status_table, make_df(spark, STATUS_UPDATE_SCHEMA, reports)
        )
    assert to_sorted_rows(status_table.read()) == [(1, "report 2", at(0), 2)]


def test_purge_keeps_turbine_with_exactly_25_percent_incomplete_rows(spark, folder):
    at_threshold_rows = [(1, 1.0)] * 3 + [(1, None)]
    df = make_df(
        spark,
        "turbine_id double, value double",
        [*at_threshold_rows, (2, 1.0), (2, 1.0), (2, NAN)],
    )
    gold = VersionedTable(folder)
    gold.overwrite(df.withColumns(dict.fromkeys(FEATURES, F.col("value"))))
    assert corrections.purge_faulty(gold).rows_deleted == 3
    assert corrections.purge_faulty(gold).rows_deleted == 0
    assert_same_rows(gold.read().select("turbine_id", "value"), at_threshold_rows)
