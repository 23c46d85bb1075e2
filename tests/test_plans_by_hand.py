"""Test plans on small synthetic inputs against hand-computed results."""

from datetime import date

import pytest

from gearhum.functions.clock import SECONDS_PER_DAY
from gearhum.operators.episodes import EPISODE_SCHEMA
from gearhum.operators.periods import compute_warning_lead_times
from gearhum.plans import audits, evaluation, exploration, monitoring, scoring
from gearhum.schemas import DAMAGED, HEALTHY, STATUS_UPDATE_SCHEMA
from gearhum.sources.inputs import INPUT_SCHEMAS
from gearhum.storage.paths import SharedPath
from tests.building import (
    NAN,
    at,
    write_inbox_file,
    make_df,
    make_payload,
    make_record,
    make_stump_model,
)
from tests.comparing import assert_same_rows

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)

INPUT_TABLES = {
    "stream_records": [
        *[make_record(0, make_payload(1, 0, AN3=3), arrived=100)] * 2,
        make_record(1, make_payload(1, 0, AN3=3), arrived=100),
        make_record(2, make_payload(1, 0, AN3=-5, SPEED=5), arrived=200),
        make_record(3, make_payload(2, 10, AN3=0.5), arrived=300),
        make_record(
            4, make_payload(2, SECONDS_PER_DAY, AN3=None), arrived=SECONDS_PER_DAY + 5
        ),
        make_record(5, make_payload(3, None, AN3=2), arrived=SECONDS_PER_DAY + 6),
        make_record(6, "cut off", arrived=SECONDS_PER_DAY + 7),
    ],
    "turbine_status": [
        (1, DAMAGED, "a"),
        (2, HEALTHY, "a"),
        (2, DAMAGED, "b"),
        (4, HEALTHY, "b"),
    ],
    "status_updates": [
        (1, 1, DAMAGED, at(0), None),
        (2, 2, HEALTHY, at(5), None),
        (3, 2, DAMAGED, at(11), None),
    ],
    "labelled_readings": [
        (turbine_id, at(0), an3, an4, *[1.0] * 7, status, None, None, None, "a")
        for turbine_id, an3, an4, status in [
            (1, 0, 0, HEALTHY),
            (2, 2, 0, DAMAGED),
            (3, 4, 1, HEALTHY),
            (4, 10, 1, DAMAGED),
            (5, 5, NAN, DAMAGED),
        ]
    ],
    "saved_models": [
        tuple(make_stump_model(threshold).to_row(f"above {threshold}").values())
        for threshold in (1, 3)
    ],
    "model_versions": [
        (7, "above 1", "Production", at(0)),
        (8, "above 3", "Staging", at(0)),
    ],
    "training_runs": [
        (run_id, "turbine_gbt", "FINISHED", at(0), 1, None, None, None, auroc)
        for run_id, auroc in [("above 1", 0.7), ("above 3", 0.8), ("not saved", 0.9)]
    ],
}

EXPECTED = {
    audits.layer_reconciliation: [
        (MONDAY, "shard-0", 5, 0, 5, 0, 1, 6),
        (TUESDAY, "shard-0", 3, 1, 2, 1, 1, 3),
    ],
    audits.status_coverage_audit: [
        (1, 4, 1, 1, "ok"),
        (2, 2, 2, 2, "conflicting"),
        (3, 1, 0, 0, "no_status"),
        (4, 0, 1, 1, "no_readings"),
    ],
    audits.duplicate_reading_keys: [(1, at(0), 4, 3, 2)],
    audits.gold_status_summary: [
        (None, 1, 1, None, None, 2.0, 1.0),
        (DAMAGED, 6, 2, at(0), at(SECONDS_PER_DAY), 4.5 / 5, 10 / 6),
        (HEALTHY, 2, 1, at(10), at(SECONDS_PER_DAY), 0.5, 1.0),
    ],
    audits.sensor_dropouts: [(2, "an3", 2, 1, at(300))],
    scoring.rank_damaged_turbines: [
        (3, 1, 1, 1.0, False, 1),
        (1, 4, 3, 0.75, True, 2),
        (2, 1, 0, 0.0, True, 3),
    ],
    evaluation.live_model_accuracy: [(MONDAY, 5, 4, 0.8, 0.75, 0.0)],
    evaluation.compare_model_versions: [
        (7, "Production", 4, 0.75, 0.75, 0),
        (8, "Staging", 4, 0.5, 0.5, 1),
    ],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    input_dir = SharedPath(spark, tmp_path_factory.mktemp("tables"))
    for name, rows in INPUT_TABLES.items():
        write_inbox_file(input_dir, INPUT_SCHEMAS[name], rows, f"{name}.parquet")
    return str(input_dir)


@pytest.mark.parametrize("plan", EXPECTED)
def test_plan_matches_hand_computed_rows(spark, tables, plan):
    assert_same_rows(plan(spark, tables), EXPECTED[plan])


def test_daily_vibration_excludes_missing_values_per_feature(spark, tables):
    vibration_df = monitoring.turbine_daily_vibration(spark, tables)
    expected = [(1, MONDAY, "an3", 4, 13**0.5, 5.0), (2, MONDAY, "an3", 1, 0.5, 0.5)]
    assert_same_rows(vibration_df.filter("feature = 'an3'"), expected)
    assert vibration_df.count() == 8 + 8 + 7


def test_pair_bins_count_only_rows_with_both_values(spark, tables):
    bins_df = exploration.feature_pair_bins(spark, tables).filter("feature_y = 'an4'")
    expected = [("an3", "an4", x, y, 1) for x, y in [(0, 0), (4, 0), (8, 19), (19, 19)]]
    assert_same_rows(bins_df, expected)


def test_named_models_are_versioned_independently_and_resolve_features_by_name(
    spark, tables
):
    scored_df = scoring.deploy_named_models(spark, tables).drop("reading_ts", "status")
    labels_by_model = {
        ("iot-model", 7, "above 1"): [0, 1, 1, 1, None],
        ("trial-model", 1, "above 3"): [0, 0, 1, 1, None],
    }
    assert_same_rows(
        scored_df,
        [
            (*model, turbine_id, label, {0: HEALTHY, 1: DAMAGED}.get(label))
            for model, labels in labels_by_model.items()
            for turbine_id, label in enumerate(labels, 1)
        ],
    )


def test_lead_times_count_warnings_after_previous_report_up_to_damage_report(spark):
    history = [(1, 10, DAMAGED), (1, 20, HEALTHY), (1, 30, HEALTHY), (1, 40, DAMAGED)]
    history.append((2, 5, DAMAGED))
    reports = [
        (n, turbine_id, status, at(t), None)
        for n, (turbine_id, t, status) in enumerate(history)
    ]
    episodes = [
        (1, at(start), at(99), 5) for start in (-SECONDS_PER_DAY, 25, 30, 30.5, 40, 41)
    ]
    lead_times_df = compute_warning_lead_times(
        make_df(spark, STATUS_UPDATE_SCHEMA, reports * 2),
        make_df(spark, EPISODE_SCHEMA, episodes),
    )
    assert_same_rows(
        lead_times_df,
        [
            (1, at(10), None, 1, at(-SECONDS_PER_DAY), SECONDS_PER_DAY + 10.0),
            (1, at(40), at(30), 2, at(30.5), 9.5),
            (2, at(5), None, 0, None, None),
        ],
    )
