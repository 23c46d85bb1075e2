"""Tests for approximation, sampling and training plans that have no exact SQL equivalent."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gearhum.learning.scoring import score
from gearhum.plans import (
    audits,
    corrections,
    evaluation,
    exploration,
    monitoring,
    scoring,
    training,
)
from gearhum.plans.catalog import all_plans
from gearhum.plans.common import load_production_model, read_labelled
from gearhum.plans.sql import load_sql
from gearhum.sources.inputs import INPUT_SCHEMAS
from tests.building import write_inbox_file
from tests.by_hand import compute_auroc, is_near_quantile
from tests.comparing import assert_same_rows, to_sorted_rows, run_duckdb


def select(columns, query_name, data_dir, clauses=""):
    return to_sorted_rows(
        run_duckdb(
            f"SELECT {columns} FROM ({load_sql(query_name)}) {clauses}", data_dir
        )
    )


@pytest.fixture
def data_with_empty(small_data, inbox):
    """Return a factory that creates a data directory in which the given table is empty."""

    def make_data_dir(empty_table):
        for table in INPUT_SCHEMAS.keys() - {empty_table}:
            Path(str(inbox), f"{table}.parquet").symlink_to(
                Path(small_data, f"{table}.parquet")
            )
        write_inbox_file(
            inbox, INPUT_SCHEMAS[empty_table], [], f"{empty_table}.parquet"
        )
        return str(inbox)

    return make_data_dir


def test_gold_history_row_counts_reconcile(spark, small_data):
    history = sorted(corrections.gold_history(spark, small_data).collect())
    assert [entry.operation for entry in history] == [
        "WRITE",
        "DELETE",
        "MERGE",
        "UPDATE",
    ]
    row_count = 0
    for entry in history:
        row_count += entry.rows_inserted - entry.rows_deleted
        assert entry.row_count == row_count and entry.committed_by
    count_exprs = "count(*), count(*) FILTER (turbine_id = 500), count(*) FILTER (turbine_id = 300)"
    expected = select(count_exprs, "gold_after_repairs", small_data)
    assert [(row_count, history[1].rows_deleted, history[3].rows_updated)] == expected


def test_approx_profile_is_within_tolerance(spark, small_data):
    gold_pdf = run_duckdb(load_sql("gold"), small_data).to_pandas()
    profile = audits.profile_gold_approx(spark, small_data).collect()
    assert len(profile) == 10
    for column, count, min_value, max_value, distinct_count, *quantiles in profile:
        values = gold_pdf[column].dropna().tolist()
        assert (count, min_value, max_value) == (len(values), min(values), max(values))
        assert distinct_count == pytest.approx(len(set(values)), rel=0.05)
        assert all(map(is_near_quantile, quantiles, [values] * 3, (0.01, 0.5, 0.99)))


def test_approx_arrival_lag_is_within_tolerance(spark, small_data):
    lag_expr = "floor((epoch_us(arrived_at) - epoch_us(reading_ts)) / 1000)::BIGINT"
    columns = f"(arrived_at AT TIME ZONE 'UTC')::DATE, shard, list({lag_expr})"
    groups = select(
        columns, "readings", small_data, "WHERE reading_ts IS NOT NULL GROUP BY ALL"
    )
    estimates = to_sorted_rows(monitoring.arrival_lag_approx(spark, small_data))
    for estimate, (day, shard, lags) in zip(estimates, groups, strict=True):
        assert estimate[:4] == (day, shard, len(lags), max(lags))
        assert all(map(is_near_quantile, estimate[4:], [lags] * 3, (0.5, 0.95, 0.99)))


def test_approx_active_turbine_count_is_within_tolerance(spark, small_data):
    exact_counts = []
    for granularity in ("day", "hour"):
        period_start = (
            f"date_trunc('{granularity}', arrived_at AT TIME ZONE 'UTC')::TIMESTAMP"
        )
        columns = (
            f"'{granularity}', {period_start}, count(*), count(DISTINCT turbine_id)"
        )
        exact_counts += select(columns, "readings", small_data, "GROUP BY ALL")
    expected = [
        (*row, pytest.approx(turbine_count, rel=0.05))
        for *row, turbine_count in exact_counts
    ]
    assert (
        to_sorted_rows(monitoring.active_turbines_approx(spark, small_data)) == expected
    )


def test_rescued_fields_preserve_payload_values(spark, small_data):
    def normalize_json(rows):
        return [
            (*row, repr(json.loads(json_text or "null"))) for *row, json_text in rows
        ]

    rescue_filter = "WHERE NOT is_declared OR verdict = 'bad'"
    expected = select(
        "sequence_no, field_name, value::VARCHAR",
        "payload_fields",
        small_data,
        rescue_filter,
    )
    rescued_df = audits.rescue_payload_fields(spark, small_data).drop(
        "reason", "text_value"
    )
    assert normalize_json(to_sorted_rows(rescued_df)) == normalize_json(expected)


def test_recovered_readings_match_rejected_records_and_partition_keys(
    spark, small_data
):
    columns = "sequence_no, reason, TRY_CAST(partition_key AS DOUBLE)"
    recovered_df = audits.recover_quarantined_readings(spark, small_data)
    actual = set(
        to_sorted_rows(recovered_df.select("sequence_no", "reason", "turbine_id"))
    )
    assert actual and actual < set(select(columns, "rejected_records", small_data))


def test_sample_is_subset_and_split_preserves_labelled_rows(spark, medium_data):
    labelled_df = read_labelled(spark, medium_data)
    sample_df = exploration.training_sample(spark, medium_data)
    assert sample_df.count() == 1000 and sample_df.exceptAll(labelled_df).isEmpty()
    split_df = exploration.train_test_split(spark, medium_data)
    assert_same_rows(split_df.select(*labelled_df.columns), labelled_df)
    split_folds = to_sorted_rows(split_df.select("split_name", "fold_no").distinct())
    assert split_folds == [("test", None), ("train", 0), ("train", 1)]


def test_anomaly_scores_cover_every_reading(spark, small_data):
    scores_df = exploration.vibration_anomaly_scores(spark, small_data)
    assert_same_rows(
        scores_df.select("sequence_no"), select("sequence_no", "readings", small_data)
    )
    assert 0 < scores_df.agg(F.avg(F.col("is_anomaly").cast("int"))).first()[0] < 0.5


def test_production_model_metrics_cover_all_usable_rows(spark, small_data):
    [(positives, negatives, auroc)] = select("*", "production_auroc", small_data)
    auroc_df = evaluation.model_auroc_approx(spark, small_data)
    assert to_sorted_rows(auroc_df) == [
        (positives, negatives, pytest.approx(auroc, abs=0.002))
    ]

    tree_totals_df = (
        training.refit_model_leaves(spark, small_data)
        .groupBy("tree_no")
        .sum("row_count")
    )
    assert to_sorted_rows(tree_totals_df) == [
        (tree_no, positives + negatives) for tree_no in range(5)
    ]
    calibration = training.calibrate_model_probability(spark, small_data).first()
    assert calibration.row_count == positives + negatives and calibration.slope > 0

    scored_df = score(
        read_labelled(spark, small_data), load_production_model(spark, small_data)
    )
    accuracy = scored_df.where("status = status_forecast").count() / (
        positives + negatives
    )
    importance_df = evaluation.sensor_importance(spark, small_data)
    assert_same_rows(importance_df.select("baseline_accuracy"), [(accuracy,)] * 8)


def test_model_dependent_plans_return_empty_without_saved_model(spark, data_with_empty):
    data_dir = data_with_empty("saved_models")
    modules = (evaluation.__name__, scoring.__name__)
    plans = [
        *(plan for plan in all_plans().values() if plan.__module__ in modules),
        training.challenge_production_model,
        training.refit_model_leaves,
        training.calibrate_model_probability,
    ]
    assert all(plan(spark, data_dir).isEmpty() for plan in plans)


def test_training_plans_return_empty_without_labelled_data(
    spark, data_with_empty, caplog
):
    data_dir = data_with_empty("labelled_readings")
    for plan in (training.train_damage_classifier, training.log_training_runs):
        assert plan(spark, data_dir).isEmpty()
        assert f"{plan.__name__} gives no rows" in caplog.text


def test_classifier_detects_damage_on_test_split(spark, medium_data):
    scored_rows = training.train_damage_classifier(spark, medium_data).collect()
    test_scores = [
        (row.probability, row.label == 1)
        for row in scored_rows
        if row.split_name == "test"
    ]
    assert len(test_scores) == pytest.approx(len(scored_rows) / 10, rel=0.2)
    assert compute_auroc(test_scores) >= 0.75
    assert all(row.prediction == (row.probability > 0.5) for row in scored_rows)


def test_grid_search_flags_best_depth(spark, medium_data):
    grid = training.depth_grid_search(spark, medium_data).collect()
    assert [row.max_depth for row in grid] == [3, 4, 5, 10, 15, 25, 30]
    best = max(grid, key=lambda row: row.mean_f1)
    assert [row for row in grid if row.is_best] == [best] and best.mean_f1 >= 0.8


def test_boosting_train_loss_is_non_increasing(spark, medium_data):
    curve = sorted(training.boosting_loss_curve(spark, medium_data).collect())
    losses = [point.train_loss for point in curve]
    assert len(losses) == 20 and losses == sorted(losses, reverse=True)
    best = min(curve, key=lambda point: point.test_loss)
    assert [point for point in curve if point.is_best] == [
        best
    ] and best.test_loss < 0.45


def test_logged_metrics_match_confusion_matrix(spark, medium_data):
    runs = sorted(training.log_training_runs(spark, medium_data).collect())
    assert [(run.max_depth, run.run_status) for run in runs] == [
        (n, "FINISHED") for n in (3, 4, 5)
    ]
    for run in runs:
        assert run.tp + run.fp + run.fn + run.tn == run.test_rows and run.auroc >= 0.8
        assert run.f1_score == pytest.approx(
            2 * run.tp / (2 * run.tp + run.fp + run.fn)
        )


def test_model_generalizes_to_held_out_turbines_without_leakage(spark, medium_data):
    rows = training.train_on_gold(spark, medium_data).collect()
    test_rows = [row for row in rows if row.split_name == "test"]
    train_turbine_ids = {row.turbine_id for row in rows if row.split_name == "train"}
    assert train_turbine_ids.isdisjoint(row.turbine_id for row in test_rows)
    assert (
        compute_auroc(
            [(row.damage_probability, row.status == "damaged") for row in test_rows]
        )
        >= 0.65
    )


def test_model_is_reproducible_from_table_version(spark, small_data):
    latest, original, reproduced = sorted(
        training.retrain_at_version(spark, small_data).collect()
    )
    assert original[1:] == reproduced[1:] and reproduced.changed_forecasts == 0
    assert (original.version_no, latest.version_no) == (0, 1)


def test_challenger_promotion_is_decided_by_auroc(spark, medium_data):
    outcome = training.challenge_production_model(spark, medium_data).first()
    assert outcome.challenger_auroc >= 0.8
    assert outcome.promoted == (outcome.challenger_auroc > outcome.production_auroc)
    assert outcome.promoted == (outcome.new_version is not None)
