"""Compare each plan that has a SQL equivalent against DuckDB, row by row."""

import pytest

from gearhum.plans import (
    audits,
    corrections,
    evaluation,
    exploration,
    ingestion,
    monitoring,
    scoring,
    training,
)
from gearhum.plans.sql import load_sql
from tests.comparing import assert_same_table, run_duckdb

SQL_NAMES = {
    ingestion.ingest_and_correct_gold: "gold_after_repairs",
    ingestion.ingest_bronze_stream: "bronze",
    ingestion.cleanse_silver_stream: "silver",
    ingestion.enrich_gold_stream: "gold",
    ingestion.restart_layer_streams: "gold_excerpt",
    ingestion.correct_gold_while_streaming: "gold_corrected_midstream",
    ingestion.refresh_status_stream: "gold_with_refreshed_status",
    ingestion.evolve_gold_schema: "gold_widened",
    ingestion.auto_compact_stream: "silver",
    ingestion.backfill_then_stream: "gold_with_load_mode",
    corrections.lookup_turbine_readings: "gold_of_one_turbine",
    corrections.delete_turbine: "gold_after_delete",
    corrections.update_turbine_status: "gold_after_update",
    corrections.delete_and_restore_turbine: "rows_per_repair_step",
    corrections.merge_corrections: "gold_after_merge",
    corrections.merge_corrections_stream: "gold_after_change_stream",
    corrections.merge_replayed_records: "gold_after_replay",
    corrections.time_travel_report: "status_report_per_version",
    corrections.gold_version_diff: "merge_differences",
    corrections.rollback_gold_version: "gold_after_rollback",
    corrections.upsert_turbine_status: "status_after_reports",
    corrections.relabel_gold: "gold_relabelled",
    corrections.purge_faulty_turbines: "gold_without_faulty_turbines",
    audits.gold_status_summary: "status_summary",
    audits.layer_reconciliation: "layer_counts",
    audits.status_coverage_audit: "status_coverage",
    audits.duplicate_reading_keys: "duplicate_keys",
    audits.infer_payload_schema: "field_census",
    audits.quarantine_rejected_records: "rejected_records",
    audits.payload_field_quality: "field_quality",
    monitoring.turbine_daily_vibration: "daily_vibration",
    monitoring.reporting_gaps: "gaps",
    monitoring.label_readings_as_of: "readings_as_of",
    monitoring.dedupe_reading_stream: "distinct_readings",
    monitoring.latest_reading_stream: "latest_readings",
    monitoring.vibration_windows_stream: "vibration_windows",
    exploration.profile_labelled_table: "column_profile",
    exploration.feature_histograms: "histograms",
    exploration.feature_pair_bins: "pair_bins",
    exploration.feature_correlation: "correlations",
    exploration.feature_stats_by_status: "stats_by_status",
    exploration.feature_drift: "drift",
    exploration.standard_scale_features: "scaled_features",
    exploration.index_status_labels: "label_index",
    scoring.score_labelled_table: "labelled_margins",
    scoring.score_by_sql: "labelled_forecasts",
    scoring.rank_damaged_turbines: "maintenance_ranking",
    scoring.rescore_corrected_rows: "corrected_forecasts",
    scoring.score_reading_stream: "reading_forecasts",
    scoring.switch_model_stream: "forecasts_across_switch",
    scoring.damage_episodes_stream: "damage_episodes",
    evaluation.confusion_matrix: "confusion_counts",
    evaluation.classification_metrics: "label_metrics",
    evaluation.model_auroc: "production_auroc",
    evaluation.roc_curve: "roc_points",
    evaluation.compare_model_versions: "version_comparison",
    audits.sensor_dropouts: "failing_sensors",
    evaluation.choose_alarm_threshold: "cheapest_thresholds",
    evaluation.live_model_accuracy: "inspection_agreement",
    training.promote_best_model: "registry_after_promotion",
    ingestion.ingest_with_upkeep: "upkeep_counts",
    corrections.audit_gold_by_sql: "touched_turbines",
    monitoring.status_periods_stream: "status_periods",
    scoring.damage_warning_lead_times: "lead_times",
}


@pytest.mark.parametrize("plan", SQL_NAMES)
def test_plan_matches_reference_sql(spark, small_data, plan):
    assert_same_table(
        plan(spark, small_data), run_duckdb(load_sql(SQL_NAMES[plan]), small_data)
    )
    assert not spark.streams.active
