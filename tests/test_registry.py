import pytest

from gearhum.learning.forecasts import refresh_forecasts, with_forecast
from gearhum.learning.registry import PRODUCTION, STAGING, NoModelError
from gearhum.learning.tracking import get_best_run, promote_best_run
from gearhum.operators import table_changes
from gearhum.operators.versions import find_changed_keys
from gearhum.schemas import READING_KEY, RECORD_SCHEMA
from gearhum.session import run_concurrently
from gearhum.sources.records import stream_records
from gearhum.streaming.control import drain
from gearhum.streaming.forecasting import start_forecasting
from gearhum.workspace import Workspace
from tests.building import (
    NAN,
    at,
    write_inbox_file,
    make_df,
    labelled,
    make_payload,
    make_record,
    make_stump_model,
)
from tests.comparing import assert_same_rows, to_sorted_rows

RUN_RANKING_SCHEMA = "run_id string, model_tag string, run_status string, started_at timestamp, auroc double"


@pytest.fixture
def workspace(folder):
    return Workspace(folder / "workspace")


def test_production_model_is_latest_production_version_with_saved_model(workspace):
    registry = workspace.registry
    with pytest.raises(NoModelError):
        registry.catalog().in_stage()
    registry.save("saved", make_stump_model())
    for run_id, stage in (("saved", PRODUCTION), ("saved", None), ("lost", PRODUCTION)):
        registry.register(run_id, stage)
    assert registry.catalog().in_stage() == (1, PRODUCTION, "saved", make_stump_model())
    assert registry.release_staged() is None


def test_concurrent_registrations_get_distinct_versions(spark, workspace):
    assert sorted(run_concurrently(spark, workspace.registry.register, "abc")) == [
        1,
        2,
        3,
    ]
    assert workspace.registry.versions.read().count() == 3


def test_best_run_excludes_failed_runs_other_tags_and_nan_auroc(spark, workspace):
    runs = [
        ("failed", "turbine_gbt", "FAILED", at(0), 0.99),
        ("other tag", "Turbine_gbt", "FINISHED", at(0), 0.99),
        ("nan", "turbine_gbt", "FINISHED", at(9), NAN),
        ("older", "turbine_gbt", "FINISHED", at(1), 0.9),
        ("b", "turbine_gbt", "FINISHED", at(2), 0.9),
        ("a", "turbine_gbt", "FINISHED", at(2), 0.9),
    ]
    assert get_best_run(make_df(spark, RUN_RANKING_SCHEMA, runs)).first().run_id == "a"
    assert (
        promote_best_run(
            workspace.registry, make_df(spark, RUN_RANKING_SCHEMA, runs[:2])
        )
        is None
    )


def test_run_is_logged_as_failed_on_exception(workspace):
    assert workspace.runs.read().isEmpty()
    with pytest.raises(ZeroDivisionError), workspace.runs.track() as run:
        assert workspace.runs.read().first().run_status == "RUNNING"
        raise ZeroDivisionError
    assert to_sorted_rows(workspace.runs.read().select("run_id", "run_status")) == [
        (run.run_id, "FAILED")
    ]


def test_restarted_stream_uses_new_model_for_new_readings_only(workspace, inbox):
    registry = workspace.registry
    for run_id, threshold, stage in (
        ("lenient", 5.0, PRODUCTION),
        ("strict", 0.0, STAGING),
    ):
        registry.save(run_id, make_stump_model(threshold))
        registry.register(run_id, stage)
    forecasts = workspace.table("forecasts")
    for sequence_no in range(2):
        write_inbox_file(
            inbox, RECORD_SCHEMA, [make_record(sequence_no, make_payload())]
        )
        drain(start_forecasting(stream_records(inbox), registry.catalog(), forecasts))
        registry.release_staged()
    actual_df = forecasts.read().select(
        "sequence_no", "model_version", "status_forecast"
    )
    assert to_sorted_rows(actual_df) == [(0, 1, "healthy"), (1, 2, "damaged")]


def test_refresh_rescores_only_changed_readings(spark, workspace):
    gold = workspace.gold
    forecasts = workspace.table("forecasts")
    always_healthy = make_stump_model(threshold=99.0)
    always_damaged = make_stump_model(threshold=-99.0)
    gold.overwrite(labelled(spark, 80))
    forecasts.overwrite(with_forecast(gold.read(), always_healthy))
    table_changes.delete(gold, "turbine_id = 2 OR turbine_id IS NULL")
    table_changes.update(gold, {"an4": 0.0}, "turbine_id = 3")

    refresh_forecasts(
        forecasts,
        gold.read(),
        find_changed_keys(gold, 0, 2, READING_KEY),
        always_damaged,
    )
    assert_same_rows(forecasts.read().drop("status_forecast"), gold.read())
    rescored_df = forecasts.read().filter("status_forecast = 'damaged'")
    assert to_sorted_rows(rescored_df.select("turbine_id")) == [(3,), (3,)]
