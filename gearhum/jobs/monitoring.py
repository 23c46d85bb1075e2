"""Monitoring jobs that update rollups, alerts and status periods from record and report streams."""

from pyspark.sql import DataFrame

from gearhum.streaming import rollups
from gearhum.streaming.control import drain
from gearhum.streaming.forecasting import DamageAlerts, forecast_records
from gearhum.streaming.periods import StatusPeriods
from gearhum.workspace import Workspace

ROLLUPS = {
    "distinct_readings": rollups.DistinctReadings,
    "latest_readings": rollups.LatestReadings,
    "vibration_windows": rollups.VibrationWindows,
    "active_turbines": rollups.ActiveTurbines,
}


def run_rollup(
    workspace: Workspace, name: str, records: DataFrame, follow: bool = False
) -> DataFrame:
    """Incrementally update the named rollup with new records and return it."""
    rollup = ROLLUPS[name](workspace.generation / name)
    drain(rollup.start(records, follow))
    return rollup.read()


def run_alerts(
    workspace: Workspace, records: DataFrame, follow: bool = False
) -> DataFrame:
    """Score new records with the workspace's production model and return all alerts to date."""
    predictions_df = forecast_records(records, workspace.registry.catalog())
    alerts = DamageAlerts(workspace.generation / "alerts")
    drain(alerts.start(predictions_df, follow))
    return alerts.read()


def run_status_periods(
    workspace: Workspace, reports: DataFrame, follow: bool = False
) -> DataFrame:
    """Merge new inspection reports into each turbine's status periods and return all periods."""
    periods = StatusPeriods(workspace.generation / "status_periods")
    drain(periods.start(reports, follow))
    return periods.read()
