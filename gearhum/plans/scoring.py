"""Batch and streaming inference with the production model, from Python and SQL."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearhum.learning.forecasts import (
    rank_for_maintenance,
    refresh_forecasts,
    with_forecast,
)
from gearhum.learning.registry import DEFAULT_MODEL, PRODUCTION, NoModelError
from gearhum.learning.scoring import (
    predicted_label,
    prediction,
    register_sql_function,
    score,
)
from gearhum.learning.tracking import get_best_run
from gearhum.operators.corrections import IS_VALID_CHANGE, apply_corrections
from gearhum.operators.episodes import EPISODE_SCHEMA
from gearhum.operators.periods import LEAD_TIME_SCHEMA, compute_warning_lead_times
from gearhum.plans.common import (
    CUTOVER,
    create_empty_inbox,
    empty_without_model,
    load_production_model,
    read_labelled,
    read_models,
    read_readings,
    read_status,
    read_record_batch,
    read_record_stream,
    split_records_at_cutover,
    store_gold,
)
from gearhum.schemas import GOLD_SCHEMA, LABELLED_COLUMNS, LABELLED_SCHEMA
from gearhum.sources.inputs import read_input
from gearhum.sources.literals import empty_dataframe
from gearhum.sources.records import replay, stream_records
from gearhum.storage.scratch import scratch_folder
from gearhum.streaming.control import drain
from gearhum.streaming.forecasting import (
    DamageAlerts,
    find_alerts,
    forecast_records,
    start_forecasting,
)
from gearhum.workspace import Workspace

_RECORD_READING_FIELDS = "sequence_no bigint, turbine_id double, reading_ts timestamp"
_NAMED_FORECAST_SCHEMA = (
    "model_name string, model_version bigint, run_id string, turbine_id bigint, "
    "reading_ts timestamp, status string, prediction double, status_forecast string"
)


@empty_without_model(f"{LABELLED_SCHEMA}, margin double, prediction double")
def score_labelled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every labelled row with the production model's margin and predicted label."""
    scored_df = score(
        read_labelled(spark, data_dir), load_production_model(spark, data_dir)
    )
    return scored_df.select(*LABELLED_COLUMNS, "margin", "prediction")


@empty_without_model(f"{LABELLED_SCHEMA}, prediction double, status_forecast string")
def score_by_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the production model as the SQL function ``predict`` and score labelled rows."""
    model = load_production_model(spark, data_dir)
    register_sql_function(spark, model, "predict")
    return spark.sql(
        """
        SELECT *, CASE prediction WHEN 0 THEN :negative WHEN 1 THEN :positive END AS status_forecast
        FROM (
            SELECT *, predict(struct(an3, an4, an5, an6, an7, an8, an9, an10)) AS prediction
            FROM {labelled}
        )
        """,
        args={"negative": model.label_names[0], "positive": model.label_names[1]},
        labelled=read_labelled(spark, data_dir),
    )


def deploy_named_models(
    spark: SparkSession, data_dir: str, trial_name: str = "trial-model"
) -> DataFrame:
    """Deploy the best saved run as ``trial_name``, then score with it and the default model."""
    registry = Workspace.scratch(spark).registry
    registry.copy_from(read_models(spark, data_dir), DEFAULT_MODEL)
    runs_df = read_input(spark, data_dir, "training_runs")
    best_run = get_best_run(
        runs_df.join(registry.saved_models.read(), "run_id", "left_semi")
    ).first()
    if best_run is not None:
        registry.move(
            registry.register(best_run.run_id, name=trial_name), PRODUCTION, trial_name
        )

    labelled_df = read_input(spark, data_dir, "labelled_readings")
    readings_df = labelled_df.select(
        F.struct(*sorted(labelled_df.columns)).alias("reading")
    )
    result_df = empty_dataframe(spark, _NAMED_FORECAST_SCHEMA)
    for model_name in (DEFAULT_MODEL, trial_name):
        with suppress(NoModelError):
            version, _, run_id, model = registry.catalog(model_name).in_stage(
                PRODUCTION
            )
            scored_df = readings_df.withColumn(
                "prediction", prediction(model, "reading")
            ).select(
                *map(F.lit, (model_name, version, run_id)),
                "reading.turbine_id",
                "reading.reading_ts",
                "reading.status",
                "prediction",
                predicted_label(model, F.col("prediction") == 1),
            )
            result_df = result_df.union(scored_df)
    return result_df


@empty_without_model(
    "turbine_id double, scored_count bigint, damaged_count bigint, damaged_share double, "
    "listed_damaged boolean, rank_no bigint"
)
def rank_damaged_turbines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank turbines for maintenance by how often their live readings are classified as damaged."""
    model = load_production_model(spark, data_dir)
    return rank_for_maintenance(
        read_readings(spark, data_dir), read_status(spark, data_dir), model
    )


@empty_without_model(f"{GOLD_SCHEMA}, status_forecast string")
def rescore_corrected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store forecasts for the gold table, apply corrections, and rescore only the changed rows."""
    model = load_production_model(spark, data_dir)
    gold_table = store_gold(spark, data_dir)
    forecast_table = gold_table.side_table("forecasts")
    forecast_table.overwrite(with_forecast(gold_table.read(), model))

    corrections_df = read_input(spark, data_dir, "reading_corrections")
    apply_corrections(gold_table, corrections_df)
    refresh_forecasts(
        forecast_table, gold_table.read(), corrections_df.filter(IS_VALID_CHANGE), model
    )
    return forecast_table.read()


@empty_without_model(
    f"{_RECORD_READING_FIELDS}, status_forecast string, damage_probability double"
)
def score_reading_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the record stream into a table with one forecast per reading, and return its rows."""
    forecast_table = Workspace.scratch(spark).table("forecasts")
    records_df = read_record_stream(spark, data_dir)
    models = read_models(spark, data_dir)
    drain(start_forecasting(records_df, models, forecast_table))
    return forecast_table.read().drop("model_version")


@empty_without_model(
    f"{_RECORD_READING_FIELDS}, model_version bigint, status_forecast string"
)
def switch_model_stream(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Promote the staged model at the cutover and resume the scoring stream with it."""
    workspace = Workspace.scratch(spark)
    registry = workspace.registry
    landing_dir = create_empty_inbox(workspace)
    registry.copy_from(read_models(spark, data_dir))
    forecast_table = workspace.table("forecasts")
    pre_cutover_df, post_cutover_df = split_records_at_cutover(spark, data_dir, cutover)

    replay(pre_cutover_df, landing_dir)
    drain(
        start_forecasting(
            stream_records(landing_dir), registry.catalog(), forecast_table
        )
    )
    registry.release_staged()
    replay(post_cutover_df, landing_dir)
    drain(
        start_forecasting(
            stream_records(landing_dir), registry.catalog(), forecast_table
        )
    )
    return forecast_table.read().drop("damage_probability")


@empty_without_model(EPISODE_SCHEMA)
def damage_episodes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the record stream and return one alert per episode of predicted damage."""
    forecasts_df = forecast_records(
        read_record_stream(spark, data_dir), read_models(spark, data_dir)
    )
    alerts = DamageAlerts(scratch_folder(spark))
    drain(alerts.start(forecasts_df))
    return alerts.read()


@empty_without_model(LEAD_TIME_SCHEMA)
def damage_warning_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's warning lead time, if any, for each damage event found by inspection."""
    forecasts_df = forecast_records(
        read_record_batch(spark, data_dir), read_models(spark, data_dir)
    )
    return compute_warning_lead_times(
        read_input(spark, data_dir, "status_updates"), find_alerts(forecasts_df)
    )
