"""Model training, selection and promotion to production."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearhum.learning import experiments
from gearhum.learning.refitting import (
    CALIBRATION_SCHEMA,
    LEAF_SCHEMA,
    calibrate,
    refit_leaves,
)
from gearhum.learning.scoring import score
from gearhum.learning.tracking import describe_versions, promote_best_run
from gearhum.operators.corrections import apply_corrections
from gearhum.plans.common import (
    derive_gold,
    empty_without_examples,
    empty_without_model,
    load_production_model,
    read_labelled,
    read_models,
    store_gold,
)
from gearhum.schemas import DAMAGED, HEALTHY, READING_KEY
from gearhum.session import run_concurrently
from gearhum.sources.inputs import read_input
from gearhum.sources.literals import as_struct, create_dataframe
from gearhum.workspace import Workspace

# The challenger is trained on readings before this timestamp and evaluated on the rest.
CHALLENGE_TEST_FROM = datetime(2024, 3, 2, tzinfo=UTC)

_RUN_REPORT_SCHEMA = (
    "max_depth int, run_id string, model_tag string, run_status string, usable_rows bigint, "
    "test_rows bigint, tp bigint, fp bigint, fn bigint, tn bigint, precision_score double, "
    "recall_score double, f1_score double, auroc double"
)


@empty_without_examples(
    "turbine_id bigint, reading_ts timestamp, status string, split_name string, label double, "
    "probability double, prediction double, max_depth int"
)
def train_damage_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees with a depth search, and return each usable row's split and scores."""
    run_log = Workspace.scratch(spark).runs
    run, examples_df = experiments.train_with_depth_search(
        read_labelled(spark, data_dir), run_log
    )
    return score(examples_df, run.model).select(
        *READING_KEY,
        "status",
        "split_name",
        (F.col("status") == run.model.label_names[1]).cast("double").alias("label"),
        "probability",
        "prediction",
        F.lit(run.facts["max_depth"]).alias("max_depth"),
    )


@empty_without_examples(experiments.DEPTH_SCORE_SCHEMA)
def depth_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare seven tree depths by two-fold cross-validation."""
    return experiments.search_depths(read_labelled(spark, data_dir))


@empty_without_examples(experiments.LOSS_CURVE_SCHEMA)
def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test loss for each of 20 boosting iterations, to tune the tree count."""
    return experiments.compute_loss_curve(read_labelled(spark, data_dir))


@empty_without_examples(_RUN_REPORT_SCHEMA)
def log_training_runs(
    spark: SparkSession, data_dir: str, depths: Sequence[int] = (3, 4, 5)
) -> DataFrame:
    """Log one training run per tree depth and return the metrics from the run log."""
    run_log = Workspace.scratch(spark).runs
    experiments.train_each_depth(read_labelled(spark, data_dir), run_log, depths)
    return run_log.read().select(*as_struct(_RUN_REPORT_SCHEMA).names)


@empty_without_examples(
    "turbine_id double, reading_ts timestamp, status string, split_name string, "
    "damage_probability double, status_forecast string"
)
def train_on_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 90% of the gold table's turbines and return each usable row's split and forecast."""
    run_log = Workspace.scratch(spark).runs
    run, examples_df = experiments.train_with_turbine_holdout(
        derive_gold(spark, data_dir), run_log
    )
    forecast = F.when(F.col("damage_probability") > 0.5, DAMAGED).otherwise(HEALTHY)
    return score(examples_df, run.model).select(
        *READING_KEY,
        "status",
        "split_name",
        "damage_probability",
        forecast.alias("status_forecast"),
    )


@empty_without_examples(experiments.REPRODUCTION_SCHEMA)
def retrain_at_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the gold table, apply corrections, and retrain on the old and new table versions."""
    run_log = Workspace.scratch(spark).runs
    gold_table = store_gold(spark, data_dir)
    original_run = experiments.train_at_version(
        gold_table, gold_table.version().version_no, run_log
    )
    merge_result = apply_corrections(
        gold_table, read_input(spark, data_dir, "reading_corrections")
    )
    reproduced_run, latest_run = run_concurrently(
        spark,
        lambda version_no: experiments.train_at_version(
            gold_table, version_no, run_log
        ),
        (original_run.facts["table_version"], merge_result.version.version_no),
    )
    named_runs = {
        "original": original_run,
        "reproduced": reproduced_run,
        "latest": latest_run,
    }
    return experiments.compare_reproductions(gold_table, named_runs)


def promote_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the best finished run in a copy of the registry and list its model versions."""
    registry = Workspace.scratch(spark).registry
    registry.copy_from(read_models(spark, data_dir))
    runs_df = read_input(spark, data_dir, "training_runs")
    new_version = promote_best_run(registry, runs_df)
    versions_df = describe_versions(registry.catalog().versions, runs_df)
    return versions_df.withColumn(
        "is_new", F.col("model_version").eqNullSafe(new_version)
    )


@empty_without_model(experiments.CHALLENGER_RESULT_SCHEMA)
def challenge_production_model(
    spark: SparkSession, data_dir: str, test_from: datetime = CHALLENGE_TEST_FROM
) -> DataFrame:
    """Train a challenger and promote it in a registry copy if it wins on a time-based holdout."""
    workspace = Workspace.scratch(spark)
    workspace.registry.copy_from(read_models(spark, data_dir))
    champion = workspace.registry.catalog().in_stage()
    labelled_df = read_labelled(spark, data_dir)
    result = experiments.run_champion_challenger(
        labelled_df, champion, workspace.runs, test_from
    )
    return create_dataframe(
        spark, [result._asdict()], experiments.CHALLENGER_RESULT_SCHEMA
    )


@empty_without_model(LEAF_SCHEMA)
def refit_model_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the production model's leaves, log the model as a child run, and return the leaves."""
    workspace = Workspace.scratch(spark)
    workspace.registry.copy_from(read_models(spark, data_dir))
    production = workspace.registry.catalog().in_stage()
    with workspace.runs.track(parent_run_id=production.run_id) as run:
        run.model, leaves_df = refit_leaves(
            read_labelled(spark, data_dir), production.model
        )
    return leaves_df


@empty_without_model(CALIBRATION_SCHEMA)
def calibrate_model_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a curve that maps the production model's margin to a calibrated probability."""
    calibration = calibrate(
        read_labelled(spark, data_dir), load_production_model(spark, data_dir)
    )
    return create_dataframe(spark, [calibration._asdict()], CALIBRATION_SCHEMA)
