"""Plans for evaluating the production model and other versions against ground-truth labels."""

from pyspark.sql import DataFrame, SparkSession

from gearhum.learning import alarms, evaluation
from gearhum.learning.comparison import (
    IMPORTANCE_SCHEMA,
    compare_versions,
    compute_ablation_importance,
)
from gearhum.plans.common import (
    empty_without_model,
    load_production_model,
    read_labelled,
    read_models,
    read_readings,
)
from gearhum.sources.inputs import read_input

_AUROC_SCHEMA = "positive_count bigint, negative_count bigint, auroc double"


@empty_without_model("true_status string, status_forecast string, row_count bigint")
def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by actual and predicted status."""
    model = load_production_model(spark, data_dir)
    return evaluation.confusion_matrix(read_labelled(spark, data_dir), model)


@empty_without_model(
    "label double, status string, support bigint, precision_score double, recall_score double, "
    "f1_score double, weighted_f1 double, accuracy double"
)
def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-label precision, recall and F1, plus weighted F1 and accuracy."""
    model = load_production_model(spark, data_dir)
    return evaluation.label_metrics(read_labelled(spark, data_dir), model)


@empty_without_model(_AUROC_SCHEMA)
def model_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    model = load_production_model(spark, data_dir)
    return evaluation.exact_auroc(read_labelled(spark, data_dir), model)


@empty_without_model(_AUROC_SCHEMA)
def model_auroc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the area under the ROC curve to within 0.002 in a single scan."""
    model = load_production_model(spark, data_dir)
    return evaluation.estimate_auroc(read_labelled(spark, data_dir), model)


@empty_without_model(
    "point_no bigint, margin double, true_positives bigint, false_positives bigint, "
    "recall_score double, false_alarm_rate double, precision_score double"
)
def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true and false positives at each distinct score threshold."""
    model = load_production_model(spark, data_dir)
    return evaluation.roc_points(read_labelled(spark, data_dir), model)


@empty_without_model(
    "model_version bigint, model_stage string, row_count bigint, accuracy double, auroc double, "
    "changed_forecasts bigint"
)
def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all registered versions on the same rows and count disagreements with production."""
    catalog = read_models(spark, data_dir)
    production_version = catalog.in_stage()
    return compare_versions(
        read_labelled(spark, data_dir), catalog.all_versions(), production_version
    )


@empty_without_model(IMPORTANCE_SCHEMA)
def sensor_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature importance by ablation, replacing each sensor in turn with its mean."""
    model = load_production_model(spark, data_dir)
    return compute_ablation_importance(read_labelled(spark, data_dir), model)


@empty_without_model(
    "miss_cost int, alarm_margin double, missed bigint, false_alarms bigint, total_cost bigint"
)
def choose_alarm_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the optimal alarm threshold for several false negative to false positive cost ratios."""
    model = load_production_model(spark, data_dir)
    return alarms.cheapest_thresholds(read_labelled(spark, data_dir), model)


@empty_without_model(
    "arrival_date date, checked_count bigint, damaged_count bigint, accuracy double, "
    "caught_share double, false_alarm_rate double"
)
def live_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each day's predictions on live readings against the inspection reports."""
    model = load_production_model(spark, data_dir)
    readings = read_readings(spark, data_dir, keep=["arrived_at"])
    reports = read_input(spark, data_dir, "status_updates")
    return alarms.evaluate_against_inspections(readings, reports, model)
