"""Model version comparison and feature ablation to simulate sensor failures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhum.functions.numbers import double_sql
from gearhum.learning.evaluation import class_count_aggregates, summarize_margin_counts
from gearhum.learning.features import usable_rows
from gearhum.learning.model import TreeEnsemble
from gearhum.learning.registry import RegisteredModel
from gearhum.learning.scoring import predicted_label, margin, predicts_positive
from gearhum.schemas import FEATURES
from gearhum.sources.literals import create_dataframe, empty_dataframe

IMPORTANCE_SCHEMA = (
    "feature string, stuck_value double, accuracy double, baseline_accuracy double, "
    "changed_forecasts bigint"
)


def compare_versions(
    df: DataFrame, versions: Sequence[RegisteredModel], baseline: RegisteredModel
) -> DataFrame:
    """Return each version's accuracy, AUROC and count of forecasts that differ from the baseline.

    ``baseline`` must be one of ``versions``. All versions are scored in a single scan.
    """
    margins_df = usable_rows(df).select(
        "status",
        *(margin(entry.model).alias(f"margin_{i}") for i, entry in enumerate(versions)),
    )
    forecasts = [
        predicted_label(entry.model, F.col(f"margin_{i}") > 0)
        for i, entry in enumerate(versions)
    ]
    version_structs = (
        F.struct(
            F.lit(entry.version).cast("bigint").alias("model_version"),
            F.col(f"margin_{i}").alias("margin"),
            (F.col("status") == entry.model.label_names[1]).alias("is_positive"),
            (forecasts[i] != forecasts[versions.index(baseline)]).alias("is_changed"),
        )
        for i, entry in enumerate(versions)
    )
    counts_df = (
        margins_df.select(F.inline(F.array(*version_structs)))
        .groupBy("model_version", "margin")
        .agg(*class_count_aggregates(), F.count_if("is_changed").alias("changed"))
    )
    summary_df = summarize_margin_counts(
        counts_df, ["model_version"], F.sum("changed").alias("changed")
    )
    versions_df = create_dataframe(
        df.sparkSession,
        (
            {"model_version": entry.version, "model_stage": entry.stage}
            for entry in versions
        ),
        "model_version bigint, model_stage string",
    )
    return versions_df.join(summary_df, "model_version", "left").selectExpr(
        "model_version",
        "model_stage",
        "coalesce(positive_count + negative_count, 0) AS row_count",
        "(tp + tn) / (positive_count + negative_count) AS accuracy",
        "auroc",
        "coalesce(changed, 0) AS changed_forecasts",
    )


def compute_ablation_importance(df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Measure the effect of replacing each feature with its mean, simulating a stuck sensor."""
    usable_df = usable_rows(df)
    means = (
        usable_df.agg(*(F.avg(name).alias(name) for name in FEATURES)).first().asDict()
    )
    if None in means.values():
        return empty_dataframe(df.sparkSession, IMPORTANCE_SCHEMA)

    def ablate_feature(feature: str) -> list[str]:
        return [
            double_sql(means[name]) if name == feature else name for name in FEATURES
        ]

    predictions_df = usable_df.select(
        (F.col("status") == model.label_names[1]).alias("truth"),
        predicts_positive(model).alias("baseline"),
        *(
            predicts_positive(model, ablate_feature(name)).alias(name)
            for name in FEATURES
        ),
    )
    metric_structs = (
        f"""struct('{name}' AS feature, {double_sql(means[name])} AS stuck_value,
                   sum(IF({name} = truth, count, 0)) / sum(count) AS accuracy,
                   sum(IF(baseline = truth, count, 0)) / sum(count) AS baseline_accuracy,
                   sum(IF({name} = baseline, 0, count)) AS changed_forecasts)"""
        for name in FEATURES
    )
    counts_df = predictions_df.groupBy(*predictions_df.columns).count()
    summary_df = counts_df.agg(F.expr(f"array({', '.join(metric_structs)}) AS effects"))
    return summary_df.select(F.inline("effects"))
