"""Model evaluation on the usable rows of a labelled table. Label 1 is the positive class."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearhum.functions.numbers import ratio_or_zero
from gearhum.learning.features import usable_rows
from gearhum.learning.model import TreeEnsemble
from gearhum.learning.scoring import margin
from gearhum.operators.ordering import running
from gearhum.operators.sketches import sketch_values
from gearhum.sources.literals import create_dataframe

CURVE_POINTS = 1000


def score_labelled_rows(rows: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Return the ``margin`` and true class (``is_positive``) of each usable row."""
    is_positive = F.col("status") == model.label_names[1]
    return usable_rows(rows).select(
        margin(model).alias("margin"), is_positive.alias("is_positive")
    )


def class_count_aggregates() -> list[Column]:
    """Return aggregate expressions for the ``positives`` and ``negatives`` class counts."""
    return [
        F.expr("count_if(is_positive) AS positives"),
        F.expr("count_if(NOT is_positive) AS negatives"),
    ]


def count_classes_by_margin(rows: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Count ``positives`` and ``negatives`` per margin. All metrics can be derived from these."""
    return (
        score_labelled_rows(rows, model)
        .groupBy("margin")
        .agg(*class_count_aggregates())
    )


def confusion_matrix(rows: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Return row counts for the four combinations of true and forecast status."""
    counts_df = count_classes_by_margin(rows, model).agg(*_confusion_counts())
    return counts_df.select(F.inline(_confusion_matrix_cells(model)))


def label_metrics(rows: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Compute per-label precision, recall and F1, plus overall weighted F1 and accuracy."""
    counts_df = count_classes_by_margin(rows, model).agg(*_confusion_counts())
    # For label 0, the positive and negative classes are swapped.
    label_metrics = (
        _classification_metrics("tn", "fn", "fp"),
        _classification_metrics("tp", "fp", "fn"),
    )
    total = F.expr("tp + fp + fn + tn")
    weighted_f1_sum = sum(
        metrics["f1_score"] * metrics["support"] for metrics in label_metrics
    )
    label_structs = (
        F.struct(
            F.lit(float(label)).alias("label"),
            F.lit(model.label_names[label]).alias("status"),
            *(value.alias(name) for name, value in metrics.items()),
        )
        for label, metrics in enumerate(label_metrics)
    )
    return counts_df.select(
        F.inline(F.array(*label_structs)),
        ratio_or_zero(weighted_f1_sum, total).alias("weighted_f1"),
        ratio_or_zero(F.expr("tp + tn"), total).alias("accuracy"),
    )


def summarize_margin_counts(
    counts_df: DataFrame, group_cols: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute class counts, confusion counts and exact AUROC per group.

    AUROC is the fraction of positive-negative pairs in which the positive row has the higher
    margin, with ties counting half. A running count of negatives avoids materializing the pairs.
    """
    cumulative_df = running(
        counts_df,
        ["margin"],
        partition_by=group_cols,
        sums={"negatives_so_far": "negatives"},
    )
    u_statistic = "sum(positives * (negatives_so_far - negatives / 2))"
    return cumulative_df.groupBy(*group_cols).agg(
        F.expr("coalesce(sum(positives), 0) AS positive_count"),
        F.expr("coalesce(sum(negatives), 0) AS negative_count"),
        F.expr(
            f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives)) AS auroc"
        ),
        *_confusion_counts(),
        *extra_aggs,
    )


def exact_auroc(rows: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Compute the exact AUROC, which is null unless both classes are present."""
    summary_df = summarize_margin_counts(count_classes_by_margin(rows, model))
    return summary_df.select("positive_count", "negative_count", "auroc")


def estimate_auroc(
    rows: DataFrame, model: TreeEnsemble, points: int = CURVE_POINTS
) -> DataFrame:
    """Estimate AUROC in a single scan, without sorting or shuffling the margins.

    Each class is approximated by ``points`` evenly spaced quantiles of its margins. The error is
    at most ``1 / points`` plus twice the error of the quantile sketch.
    """
    probabilities = [(i + 0.5) / points for i in range(points)]
    margins_df = score_labelled_rows(rows, model).withColumnRenamed("margin", "value")
    sketches_df = sketch_values(margins_df, ["is_positive"], probabilities).selectExpr(
        "is_positive", "value_count AS size", "quantiles AS margins"
    )
    class_sketches = {row.is_positive: row for row in sketches_df.collect()}
    result = {
        "positive_count": class_sketches[True].size if True in class_sketches else 0,
        "negative_count": class_sketches[False].size if False in class_sketches else 0,
    }
    if len(class_sketches) == 2:
        positives = class_sketches[True].margins
        negatives = class_sketches[False].margins
        ranks = [
            np.searchsorted(negatives, positives, side) for side in ("left", "right")
        ]
        result["auroc"] = float(np.mean(ranks)) / points
    schema = "positive_count bigint, negative_count bigint, auroc double"
    return create_dataframe(rows.sparkSession, [result], schema)


def roc_points(rows: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Compute ROC points and precision, using each distinct margin as an inclusive threshold."""
    points_df = running(
        count_classes_by_margin(rows, model),
        [F.desc("margin")],
        sums={
            "point_no": F.lit(1),
            "true_positives": "positives",
            "false_positives": "negatives",
        },
    )
    positives, negatives = points_df.agg(F.sum("positives"), F.sum("negatives")).first()
    return points_df.selectExpr(
        "point_no",
        "margin",
        "true_positives",
        "false_positives",
        f"try_divide(true_positives, {positives or 0}) AS recall_score",
        f"try_divide(false_positives, {negatives or 0}) AS false_alarm_rate",
        "true_positives / (true_positives + false_positives) AS precision_score",
    )


def compute_test_metrics(rows: DataFrame, model: TreeEnsemble) -> dict[str, object]:
    """Compute the test set metrics recorded in the run log."""
    scores = _classification_metrics("tp", "fp", "fn")
    metrics_df = summarize_margin_counts(count_classes_by_margin(rows, model)).select(
        F.expr("positive_count + negative_count AS test_rows"),
        *("auroc", "tp", "fp", "fn", "tn"),
        *(
            scores[name].alias(name)
            for name in ("precision_score", "recall_score", "f1_score")
        ),
        _confusion_matrix_cells(model).alias("confusion_matrix"),
    )
    return metrics_df.first().asDict(recursive=True)


def _confusion_counts() -> list[Column]:
    return [
        F.expr("coalesce(sum(IF(margin > 0, positives, 0)), 0) AS tp"),
        F.expr("coalesce(sum(IF(margin > 0, negatives, 0)), 0) AS fp"),
        F.expr("coalesce(sum(IF(margin > 0, 0, positives)), 0) AS fn"),
        F.expr("coalesce(sum(IF(margin > 0, 0, negatives)), 0) AS tn"),
    ]


def _confusion_matrix_cells(model: TreeEnsemble) -> Column:
    negative, positive = model.label_names
    cells = {
        "tn": (negative, negative),
        "fp": (negative, positive),
        "fn": (positive, negative),
        "tp": (positive, positive),
    }
    return F.array(
        *(
            F.struct(
                F.lit(true_status).alias("true_status"),
                F.lit(forecast).alias("status_forecast"),
                F.col(count_col).alias("row_count"),
            )
            for count_col, (true_status, forecast) in cells.items()
        )
    )


def _classification_metrics(tp_col: str, fp_col: str, fn_col: str) -> dict[str, Column]:
    return {
        "support": F.expr(f"{tp_col} + {fn_col}"),
        "precision_score": ratio_or_zero(tp_col, F.expr(f"{tp_col} + {fp_col}")),
        "recall_score": ratio_or_zero(tp_col, F.expr(f"{tp_col} + {fn_col}")),
        "f1_score": ratio_or_zero(
            tp_col, F.expr(f"{tp_col} + ({fp_col} + {fn_col}) / 2")
        ),
    }
