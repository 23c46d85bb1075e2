import math
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest

from gearhum.learning import evaluation
from gearhum.learning.alarms import cheapest_thresholds
from gearhum.learning.comparison import compute_ablation_importance
from gearhum.learning.refitting import Calibration, calibrate, refit_leaves
from gearhum.schemas import DAMAGED, FEATURES, HEALTHY
from tests.building import (
    labelled,
    make_random_model,
    make_stump_model,
    make_usable_examples,
)
from tests.by_hand import compute_auroc, predict_label, find_leaf_index, compute_margin
from tests.comparing import assert_same_rows, to_sorted_rows

MODEL = make_random_model(3, (DAMAGED, HEALTHY))
EXAMPLES = make_usable_examples(300)
SCORED_EXAMPLES = [
    (compute_margin(MODEL, features), status == HEALTHY)
    for features, status in EXAMPLES
]


@pytest.fixture
def rows(spark):
    return labelled(spark, 300)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("measure", "tolerance"),
    [(evaluation.exact_auroc, 1e-12), (evaluation.estimate_auroc, 0.002)],
)
def test_auroc_equals_fraction_of_correctly_ranked_pairs(rows, measure, tolerance):
    positive_count = sum(is_positive for _, is_positive in SCORED_EXAMPLES)
    expected = (
        positive_count,
        len(SCORED_EXAMPLES) - positive_count,
        compute_auroc(SCORED_EXAMPLES),
    )
    assert_same_rows(measure(rows, MODEL), [expected], tolerance)


@pytest.mark.parametrize("measure", [evaluation.exact_auroc, evaluation.estimate_auroc])
def test_auroc_is_null_without_both_classes(rows, measure):
    assert measure(rows.filter("status = 'damaged'"), MODEL).first().auroc is None
    assert to_sorted_rows(measure(rows.limit(0), MODEL)) == [(0, 0, None)]


def test_metrics_are_zero_or_empty_for_empty_input(rows):
    empty_df = rows.limit(0)
    assert (
        to_sorted_rows(evaluation.confusion_matrix(empty_df, MODEL).select("row_count"))
        == [(0,)] * 4
    )
    assert to_sorted_rows(evaluation.label_metrics(empty_df, MODEL)) == [
        (0, DAMAGED, *[0] * 6),
        (1, HEALTHY, *[0] * 6),
    ]
    assert evaluation.roc_points(empty_df, MODEL).isEmpty()
    assert compute_ablation_importance(empty_df, MODEL).isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_min_cost_thresholds_match_brute_force(rows):
    def evaluate_threshold(miss_cost, alarm_margin):
        alarms = [
            alarm_margin is not None and -margin >= alarm_margin
            for margin, _ in SCORED_EXAMPLES
        ]
        pairs = list(
            zip(alarms, (is_healthy for _, is_healthy in SCORED_EXAMPLES), strict=True)
        )
        misses = pairs.count((False, False))
        false_alarms = pairs.count((True, True))
        return (
            miss_cost,
            alarm_margin,
            misses,
            false_alarms,
            miss_cost * misses + false_alarms,
        )

    candidates = [
        None,
        *sorted({-margin for margin, _ in SCORED_EXAMPLES}, reverse=True),
    ]
    expected = [
        min(
            (evaluate_threshold(cost, margin) for margin in candidates),
            key=lambda result: result[-1],
        )
        for cost in (0, 3, 1000)
    ]
    assert_same_rows(cheapest_thresholds(rows, MODEL, (0, 3, 1000)), expected)


def test_ablation_importance_matches_per_feature_mean_substitution(rows):
    def ablate_feature(index, name):
        mean = fmean(features[index] for features, _ in EXAMPLES)
        predictions = []
        for features, status in EXAMPLES:
            ablated_features = (*features[:index], mean, *features[index + 1 :])
            predictions.append(
                (
                    predict_label(MODEL, ablated_features),
                    predict_label(MODEL, features),
                    status,
                )
            )
        accuracy = fmean(ablated == status for ablated, _, status in predictions)
        baseline_accuracy = fmean(
            baseline == status for _, baseline, status in predictions
        )
        return (
            name,
            mean,
            accuracy,
            baseline_accuracy,
            sum(ablated != baseline for ablated, baseline, _ in predictions),
        )

    expected = [
        ablate_feature(*indexed_feature) for indexed_feature in enumerate(FEATURES)
    ]
    assert expected[-1][-1] == 0
    assert_same_rows(compute_ablation_importance(rows, MODEL), expected)


def test_refit_leaves_matches_row_by_row_boosting(rows):
    margins, expected = [0.0] * len(EXAMPLES), []
    for tree_no, tree in enumerate(MODEL.trees):
        leaf_indices = [
            find_leaf_index(tree, MODEL.scales, features) for features, _ in EXAMPLES
        ]
        targets_by_leaf = defaultdict(list)
        for leaf, margin, (_, status) in zip(
            leaf_indices, margins, EXAMPLES, strict=True
        ):
            sign = 1 if status == HEALTHY else -1
            targets_by_leaf[leaf].append(
                4 * sign / (1 + math.exp(2 * sign * margin)) if tree_no else sign
            )
        leaf_values = {
            leaf: fmean(targets_by_leaf[leaf] or [node.leaf_value])
            for leaf, node in enumerate(tree.nodes)
            if node.is_leaf
        }
        expected += [
            (tree_no, leaf, len(targets_by_leaf[leaf]), value)
            for leaf, value in leaf_values.items()
        ]
        margins = [
            m + tree.weight * leaf_values[leaf]
            for m, leaf in zip(margins, leaf_indices, strict=True)
        ]

    refit = refit_leaves(rows, MODEL)
    assert_same_rows(refit.leaves, expected)
    assert compute_margin(refit.model, EXAMPLES[0][0]) == pytest.approx(margins[0])


def test_calibration_converges_to_maximum_likelihood(rows):
    calibration = calibrate(rows, MODEL)
    margins, labels = np.array(SCORED_EXAMPLES).T
    probs = 1 / (1 + np.exp(-(calibration.slope * margins + calibration.intercept)))
    gradient = [np.mean((probs - labels) * margins), np.mean(probs - labels)]
    assert gradient == pytest.approx([0, 0], abs=1e-10)
    assert calibration.log_loss == pytest.approx(
        -np.log(np.where(labels, probs, 1 - probs)).mean()
    )
    assert calibration.row_count == len(SCORED_EXAMPLES)


@pytest.mark.parametrize(
    "condition",
    ["status = 'healthy'", "an3 <= 1", "status = 'damaged' OR an3 <= 1"],
    ids=["one status", "one margin", "separable"],
)
def test_calibration_is_undefined_without_overlapping_margins(rows, condition):
    calibration = calibrate(rows.filter(condition), make_stump_model())
    assert (
        calibration == Calibration(calibration.row_count) and calibration.row_count > 0
    )
