"""Naive reference implementations for verifying the library's results."""

import json
from collections.abc import Sequence
from statistics import fmean

from gearhum.learning.model import Tree, TreeEnsemble


def parse_json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def find_leaf_index(
    tree: Tree, scales: Sequence[float], features: Sequence[float]
) -> int:
    node_index = 0
    while not (node := tree.nodes[node_index]).is_leaf:
        goes_left = features[node.feature] / scales[node.feature] <= node.threshold
        node_index = node.left_node if goes_left else node.right_node
    return node_index


def compute_margin(model: TreeEnsemble, features: Sequence[float]) -> float:
    weighted_outputs = (
        tree.weight
        * tree.nodes[find_leaf_index(tree, model.scales, features)].leaf_value
        for tree in model.trees
    )
    return round(sum(weighted_outputs), 9)


def predict_label(model: TreeEnsemble, features: Sequence[float]) -> str:
    return model.label_names[compute_margin(model, features) > 0]


def compute_auroc(scores_and_labels: Sequence[tuple[float, bool]]) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    positives = [score for score, is_positive in scores_and_labels if is_positive]
    negatives = [score for score, is_positive in scores_and_labels if not is_positive]
    return fmean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )


def is_near_quantile(value: float, values: Sequence[float], fraction: float) -> bool:
    """Return whether ``value`` is within 0.1% rank error, plus one rank, of the given quantile."""
    ranks = [
        rank for rank, candidate in enumerate(sorted(values), 1) if candidate == value
    ]
    size = len(values)
    return any(abs(rank - fraction * size) <= 0.001 * size + 1 for rank in ranks)
