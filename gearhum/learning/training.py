"""Gradient-boosted tree training and depth tuning with Spark ML."""

import math
import re
from collections.abc import Sequence
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhum.learning.features import FeatureScaler, feature_stddevs
from gearhum.learning.model import Node, Tree, TreeEnsemble
from gearhum.operators.sampling import (
    DRAW,
    FOLD_COUNT,
    SEED,
    fold_no,
    take_lowest_draws,
    with_draw,
)
from gearhum.schemas import DAMAGED, FEATURES, HEALTHY
from gearhum.session import run_concurrently
from gearhum.storage.scratch import checkpointed

TREE_COUNT = 5
DEFAULT_DEPTH = 5
CANDIDATE_DEPTHS = (3, 4, 5, 10, 15, 25, 30)
# An unconstrained deep tree grows with its training set, so the depth search trains on a random
# sample of at most this many rows. All other steps use the full dataset.
MAX_FIT_ROWS = 10_000

_PARTITION_ROWS = 25_000
_QUEUED_TASKS_PER_CORE = 16

_NODE_LINE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class TooFewRowsError(ValueError):
    """Raised when there are too few usable rows for training."""


class DepthScore(NamedTuple):
    """Weighted F1 on each held-out fold for one tree depth."""

    max_depth: int
    fold_f1: tuple[float, ...]

    @property
    def mean_f1(self) -> float:
        return fmean(self.fold_f1)


def select_best_depth(scores: Sequence[DepthScore]) -> int:
    """Return the depth with the highest mean F1. Ties go to the smallest depth."""
    return max(scores, key=lambda score: (score.mean_f1, -score.max_depth)).max_depth


def build_classifier(max_depth: int, tree_count: int = TREE_COUNT) -> GBTClassifier:
    return GBTClassifier(maxDepth=max_depth, maxIter=tree_count, seed=SEED)


class TrainingSet:
    """Scaled and labelled training data, checkpointed to shared storage for reuse across fits.

    Label 0 is the majority class. Counts, labels and scaling factors are computed from all rows.
    Training also uses all rows, or the ``max_fit_rows`` with the lowest random draw. The draw
    determines partitioning and row order, so the same input gives the same model on any cluster.
    """

    def __init__(self, rows: DataFrame, max_fit_rows: int | None = None):
        is_damaged = F.col("status") == DAMAGED
        summary = rows.agg(
            F.count("*"), F.count_if(is_damaged), feature_stddevs()
        ).first()
        self.row_count, self.damaged_count, stddevs = summary
        if not self.row_count:
            raise TooFewRowsError("there are no usable rows to learn from")
        is_healthy_majority = 2 * self.damaged_count < self.row_count
        self.label_names = (
            (HEALTHY, DAMAGED) if is_healthy_majority else (DAMAGED, HEALTHY)
        )
        self.scaler = FeatureScaler(tuple(stddev or 1.0 for stddev in stddevs))

        rows_with_draw = (
            rows
            if DRAW in rows.columns
            else with_draw(rows.select(*FEATURES, "status"))
        )
        self._drawn = rows_with_draw.select(*FEATURES, "status", DRAW)
        self.fit_count = min(self.row_count, max_fit_rows or self.row_count)
        # Checkpoint to truncate the lineage, which would ship with every task at every tree level.
        self.examples = checkpointed(self._examples_of(self._drawn, self.row_count))

    def fit(
        self, max_depth: int = DEFAULT_DEPTH, tree_count: int = TREE_COUNT
    ) -> TreeEnsemble:
        """Fit a tree ensemble on all training examples."""
        model = build_classifier(max_depth, tree_count).fit(self.examples)
        weighted_trees = zip(model.treeWeights, model.trees, strict=True)
        trees = tuple(
            Tree(weight, _parse_tree_nodes(tree)) for weight, tree in weighted_trees
        )
        return TreeEnsemble(self.label_names, self.scaler.divisors, trees)

    def choose_depth(self, depths: Sequence[int] = CANDIDATE_DEPTHS) -> int:
        """Return the best depth by cross-validation, or the smallest if there is only one row."""
        if len(depths) == 1 or self.row_count < FOLD_COUNT:
            return min(depths)
        return select_best_depth(self.cross_validate(depths))

    def cross_validate(
        self, depths: Sequence[int] = CANDIDATE_DEPTHS
    ) -> list[DepthScore]:
        """Score each depth on every held-out fold, using models trained on the remaining rows.

        ``max_fit_rows`` limits only the training rows; validation folds are scored in full.

        Spark's ``CrossValidator`` runs folds sequentially and reports only their mean. Here fits
        run with just enough parallelism to keep the cores busy, since each fit caches its rows.
        """
        if self.row_count < FOLD_COUNT:
            raise TooFewRowsError("a single row can't be cross-validated")
        spark = self.examples.sparkSession
        folds = range(FOLD_COUNT)
        all_rows, train_sets = self._folds()

        def fit_trial(trial: tuple[int, int]) -> GBTClassificationModel:
            max_depth, fold = trial
            return build_classifier(max_depth).fit(train_sets[fold])

        # Schedule the deepest trees first because they take longest to train.
        trials = list(product(sorted(depths, reverse=True), folds))
        task_slots = _QUEUED_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        parallelism = max(
            FOLD_COUNT, task_slots // math.ceil(self.fit_count / _PARTITION_ROWS)
        )
        models = dict(
            zip(
                trials,
                run_concurrently(spark, fit_trial, trials, parallelism),
                strict=True,
            )
        )

        def score_fold(fold: int) -> list[float]:
            fold_models = [models[depth, fold] for depth in depths]
            return _weighted_f1(all_rows.filter(f"fold_no = {fold}"), fold_models)

        scores_by_depth = zip(*run_concurrently(spark, score_fold, folds), strict=True)
        return [
            DepthScore(*score) for score in zip(depths, scores_by_depth, strict=True)
        ]

    def _folds(self) -> tuple[DataFrame, list[DataFrame]]:
        """Return all rows with their ``fold_no``, and the training set for each fold."""
        folds = range(FOLD_COUNT)
        if self.fit_count == self.row_count:
            return self.examples, [
                self.examples.filter(f"fold_no != {fold}") for fold in folds
            ]
        if self.row_count <= _PARTITION_ROWS:
            rows = checkpointed(_assign_folds(self._drawn, self.row_count))
        else:
            # With this many rows, random assignment balances the folds without a shuffle.
            rows = self._drawn.withColumn("fold_no", fold_no())
        fold_sizes = dict(rows.groupBy("fold_no").count().collect())

        def build_train_set(fold: int) -> DataFrame:
            train_count = self.row_count - fold_sizes.get(fold, 0)
            return checkpointed(
                self._examples_of(rows.filter(f"fold_no != {fold}"), train_count)
            )

        return self._assembled(rows), run_concurrently(
            rows.sparkSession, build_train_set, folds
        )

    def _examples_of(self, rows: DataFrame, row_count: int) -> DataFrame:
        if self.fit_count < row_count:
            rows = take_lowest_draws(rows, F.col(DRAW), self.fit_count, row_count)
        return self._assembled(_assign_folds(rows, min(row_count, self.fit_count)))

    def _assembled(self, rows: DataFrame) -> DataFrame:
        label = (F.col("status") == self.label_names[1]).cast("double").alias("label")
        scaled = self.scaler.transform(rows.select(*FEATURES, label, "fold_no"))
        assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
            scaled
        )
        return assembled.select("features", "label", "fold_no")


def _assign_folds(rows: DataFrame, row_count: int) -> DataFrame:
    """Order rows by their random draw and assign ``fold_no`` round-robin, so no fold is empty."""
    ordered = rows.repartition(
        math.ceil(row_count / _PARTITION_ROWS), DRAW
    ).sortWithinPartitions(DRAW)
    return ordered.withColumn("fold_no", F.monotonically_increasing_id() % FOLD_COUNT)


def _weighted_f1(
    rows: DataFrame, models: Sequence[GBTClassificationModel]
) -> list[float]:
    """Compute each model's support-weighted F1 from confusion counts, in a single scan."""
    prediction_cols = [f"forecast_{n}" for n in range(len(models))]
    for column, model in zip(prediction_cols, models, strict=True):
        params = {
            model.predictionCol: column,
            model.rawPredictionCol: "",
            model.probabilityCol: "",
        }
        rows = model.transform(rows, params)
    true_positives = (
        F.count_if(F.col(column) == F.col("label")).alias(column)
        for column in prediction_cols
    )
    label_stats = sorted(
        rows.groupBy("label")
        .agg(F.count("*").alias("support"), *true_positives)
        .collect()
    )
    total = sum(row.support for row in label_stats)

    def compute_f1(column: str) -> float:
        # With two labels, each error is a false negative for one and false positive for the other.
        errors = total - sum(row[column] for row in label_stats)
        return (
            sum(
                row.support * row[column] / (row[column] + errors / 2)
                for row in label_stats
            )
            / total
        )

    return [compute_f1(column) for column in prediction_cols]


def _parse_tree_nodes(tree: DecisionTreeRegressionModel) -> tuple[Node, ...]:
    """Parse a fitted tree from its debug string, which lists the nodes in preorder."""
    matches = iter(_NODE_LINE.findall(tree.toDebugString))
    nodes: list[Node] = []

    def parse_subtree() -> int:
        feature, threshold, leaf_value = next(matches)
        index = len(nodes)
        nodes.append(Node(leaf_value=float(leaf_value) if leaf_value else None))
        if feature:
            nodes[index] = Node(
                int(feature), float(threshold), parse_subtree(), parse_subtree()
            )
        return index

    parse_subtree()
    return tuple(nodes)
