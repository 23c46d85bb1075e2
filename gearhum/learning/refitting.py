"""Leaf refitting and calibration, which adapt a model to new data without training new trees."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearhum.functions.numbers import double_sql, softplus
from gearhum.learning.evaluation import count_classes_by_margin
from gearhum.learning.features import usable_rows
from gearhum.learning.model import Tree, TreeEnsemble
from gearhum.learning.scoring import leaf_indices
from gearhum.sources.literals import create_dataframe
from gearhum.storage.scratch import checkpointed

LEAF_SCHEMA = "tree_no int, node_no int, row_count bigint, leaf_value double"
CALIBRATION_SCHEMA = "row_count bigint, slope double, intercept double, log_loss double"


class RefitResult(NamedTuple):
    """The refitted model and one row per leaf with its new value and row count."""

    model: TreeEnsemble
    leaves: DataFrame


class Calibration(NamedTuple):
    """Calibration parameters, where ``P(label 1) = sigmoid(slope * margin + intercept)``."""

    row_count: int
    slope: float | None = None
    intercept: float | None = None
    log_loss: float | None = None


def refit_leaves(df: DataFrame, model: TreeEnsemble) -> RefitResult:
    """Rerun boosting with the splits fixed, setting each leaf to its rows' mean pseudo-residual.

    Rows with the same status and leaf indices have identical residuals, so the table is scanned
    once and each tree needs only one pass over the grouped counts.
    """
    sign = (
        F.when(F.col("status") == model.label_names[1], 1).otherwise(-1).alias("sign")
    )
    leaf_indices_df = usable_rows(df).select(sign, leaf_indices(model).alias("leaves"))
    leaf_cols = (F.expr(f"leaves[{i}] AS leaf_{i}") for i in range(len(model.trees)))
    counts_df = checkpointed(leaf_indices_df.groupBy("sign", *leaf_cols).count())

    trees, leaf_records = [], []
    for tree_no, tree in enumerate(model.trees):
        leaf_sums_df = counts_df.groupBy(f"leaf_{tree_no}").agg(
            F.sum("count"), F.sum(_pseudo_residual(trees) * F.col("count"))
        )
        leaf_stats = {
            leaf: (count, total / count)
            for leaf, count, total in leaf_sums_df.collect()
        }
        nodes = list(tree.nodes)
        for node_no, node in enumerate(tree.nodes):
            if node.is_leaf:
                count, value = leaf_stats.get(node_no, (0, node.leaf_value))
                nodes[node_no] = replace(node, leaf_value=value)
                leaf_key = {"tree_no": tree_no, "node_no": node_no}
                leaf_records.append(
                    {**leaf_key, "row_count": count, "leaf_value": value}
                )
        trees.append(Tree(tree.weight, tuple(nodes)))
    refitted_model = replace(model, trees=tuple(trees))
    return RefitResult(
        refitted_model, create_dataframe(df.sparkSession, leaf_records, LEAF_SCHEMA)
    )


def calibrate(df: DataFrame, model: TreeEnsemble) -> Calibration:
    """Fit an unregularized logistic regression of the true status on the margin.

    No optimal fit exists unless the two classes' margins overlap; without overlap, only
    ``row_count`` is set. The fit iterates over count-weighted distinct margins rather than rows.
    """
    counts_df = checkpointed(count_classes_by_margin(df, model))
    row_count, has_overlap = counts_df.selectExpr(
        "coalesce(sum(positives + negatives), 0)",
        """min(IF(positives > 0, margin, NULL)) < max(IF(negatives > 0, margin, NULL))
           AND min(IF(negatives > 0, margin, NULL)) < max(IF(positives > 0, margin, NULL))""",
    ).first()
    if not has_overlap:
        return Calibration(row_count)

    positive_rates_df = counts_df.selectExpr(
        "margin",
        "positives / (positives + negatives) AS label",
        "double(positives + negatives) AS weight",
    )
    train_df = VectorAssembler(inputCols=["margin"], outputCol="features").transform(
        positive_rates_df
    )
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", tol=1e-10, maxIter=100
    )
    regression_model = regression.fit(train_df)
    slope = float(regression_model.coefficients[0])
    intercept = regression_model.intercept
    log_odds = F.col("margin") * slope + intercept
    loss = F.col("positives") * softplus(-log_odds) + F.col("negatives") * softplus(
        log_odds
    )
    return Calibration(
        row_count, slope, intercept, counts_df.agg(F.sum(loss)).first()[0] / row_count
    )


def _pseudo_residual(previous_trees: list[Tree]) -> Column:
    """Return the next tree's target: initially the sign, then the negative log loss gradient."""
    if not previous_trees:
        return F.col("sign")
    margin_sql = " + ".join(
        f"{double_sql(tree.weight)} * "
        f"array({', '.join(double_sql(node.leaf_value or 0) for node in tree.nodes)})[leaf_{i}]"
        for i, tree in enumerate(previous_trees)
    )
    return F.expr(f"4 * sign / (1 + exp(2 * sign * ({margin_sql})))")
