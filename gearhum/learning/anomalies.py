"""Vibration anomaly detection against a healthy baseline, requiring no damaged examples."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearhum.functions.numbers import all_finite, double_sql
from gearhum.learning.features import filter_finite_features
from gearhum.schemas import FEATURES, HEALTHY

# The 99.9th percentile of the chi-squared distribution with eight degrees of freedom.
ANOMALY_THRESHOLD = 26.12
# Treat features as linearly dependent if their correlation matrix has an eigenvalue below this.
_MIN_EIGENVALUE = 1e-12


@dataclass(frozen=True)
class HealthyBaseline:
    """Feature means and whitening matrix estimated from healthy readings."""

    means: np.ndarray
    whitening: np.ndarray

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> "HealthyBaseline | None":
        """Fit the baseline on healthy rows. Return None if the covariance is undefined or singular.

        Two scans with plain sums are faster than one with ``covar_samp`` for every pair, which
        needs too many aggregation buffers for code generation.
        """
        healthy_df = filter_finite_features(labelled_df).filter(
            F.col("status") == HEALTHY
        )
        all_features_vary, means = healthy_df.selectExpr(
            " AND ".join(f"min({name}) < max({name})" for name in FEATURES),
            f"array({', '.join(f'avg({name})' for name in FEATURES)})",
        ).first()
        if not all_features_vary:
            return None
        pairs = combinations_with_replacement(_centred_sql(means), 2)
        covariance_exprs = (f"sum({x} * {y}) / (count(*) - 1)" for x, y in pairs)
        upper_triangle = list(healthy_df.selectExpr(*covariance_exprs).first())
        if not np.isfinite(upper_triangle).all():
            return None

        covariance = np.zeros((len(FEATURES), len(FEATURES)))
        covariance[np.triu_indices_from(covariance)] = upper_triangle
        covariance += np.triu(covariance, 1).T
        # Use the correlation matrix so that the singularity check is independent of sensor units.
        stddevs = np.sqrt(covariance.diagonal())
        correlation = covariance / np.outer(stddevs, stddevs)
        if np.linalg.eigvalsh(correlation)[0] < _MIN_EIGENVALUE:
            return None
        return cls(
            np.array(means), np.linalg.inv(np.linalg.cholesky(correlation)) / stddevs
        )

    def squared_distance(self) -> Column:
        """Return each row's squared Mahalanobis distance, or null unless all features are finite."""
        centred = _centred_sql(self.means)
        components = (
            " + ".join(f"{double_sql(weights[j])} * {centred[j]}" for j in range(i + 1))
            for i, weights in enumerate(self.whitening)
        )
        sum_of_squares = " + ".join(f"pow({component}, 2)" for component in components)
        return F.when(all_finite(FEATURES), F.expr(sum_of_squares))


def flag_anomalies(
    readings: DataFrame,
    baseline: HealthyBaseline | None,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Add ``anomaly_score`` and ``is_anomaly`` columns. Both are null if ``baseline`` is None."""
    distance = (
        F.lit(None).cast("double") if baseline is None else baseline.squared_distance()
    )
    scored_df = readings.withColumn("anomaly_score", distance)
    return scored_df.withColumn("is_anomaly", F.col("anomaly_score") > threshold)


def _centred_sql(means: Iterable[float]) -> list[str]:
    return [
        f"({name} - {double_sql(mean)})"
        for name, mean in zip(FEATURES, means, strict=True)
    ]
