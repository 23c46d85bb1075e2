"""Distribution statistics for the vibration features: pair plot aggregates and drift metrics."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhum.functions.clock import utc_date
from gearhum.functions.numbers import (
    all_finite,
    double_sql,
    finite_or_null,
    is_finite_sql,
)
from gearhum.operators.quantiles import describe_values
from gearhum.schemas import FEATURES
from gearhum.sources.literals import create_dataframe

BIN_COUNT = 20
FEATURE_PAIRS = tuple(combinations(FEATURES, 2))


class FeatureBins:
    """Equal-width bins over the range of each feature's finite values in ``rows``."""

    def __init__(self, rows: DataFrame, bin_count: int = BIN_COUNT):
        self.bin_count = bin_count
        min_max_df = _nullify_non_finite_features(rows).selectExpr(
            *(f"array(min({name}), max({name})) AS {name}" for name in FEATURES)
        )
        self.ranges = {
            name: (low, high)
            for name, (low, high) in min_max_df.first().asDict().items()
            if low is not None
        }

    def assign(self, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Replace each feature with its bin index, clamping out-of-range values to edge bins."""
        return rows.selectExpr(
            *keep, *(f"{self._bin_sql(name)} AS {name}" for name in FEATURES)
        )

    def count(self, rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return bin ``counts`` and their ``total`` per group and feature with binned values."""
        unpivoted_df = self.assign(rows, by).unpivot(
            list(by), list(FEATURES), "feature", "bin_no"
        )
        bin_counts_df = (
            unpivoted_df.filter("bin_no IS NOT NULL")
            .groupBy(*by, "feature", "bin_no")
            .count()
        )
        counts_sql = ", ".join(
            f"sum(IF(bin_no = {n}, count, 0))" for n in range(self.bin_count)
        )
        return bin_counts_df.groupBy(*by, "feature").agg(
            F.sum("count").alias("total"), F.expr(f"array({counts_sql}) AS counts")
        )

    def _bin_sql(self, name: str) -> str:
        if name not in self.ranges:
            return "int(NULL)"
        low, high = self.ranges[name]
        offset_sql = f"({name} - {double_sql(low)})"
        normalized_sql = (
            f"{offset_sql} / {double_sql(high - low)}"
            if high > low
            else f"sign{offset_sql}"
        )
        clamped_sql = f"least(greatest({normalized_sql} * {self.bin_count}, 0D), {self.bin_count - 1}D)"
        return f"IF({is_finite_sql(name)}, int(floor({clamped_sql})), NULL)"


def compute_histograms(rows: DataFrame, bin_count: int = BIN_COUNT) -> DataFrame:
    """Count the values per feature and bin, including empty bins."""
    bins = FeatureBins(rows, bin_count)
    ranges_df = create_dataframe(
        rows.sparkSession,
        (
            {"feature": name, "min_value": low, "max_value": high}
            for name, (low, high) in bins.ranges.items()
        ),
        "feature string, min_value double, max_value double",
    )
    counts_df = bins.count(rows).select(
        "feature", F.posexplode("counts").alias("bin_no", "value_count")
    )
    return counts_df.join(ranges_df, "feature").select(
        "feature", "bin_no", "min_value", "max_value", "value_count"
    )


def pair_bins(rows: DataFrame, bin_count: int = BIN_COUNT) -> DataFrame:
    """Compute a 2D histogram for each feature pair, omitting empty bins."""
    bin_pairs_df = _explode_feature_pairs(FeatureBins(rows, bin_count).assign(rows))
    grouped = bin_pairs_df.groupBy(
        "pair_no", F.col("x").alias("bin_x"), F.col("y").alias("bin_y")
    )
    return _with_pair_names(grouped.agg(F.count("*").alias("row_count")), "inner")


def compute_correlations(rows: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each feature pair over rows where both are finite."""
    # Rounding error can give a constant column a tiny variance, so detect constants by min and max.
    correlation_sql = """IF(min(x) < max(x) AND min(y) < max(y),
        greatest(-1D, least(1D, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))),
        NULL)"""
    grouped = _explode_feature_pairs(_nullify_non_finite_features(rows)).groupBy(
        "pair_no"
    )
    correlations_df = grouped.agg(
        F.count("*").alias("row_count"), F.expr(correlation_sql).alias("correlation")
    )
    return _with_pair_names(correlations_df, "left").fillna(0, ["row_count"])


def describe_by_status(rows: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation and exact quartiles per status and feature."""
    unpivoted_df = rows.unpivot(["status"], list(FEATURES), "feature", "value")
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    finite_df = unpivoted_df.filter(all_finite(["value"]))
    return describe_values(finite_df, ["status", "feature"], quartiles).drop(
        "min_value", "max_value"
    )


def compute_daily_drift(
    readings: DataFrame, baseline: DataFrame, bin_count: int = BIN_COUNT
) -> DataFrame:
    """Compute the population stability index against the baseline per arrival date and feature.

    Add-one smoothing is applied to the bin counts so that an empty bin can't make the PSI infinite.
    """
    bins = FeatureBins(baseline, bin_count)
    proportions_sql = f"transform(counts, n -> (n + 1) / (total + {bin_count}))"
    expected_df = bins.count(baseline).selectExpr(
        "feature", f"{proportions_sql} AS expected"
    )
    dated_df = readings.withColumn("arrival_date", utc_date("arrived_at"))
    psi_terms_sql = f"zip_with({proportions_sql}, expected, (live, base) -> (live - base) * ln(live / base))"
    # Broadcast the baseline distribution, which has only one row per feature.
    joined_df = bins.count(dated_df, ["arrival_date"]).join(
        F.broadcast(expected_df), "feature"
    )
    return joined_df.selectExpr(
        "arrival_date",
        "feature",
        "total AS value_count",
        f"aggregate({psi_terms_sql}, 0D, (psi, term) -> psi + term) AS psi",
    )


def _nullify_non_finite_features(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: finite_or_null(name) for name in FEATURES})


def _explode_feature_pairs(rows: DataFrame) -> DataFrame:
    """Explode each row into its 28 feature pairs, dropping pairs that contain a null."""
    pairs_sql = ", ".join(
        f"{pair_no}, {x}, {y}" for pair_no, (x, y) in enumerate(FEATURE_PAIRS)
    )
    stacked_df = rows.selectExpr(
        f"stack({len(FEATURE_PAIRS)}, {pairs_sql}) AS (pair_no, x, y)"
    )
    return stacked_df.filter("x IS NOT NULL AND y IS NOT NULL")


def _with_pair_names(pair_stats: DataFrame, how: str) -> DataFrame:
    pair_names_df = create_dataframe(
        pair_stats.sparkSession,
        (
            {"pair_no": pair_no, "feature_x": x, "feature_y": y}
            for pair_no, (x, y) in enumerate(FEATURE_PAIRS)
        ),
        "pair_no int, feature_x string, feature_y string",
    )
    return pair_names_df.join(pair_stats, "pair_no", how).drop("pair_no")
