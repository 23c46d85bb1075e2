"""Plans for exploratory analysis of the labelled table and training data preparation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearhum.learning.anomalies import HealthyBaseline, flag_anomalies
from gearhum.learning.features import (
    FeatureScaler,
    index_labels,
    filter_finite_features,
)
from gearhum.operators import distributions, sampling
from gearhum.operators.profiling import profile_table
from gearhum.plans.common import read_labelled, read_readings
from gearhum.schemas import FEATURES, READING_KEY
from gearhum.workspace import Workspace


def profile_labelled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for every column of the labelled table."""
    return profile_table(read_labelled(spark, data_dir))


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 20 equal-width bins for each vibration feature."""
    return distributions.compute_histograms(read_labelled(spark, data_dir))


def feature_pair_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram per feature pair, for pair plots that scale to any row count."""
    return distributions.pair_bins(read_labelled(spark, data_dir))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the vibration features."""
    return distributions.compute_correlations(read_labelled(spark, data_dir))


def feature_stats_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and quartiles of each feature by status."""
    return distributions.describe_by_status(read_labelled(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily feature drift in live readings relative to the labelled table."""
    readings = read_readings(spark, data_dir, keep=["arrived_at"])
    return distributions.compute_daily_drift(readings, read_labelled(spark, data_dir))


def vibration_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for live readings, using healthy labelled readings as the baseline."""
    baseline = HealthyBaseline.fit(read_labelled(spark, data_dir))
    scored_df = flag_anomalies(
        read_readings(spark, data_dir, keep=["sequence_no"]), baseline
    )
    return scored_df.select("sequence_no", *READING_KEY, "anomaly_score", "is_anomaly")


def standard_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale features to unit variance, dropping non-finite rows, and save the scaler for reuse."""
    labelled_df = read_labelled(spark, data_dir)
    scaler = FeatureScaler.fit(labelled_df)
    scaler.save(Workspace.scratch(spark).table("feature_scales"))
    return scaler.transform(filter_finite_features(labelled_df)).select(
        *READING_KEY, "status", *FEATURES
    )


def index_status_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the status labels by frequency. More than two distinct labels indicates dirty data."""
    return index_labels(read_labelled(spark, data_dir))


def training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 1,000 labelled rows for quick experiments."""
    return sampling.repeatable_sample(read_labelled(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled rows to a 90/10 train/test split, with a fold number for training rows."""
    split_df = sampling.split_rows(read_labelled(spark, data_dir))
    fold = F.when(F.col("split_name") == "train", sampling.fold_no())
    return split_df.withColumn("fold_no", fold).drop(sampling.DRAW)
