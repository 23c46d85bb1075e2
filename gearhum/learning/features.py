"""Classifier preprocessing: row filtering, feature scaling and label indexing."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearhum.functions.numbers import all_finite, double_sql
from gearhum.operators.ordering import with_global_row_number
from gearhum.schemas import FEATURES, STATUSES
from gearhum.sources.literals import create_dataframe
from gearhum.storage.versioned import VersionedTable


def filter_finite_features(df: DataFrame) -> DataFrame:
    """Return the rows whose eight features are all finite."""
    return df.filter(all_finite(FEATURES))


def usable_rows(df: DataFrame) -> DataFrame:
    """Return rows valid for training or testing: finite features, labelled healthy or damaged."""
    return filter_finite_features(df).filter(F.col("status").isin(*STATUSES))


def feature_stddevs() -> Column:
    """Aggregate the features' sample standard deviations into an array, with 0 where undefined."""
    # Detect constant features by their range, since rounding can give them a tiny nonzero stddev.
    stddev_exprs = (
        f"IF(min({name}) < max({name}), stddev_samp({name}), 0D)" for name in FEATURES
    )
    return F.expr(f"array({', '.join(stddev_exprs)})")


@dataclass(frozen=True)
class FeatureScaler:
    """Divides each feature by its standard deviation, without subtracting the mean."""

    divisors: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame) -> "FeatureScaler":
        return cls(tuple(filter_finite_features(df).agg(feature_stddevs()).first()[0]))

    @classmethod
    def load(cls, table: VersionedTable) -> "FeatureScaler":
        return cls(tuple(table.read().first().divisors))

    def save(self, table: VersionedTable) -> None:
        row = {"divisors": self.divisors}
        table.overwrite(create_dataframe(table.spark, [row], "divisors array<double>"))

    def transform(self, df: DataFrame) -> DataFrame:
        """Scale the feature columns. Zero-variance features are uninformative and are set to 0."""
        return df.withColumns(
            {
                name: F.expr(f"{name} / {double_sql(divisor)}" if divisor else "0D")
                for name, divisor in zip(FEATURES, self.divisors, strict=True)
            }
        )


def index_labels(df: DataFrame) -> DataFrame:
    """Assign each distinct status a label index by descending frequency, starting at 0.0."""
    counts_df = (
        df.filter("status IS NOT NULL")
        .groupBy("status")
        .agg(F.count("*").alias("row_count"))
    )
    ranked_df = with_global_row_number(
        counts_df, [F.desc("row_count"), "status"], "position"
    )
    return ranked_df.selectExpr("status", "row_count", "double(position - 1) AS label")
