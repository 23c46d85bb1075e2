"""Per-column table statistics, either exact or approximated in a single pass."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    NumericType,
    StringType,
    TimestampType,
)

from gearhum.functions.names import quoted
from gearhum.functions.numbers import finite_or_null
from gearhum.operators.ordering import running
from gearhum.operators.quantiles import interpolate_quantile
from gearhum.operators.sketches import sketch_values
from gearhum.sources.literals import create_dataframe, empty_dataframe
from gearhum.storage.scratch import materialized

PROFILE_SCHEMA = (
    "column_name string, row_count bigint, missing_count bigint, distinct_count bigint, "
    "zero_count bigint, min_value double, max_value double, mean_value double, "
    "stddev_value double, median_value double, first_ts timestamp, last_ts timestamp, "
    "top_value string, top_count bigint"
)


def profile_table(df: DataFrame) -> DataFrame:
    """Compute exact statistics for every column. Null, NaN and infinite values count as missing.

    Statistics that don't apply to a column's type are null. Each column is scanned once, and all
    its statistics are derived from its value counts.
    """
    columns_by_type = defaultdict(list)
    for field in df.schema:
        columns_by_type[field.dataType].append(field.name)
    counts_by_type = {
        dtype: _count_values(df, columns, dtype)
        for dtype, columns in columns_by_type.items()
    }
    numeric_types = [
        dtype for dtype in counts_by_type if isinstance(dtype, NumericType)
    ]
    if numeric_types:
        as_double = F.col("value").cast("double")
        numeric_counts = (
            counts_by_type.pop(dtype).withColumn("value", as_double)
            for dtype in numeric_types
        )
        counts_by_type[DoubleType()] = _with_value_ranks(
            materialized(reduce(DataFrame.union, numeric_counts))
        )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (_aggregate_stats(counts, dtype) for dtype, counts in counts_by_type.items()),
        empty_dataframe(df.sparkSession, PROFILE_SCHEMA),
    )


def sketch_numeric_columns(df: DataFrame) -> DataFrame:
    """Compute the min, max, and approximate distinct count and quantiles of each numeric column.

    Non-finite values are ignored. Requires a single scan and shuffles only fixed-size sketches.
    """
    # Placeholder rows keep every column in the output when the input is empty.
    placeholders = create_dataframe(
        df.sparkSession,
        ({"column_name": name} for name in _numeric_columns(df)),
        "column_name string, value double",
    )
    unpivoted = _unpivot_numeric_columns(df).union(placeholders)
    return sketch_values(unpivoted, ["column_name"], (0.01, 0.5, 0.99)).selectExpr(
        "* EXCEPT (mean_value, stddev_value, quantiles)",
        "quantiles[0] AS p01",
        "quantiles[1] AS p50",
        "quantiles[2] AS p99",
    )


def _unpivot_numeric_columns(df: DataFrame) -> DataFrame:
    """Unpivot numeric columns to ``column_name`` and ``value``, nulling out non-finite values."""
    finite_columns = (
        finite_or_null(quoted(name)).cast("double").alias(name)
        for name in _numeric_columns(df)
    )
    return df.select(*finite_columns).unpivot([], None, "column_name", "value")


def _numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def _count_values(df: DataFrame, columns: Sequence[str], dtype: DataType) -> DataFrame:
    """Count occurrences (``copies``) of each ``value`` per column, for columns of the same type."""
    unpivoted = df.unpivot([], list(map(quoted, columns)), "column_name", "value")
    if isinstance(dtype, NumericType):
        unpivoted = unpivoted.withColumn("value", finite_or_null("value"))
    counts = unpivoted.groupBy("column_name", "value").agg(F.count("*").alias("copies"))
    # Placeholder rows keep every column in the output when the input is empty.
    placeholders = create_dataframe(
        df.sparkSession,
        ({"column_name": name, "copies": 0} for name in columns),
        "column_name string, copies bigint",
    )
    return counts.unionByName(placeholders, allowMissingColumns=True)


def _with_value_ranks(counts: DataFrame) -> DataFrame:
    """Add each value's cumulative count, along with its column's non-null count and mean."""
    non_null_count = F.expr("IF(value IS NULL, 0, copies)")
    column_stats = counts.groupBy("column_name").agg(
        F.sum(non_null_count).alias("value_count"),
        F.try_divide(F.expr("sum(value * copies)"), F.sum(non_null_count)).alias(
            "mean"
        ),
    )
    ranked = running(
        counts, ["value"], ["column_name"], sums={"values_so_far": non_null_count}
    )
    return ranked.join(F.broadcast(column_stats), "column_name")


def _aggregate_stats(counts: DataFrame, dtype: DataType) -> DataFrame:
    return counts.groupBy("column_name").agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("sum(IF(value IS NULL, copies, 0)) AS missing_count"),
        F.expr("count(value) AS distinct_count"),
        *_stats_for_type(dtype),
    )


def _stats_for_type(dtype: DataType) -> list[Column]:
    if isinstance(dtype, NumericType):
        sum_of_squares = "sum(pow(value - mean, 2) * copies)"
        return [
            F.expr("sum(IF(value = 0, copies, 0)) AS zero_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.max("mean").alias("mean_value"),
            F.expr(
                f"sqrt(try_divide({sum_of_squares}, max(value_count) - 1)) AS stddev_value"
            ),
            interpolate_quantile(0.5).alias("median_value"),
        ]
    if isinstance(dtype, TimestampType):
        return [F.min("value").alias("first_ts"), F.max("value").alias("last_ts")]
    if isinstance(dtype, StringType):
        non_null_filter = "FILTER (WHERE value IS NOT NULL)"
        return [
            F.expr(
                f"min_by(value, struct(-copies, value)) {non_null_filter} AS top_value"
            ),
            F.expr(f"coalesce(max(copies) {non_null_filter}, 0) AS top_count"),
        ]
    return []
