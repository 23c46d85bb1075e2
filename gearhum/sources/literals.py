"""Small DataFrames built from local Python values, such as one run's metrics."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null.

    Converting via Arrow yields a relation of known size that can be read without a Python worker.
    """
    schema = as_struct(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame, which the optimizer prunes from any plan that uses it."""
    return create_dataframe(spark, [], schema)
