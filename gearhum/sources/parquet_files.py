"""Readers and schema inference for incoming Parquet files with unknown schemas."""

import json
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    NullType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from gearhum.functions.clock import as_utc_sql
from gearhum.functions.names import quoted
from gearhum.functions.payload import to_column_name
from gearhum.storage.paths import SharedPath, escape_glob

SCHEMA_SAMPLE_FILES = 10

# Each type can be losslessly upcast to any later type in its chain.
_TYPE_WIDENING_CHAINS = (
    ("tinyint", "smallint", "int", "bigint"),
    ("tinyint", "smallint", "int", "double"),
    ("float", "double"),
    ("timestamp_ntz", "timestamp"),
)
# Errors caused by the file contents. Any other error may be transient and must fail the batch.
_FILE_ERROR_MARKERS = ("CANNOT_MERGE_SCHEMAS", "is not a Parquet file")


class FileGroup(NamedTuple):
    """Files that can be read in one scan; ``rows`` is None for a non-Parquet file."""

    paths: Sequence[str]
    rows: DataFrame | None


def open_files(spark: SparkSession, paths: Sequence[str]) -> Iterator[FileGroup]:
    """Read files with schema merging, yielding groups with compatible schemas.

    Normally there is a single group, whose footers are read on the executors. Otherwise the list
    is bisected recursively until the incompatible files are separated.
    """
    if not paths:
        return
    try:
        df = spark.read.option("mergeSchema", True).parquet(*map(escape_glob, paths))
    except (Py4JJavaError, PySparkException) as error:
        if not any(marker in str(error) for marker in _FILE_ERROR_MARKERS):
            raise
        df = None
    if df is not None or len(paths) == 1:
        yield FileGroup(paths, df)
    else:
        yield from open_files(spark, paths[: len(paths) // 2])
        yield from open_files(spark, paths[len(paths) // 2 :])


def source_file(encoded_name: str = "_metadata.file_name") -> Column:
    """Return the decoded name of each row's source file, which Spark reports URL-encoded."""
    return F.expr(f"url_decode(replace({encoded_name}, '+', '%2B'))")


def match_compatible_columns(
    source: StructType, target: StructType
) -> dict[str, list[str]]:
    """Map target columns to their type-compatible source columns, exact name match first.

    Unmatched target columns are omitted. Files may use the sensors' field names as aliases, such
    as ID for turbine_id, and the names may differ between files in the same scan.
    """
    target_types = {field.name: field.dataType for field in target}
    column_mapping = {}
    for field in sorted(
        source, key=lambda field: (field.name not in target_types, field.name)
    ):
        if (name := to_column_name(field.name)) in target_types and _can_upcast(
            field.dataType, target_types[name]
        ):
            column_mapping.setdefault(name, []).append(field.name)
    return column_mapping


def conform_to_schema(source: StructType, target: StructType) -> list[Column]:
    """Build a projection that casts the source schema to the target; unmatched columns are null."""
    column_mapping = match_compatible_columns(source, target)

    def source_sql(name: str, dtype: DataType) -> str:
        needs_timezone = (source[name].dataType, dtype) == (
            TimestampNTZType(),
            TimestampType(),
        )
        return as_utc_sql(quoted(name)) if needs_timezone else quoted(name)

    def coalesce_sql(field: StructField) -> str:
        exprs = [
            source_sql(name, field.dataType)
            for name in column_mapping.get(field.name, ())
        ]
        return f"coalesce({', '.join(exprs)})" if exprs else "NULL"

    return [
        F.expr(
            f"CAST({coalesce_sql(field)} AS {field.dataType.simpleString()}) {quoted(field.name)}"
        )
        for field in target
    ]


class StoredSchema:
    """The read schema for a directory, persisted to ``path`` once and then reused."""

    def __init__(self, path: SharedPath):
        self._path = path

    def load(self) -> StructType | None:
        if not self._path.exists():
            return None
        return StructType.fromJson(json.loads(self._path.read_text()))

    def settle(self, schema: StructType) -> StructType:
        """Persist the schema if none exists yet, and return the stored schema."""
        self._path.create(schema.json())
        return self.load()

    def load_or_infer(
        self, landing_dir: SharedPath, sample_files: int = SCHEMA_SAMPLE_FILES
    ) -> StructType:
        """Load the stored schema, or infer it from the first files in path order and persist it."""
        return self.load() or self.settle(_infer_schema(landing_dir, sample_files))


def _infer_schema(landing_dir: SharedPath, sample_files: int) -> StructType:
    paths_df = (
        landing_dir.spark.read.format("binaryFile")
        .load(escape_glob(str(landing_dir)))
        .select("path")
    )
    sample_paths = [path for (path,) in paths_df.orderBy("path").take(sample_files)]
    column_types: dict[str, DataType] = {}
    for group in open_files(landing_dir.spark, sample_paths):
        for field in group.rows.schema if group.rows is not None else ():
            name = to_column_name(field.name)
            dtype = (
                TimestampType()
                if field.dataType == TimestampNTZType()
                else field.dataType
            )
            if name not in column_types or _can_upcast(column_types[name], dtype):
                column_types[name] = dtype
    if not column_types:
        raise LookupError(
            f"there is no Parquet file in {landing_dir} to infer a schema from"
        )
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )


def _can_upcast(source_type: DataType, target_type: DataType) -> bool:
    source = source_type.simpleString()
    target = target_type.simpleString()
    return (
        source == target
        or isinstance(source_type, NullType)
        or any(
            source in chain and target in chain[chain.index(source) :]
            for chain in _TYPE_WIDENING_CHAINS
        )
    )
