"""Incrementally load incoming files into a table, each exactly once.

The stream carries file paths, and its checkpoint tracks which files have been loaded. Each batch
reads its files with their actual schemas, so no columns are silently dropped.
"""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import FractionalType, StructField, StructType

from gearhum.functions.names import quoted
from gearhum.learning.forecasts import evaluate_per_file
from gearhum.learning.model import TreeEnsemble
from gearhum.schemas import LABELLED_COLUMNS, READING_KEY, STATUS_SCHEMA
from gearhum.session import run_concurrently, run_steps_concurrently
from gearhum.sources.literals import as_struct, create_dataframe
from gearhum.sources.parquet_files import (
    FileGroup,
    StoredSchema,
    conform_to_schema,
    match_compatible_columns,
    open_files,
    source_file,
)
from gearhum.sources.streams import stream_file_paths
from gearhum.storage.paths import SharedPath, escape_glob
from gearhum.storage.versioned import StreamBatch, VersionedTable
from gearhum.streaming.control import start_foreach_batch

LABELLED_INTERVAL = "10 seconds"
FILES_PER_BATCH = 1000
REJECTED_FILE_SCHEMA = "path string, reason string, batch_no bigint"
LOAD_LOG_SCHEMA = "source_file string, row_count bigint, batch_no bigint"
CHECK_SCHEMA = (
    "source_file string, row_count bigint, usable_rows bigint, accuracy double"
)

_NOT_PARQUET = "not a Parquet file"
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

logger = logging.getLogger(__name__)


class StatusLoader:
    """Loads status files from ``input_dir`` and records invalid files in ``refused``.

    A file is valid if it has exactly the declared columns, with types that cast losslessly. A
    ``source_file`` column, which archives add for lineage, is ignored.
    """

    def __init__(self, input_dir: SharedPath, table: VersionedTable):
        self.table = table
        self.refused = table.side_table("refused")
        self._inbox = input_dir
        self._schema = as_struct(STATUS_SCHEMA)

    def start(
        self, files_per_batch: int = FILES_PER_BATCH, follow: bool = False
    ) -> StreamingQuery:
        self.table.create_if_missing(self._schema)
        self.refused.create_if_missing(REJECTED_FILE_SCHEMA)
        files_df = stream_file_paths(self._inbox, files_per_batch)
        return start_foreach_batch(
            files_df, "status_files", [self.table, self.refused], self._load, follow
        )

    def _load(self, files_df: DataFrame, batch: StreamBatch) -> None:
        spark = self.table.spark
        paths = _collect_distinct_paths(files_df)
        # Open each file separately, because schema merging would hide missing columns.
        opened_files = run_concurrently(
            spark, lambda path: next(open_files(spark, [path])), paths
        )
        paths_by_schema = defaultdict(list)
        rejection_reasons = {}
        for file in opened_files:
            if reason := self._misfit(file):
                rejection_reasons[file.paths[0]] = reason
            else:
                paths_by_schema[file.rows.schema].append(escape_glob(file.paths[0]))
        _record_rejected_files(self.refused, rejection_reasons, batch)
        conformed_dfs = [
            spark.read.schema(file_schema)
            .parquet(*paths)
            .select(*conform_to_schema(file_schema, self._schema))
            for file_schema, paths in paths_by_schema.items()
        ]
        _append_all(self.table, conformed_dfs, batch)

    def _misfit(self, file: FileGroup) -> str | None:
        if file.rows is None:
            return _NOT_PARQUET
        file_schema = file.rows.drop("source_file").schema
        if (
            len(file_schema)
            == len(match_compatible_columns(file_schema, self._schema))
            == len(self._schema)
        ):
            return None
        return f"expected {self._schema.simpleString()} but found {file_schema.simpleString()}"


class LabelledLoader:
    """Loads ``columns`` from the labelled files in ``input_dir``, inferring the schema only once.

    Values in unknown columns or with incompatible types go to the ``rescued`` side table.
    ``load_log`` records which batch loaded each file. If a ``model`` is given, ``checks`` records
    its accuracy per file, which shows when it needs retraining.
    """

    def __init__(
        self,
        input_dir: SharedPath,
        table: VersionedTable,
        columns: Sequence[str] = LABELLED_COLUMNS,
        model: TreeEnsemble | None = None,
    ):
        self.table = table
        self.rescued = table.side_table("rescued")
        self.refused = table.side_table("refused")
        self.load_log = table.side_table("load_log")
        self.checks = table.side_table("checks")
        self.stored_schema = StoredSchema(table.folder / "file_schema.json")
        self._inbox = input_dir
        self._columns = columns
        self._model = model

    def start(
        self,
        files_per_batch: int = FILES_PER_BATCH,
        follow: bool = False,
        interval: str = LABELLED_INTERVAL,
    ) -> StreamingQuery:
        stored_schema = self.stored_schema.load_or_infer(self._inbox)
        lineage_ddl = (
            f"source_file string, {_select_fields(stored_schema, READING_KEY).toDDL()}"
        )
        table_schemas = {
            self.table: _select_fields(stored_schema, self._columns),
            self.rescued: f"{lineage_ddl}, rescued_columns string, rescued string",
            self.refused: REJECTED_FILE_SCHEMA,
            self.load_log: LOAD_LOG_SCHEMA,
            self.checks: CHECK_SCHEMA,
        }
        for table, schema in table_schemas.items():
            table.create_if_missing(schema)

        def load_batch(files_df: DataFrame, batch: StreamBatch) -> None:
            self._load(_collect_distinct_paths(files_df), stored_schema, batch)

        files_df = stream_file_paths(self._inbox, files_per_batch)
        return start_foreach_batch(
            files_df,
            "labelled_files",
            list(table_schemas),
            load_batch,
            follow,
            interval,
        )

    def _load(
        self, paths: Sequence[str], stored_schema: StructType, batch: StreamBatch
    ) -> None:
        spark = self.table.spark
        groups = list(open_files(spark, paths))
        rejection_reasons = {
            group.paths[0]: _NOT_PARQUET for group in groups if group.rows is None
        }
        _record_rejected_files(self.refused, rejection_reasons, batch)

        readable_groups = [group for group in groups if group.rows is not None]
        source_dfs = [group.rows for group in readable_groups]
        target_schema = _select_fields(stored_schema, self._columns)
        conformed_dfs = [
            df.select(*conform_to_schema(df.schema, target_schema)) for df in source_dfs
        ]
        rescued_dfs = [
            _extract_rescued_data(df, stored_schema)
            for df in source_dfs
            if _rescue_conditions(df, stored_schema)
        ]
        evaluation_dfs = (
            df.select(
                source_file().alias("source_file"),
                *conform_to_schema(df.schema, target_schema),
            )
            for df in source_dfs
        )
        metrics_dfs = (
            [evaluate_per_file(df, self._model) for df in evaluation_dfs]
            if self._model
            else []
        )
        run_steps_concurrently(
            spark,
            lambda: _append_all(self.checks, metrics_dfs, batch),
            lambda: _append_all(self.table, conformed_dfs, batch),
            lambda: _append_all(self.rescued, rescued_dfs, batch),
            lambda: _record_loads(self.load_log, readable_groups, batch),
        )


def _collect_distinct_paths(files_df: DataFrame) -> list[str]:
    """Deduplicate a batch's paths. Spark repeats some if a file name contains a glob character."""
    return sorted({path for (path,) in files_df.collect()})


def _select_fields(schema: StructType, names: Sequence[str]) -> StructType:
    if missing := [name for name in names if name not in schema.names]:
        raise LookupError(f"the stored schema lacks the columns {', '.join(missing)}")
    return StructType([schema[name] for name in names])


def _append_all(
    table: VersionedTable, dfs: Sequence[DataFrame], batch: StreamBatch
) -> None:
    if dfs:
        table.append(reduce(DataFrame.union, dfs), batch, add_columns=True)


def _record_rejected_files(
    table: VersionedTable, reasons: Mapping[str, str], batch: StreamBatch
) -> None:
    entries = []
    for path, reason in reasons.items():
        logger.warning("refused %s: %s", path, reason)
        entries.append({"path": path, "reason": reason, "batch_no": batch.batch_no})
    if entries:
        table.append(
            create_dataframe(table.spark, entries, REJECTED_FILE_SCHEMA), batch
        )


def _record_loads(
    table: VersionedTable, groups: Sequence[FileGroup], batch: StreamBatch
) -> None:
    """Record the row count of each file in the batch, including empty files."""
    row_counts = {
        path.rpartition("/")[2]: 0 for group in groups for path in group.paths
    }
    for group in groups:
        counts_df = group.rows.groupBy("_metadata.file_name").count()
        row_counts.update(counts_df.select(source_file("file_name"), "count").collect())
    entries = (
        {"source_file": name, "row_count": count, "batch_no": batch.batch_no}
        for name, count in row_counts.items()
    )
    table.append(create_dataframe(table.spark, entries, LOAD_LOG_SCHEMA), batch)


def _rescue_conditions(df: DataFrame, stored_schema: StructType) -> dict[str, str]:
    """Map each column that may hold rescued data to a SQL predicate that is true when it does.

    This covers unmatched columns, and alternate spellings when an earlier one is also non-null.
    """
    conditions = {name: f"{quoted(name)} IS NOT NULL" for name in sorted(df.columns)}
    for primary, *alternates in match_compatible_columns(
        df.schema, stored_schema
    ).values():
        has_earlier_value = conditions.pop(primary)
        for name in alternates:
            is_not_null = conditions[name]
            conditions[name] = f"({is_not_null} AND ({has_earlier_value}))"
            has_earlier_value += f" OR {is_not_null}"
    return conditions


def _extract_rescued_data(df: DataFrame, stored_schema: StructType) -> DataFrame:
    """Return the rescued column names and JSON values for rows that don't fit the stored schema."""
    conditions = _rescue_conditions(df, stored_schema)
    rescued_names, json_members = [], []
    for name, condition in conditions.items():
        rescued_names.append(F.when(F.expr(condition), name))
        json_members.append(F.when(F.expr(condition), _json_member(df.schema[name])))
    return df.filter(" OR ".join(conditions.values())).select(
        source_file().alias("source_file"),
        *conform_to_schema(df.schema, _select_fields(stored_schema, READING_KEY)),
        F.concat_ws(",", *rescued_names).alias("rescued_columns"),
        F.concat(F.lit("{"), F.concat_ws(",", *json_members), F.lit("}")).alias(
            "rescued"
        ),
    )


def _json_member(field: StructField) -> Column:
    """Serialize a column as ``"name":value``. NaN is unquoted to match the sensor payloads."""
    json_text = F.to_json(F.struct(quoted(field.name)), _JSON_OPTIONS)
    if isinstance(field.dataType, FractionalType):
        json_text = F.regexp_replace(json_text, r'"(NaN|-?Infinity)"\}\z', "$1}")
    return F.regexp_replace(json_text, r"^\{|\}\z", "")
