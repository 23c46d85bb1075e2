"""What the plans share: their default parameters, and the way to their inputs."""

import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearhum.functions.payload import MEASURE_KEYS
from gearhum.learning.model import TreeEnsemble
from gearhum.learning.registry import ModelCatalog, NoModelError
from gearhum.learning.training import TooFewRowsError
from gearhum.operators.cleansing import parse_readings
from gearhum.operators.enrichment import label_readings
from gearhum.schemas import LABELLED_COLUMNS
from gearhum.sources.inputs import input_path, read_input
from gearhum.sources.literals import empty_dataframe
from gearhum.sources.records import read_records, stream_records
from gearhum.sources.spreading import repartition_for_parallelism
from gearhum.storage.paths import SharedPath
from gearhum.storage.versioned import VersionedTable
from gearhum.workspace import Workspace

# The turbine whose data is in doubt, and the one that an inspection found damaged.
SUSPECT_TURBINE = 500
DAMAGED_TURBINE = 300
# Where plans that change something in mid-stream do so, by time of arrival.
CUTOVER = datetime(2024, 3, 8, tzinfo=UTC)

_MIN_LABELLED_TASK_BYTES = 4 * 1024**2

type Plan = Callable[..., DataFrame]

logger = logging.getLogger(__name__)


def read_record_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(input_path(spark, data_dir, "stream_records"))


def read_record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_records(input_path(spark, data_dir, "stream_records"))


def create_empty_inbox(workspace: Workspace) -> SharedPath:
    """A folder in the workspace that records can be replayed into."""
    inbox = workspace.folder / "inbox"
    inbox.make_folder()
    return inbox


def split_records_at_cutover(
    spark: SparkSession, data_dir: str, cutover: datetime
) -> tuple[DataFrame, DataFrame]:
    """The records that arrived before the cutover, and the others."""
    records = read_record_batch(spark, data_dir)
    is_early = F.col("arrived_at") < cutover
    return records.filter(is_early), records.filter(~is_early)


def read_readings(
    spark: SparkSession,
    data_dir: str,
    keep: Sequence[str] = (),
    keys: Sequence[str] = MEASURE_KEYS,
) -> DataFrame:
    """Silver as a batch. Naming fewer ``keys`` saves parsing the others."""
    return parse_readings(read_record_batch(spark, data_dir), keep, keys)


def read_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "turbine_status").drop("source_file")


def read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_input(spark, data_dir, "labelled_readings").select(*LABELLED_COLUMNS)
    return repartition_for_parallelism(
        rows, input_path(spark, data_dir, "labelled_readings"), _MIN_LABELLED_TASK_BYTES
    )


def derive_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold as a batch, straight from the raw records."""
    return label_readings(read_readings(spark, data_dir), read_status(spark, data_dir))


def store_gold(spark: SparkSession, data_dir: str) -> VersionedTable:
    """A new gold table that holds all of gold as its version 0."""
    gold = Workspace.scratch(spark).gold
    gold.overwrite(derive_gold(spark, data_dir))
    return gold


def read_models(spark: SparkSession, data_dir: str) -> ModelCatalog:
    return ModelCatalog(
        read_input(spark, data_dir, "model_versions"),
        read_input(spark, data_dir, "saved_models"),
    )


def load_production_model(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    return read_models(spark, data_dir).in_stage().model


def empty_without_model(schema: str) -> Callable[[Plan], Plan]:
    """Let a plan return no rows, with this schema, while no model is in production."""
    return _empty_on_error(NoModelError, schema)


def empty_without_examples(schema: str) -> Callable[[Plan], Plan]:
    """Let a plan return no rows, with this schema, while there is too little to learn from."""
    return _empty_on_error(TooFewRowsError, schema)


def _empty_on_error(lack: type[Exception], schema: str) -> Callable[[Plan], Plan]:
    def decorate(plan: Plan) -> Plan:
        @wraps(plan)
        def run(
            spark: SparkSession, data_dir: str, *args: object, **kwargs: object
        ) -> DataFrame:
            try:
                return plan(spark, data_dir, *args, **kwargs)
            except lack as reason:
                logger.warning("%s gives no rows: %s", plan.__name__, reason)
                return empty_dataframe(spark, schema)

        return run

    return decorate
