"""Intermediate results persisted to shared storage so that they survive executor loss."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gearhum.storage.paths import SharedPath, TemporaryFolder

SCRATCH_SETTING = "spark.checkpoint.dir"


def scratch_root(spark: SparkSession) -> SharedPath:
    """Return the configured checkpoint directory, or a temporary one in the session's warehouse."""
    sc = spark.sparkContext
    location = spark.conf.get(SCRATCH_SETTING, None) or sc.getCheckpointDir()
    if location is None:
        location = TemporaryFolder(
            SharedPath(spark, spark.conf.get("spark.sql.warehouse.dir"))
        )
        location.keep_until_exit()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(str(location))
    return SharedPath(spark, location).qualified()


def scratch_folder(spark: SparkSession) -> SharedPath:
    """Create a directory under the scratch root that is deleted when the application exits."""
    tmp_dir = TemporaryFolder(scratch_root(spark))
    tmp_dir.keep_until_exit()
    return tmp_dir


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame for reuse across multiple passes, preserving its partitioning."""
    scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialized(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, for use as the smaller side of a join.

    This gives Spark accurate size statistics when planning the join, so it broadcasts the data
    only if it is under the broadcast threshold. Otherwise Spark can apply skew join optimization
    to the other side, which is not possible when the join directly follows an aggregation.
    """
    return _write_and_read(rows, scratch_folder(rows.sparkSession))


@contextmanager
def staged(
    rows: DataFrame, options: Mapping[str, str] | None = None
) -> Iterator[DataFrame]:
    """Like :func:`materialized`, but delete the copy when the ``with`` block exits.

    ``options`` are passed to the Parquet writer.
    """
    with TemporaryFolder(scratch_root(rows.sparkSession)) as tmp_dir:
        yield _write_and_read(rows, tmp_dir, **(options or {}))


def _write_and_read(rows: DataFrame, tmp_dir: SharedPath, **options: str) -> DataFrame:
    location = str(tmp_dir / "rows")
    rows.write.options(**options).parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)
