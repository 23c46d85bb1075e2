"""Repartitioning of single-file inputs to increase parallelism."""

from pyspark.sql import DataFrame

from gearhum.storage.paths import SharedPath


def repartition_for_parallelism(
    df: DataFrame, source: SharedPath, min_task_bytes: int
) -> DataFrame:
    """Repartition ``df`` if its source is a Parquet file with too few row groups for the cores.

    Each row group is read by a single task, which would also run all downstream work. Directories
    and files with enough row groups keep their input partitioning to avoid a shuffle.
    """
    if not source.is_file():
        return df
    num_cores = source.spark.sparkContext.defaultParallelism
    num_partitions = min(num_cores, source.total_bytes() // min_task_bytes)
    return (
        df.repartition(num_partitions)
        if num_partitions > 2 * source.count_row_groups()
        else df
    )
