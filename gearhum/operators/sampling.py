"""Deterministic, hash-based sampling and train/test splits.

Spark's ``rand`` and ``randomSplit`` depend on partitioning, which can change between clusters or
when a stage is retried. A seeded hash of the row does not.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 5
TEST_SHARE = 0.1
FOLD_COUNT = 2
SAMPLE_ROWS = 1000

# Column added by ``with_draw`` that holds each row's pseudorandom 64-bit value.
DRAW = "draw"
_COPIES_PER_TASK_ROW = 100_000
_DRAW_STEPS = 1 << 30


def repeatable_sample(
    df: DataFrame, size: int = SAMPLE_ROWS, seed: int = SEED
) -> DataFrame:
    """Return the ``size`` rows with the lowest hash, regardless of row order or file layout."""
    return take_lowest_draws(df, _hash(df.columns, seed), size, df.count())


def take_lowest_draws(
    df: DataFrame, draw: Column, size: int, row_count: int
) -> DataFrame:
    """Return the ``size`` rows with the lowest 64-bit ``draw``.

    Only rows below a threshold are sorted. The threshold initially selects about twice the
    requested number of rows and is raised if too few qualify.
    """
    fraction = (2 * size + 100) / max(row_count, 1)
    while fraction < 1:
        candidates = df.filter(draw <= int((fraction - 0.5) * 2**64))
        if candidates.count() >= size:
            return candidates.orderBy(draw, *df.columns).limit(size)
        fraction *= 4
    return df.orderBy(draw, *df.columns).limit(size)


def with_draw(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a pseudorandom ``DRAW`` column, with independent values for duplicate rows.

    Otherwise all duplicates of a row would land in the same split. Duplicates are distinguished by
    their Parquet row index, so a shuffle is needed only when that metadata is unavailable.
    """
    try:
        row_index = df.metadataColumn("_metadata")["row_index"]
    except AnalysisException:
        numbered = _with_copy_numbers(df)
        return numbered.select(*df.columns, _hash(numbered.columns, seed).alias(DRAW))
    return df.select("*", _hash([*df.columns, row_index], seed).alias(DRAW))


def split_name(draw: Column | str = DRAW, test_fraction: float = TEST_SHARE) -> Column:
    """Return 'test' for about ``test_fraction`` of all draws and 'train' for the rest."""
    is_test = F.pmod(draw, F.lit(_DRAW_STEPS)) < test_fraction * _DRAW_STEPS
    return F.when(is_test, "test").otherwise("train")


def fold_no(draw: Column | str = DRAW, fold_count: int = FOLD_COUNT) -> Column:
    """Assign one of ``fold_count`` folds uniformly, using different hash bits than the split."""
    return F.pmod(F.shiftright(draw, 32), F.lit(fold_count)).cast("int")


def split_rows(
    df: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``DRAW`` and a ``split_name`` assigned independently for each row."""
    return with_draw(df, seed).withColumn("split_name", split_name(DRAW, test_fraction))


def split_groups(
    df: DataFrame,
    group_by: Sequence[str],
    test_fraction: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split_name`` that is the same for all rows of a group."""
    return df.withColumn("split_name", split_name(_hash(group_by, seed), test_fraction))


def _hash(columns: Sequence[Column | str], seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def _with_copy_numbers(df: DataFrame) -> DataFrame:
    """Add ``_copy_no``, a 0-based index over the duplicates of each distinct row.

    Duplicates are collapsed to counts before the shuffle and exploded after it. The few heavily
    duplicated rows are split into chunks and repartitioned across all cores to avoid skew.
    """
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    chunk_size = _COPIES_PER_TASK_ROW
    unskewed = counts.filter(f"_copies <= {chunk_size}").selectExpr("*", "0L AS _first")
    skewed_chunks = counts.filter(f"_copies > {chunk_size}").selectExpr(
        "*", f"explode(sequence(0, _copies - 1, {chunk_size})) AS _first"
    )
    repartitioned = skewed_chunks.repartition(
        df.sparkSession.sparkContext.defaultParallelism
    )
    copy_numbers = F.expr(
        f"explode(sequence(_first, least(_first + {chunk_size}, _copies) - 1))"
    )
    return unskewed.union(repartitioned).select(
        *df.columns, copy_numbers.alias("_copy_no")
    )
