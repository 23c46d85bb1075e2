"""Document table reader and shared handling of null, malformed and duplicate rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearhum.sources.inputs import input_path
from gearhum.sources.spreading import repartition_for_parallelism
from gearhum.storage.paths import escape_glob
from gearhum.storage.scratch import materialized

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MIN_TASK_BYTES = 1 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents.parquet``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    path = input_path(spark, data_dir, "documents")
    return repartition_for_parallelism(
        spark.read.parquet(escape_glob(str(path))), path, _MIN_TASK_BYTES
    )


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators whose output references documents by id.

    Rows with a null id are dropped. For duplicate ids, the row with the lexicographically greatest
    text is kept. Texts are shuffled only if there are duplicate ids.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1")
    if duplicate_ids.isEmpty():
        return docs
    sort_key = F.struct(sanitize_text(), F.xxhash64(F.to_json(F.struct("*"))))
    ranked = docs.select("doc_id", F.struct("*").alias("row"), sort_key.alias("rank"))
    return (
        ranked.groupBy("doc_id")
        .agg(F.max_by("row", "rank").alias("row"))
        .select("row.*")
    )


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select non-null ``doc_id`` and sanitized ``text``, applying :func:`deduplicate_by_id`."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Apply :func:`deduplicate_by_id` and drop the ids in ``excluded``, preserving all columns.

    The ids are materialized first so Spark knows their size and can broadcast a small set instead
    of shuffling the texts.
    """
    excluded_ids = materialized(excluded.select("doc_id")).alias("dropped")
    join_condition = F.col("docs.doc_id") == F.col("dropped.doc_id")
    return (
        deduplicate_by_id(docs)
        .alias("docs")
        .join(excluded_ids, join_condition, "left_anti")
    )
