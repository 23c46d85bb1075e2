"""Exact deduplication with deterministic block ids, using only DataFrame functions.

Texts are split into fixed-size blocks, and sorting assigns each distinct block an integer id (the
``name`` column). Pairs of adjacent ids are then assigned ids in the same way, level by level,
until each document has a single id. That id and its level identify the document's content. Hashes
are used only for partitioning, never for equality, so different texts can't collide. The blocks
are shuffled once, and each later level has about half as many rows as the previous one, with two
integers per key.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearhum.llm.documents import select_document_texts, exclude_documents
from gearhum.storage.scratch import materialized, staged

BLOCK_BYTES = 1024

# A hot key has more than 1 / MAX_HOT_KEYS of all rows, which bounds the number of hot keys.
MAX_HOT_KEYS = 1 << 16
MIN_HOT_KEY_ROWS = 256

_NUM_BUCKETS = 1 << 20
_RANK_BITS = 40
# Matches any whitespace run except a single space, which needs no replacement.
_IRREGULAR_SPACE = r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]+|(?<!\x20))"


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    return F.regexp_replace(text, _IRREGULAR_SPACE, " ")


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return ``keep_id``, ``group_size`` and ``kept`` for each document.

    ``keep_id`` is the smallest id with the same text. Texts of any length are compared in full
    after :func:`normalize_whitespace`, with null treated as empty. Null and duplicate ids are
    handled by :func:`~gearhum.llm.documents.deduplicate_by_id`. Other columns are ignored, and
    empty input returns no rows.
    """
    content_ids = assign_content_ids(docs, block_bytes)
    groups = content_ids.groupBy("level", "name").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    duplicate_groups = materialized(groups.filter("group_size > 1"))
    keep_id = F.coalesce("keep_id", "doc_id")
    return content_ids.join(duplicate_groups, ["level", "name"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Drop the duplicates found by :func:`find_exact_duplicates`, leaving all columns unchanged."""
    return exclude_documents(
        docs, find_exact_duplicates(docs, block_bytes).filter("NOT kept")
    )


def assign_content_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Assign each document a ``level`` and ``name`` that match if and only if the texts match."""
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    with staged(_split_into_blocks(select_document_texts(docs), block_bytes)) as blocks:
        row_count, max_blocks = blocks.agg(F.count("*"), F.max("parts")).first()
        levels = [materialized(_pair_adjacent_ids(_assign_key_ids(blocks, row_count)))]
    for _ in range(((max_blocks or 1) - 1).bit_length()):
        pairs = levels[-1].filter("NOT whole")
        levels.append(
            materialized(_pair_adjacent_ids(_assign_key_ids(pairs, pairs.count())))
        )
    ids_by_level = (
        pairs.filter("whole").select("doc_id", F.lit(level).alias("level"), "key.name")
        for level, pairs in enumerate(levels)
    )
    return reduce(DataFrame.unionByName, ids_by_level)


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Split texts into ``key`` blocks with ``position`` and count. Empty text yields one block."""
    # The explode stops the optimizer from re-evaluating the regex for each use of its result.
    data = F.explode(F.array(normalize_whitespace("text").cast("binary")))
    block_count = F.greatest(F.ceil(F.length("data") / block_bytes), F.lit(1)).cast(
        "int"
    )
    with_counts = texts.select("doc_id", data.alias("data")).withColumn(
        "parts", block_count
    )
    exploded = with_counts.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    block = F.substring("data", F.col("position") * block_bytes + 1, block_bytes)
    return _with_key_hash(
        exploded.select("doc_id", "position", "parts", block.alias("key"))
    )


def _with_key_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("route", F.xxhash64("key"))


def _assign_key_ids(df: DataFrame, row_count: int) -> DataFrame:
    """Replace each distinct ``key`` with a unique integer id.

    Hot keys would skew the sort, so they are assigned negative ids separately. Their rows get
    those ids through a broadcast join and are salted across all partitions.
    """
    hot_threshold = max(MIN_HOT_KEY_ROWS, row_count // MAX_HOT_KEYS)
    hot_hashes = df.groupBy("route").count().filter(F.col("count") > hot_threshold)
    hot_keys = (
        df.join(F.broadcast(hot_hashes), "route", "left_semi")
        .select("route", "key")
        .distinct()
    )
    hot_keys = hot_keys.select("key", (-_rank_in_bucket()).alias("common_name"))
    is_cold_key = F.col("common_name").isNull()
    salted = df.join(F.broadcast(hot_keys), "key", "left").withColumns(
        {
            "key": F.when(is_cold_key, F.col("key")),
            "route": F.when(is_cold_key, F.col("route")).otherwise(
                F.xxhash64("doc_id", "position")
            ),
        }
    )
    key_id = F.coalesce("common_name", _rank_in_bucket())
    return salted.select("doc_id", "position", "parts", key_id.alias("name"))


def _rank_in_bucket() -> Column:
    """Pack a key's bucket and its dense rank within that bucket into one positive integer."""
    bucket = F.pmod("route", F.lit(_NUM_BUCKETS))
    rank = F.dense_rank().over(Window.partitionBy(bucket).orderBy("key"))
    return F.shiftleft(bucket, _RANK_BITS) + rank


def _pair_adjacent_ids(key_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids into the next level's keys. Texts with a single id are marked ``whole``."""
    is_first = F.col("position") % 2 == 0
    pair = F.struct(
        F.max(F.when(is_first, F.col("name"))).alias("name"),
        F.max(F.when(~is_first, F.col("name"))).alias("next_name"),
    )
    pairs = key_ids.groupBy(
        "doc_id", "parts", F.shiftright("position", 1).alias("place")
    )
    return _with_key_hash(
        pairs.agg(pair.alias("key")).select(
            "doc_id",
            F.col("place").alias("position"),
            F.shiftright(F.col("parts") + 1, 1).alias("parts"),
            (F.col("parts") == 1).alias("whole"),
            "key",
        )
    )
