"""Count the tokens in a corpus and sum per-token values over each document.

The token table grows with the corpus and can't be broadcast. Joining every token to it would
shuffle far more data than the texts themselves, with heavy key skew. Instead, a size-limited set
of the most frequent tokens is broadcast for a map-side lookup, and only rare tokens are joined.
The sums don't depend on the cutoff.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhum.llm.arrays import to_list_array, split_batches
from gearhum.storage.scratch import materialized

BROADCAST_BYTES = 8 << 20


class Tokens(NamedTuple):
    """Dictionary-encoded tokens, in any order.

    For each occurrence, ``codes`` holds its index in ``distinct`` and ``owners`` its text's index.
    """

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray


class Tokenization(NamedTuple):
    """Tokenizer settings: the split function, the token's SQL type and the slice size in bytes."""

    split: Callable[[pa.Array], Tokens]
    sql_type: str
    slice_bytes: int


def count_tokens(texts: DataFrame, tokenization: Tokenization) -> DataFrame:
    """Count each ``token`` across all texts (``seen``) and in ``training`` texts (``trained``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", tokenization.slice_bytes):
            vocabulary, codes, text_ids = tokenization.split(batch["text"])
            total_counts = np.bincount(codes)
            held_out = ~np.asarray(batch["training"])
            train_counts = total_counts - np.bincount(
                codes[held_out[text_ids]], minlength=len(total_counts)
            )
            yield pa.record_batch(
                {"token": vocabulary, "seen": total_counts, "trained": train_counts}
            )

    schema = f"token {tokenization.sql_type}, seen long, trained long"
    counts = (
        texts.select("text", "training")
        .mapInArrow(count_partition, schema)
        .groupBy("token")
    )
    return materialized(
        counts.agg(F.sum("seen").alias("seen"), F.sum("trained").alias("trained"))
    )


def sum_over_tokens(
    texts: DataFrame,
    tokenization: Tokenization,
    token_table: DataFrame,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each document's ``n_tokens`` and the sum of each value column over its tokens.

    ``token_table`` must have one row per ``token`` in the texts, with its ``seen`` count and
    value columns of type double.
    """
    value_cols = [name for name in token_table.columns if name not in ("token", "seen")]
    broadcast_table = texts.sparkSession.sparkContext.broadcast(
        _select_most_frequent(token_table, broadcast_bytes)
    )

    def sum_frequent_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequent = broadcast_table.value
        values = {
            name: np.append(frequent[name].to_numpy(), 0.0) for name in value_cols
        }
        for batch in split_batches(batches, "text", tokenization.slice_bytes):
            (vocabulary, codes, text_ids), n_texts = tokenization.split(
                batch["text"]
            ), len(batch)
            lookup_indices = (
                pc.index_in(vocabulary, frequent["token"])
                .fill_null(len(frequent))
                .to_numpy()
            )
            rare_indices = np.flatnonzero((lookup_indices == len(frequent))[codes])
            rare_indices = rare_indices[
                np.argsort(text_ids[rare_indices], kind="stable")
            ]
            rare_offsets = np.searchsorted(
                text_ids[rare_indices], np.arange(n_texts + 1)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.bincount(text_ids, minlength=n_texts),
                    "rare": to_list_array(
                        vocabulary.take(codes[rare_indices]), rare_offsets
                    ),
                    **{
                        name: np.bincount(
                            text_ids, values[name][lookup_indices][codes], n_texts
                        )
                        for name in value_cols
                    },
                }
            )

    schema = f"doc_id long, n_tokens long, rare array<{tokenization.sql_type}>"
    schema += "".join(f", {name} double" for name in value_cols)
    partial_sums = materialized(
        texts.select("doc_id", "text").mapInArrow(sum_frequent_tokens, schema)
    )
    rare_values = partial_sums.select("doc_id", F.explode("rare").alias("token")).join(
        token_table, "token"
    )
    combined = partial_sums.drop("rare").unionByName(
        rare_values.select("doc_id", *value_cols), True
    )
    return combined.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in ("n_tokens", *value_cols))
    )


def _select_most_frequent(token_table: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the most frequent tokens, in whole frequency buckets, up to ``max_bytes``."""
    is_string = dict(token_table.dtypes)["token"] == "string"
    row_bytes = 8 * (len(token_table.columns) - 1) + (
        F.octet_length("token") if is_string else F.lit(0)
    )
    frequency_bucket = F.floor(4 * F.log2("seen"))
    bucket_sizes = token_table.groupBy(frequency_bucket).agg(F.sum(row_bytes)).collect()
    selected_buckets = []
    for bucket, size in sorted(bucket_sizes, reverse=True):
        if (max_bytes := max_bytes - size) >= 0:
            selected_buckets.append(bucket)
    return (
        token_table.filter(frequency_bucket.isin(selected_buckets))
        .drop("seen")
        .toArrow()
        .combine_chunks()
    )
