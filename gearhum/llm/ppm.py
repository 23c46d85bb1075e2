"""Score documents with prediction by partial matching (PPM) and a word unigram baseline.

The model is a trie of byte contexts with next-symbol counts aggregated over all training texts.
A symbol is predicted by the longest context in which it was observed. Each longer context escapes
with a probability that grows with its number of distinct symbols (method C), and excludes those
symbols from the shorter contexts.

The trie is stored as a distributed table. Because the model is static during scoring, a symbol's
code length depends only on its full context. It is therefore computed once per distinct
(context, symbol) pair using joins, and then summed per document.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearhum.llm.arrays import (
    ROW_BYTES,
    get_byte_buffer,
    offsets_to_segment_ids,
    find_run_starts,
    split_words,
)
from gearhum.llm.documents import deduplicate_by_id, sanitize_text
from gearhum.llm.token_tables import (
    BROADCAST_BYTES,
    Tokenization,
    Tokens,
    count_tokens,
    sum_over_tokens,
)
from gearhum.storage.scratch import materialized

MAX_ORDER = 4

# This byte never occurs in UTF-8. It pads the initial context and serves as the end-of-text symbol.
BOUNDARY = 0xFF
ALPHABET_SIZE = 256

# Words are lowercased, so none can collide with this sentinel.
_END_WORD = "END"
_WORD_SLICE_BYTES = 12 << 20
# An n-gram and its text's row index within a slice are packed into one 64-bit sort key.
_OWNER_BITS = 16


def score_documents(
    docs: DataFrame,
    training: Column,
    max_order: int = MAX_ORDER,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Train on documents where ``training`` is true and score all, after ASCII lowercasing.

    ``score`` is the log10 probability of a text's bytes and end symbol under PPM with contexts of
    up to ``max_order`` bytes, and ``bits_per_byte`` is its mean code length. ``base_score`` is the
    log10 probability of its ``n_tokens`` tokens (words plus end token) under a unigram model with
    add-one smoothing; ``n_known`` of them occur among the ``train_tokens`` training tokens. A
    document is ``held_out`` if ``training`` is false or null.

    Null or empty texts consist of only the end symbol, and long texts are not truncated. Without
    training data, all bytes are equally likely. Null and duplicate ids are handled as in
    :func:`~gearhum.llm.documents.deduplicate_by_id`, other columns are ignored, and empty input
    returns no rows.
    """
    if not 0 <= max_order <= 5:
        raise ValueError("max_order must be from 0 to 5")
    training = F.coalesce(training, F.lit(False)).alias("training")
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text"), training
    )
    texts = deduplicate_by_id(texts)

    tokenization = Tokenization(
        partial(_extract_byte_ngrams, max_order=max_order),
        "long",
        ROW_BYTES << _OWNER_BITS,
    )
    model = materialized(
        compute_ngram_probabilities(count_tokens(texts, tokenization), max_order)
    )
    scores = sum_over_tokens(texts, tokenization, model, broadcast_bytes).select(
        "doc_id", "score", F.expr("-score / log10(2) / n_tokens AS bits_per_byte")
    )
    held_out_flags = texts.select("doc_id", (~F.col("training")).alias("held_out"))
    return held_out_flags.join(
        _compute_unigram_scores(texts, broadcast_bytes), "doc_id"
    ).join(scores, "doc_id")


def compute_ngram_probabilities(counts: DataFrame, max_order: int) -> DataFrame:
    """Compute each n-gram's ``score``: the log10 probability of its last byte given its context.

    ``token`` encodes the n-gram's ``max_order + 1`` bytes as a big-endian integer.
    """
    edges = _expand_ngram_orders(counts.filter("trained > 0"), F.lit(0), max_order)
    edges = materialized(
        edges.groupBy("order", "gram").agg(F.sum("trained").alias("count"))
    )
    nodes = materialized(_aggregate_contexts(edges))

    # An n-gram seen in training matches at the highest order, so it needs no backoff.
    paths = _expand_ngram_orders(
        counts, F.when(F.col("trained") > 0, max_order).otherwise(0), max_order
    )
    paths = paths.withColumn("context", F.shiftright("gram", 8))
    paths = paths.join(nodes, ["order", "context"], "left").join(
        edges, ["order", "gram"], "left"
    )
    step = F.struct("order", "count", "total", "symbols", "excluded")
    longest_first = F.sort_array(
        F.collect_list(F.when(F.col("total").isNotNull(), step)), False
    )
    backoff_paths = paths.groupBy("token", "seen").agg(longest_first.alias("path"))
    return backoff_paths.select(
        "token", "seen", F.log10(_backoff_probability("path")).alias("score")
    )


def _expand_ngram_orders(
    counts: DataFrame, min_order: Column, max_order: int
) -> DataFrame:
    """Emit each token's last ``order + 1`` bytes as ``gram``, for orders from ``min_order`` up."""
    orders = counts.withColumn(
        "order", F.explode(F.sequence(min_order, F.lit(max_order)))
    )
    return orders.withColumn(
        "gram", F.expr("token & (shiftleft(1L, 8 * (`order` + 1)) - 1)")
    )


def _aggregate_contexts(edges: DataFrame) -> DataFrame:
    """Compute each context's ``total`` count and number of distinct ``symbols``.

    ``excluded`` is the total count of those symbols at the next lower order.
    """
    lower_edges = edges.toDF("lower_order", "lower_gram", "lower_count")
    suffix = "gram & (shiftleft(1L, 8 * `order`) - 1)"
    join_condition = f"lower_order = `order` - 1 AND lower_gram = ({suffix})"
    joined = edges.join(lower_edges, F.expr(join_condition), "left")
    return joined.groupBy("order", F.shiftright("gram", 8).alias("context")).agg(
        F.sum("count").alias("total"),
        F.count("*").alias("symbols"),
        F.sum("lower_count").alias("excluded"),
    )


def _backoff_probability(path_col: str) -> Column:
    """Compute a symbol's probability, backing off from the longest known context until it is found.

    A context contains all symbols of the longer ones, so the last escape determines the exclusions.
    """

    def merge(acc: Column, node: Column) -> Column:
        escape_count = node["symbols"] - acc["symbols"]
        denominator = node["total"] - acc["excluded"] + escape_count
        prob = F.when(
            escape_count > 0, F.coalesce(node["count"], escape_count) / denominator
        ).otherwise(1.0)
        updated = F.struct(
            node["count"].isNotNull().alias("found"),
            (acc["chance"] * prob).alias("chance"),
            node["symbols"].alias("symbols"),
            node["excluded"].alias("excluded"),
        )
        return F.when(acc["found"], acc).otherwise(updated)

    def finish(acc: Column) -> Column:
        return acc["chance"] / F.when(acc["found"], 1).otherwise(
            ALPHABET_SIZE - acc["symbols"]
        )

    initial = F.expr(
        "struct(false AS found, 1D AS chance, 0L AS symbols, 0L AS excluded)"
    )
    return F.aggregate(path_col, initial, merge, finish)


def _extract_byte_ngrams(texts: pa.Array, max_order: int) -> Tokens:
    """Extract one n-gram per byte and end-of-text symbol, with ``max_order`` bytes of context."""
    data, offsets = get_byte_buffer(pc.ascii_lower(texts))
    padded = np.insert(data, np.concatenate((np.zeros(7, int), offsets[1:])), BOUNDARY)
    offsets = offsets + np.arange(len(offsets))
    ngrams = np.ndarray(offsets[-1], ">i8", padded, strides=1).astype(np.int64)
    for prefix_len in range(1, max_order + 1):
        prefix_ends = offsets[:-1][np.diff(offsets) >= prefix_len] + prefix_len - 1
        ngrams[prefix_ends] |= -1 << 8 * prefix_len
    ngrams &= (1 << 8 * (max_order + 1)) - 1
    ngrams <<= _OWNER_BITS
    ngrams |= offsets_to_segment_ids(offsets)
    keys = ngrams.view(np.uint64)
    keys.sort()
    row_indices = keys.astype(np.uint16)
    keys >>= _OWNER_BITS
    run_starts = find_run_starts(ngrams)
    return Tokens(
        pa.array(ngrams[run_starts]),
        offsets_to_segment_ids(np.append(run_starts, len(ngrams))),
        row_indices,
    )


def _tokenize_words(texts: pa.Array) -> Tokens:
    words, offsets = split_words(
        pc.binary_join_element_wise(pc.ascii_lower(texts), _END_WORD, " ")
    )
    words = words.dictionary_encode()
    return Tokens(
        words.dictionary, words.indices.to_numpy(), offsets_to_segment_ids(offsets)
    )


def _compute_unigram_scores(texts: DataFrame, broadcast_bytes: int) -> DataFrame:
    tokenization = Tokenization(_tokenize_words, "string", _WORD_SLICE_BYTES)
    counts = count_tokens(texts, tokenization)
    train_tokens, vocab_size = (
        counts.filter("trained > 0").agg(F.sum("trained"), F.count("*")).first()
    )
    train_tokens = train_tokens or 0
    model = counts.select(
        "token",
        "seen",
        (F.col("trained") > 0).cast("double").alias("n_known"),
        F.log10((F.col("trained") + 1) / (train_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
    )
    return sum_over_tokens(texts, tokenization, model, broadcast_bytes).select(
        "doc_id",
        "n_tokens",
        F.col("n_known").cast("long"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
    )
