import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gearhum.llm.ppm import compute_ngram_probabilities, score_documents
from gearhum.llm.queries import ppm_scores
from gearhum.sources.literals import create_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    index_by_id,
    make_documents,
    generate_prose,
    make_dirty_documents,
    words,
)


def get_context_symbol_pairs(text, order):
    data = b"\xff" * order + ascii_lower(text).encode() + b"\xff"
    return [(data[i - order : i], data[i]) for i in range(order, len(data))]


def build_reference_ppm_scorer(training_texts, order):
    trie = defaultdict(Counter)
    for context, symbol in (
        pair
        for text in training_texts
        for pair in get_context_symbol_pairs(text, order)
    ):
        for start in range(order + 1):
            trie[context[start:]][symbol] += 1

    def compute_probability(context, symbol):
        probability, excluded = 1.0, set()
        for start in range(order + 1):
            counts = {
                s: n for s, n in trie[context[start:]].items() if s not in excluded
            }
            if counts:
                probability *= counts.get(symbol, len(counts)) / (
                    sum(counts.values()) + len(counts)
                )
            if symbol in counts:
                return probability
            excluded |= counts.keys()
        return probability / (256 - len(excluded))

    return lambda text: sum(
        math.log10(compute_probability(*pair))
        for pair in get_context_symbol_pairs(text, order)
    )


@pytest.mark.parametrize("order, broadcast_bytes", [(4, 2000), (5, 0)])
def test_scores_match_reference_ppm_and_unigram_models(spark, order, broadcast_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        "end END",
        *(generate_prose(n, 40, "abcé") for n in range(12)),
    ]
    training_texts = [text for n, text in enumerate(texts) if n % 3 != 2]
    docs = make_documents(spark, texts)
    scores_df = score_documents(docs, F.expr("doc_id % 3 != 2"), order, broadcast_bytes)
    reference_scorer = build_reference_ppm_scorer(training_texts, order)
    counts = Counter(
        token for text in training_texts for token in [*words(ascii_lower(text)), None]
    )
    actual = index_by_id(scores_df)
    assert actual.keys() == set(range(len(texts)))
    for n, row in actual.items():
        token_counts = [
            counts[token] for token in [*words(ascii_lower(texts[n])), None]
        ]
        unigram_score = sum(
            math.log10((c + 1) / (counts.total() + len(counts) + 1))
            for c in token_counts
        )
        assert row[1:5] == (
            n % 3 == 2,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
        )
        assert (row.base_score, row.score) == pytest.approx(
            (unigram_score, reference_scorer(texts[n])), rel=1e-10
        )


def test_symbol_probabilities_sum_to_one_per_context(spark):
    training_counts = Counter(
        context + bytes([symbol])
        for context, symbol in get_context_symbol_pairs("abracadabra", 2)
    )
    ngrams = {
        context + bytes([s]) for context in (b"ra", b"xa", b"xx") for s in range(256)
    }
    ngrams.update(training_counts)
    rows = (
        {"token": int.from_bytes(ngram), "seen": 1, "trained": training_counts[ngram]}
        for ngram in ngrams
    )
    model = compute_ngram_probabilities(
        create_dataframe(spark, rows, "token long, seen long, trained long"), 2
    )
    totals = Counter()
    for row in model.collect():
        totals[row.token.to_bytes(3)[:2]] += 10**row.score
    assert [totals[context] for context in (b"ra", b"xa", b"xx")] == pytest.approx(
        [1, 1, 1]
    )


def test_held_out_prose_has_low_bits_per_byte(spark, small_data):
    rows = ppm_scores(spark, small_data).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows
    )
    bits_per_byte = sorted(row.bits_per_byte for row in rows if row.held_out)
    assert 1 < bits_per_byte[len(bits_per_byte) // 2] < 3


def test_scoring_is_uniform_without_training_data_and_handles_empty_input(spark):
    actual = index_by_id(
        score_documents(make_dirty_documents(spark, "a b", "c"), F.col("lang") == "en")
    )
    assert {n: row[1:6] for n, row in actual.items()} == {
        n: (True, num_tokens, 0, 0, 0.0) for n, num_tokens in {1: 3, 2: 2, 3: 1}.items()
    }
    assert [row.bits_per_byte for row in actual.values()] == pytest.approx([8, 8, 8])
    assert score_documents(make_documents(spark, []), F.lit(True)).isEmpty()
