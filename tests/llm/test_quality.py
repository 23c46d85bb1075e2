import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from gearhum.llm.language_references import learn_references
from gearhum.llm.quality import (
    drop_low_quality,
    jensen_shannon_distance,
    evaluate_quality,
)
from gearhum.llm.queries import quality_verdicts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    generate_prose,
    read_document_texts,
    make_dirty_documents,
    words,
)


def base_measures(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    repeated_starts = [i for i, trigram in enumerate(trigrams) if counts[trigram] > 1]
    repeated_word_count = len({i + n for i in repeated_starts for n in range(3)})
    return (
        len(tokens),
        len("".join(tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        repeated_word_count,
        len(tokens) < 50 or 2 * repeated_word_count > len(tokens),
    )


@pytest.fixture(scope="module")
def references(spark):
    return learn_references(
        make_documents(spark, [generate_prose(n, 200 + 7 * n) for n in range(40)])
    )


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon_distance(
        np.array([[5, 0], [0, 3], [2, 2]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5])


def test_base_measures_on_edge_case_and_fuzzed_texts(spark, references):
    rng, parts = random.Random(4), [*"ab#é", " ", " ", "\n", "\r\n", "\t", "a b c "]
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices(parts, k=n)) for n in range(200)]
    texts.append(generate_prose(1, 400_000))
    actual = index_by_id(evaluate_quality(make_documents(spark, texts), references))
    assert {n: row[1:7] for n, row in actual.items()} == dict(
        enumerate(map(base_measures, texts))
    )
    assert actual[0][7:] == (False, None, None, None)


def test_each_histogram_detects_a_different_quality_issue(spark, references):
    clean = generate_prose(99, 400)
    keywords = " ".join(word for word in clean.split() if len(word) > 4)
    insufficient_sample = " ".join(keywords.split()[:60])
    texts = [
        clean,
        clean.upper(),
        clean.replace(" ", " | "),
        keywords,
        insufficient_sample,
    ]
    for lang in ("en", None):
        actual = index_by_id(
            evaluate_quality(make_documents(spark, texts, lang), references)
        )
        assert [actual[n].kept for n in range(5)] == [True, False, False, False, True]
    assert (
        actual[1].word_distance == actual[0].word_distance
        and actual[3].class_distance < 0.1
    )
    unknown_lang_df = drop_low_quality(
        make_documents(spark, texts, "unlearned"), references
    )
    assert index_by_id(unknown_lang_df).keys() == {0, 4}


def test_languages_over_in_memory_limit_use_their_own_reference(spark):
    # Simulate a second language that differs from the first in capitalization.
    texts = {n: generate_prose(n, 150 + 7 * n).title() for n in range(12)} | {
        12: generate_prose(0, 200).upper()
    }
    majority_lang_df = make_documents(
        spark, {n: generate_prose(n, 200 + n) for n in range(20, 60)}
    )
    docs = (
        make_documents(spark, texts, "smaller")
        .union(majority_lang_df)
        .selectExpr("*", "'own' AS reference")
    )
    capped_references = learn_references(docs, max_languages=1)
    actual = index_by_id(evaluate_quality(docs, capped_references))
    assert list(capped_references) == ["en"] and actual == index_by_id(
        evaluate_quality(docs)
    )
    assert actual[0].closest_lang == "smaller"
    filtered_df = drop_low_quality(docs, capped_references)
    assert filtered_df.dtypes == docs.dtypes and actual.keys() - index_by_id(
        filtered_df
    ).keys() == {12}


def test_low_quality_duplicates_do_not_skew_reference(spark):
    texts = [generate_prose(n, 200 + 7 * n) for n in range(40)] + [
        generate_prose(0, 300).upper()
    ] * 200
    assert index_by_id(drop_low_quality(make_documents(spark, texts))).keys() == set(
        range(40)
    )


def test_quality_verdicts_match_held_out_labels(spark, medium_data):
    actual = index_by_id(quality_verdicts(spark, medium_data))
    expected = {
        n: base_measures(text) for n, text in read_document_texts(medium_data).items()
    }
    assert {n: row[1:7] for n, row in actual.items()} == expected
    assert not any(row.kept and row.base_failed for row in actual.values())
    labels = pq.read_table(Path(medium_data, "labels.parquet")).to_pylist()
    labeled_rows = [(label["quality"], actual[label["doc_id"]]) for label in labels]
    kept_by_label = [
        [
            row.kept
            for quality, row in labeled_rows
            if quality == n and not row.base_failed
        ]
        for n in (0, 1)
    ]
    assert np.mean(kept_by_label[0]) < 0.1 and np.mean(kept_by_label[1]) > 0.98


def test_evaluates_each_dirty_row_and_handles_empty_input(spark):
    docs = make_dirty_documents(spark, generate_prose(1), "short")
    filtered_df = drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    row_counts = Counter((row.doc_id, row.kept) for row in filtered_df.collect())
    assert row_counts == {(1, "own"): 2, (None, "own"): 1}
    assert evaluate_quality(make_documents(spark, [])).isEmpty()
