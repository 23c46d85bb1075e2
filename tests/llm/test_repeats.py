import random
import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gearhum.llm.queries import repeated_passages
from gearhum.llm.repeats import remove_repeats
from gearhum.llm.suffixes import longest_previous_factors
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    generate_prose,
    read_document_texts,
    make_dirty_documents,
)


def remove_repeats_brute_force(texts, min_bytes, keep_first):
    """Return the size in bytes, removed spans and remaining bytes for each document ID."""
    encoded = {n: (text or "").encode() for n, text in sorted(texts.items())}
    windows = [
        (n, start, data[start : start + min_bytes])
        for n, data in encoded.items()
        for start in range(len(data) - min_bytes + 1)
    ]
    counts = Counter(window for *_, window in windows)
    seen = set()
    masks = {n: bytearray(len(data)) for n, data in encoded.items()}
    for n, start, window in windows:
        if window in seen or (counts[window] > 1 and not keep_first):
            masks[n][start : start + min_bytes] = b"x" * min_bytes
        seen.add(window)
    return {
        n: (
            len(data),
            [match.span() for match in re.finditer(b"x+", masks[n])],
            bytes(
                byte for byte, masked in zip(data, masks[n], strict=True) if not masked
            ),
        )
        for n, data in encoded.items()
    }


def assert_matches_brute_force(spark, texts, min_bytes, keep_first, **options):
    actual = index_by_id(
        remove_repeats(make_documents(spark, texts), min_bytes, keep_first, **options)
    )
    expected = remove_repeats_brute_force(dict(enumerate(texts)), min_bytes, keep_first)
    assert {n: row[1:] for n, row in actual.items()} == expected


@settings(max_examples=200, deadline=None, database=None)
@given(text=st.text("ab\x00", min_size=6, max_size=70), depth=st.integers(1, 6))
def test_longest_previous_factors_match_brute_force(text, depth):
    prefixes = [text[i : i + depth] for i in range(len(text) - depth + 1)]
    data = np.frombuffer(text.encode(), np.uint8)
    lengths, sources = longest_previous_factors(data, np.arange(len(prefixes)), depth)
    for i, prefix in enumerate(prefixes):
        lcp_lengths = [
            len(commonprefix([prefix, previous])) for previous in prefixes[:i]
        ]
        assert lengths[i] == max(lcp_lengths, default=0)
        assert not lengths[i] or lcp_lengths[sources[i]] == lengths[i]


@pytest.mark.parametrize("keep_first", [True, False])
def test_handles_threshold_length_passages_overlaps_and_long_texts(spark, keep_first):
    passage = generate_prose(1, 200)
    long_text = generate_prose(2, 12_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"1{passage[:400]}2",
        f"3{passage[:400]}4{passage[500:899]}5",
        f"6{passage[500:899]}7",
        "z" * 400,
        "y" * 401,
        "éa " * 500,
        long_text,
        long_text[32_000:33_500] + long_text[-400:],
    ]
    assert_matches_brute_force(spark, texts, 400, keep_first)


@pytest.mark.parametrize("keep_first", [True, False])
def test_splitting_skewed_anchor_preserves_all_matches(spark, keep_first):
    rng = random.Random(5)
    noise = ["".join(rng.choices("abc", k=rng.randint(0, 30))) for _ in range(120)]
    texts = [f"{noise[n]}a common line{noise[n + 60]}" for n in range(60)]
    texts += ["the same text" * 2] * 60
    assert_matches_brute_force(spark, texts, 16, keep_first, group_suffixes=24)


def test_report_matches_brute_force(spark, small_data):
    expected = remove_repeats_brute_force(
        read_document_texts(small_data), 400, keep_first=False
    )
    assert index_by_id(repeated_passages(spark, small_data)) == {
        n: (n, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for n, (size, spans, remaining) in expected.items()
    }


def test_does_not_count_duplicate_rows_as_repeats_and_handles_empty_input(spark):
    actual = index_by_id(
        remove_repeats(make_dirty_documents(spark, "abcdef", "xbcdey"), min_bytes=4)
    )
    assert {n: row.kept for n, row in actual.items()} == {
        1: b"abcdef",
        2: b"xy",
        3: b"",
    }
    assert remove_repeats(make_documents(spark, [])).isEmpty()
