"""All addresses, numbers and identifiers in this file are synthetic test data."""

import random
import re
from hashlib import sha256

from gearhum.llm.pii import BootstrapConfig, find_personal_data, redact_personal_data
from gearhum.llm.queries import personal_data_spans
from gearhum.sources.literals import create_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    read_document_texts,
    make_dirty_documents,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    )
    return 14 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_seed_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_identifier_values(spark, texts, **options):
    rows_by_id = index_by_id(
        find_personal_data(make_documents(spark, texts), **options)
    )
    spans = [(n, span) for n, row in rows_by_id.items() for span in row.spans]
    return {
        texts[n][span.start : span.end]
        for n, span in spans
        if span.kind == "identifier"
    }


def test_seed_spans_match_reference_regexes_on_fuzzed_text(spark, as_if_large):
    parts = ["4111 1111-1111 1111", "+1 (555) 010-0199", "10.0.0.255", "256", "007"]
    parts += ["a@b.c", "_d@e.f", *"+.- @1(é😀\n"]
    rng = random.Random(2)
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices(parts, k=14)) for _ in range(400)]
    actual = index_by_id(find_personal_data(make_documents(spark, texts)))
    assert {
        n: [s[:3] for s in row.spans if s.kind in PII_PATTERNS]
        for n, row in actual.items()
    } == {n: find_seed_spans(text) for n, text in enumerate(texts)}


def test_search_does_not_hang_or_overflow_on_long_repetitive_input(spark):
    runs = [part * 100_000 for part in ("a", "1", "1 ", "a.", "-")] + [
        "x@" + "a." * 50_000 + "a"
    ]
    runs += ["1 " * 500_000 + "1x", "(1" * 500_000 + "@"]
    actual = index_by_id(
        find_personal_data(
            make_documents(spark, [f"{run} é me@example.org" for run in runs])
        )
    )
    for n, run in enumerate(runs):
        assert actual[n].spans[-1][:3] == ("email", len(run) + 3, len(run) + 17)


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(spark):
    texts = [f"Contact: user{n}@example.org" for n in range(40)]
    texts += [
        f"{prefix} handle_{n}"
        for prefix in ("Contact:", "My nickname")
        for n in range(8)
    ]
    texts += ["My nickname late_99", "late_99 again"]
    texts += ["Contact: 4111111111111112", "Contact: nobody"]
    texts += [f"Order part_{n}" for n in range(20)] + [
        f"Order 10.0.0.{n}" for n in range(4)
    ]
    handles = {f"handle_{n}" for n in range(8)}
    assert (
        find_identifier_values(
            spark, texts, bootstrapping=BootstrapConfig(iterations=1)
        )
        == handles
    )
    assert find_identifier_values(spark, texts) == handles | {"late_99"}


def test_discovered_phone_number_includes_extension(spark):
    texts = [f"Phone: +1 555 010 01{n:02}" for n in range(20)]
    texts += ["Phone: 555 010 0199x12.", "Phone: 555 010 0198. Thanks"]
    assert find_identifier_values(spark, texts) == {"555 010 0199x12", "555 010 0198"}


def test_pattern_support_counts_custom_seeds_but_not_duplicates(spark):
    texts = [f"Patient PT-000{n} was seen" for n in range(5)]
    texts += ["Write to me@example.org"] * 50 + ["Write to room_101"]
    seeds = create_dataframe(
        spark, ({"value": f"PT-000{n}"} for n in range(4)), "value string"
    )
    assert find_identifier_values(spark, texts, seeds=seeds) == {
        f"PT-000{n}" for n in range(5)
    }


def test_report_contains_seed_span_counts_and_digest(spark, small_data):
    actual = index_by_id(personal_data_spans(spark, small_data))
    for n, text in read_document_texts(small_data).items():
        spans = find_seed_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in PII_PATTERNS]
        assert actual[n][1:6] == (
            *counts,
            sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert set(serialized_spans) <= set(actual[n].spans.split(","))


def test_redaction_masks_overlapping_spans_once_and_preserves_other_data(spark):
    docs = make_dirty_documents(
        spark, "😀 1.2.3.4@example.org, +1 555 010 0199 or 10.0.0.1", "clean"
    )
    redacted_df = redact_personal_data(docs)
    assert redacted_df.dtypes == docs.dtypes
    assert {
        n: (row.text, row.n_chars, row.spans)
        for n, row in index_by_id(redacted_df).items()
    } == {
        1: ("😀 [EMAIL], [PHONE] or [IP]", 26, "own"),
        2: ("clean", None, "own"),
        3: (None, None, "own"),
    }
    assert find_personal_data(make_documents(spark, [])).isEmpty()


def test_redacts_every_email_in_long_list(spark):
    text = "".join(f"😀{n % 10} user{n}@example.org\n" for n in range(30_000))
    expected = "".join(f"😀{n % 10} [EMAIL]\n" for n in range(30_000))
    assert redact_personal_data(make_documents(spark, [text])).first().text == expected
