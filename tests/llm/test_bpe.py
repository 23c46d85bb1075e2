import json
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gearhum.llm.bpe import (
    BpeCodec,
    decode_documents,
    encode_documents,
    get_tokenizer_path,
)
from gearhum.llm.queries import TOKENIZER, bpe_round_trip
from gearhum.sources.literals import create_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    read_document_texts,
    make_dirty_documents,
)

LOSSLESS_TOKENIZER_FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module", params=[TOKENIZER, LOSSLESS_TOKENIZER_FILE])
def coders(request):
    path = get_tokenizer_path(request.param)
    return BpeCodec(path), Tokenizer.from_file(str(path))


def assert_tokenizers_match(tokenizer_pair, texts):
    codec, reference = tokenizer_pair
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    token_ids = codec.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == expected
    assert codec.decode(token_ids).to_pylist() == reference.decode_batch(
        expected, False
    )


@settings(max_examples=60, deadline=None, database=None)
@given(texts=st.lists(st.text() | st.text("aAé's \n1.İ<|>"), max_size=6))
def test_codec_matches_reference_on_arbitrary_text(coders, texts):
    assert_tokenizers_match(coders, texts)


def test_fast_path_character_classes_and_casing_match_reference(coders):
    code_points = [*range(0x500), *range(0x2000, 0x2030)]
    assert_tokenizers_match(
        coders, [f"a{c}B{c}{c}!{c}1 {c} '{c}" for c in map(chr, code_points)]
    )


def test_long_words_and_tied_ranks_merge_left_to_right(coders):
    repeat_counts = (2, 3, 47, 48, 49, 95, 96, 97, 2000)
    parts = ("a", "ab", "!", "é", "thein")
    assert_tokenizers_match(coders, [part * n for part in parts for n in repeat_counts])


def test_lossless_tokenizer_round_trips_text(spark):
    codec = BpeCodec(get_tokenizer_path(LOSSLESS_TOKENIZER_FILE))
    decoded = index_by_id(
        decode_documents(
            encode_documents(make_documents(spark, EDGE_CASE_TEXTS), codec), codec
        )
    )
    assert [decoded[doc_id].text for doc_id in sorted(decoded)] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


def test_decode_skips_null_and_unknown_token_ids(spark):
    rows = [{"doc_id": 1}, {"doc_id": 2, "ids": [0, None, -1, 10**6, 1]}]
    encoded_df = create_dataframe(spark, rows, "doc_id long, ids array<int>")
    decoded_df = decode_documents(encoded_df, BpeCodec(get_tokenizer_path(TOKENIZER)))
    assert sorted(decoded_df.collect()) == [(1, ""), (2, '! "')]


def test_encodes_all_dirty_rows_and_handles_empty_input(spark):
    codec = BpeCodec(get_tokenizer_path(TOKENIZER))
    rows = encode_documents(
        make_dirty_documents(spark, "the cat", "dog"), codec
    ).collect()
    assert sorted(len(row.ids) for row in rows) == [0, 0, 1, 2, 2, 2]
    assert encode_documents(make_documents(spark, []), codec).isEmpty()


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(get_tokenizer_path(TOKENIZER).read_text(encoding="utf-8"))
    spec["model"]["dropout"] = 0.1
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        BpeCodec(tmp_path / "other.json")


def test_round_trip_report_hashes_match_reference(spark, small_data):
    reference = Tokenizer.from_file(str(get_tokenizer_path(TOKENIZER)))
    expected = {}
    for doc_id, text in read_document_texts(small_data).items():
        token_ids = reference.encode(text or "", add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, token_ids)), reference.decode(
            token_ids, skip_special_tokens=False
        )
        expected[doc_id] = (
            doc_id,
            len(token_ids),
            *(sha256(part.encode()).hexdigest() for part in hash_inputs),
        )
    assert index_by_id(bpe_round_trip(spark, small_data)) == expected
