"""Byte-pair encoding and decoding of documents using a ``tokenizer.json`` vocabulary.

Both are map-only operations with no shuffle. A task encodes each distinct word in a batch once,
using the rank arrays of :mod:`gearhum.llm.merges`, then gathers the token ids for each text.
"""

import json
import os
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gearhum.llm.arrays import (
    to_binary_array,
    get_byte_buffer,
    decode_code_points,
    flatten_lists,
    to_list_array,
    split_batches,
    split_words,
)
from gearhum.llm.documents import sanitize_text
from gearhum.llm.merges import MergeTable

SLICE_BYTES = 12 << 20

# Pipeline steps of a tokenizer that lowercases and splits into words, digits and punctuation.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# The fast path covers most of Latin, basic Cyrillic, dashes and quotes, but not the space or
# apostrophe. These characters are already normalized, and their category and lowercase form
# don't depend on context or Unicode version.
_SLOW_PATH_CHAR_PATTERN = (
    r"[^!-&(-~\x{A1}-\x{12F}\x{131}-\x{17F}\x{400}-\x{45F}\x{2010}-\x{2027}]"
)
_UNICODE_CATEGORIES = np.uint8(
    [ord(unicodedata.category(chr(code_point))[0]) for code_point in range(0x2028)]
)


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary symbol: itself if visible, else U+0100 onwards."""
    unused_code_points = iter(range(256, 512))
    is_visible = [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
    return [
        chr(byte if is_visible[byte] else next(unused_code_points))
        for byte in range(256)
    ]


class BpeCodec:
    """Byte-level BPE encoder and decoder with an optional end-of-word suffix.

    The tokenizer file is read on the driver, and the codec is serialized with the tasks.
    """

    def __init__(self, path: str | Path):
        spec_json = Path(path).read_text(encoding="utf-8")
        spec = json.loads(spec_json)
        tokenizer = Tokenizer.from_str(spec_json)
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        symbols = _bytes_to_unicode()
        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._merges = MergeTable(np.array(merges, np.int32).reshape(-1, 3))
        self._inner_ids = np.array([vocab[symbol] for symbol in symbols], np.int32)
        self._final_ids = np.array(
            [vocab[symbol + word_suffix] for symbol in symbols], np.int32
        )
        self._symbol_bytes = {ord(symbol): byte for byte, symbol in enumerate(symbols)}

        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_patterns = [regex.escape(token) for token in longest_first]
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._by_word = (
            (spec["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and spec["pre_tokenizer"].get("pretokenizers") == _WORD_PRE_TOKENIZERS
            and not any(regex.search(r"\s", token) for token in self._added)
        )

        self.size = tokenizer.get_vocab_size()
        self._decodes_bytes = spec["decoder"] is not None
        to_bytes = self._spelled_bytes if self._decodes_bytes else str.encode
        tokens = map(tokenizer.id_to_token, range(self.size))
        self._tokens = pa.array(
            [t.encode() if t in self._added else to_bytes(t) for t in tokens]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts to token ids. Special tokens are recognized in the text but never added."""
        if not self._by_word:
            return self._encode_any(texts)
        words, offsets = split_words(texts)
        words = words.dictionary_encode()
        pattern = "|".join([_SLOW_PATH_CHAR_PATTERN, *self._added_patterns])
        is_slow_path = pc.match_substring_regex(words.dictionary, pattern)
        fast_path_ids = self._encode_plain(
            words.dictionary.filter(pc.invert(is_slow_path))
        )
        ids = pa.concat_arrays(
            [fast_path_ids, self._encode_any(words.dictionary.filter(is_slow_path))]
        )
        inverse_order = np.empty(len(ids), np.int32)
        inverse_order[pc.sort_indices(is_slow_path)] = np.arange(len(ids))
        return _concat_lists(ids.take(inverse_order), words.indices, offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Without a decoder, tokens are joined with spaces."""
        values, offsets = flatten_lists(ids)
        tokens = to_list_array(self._tokens.take(values), offsets)
        if not self._decodes_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode fast-path words, split into letter runs, single digits and runs of the rest."""
        data, offsets = get_byte_buffer(pc.utf8_lower(words))
        categories = _UNICODE_CATEGORIES[decode_code_points(data)]
        is_letter = categories == ord("L")
        is_digit = categories == ord("N")
        is_piece_start = (
            (is_letter[1:] != is_letter[:-1]) | is_digit[1:] | is_digit[:-1]
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[np.flatnonzero(data >> 6 != 0b10)[1:][is_piece_start]] = (
            is_boundary[offsets]
        ) = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._merge(pieces.dictionary)
        return _concat_lists(ids, pieces.indices, np.searchsorted(boundaries, offsets))

    def _encode_any(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts one at a time using the configured pre-tokenizer (the slow path)."""
        piece_to_index = {token: index for index, token in enumerate(self._added)}
        indices, offsets = [], [0]
        for text in texts.to_pylist():
            indices += [
                piece_to_index.setdefault(piece, len(piece_to_index))
                for piece in self._pieces(text)
            ]
            offsets.append(len(indices))
        added_ids = pa.array(
            [[token_id] for token_id in self._added.values()], pa.list_(pa.int32())
        )
        merged_ids = self._merge(
            pa.array(list(piece_to_index)[len(added_ids) :], pa.binary())
        )
        ids = pa.concat_arrays([added_ids, merged_ids])
        return _concat_lists(ids, pa.array(indices, pa.int32()), np.array(offsets))

    def _pieces(self, text: str) -> Iterator[str | bytes]:
        """Pre-tokenize a text, yielding added tokens as strings and all other pieces as bytes."""
        added_pattern = "|".join(self._added_patterns)
        for part in (
            regex.split(f"({added_pattern})", text) if added_pattern else [text]
        ):
            if part in self._added:
                yield part
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                for piece, _ in self._splitter.pre_tokenize_str(normalized):
                    yield self._spelled_bytes(piece)

    def _merge(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = get_byte_buffer(pieces)
        ids = self._inner_ids[data]
        last_indices = offsets[1:] - 1
        ids[last_indices] = self._final_ids[data[last_indices]]
        return self._merges.apply(ids, offsets)

    def _spelled_bytes(self, symbols: str) -> bytes:
        return symbols.translate(self._symbol_bytes).encode("latin-1")


def _concat_lists(
    lists: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Gather the lists at ``indices`` and concatenate them into one list per segment."""
    gathered = lists.take(indices)
    return to_list_array(gathered.values, gathered.offsets.to_numpy()[offsets])


def _validate_tokenizer_spec(spec: dict) -> None:
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = [name for name in model_options if spec["model"].get(name)]
    unsupported += [
        name
        for name in token_options
        if any(token[name] for token in spec["added_tokens"])
    ]
    if spec["model"]["type"] != "BPE" or "ByteLevel" not in json.dumps(
        spec["pre_tokenizer"]
    ):
        unsupported.append("a model other than byte-level BPE")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the decoder {spec['decoder']['type']}")
    if unsupported:
        raise ValueError(
            f"the tokenizer uses what is not supported: {', '.join(unsupported)}"
        )


def encode_documents(
    docs: DataFrame, codec: BpeCodec, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``ids``, optionally with the ``decoded`` text.

    Null or empty text yields no ids. Texts and words are never truncated. Duplicate rows and rows
    with a null id each produce their own output row. Other columns are ignored.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", SLICE_BYTES):
            encoded = batch.append_column("ids", codec.encode(batch["text"]))
            for chunk in split_batches([encoded], "text", SLICE_BYTES // 8):
                chunk = chunk.drop_columns("text")
                if with_decoded:
                    chunk = chunk.append_column("decoded", codec.decode(chunk["ids"]))
                yield chunk

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return texts.mapInArrow(encode_batches, schema)


def decode_documents(encoded: DataFrame, codec: BpeCodec) -> DataFrame:
    """Decode ``ids`` and return ``doc_id`` and ``text``, skipping null and unknown token ids."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
            )

    valid_ids = F.filter("ids", lambda token_id: token_id.between(0, codec.size - 1))
    ids = F.coalesce(valid_ids, F.array()).cast("array<int>")
    sanitized = encoded.select(F.col("doc_id").cast("long"), ids.alias("ids"))
    return sanitized.mapInArrow(decode_batches, "doc_id long, text string")
