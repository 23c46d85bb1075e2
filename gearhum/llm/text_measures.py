"""Counts and histograms used by the quality rules, computed for one slice of texts at a time."""

import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gearhum.llm.arrays import (
    get_byte_buffer,
    decode_code_points,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
    split_words,
)

SYMBOLS = "#*$%&|<>"
CHARACTER_CLASSES = (
    "lower",
    "upper",
    "uncased",
    "digit",
    "space",
    "punctuation",
    "symbol",
)

_CLASS_OF_CATEGORY = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "uncased",
    "M": "uncased",
    "N": "digit",
    "P": "punctuation",
}
_WORD_STRIP_CHARS = ".,;:!?\"'()"


class TextSlice:
    """A batch of non-null texts, split into words once and reused for all metrics."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        words, self.offsets = split_words(texts)
        words = words.dictionary_encode()
        self.vocabulary = words.dictionary
        self.codes = words.indices.to_numpy()
        self.owners, self.n_words = offsets_to_segment_ids(self.offsets), np.diff(
            self.offsets
        )

    def terms(self) -> pa.Array:
        """Return the vocabulary lowercased and stripped of surrounding punctuation."""
        return pc.utf8_lower(pc.ascii_trim(self.vocabulary, _WORD_STRIP_CHARS))

    def word_chars(self) -> np.ndarray:
        return sum_segments(
            pc.utf8_length(self.vocabulary).to_numpy()[self.codes], self.offsets
        )

    def n_symbols(self) -> np.ndarray:
        data, offsets = get_byte_buffer(self.texts)
        is_symbol = np.isin(np.arange(256), list(SYMBOLS.encode()))
        return np.diff(np.searchsorted(np.flatnonzero(is_symbol[data]), offsets))

    def n_dup_lines(self) -> np.ndarray:
        """Count the non-blank lines in each text that duplicate an earlier line."""
        lines, offsets = flatten_lists(pc.split_pattern(self.texts, "\n"))
        non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
        keys = offsets_to_segment_ids(offsets).astype(np.int64) << 32 | _factorize(
            lines
        )
        n_distinct = np.bincount(
            np.unique(keys[non_blank]) >> 32, minlength=len(self.texts)
        )
        return sum_segments(non_blank, offsets) - n_distinct

    def n_repeat_words(self) -> np.ndarray:
        """Count the words covered by a trigram that occurs more than once in the same text."""
        codes = self.codes
        text_ids = self.owners.astype(np.int64)
        vocab_size = len(self.vocabulary)
        starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
        bigrams = _factorize(
            (text_ids[starts] * vocab_size + codes[starts]) * vocab_size
            + codes[starts + 1]
        )
        is_repeated = np.bincount(bigrams)[bigrams] > 1
        starts = starts[is_repeated]
        bigrams = bigrams[is_repeated]
        trigrams = _factorize(bigrams.astype(np.int64) * vocab_size + codes[starts + 2])
        covered = np.zeros(len(codes), bool)
        covered[starts[np.bincount(trigrams)[trigrams] > 1, None] + np.arange(3)] = True
        return sum_segments(covered, self.offsets)

    def class_counts(self) -> np.ndarray:
        """Return one row per text with its character count for each of ``CHARACTER_CLASSES``."""
        code_points = decode_code_points(get_byte_buffer(self.texts)[0])
        frequencies = np.bincount(code_points)
        class_ids = np.zeros(len(frequencies), np.uint8)
        for code_point in np.flatnonzero(frequencies):
            class_ids[code_point] = CHARACTER_CLASSES.index(
                _character_class(chr(code_point))
            )
        text_ids = offsets_to_segment_ids(
            lengths_to_offsets(pc.utf8_length(self.texts))
        )
        n_classes = len(CHARACTER_CLASSES)
        counts = np.bincount(
            text_ids * n_classes + class_ids[code_points],
            minlength=len(self.texts) * n_classes,
        )
        return counts.reshape(-1, n_classes)

    def word_counts(self, word_lists: Sequence[list[str]]) -> Iterator[np.ndarray]:
        """Yield a text-by-word count matrix per list, with a final column for all other words.

        The texts are scanned once, regardless of the number of lists.
        """
        search_terms = list(set().union(*word_lists))
        term_ids = pc.index_in(
            self.terms(), pa.array(search_terms, pa.string())
        ).fill_null(-1)
        term_ids = term_ids.to_numpy()[self.codes]
        matches = np.flatnonzero(term_ids >= 0)
        postings = np.sort(
            term_ids[matches].astype(np.int64) << 32 | self.owners[matches]
        )
        boundaries = np.searchsorted(postings, np.arange(1, len(search_terms)) << 32)
        inverted_index = dict(
            zip(search_terms, np.split(postings.astype(np.int32), boundaries))
        )
        for words in word_lists:
            counts = [
                np.bincount(inverted_index[word], minlength=len(self.texts))
                for word in words
            ]
            yield np.array([*counts, self.n_words - sum(counts)]).T


def _character_class(character: str) -> str:
    if character.isspace():
        return "space"
    category = "S" if character in SYMBOLS else unicodedata.category(character)
    return _CLASS_OF_CATEGORY.get(category) or _CLASS_OF_CATEGORY.get(
        category[0], "symbol"
    )


def _factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as dense integer codes, one per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy()
