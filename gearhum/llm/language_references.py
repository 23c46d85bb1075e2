"""Per-language reference distributions of characters and words, learned from a noisy corpus."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearhum.llm.arrays import to_list_array, split_batches
from gearhum.llm.documents import sanitize_text
from gearhum.llm.text_measures import CHARACTER_CLASSES, TextSlice
from gearhum.storage.scratch import materialized

SLICE_BYTES = 2 << 20

_CANDIDATES_PER_WORD = 4
_STRATA, _STRATUM_WORDS = 9, 16
_SHARE_STEPS = 2000
_REFERENCE_SCHEMA = (
    "class_shares array<double>, words array<string>, word_shares array<double>"
)


class LanguageReference(NamedTuple):
    """Relative frequencies of a language's character classes and common words.

    The last entry of ``word_shares`` covers all other words.
    """

    class_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray


class LearnedReferences(dict[str, LanguageReference]):
    """References for the most frequent languages, held in memory by every task.

    If there are more languages, ``others`` is a DataFrame of their ``lang`` and ``reference``.
    """

    others: DataFrame | None = None


def learn_references(
    docs: DataFrame,
    num_common_words: int = 16,
    min_words: int = 50,
    min_docs: int = 10,
    max_languages: int = 500,
) -> LearnedReferences:
    """Learn a reference for each ``lang`` with ``min_docs`` texts of at least ``min_words`` words.

    All qualifying texts are used. Character class frequencies are medians, so they are robust to
    outliers. Texts are also stratified by length and the median across strata is used, so heavy
    duplication doesn't bias a reference either. The top ``max_languages`` are held in memory and
    the rest in a DataFrame. Rows with a null language are skipped, and empty input returns no
    references.
    """
    texts = docs.select(F.col("lang").cast("string"), sanitize_text().alias("text"))
    texts = texts.filter(F.col("lang").isNotNull())
    languages = materialized(
        _find_frequent_words(texts, num_common_words * _CANDIDATES_PER_WORD)
    )
    top_languages = languages.orderBy(F.desc("uses"), "lang").take(max_languages + 1)
    candidates = {row.lang: row.words for row in top_languages[:max_languages]}
    is_in_memory = F.col("lang").isin(list(candidates))
    has_overflow = len(top_languages) > max_languages
    if has_overflow:
        texts = texts.join(languages.filter(~is_in_memory).drop("uses"), "lang", "left")
    frequencies = _compute_typical_frequencies(texts, candidates, min_words, min_docs)

    references = LearnedReferences()
    if has_overflow:

        @F.udf(returnType=_REFERENCE_SCHEMA, useArrow=False)
        def build_reference_udf(
            words: list[str], lang_freqs: list[float]
        ) -> tuple[list, ...]:
            ref = _build_reference(words, lang_freqs, num_common_words)
            return ref.class_shares.tolist(), ref.words, ref.word_shares.tolist()

        frequencies = materialized(frequencies)
        overflow = frequencies.filter(~is_in_memory).join(languages, "lang")
        reference = build_reference_udf("words", "shares").alias("reference")
        references.others = materialized(overflow.select("lang", reference))
    for lang, lang_freqs in sorted(frequencies.filter(is_in_memory).collect()):
        references[lang] = _build_reference(
            candidates[lang], lang_freqs, num_common_words
        )
    return references


def _build_reference(
    candidates: list[str], frequencies: list[float], num_common_words: int
) -> LanguageReference:
    class_freqs, candidate_freqs = np.split(
        np.array(frequencies[:-1]), [len(CHARACTER_CLASSES)]
    )
    top_indices = np.argsort(-candidate_freqs, kind="stable")[:num_common_words]
    word_freqs = np.append(
        candidate_freqs[top_indices], max(0.0, 1 - candidate_freqs[top_indices].sum())
    )
    return LanguageReference(
        class_freqs / (class_freqs.sum() or 1),
        [candidates[index] for index in top_indices],
        word_freqs / word_freqs.sum(),
    )


def _find_frequent_words(texts: DataFrame, top_k: int) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", 4 * SLICE_BYTES):
            text_slice = TextSlice(batch["text"])
            langs = batch["lang"].dictionary_encode()
            keys = (
                langs.indices.to_numpy().astype(np.int64)[text_slice.owners] << 32
                | text_slice.codes
            )
            keys, occurrences = np.unique(keys, return_counts=True)
            words = text_slice.terms().take(keys.astype(np.uint32))
            counts = {
                "lang": langs.dictionary.take(keys >> 32),
                "word": words,
                "uses": occurrences,
            }
            yield pa.record_batch(counts).filter(pc.utf8_is_alpha(words))

    counts = texts.mapInArrow(count_words, "lang string, word string, uses long")
    counts = counts.groupBy("lang", "word").agg(F.sum("uses").alias("uses"))
    # Each task emits only its local top k, so no single task sorts a language's whole vocabulary.
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("uses"), "word")
    )
    top_words = counts.withColumn("rank", rank).filter(F.col("rank") <= top_k)
    words = F.array_sort(F.collect_list(F.struct("rank", "word")))["word"]
    return top_words.groupBy("lang").agg(
        words.alias("words"), F.sum("uses").alias("uses")
    )


def _compute_typical_frequencies(
    texts: DataFrame, candidates: dict[str, list[str]], min_words: int, min_docs: int
) -> DataFrame:
    """Compute typical per-language frequencies of character classes, candidates and other words.

    For languages missing from ``candidates``, candidate words are read from the ``words`` column.
    """

    def compute_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", SLICE_BYTES):
            for lang in batch["lang"].unique().to_pylist():
                lang_batch = batch.filter(pc.equal(batch["lang"], lang))
                words = candidates.get(lang)
                if words is None and "words" in lang_batch.column_names:
                    words = lang_batch["words"][0].as_py()
                if words is None:
                    continue
                text_slice = TextSlice(lang_batch["text"])
                has_min_words = text_slice.n_words >= max(1, min_words)
                counts = text_slice.class_counts(), *text_slice.word_counts([words])
                frequencies = np.hstack(
                    [
                        c[has_min_words] / c[has_min_words].sum(axis=1, keepdims=True)
                        for c in counts
                    ]
                )
                quantized = np.rint(frequencies * _SHARE_STEPS).astype(np.int32)
                offsets = np.arange(len(quantized) + 1) * quantized.shape[1]
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(quantized)),
                        "stratum": text_slice.n_words[has_min_words]
                        // _STRATUM_WORDS
                        % _STRATA,
                        "steps": to_list_array(quantized.ravel(), offsets),
                    }
                )

    doc_features = texts.mapInArrow(
        compute_frequencies, "lang string, stratum long, steps array<int>"
    )
    exploded = doc_features.select(
        "lang", "stratum", F.posexplode("steps").alias("feature", "step")
    )
    # Use the mean for words: most are absent from most texts, so the median is uninformative.
    mean = F.sum(F.col("step") * F.col("count")) / F.sum("count")
    median = F.percentile("step", 0.5, F.col("count"))
    estimate = F.when(F.col("feature") < len(CHARACTER_CLASSES), median).otherwise(mean)
    return (
        exploded.groupBy("lang", "feature", "stratum", "step")
        .count()
        .groupBy("lang", "feature", "stratum")
        .agg(estimate.alias("step"), F.sum("count").alias("docs"))
        .groupBy("lang", "feature")
        .agg(
            (F.median("step") / _SHARE_STEPS).alias("share"),
            F.sum("docs").alias("docs"),
        )
        .filter(F.col("docs") >= min_docs)
        .groupBy("lang")
        .agg(
            F.array_sort(F.collect_list(F.struct("feature", "share")))["share"].alias(
                "shares"
            )
        )
    )
