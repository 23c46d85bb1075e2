"""Quality rules: reject documents that are short, repetitive or unlike any known language.

A document's character class and common word distributions are compared with the references from
:mod:`gearhum.llm.language_references` by Jensen-Shannon distance. Evaluation is map-only, unless
there are more languages than a task holds in memory; the remaining references are then joined in.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearhum.llm.arrays import iter_chunk_ranges
from gearhum.llm.documents import sanitize_text
from gearhum.llm.language_references import (
    SLICE_BYTES,
    LanguageReference,
    LearnedReferences,
    learn_references,
)
from gearhum.llm.text_measures import TextSlice

References = Mapping[str, LanguageReference]

QUALITY_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, closest_lang string, class_distance double, "
    "word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Distances range from 0 for identical histograms to 1 for disjoint ones.

    Histograms of short texts suffer from sampling noise. Words are therefore only compared for
    texts with at least ``min_compared_words``, and both distance thresholds are relaxed by
    ``chance_factor`` times the expected divergence of a same-length sample from the reference.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.18
    max_word_distance: float = 0.25
    min_compared_words: int = 100
    chance_factor: float = 2.0


def evaluate_quality(
    docs: DataFrame,
    references: References | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics and ``kept`` flag.

    ``base_failed`` is set if a text has too few words, or too many in repeated trigrams. Any other
    text is kept if both distances to the closest reference are within the thresholds, so a wrong
    or null ``lang`` is tolerated. Each text is compared with all in-memory references and with the
    reference for its own ``lang``, so a language too rare to have one falls back to the closest.
    If there is no reference to compare with, only the base rules apply. By default the references
    are learned from ``docs``.

    Null or empty texts have no words and fail with null distances; long texts are not truncated.
    Duplicate rows and rows with a null id each produce an output row, other columns are ignored,
    and empty input returns no rows.
    """
    df, result = _prepare_quality_evaluation(docs, references, rules)
    return df.select("doc_id", result.alias("verdict")).select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame,
    references: References | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all columns unchanged."""
    df, result = _prepare_quality_evaluation(docs, references, rules)
    return df.filter(result["kept"]).select("docs.*")


def jensen_shannon_distance(counts: np.ndarray, ref_probs: np.ndarray) -> np.ndarray:
    """Compute the base-2 Jensen-Shannon distance from each row of ``counts`` to ``ref_probs``."""
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    divergence = (
        _entropy((probs + ref_probs) / 2) - (_entropy(probs) + _entropy(ref_probs)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


def _prepare_quality_evaluation(
    docs: DataFrame, references: References | None, rules: QualityRules
) -> tuple[DataFrame, Column]:
    """Return the DataFrame to evaluate (input aliased as ``docs``) and the result column."""
    if references is None:
        references = learn_references(docs, min_words=rules.min_words)
    in_memory_refs = dict(references)
    df = docs.alias("docs")
    joined_cols = []
    if isinstance(references, LearnedReferences) and references.others is not None:
        same_lang = F.col("docs.lang").cast("string") == F.col("others.lang")
        df = df.join(references.others.alias("others"), same_lang, "left")
        joined_cols = ["others.lang", "others.reference"]

    @F.arrow_udf(QUALITY_RESULT_SCHEMA)
    def quality_verdict(texts: pa.Array, *joined_arrays: pa.Array) -> pa.Array:
        chunk_ranges = iter_chunk_ranges(
            pc.binary_length(texts).to_numpy(), SLICE_BYTES
        )
        return pa.concat_arrays(
            [
                _evaluate_batch(
                    TextSlice(texts[a:b]),
                    [c[a:b] for c in joined_arrays],
                    in_memory_refs,
                    rules,
                )
                for a, b in chunk_ranges
            ]
        )

    return df, quality_verdict(sanitize_text(), *joined_cols)


def _iter_language_comparisons(
    batch: TextSlice, joined_arrays: list[pa.Array], in_memory_refs: References
) -> Iterator[tuple[str, LanguageReference, np.ndarray, np.ndarray]]:
    """Yield each language, its reference, the rows to compare and their reference word counts."""
    counts_by_lang = batch.word_counts(
        [reference.words for reference in in_memory_refs.values()]
    )
    for (lang, reference), word_counts in zip(
        in_memory_refs.items(), counts_by_lang, strict=True
    ):
        yield lang, reference, np.arange(len(word_counts)), word_counts
    if joined_arrays:
        langs, references = joined_arrays
        for lang in langs.drop_null().unique().to_pylist():
            rows = np.flatnonzero(pc.equal(langs, lang).fill_null(False))
            class_probs, common_words, word_probs = (
                references[int(rows[0])].as_py().values()
            )
            (word_counts,) = TextSlice(batch.texts.take(rows)).word_counts(
                [common_words]
            )
            yield lang, LanguageReference(
                np.array(class_probs), common_words, np.array(word_probs)
            ), rows, word_counts


def _evaluate_batch(
    batch: TextSlice,
    joined_arrays: list[pa.Array],
    in_memory_refs: References,
    rules: QualityRules,
) -> pa.StructArray:
    n_words = batch.n_words
    n_repeat_words = batch.n_repeat_words()
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive

    # Rank references by the larger of their two distance-to-threshold ratios.
    min_ratio = np.full(len(n_words), np.inf)
    closest_lang = np.full(len(n_words), None)
    distances = np.zeros((2, len(n_words)))
    all_class_counts = batch.class_counts()
    has_enough_words = n_words >= rules.min_compared_words
    for lang, reference, rows, word_counts in _iter_language_comparisons(
        batch, joined_arrays, in_memory_refs
    ):
        class_counts = all_class_counts[rows]
        class_distance = jensen_shannon_distance(class_counts, reference.class_shares)
        word_distance = jensen_shannon_distance(word_counts, reference.word_shares)
        class_ratio = class_distance / _adjust_for_sample_size(
            rules.max_class_distance, class_counts, rules.chance_factor
        )
        word_ratio = word_distance / _adjust_for_sample_size(
            rules.max_word_distance, word_counts, rules.chance_factor
        )
        ratio = np.maximum(class_ratio, word_ratio * has_enough_words[rows])
        is_closer = (ratio < min_ratio[rows]) & (n_words[rows] > 0)
        min_ratio[rows[is_closer]], closest_lang[rows[is_closer]] = (
            ratio[is_closer],
            lang,
        )
        distances[:, rows[is_closer]] = (
            class_distance[is_closer],
            word_distance[is_closer],
        )

    passes_distance_check = (min_ratio <= 1) | np.isinf(min_ratio)
    metrics = {
        "n_words": n_words,
        "word_chars": batch.word_chars(),
        "n_symbols": batch.n_symbols(),
        "n_dup_lines": batch.n_dup_lines(),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": passes_distance_check & ~base_failed,
        "closest_lang": pa.array(closest_lang, pa.string()),
        "class_distance": pa.array(distances[0], mask=np.isinf(min_ratio)),
        "word_distance": pa.array(distances[1], mask=np.isinf(min_ratio)),
    }
    return pa.record_batch(metrics).to_struct_array()


def _adjust_for_sample_size(
    threshold: float, counts: np.ndarray, chance_factor: float
) -> np.ndarray:
    expected_divergence = (counts.shape[1] - 1) / (
        8 * np.log(2) * np.maximum(counts.sum(axis=1), 1)
    )
    return np.sqrt(threshold**2 + chance_factor * expected_divergence)
