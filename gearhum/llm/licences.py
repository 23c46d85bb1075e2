"""Detect licences in documents with a paragraph classifier, using native DataFrame functions.

A multinomial logistic regression on sparse word n-grams assigns each paragraph a licence family or
``unknown``. The temperature and the ``unknown`` class bias are calibrated on a holdout set. A
prediction is confirmed if the paragraph also contains most of one of the family's templates.

The scan broadcast-joins n-grams to the model's bounded vocabulary and shuffles only the matches.
"""

import json
import math
from collections import Counter
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearhum.llm.documents import select_document_texts
from gearhum.llm.licence_notices import UNKNOWN, templates, generate_augmented_examples
from gearhum.storage.scratch import materialized

MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.7

_MAX_NGRAM_SIZE = 3
_MAX_VOCABULARY = 50_000
# N-grams that start with a stop word are skipped, which avoids most of the work on ordinary prose.
_STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with"
)
# Matches a blank line or a line break that follows a sentence. Wrapped lines are not split.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n|[.!?]\r\n)|[\t\r ]*+\n)"
_TEMPLATES_TYPE = "array<array<array<string>>>"
_TEMPERATURES = (0.4, 0.5, 0.7, 1.0, 1.4, 2.0, 3.0)
_UNKNOWN_BIASES = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


class Template(NamedTuple):
    """A template's n-grams. ``telling`` is the distinctive subset, absent from most families."""

    grams: list[str]
    telling: list[str]


@dataclass(frozen=True)
class LicenceModel:
    """A calibrated classifier with n-gram weights and templates for each licence family."""

    families: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: dict[str, list[Template]]


def train_licence_model(
    spark: SparkSession, examples: DataFrame | None = None, max_examples: int = 10_000
) -> LicenceModel:
    """Train the classifier on the built-in notices and up to ``max_examples`` custom examples.

    ``examples`` has the columns ``family`` (which may be new or ``unknown``), ``text`` (a single
    paragraph) and ``is_template``. A quarter of all non-template rows are held out for calibration.
    """
    built_in = [(*row, True) for row in templates()] + [
        (*row, False) for row in generate_augmented_examples()
    ]
    df = _materialize_rows(
        spark, built_in, family="string", text="string", is_template="boolean"
    )
    if examples is not None:
        custom_examples = examples.select(*df.columns).dropna()
        df = df.union(
            custom_examples.orderBy(F.xxhash64(*df.columns)).limit(max_examples)
        )
    grams = _extract_ngrams(df, df.columns, ~F.col("word").isin(_STOP_WORDS.split()))
    labelled = grams.groupBy(*df.columns).agg(
        F.sort_array(F.collect_set("gram")).alias("grams")
    )
    labelled = materialized(labelled.coalesce(1).sortWithinPartitions(*df.columns))
    is_holdout = ~F.col("is_template") & (F.pmod(F.xxhash64("text"), F.lit(4)) == 0)

    gram_stats = labelled.filter(~is_holdout).select(
        F.explode("grams").alias("gram"), "is_template"
    )
    gram_stats = gram_stats.groupBy("gram").agg(
        F.max("is_template").alias("needed"), F.count("*").alias("n")
    )
    top_grams = gram_stats.orderBy(F.desc("needed"), F.desc("n"), "gram").take(
        _MAX_VOCABULARY
    )
    vocabulary = [row.gram for row in top_grams]
    template_grams = F.collect_list(F.when(F.col("is_template"), F.col("grams")))
    template_grams = dict(
        sorted(labelled.groupBy("family").agg(template_grams).collect())
    )
    families = list(template_grams)

    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    label = F.array_position(F.lit(families), F.col("family")) - 1
    vectors = vectorizer.transform(labelled).withColumn("label", label)
    regression = LogisticRegression(
        family="multinomial", regParam=3e-4, standardization=False, maxIter=40
    )
    lr_model = regression.fit(vectors.filter(~is_holdout))
    predictions = lr_model.transform(vectors.filter(is_holdout))
    predictions = predictions.select(
        "label", vector_to_array("rawPrediction")
    ).collect()
    temperature, biases = _fit_calibration(predictions, families)
    return LicenceModel(
        families,
        (lr_model.interceptVector.toArray() / temperature + biases).tolist(),
        dict(
            zip(
                vocabulary,
                (lr_model.coefficientMatrix.toArray().T / temperature).tolist(),
            )
        ),
        _build_templates(template_grams),
    )


def classify_paragraphs(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = MIN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return one row for each paragraph whose predicted ``family`` is not ``unknown``.

    ``paragraph`` is its index in the document. ``similarity`` is the best score over the family's
    templates: the fraction of a template's n-grams found in the paragraph, or the fraction of its
    distinctive n-grams if that is lower. ``confirmed`` is true when ``similarity`` and
    ``probability`` both meet their thresholds. Ties go to the family that sorts first.
    """
    paragraphs = select_document_texts(docs).select(
        "doc_id",
        F.posexplode(F.split("text", _PARAGRAPH_BREAK)).alias("paragraph", "text"),
    )
    spark = docs.sparkSession
    keys = ["doc_id", "paragraph"]
    weights = F.broadcast(
        _materialize_rows(
            spark, model.weights.items(), gram="string", w="array<double>"
        )
    )
    family_templates = _materialize_rows(
        spark, model.templates.items(), family="string", templates=_TEMPLATES_TYPE
    )

    # Words contain only letters and digits, so they need no SQL escaping.
    first_words = ", ".join(
        sorted({f"'{gram.partition(' ')[0]}'" for gram in model.weights})
    )
    grams = _extract_ngrams(paragraphs, keys, F.expr(f"word IN ({first_words})"))
    matched_grams = (
        grams.join(weights, "gram", "left_semi").repartition(*keys).distinct()
    )
    logits = F.array(
        *(F.sum(F.col("w")[i]) + bias for i, bias in enumerate(model.intercepts))
    )
    scored = matched_grams.join(weights, "gram").groupBy(*keys)
    scored = scored.agg(logits.alias("logits"), F.collect_list("gram").alias("grams"))

    max_logit = F.array_max("logits")
    family = F.element_at(
        F.lit(model.families), F.array_position("logits", max_logit).cast("int")
    )
    sum_exp = F.aggregate(
        "logits", F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
    )
    predictions = scored.withColumns({"family": family, "probability": 1 / sum_exp})
    candidates = predictions.filter(F.col("family") != UNKNOWN).join(
        F.broadcast(family_templates), "family"
    )
    similarities = F.transform(
        "templates",
        lambda template: F.array_min(F.transform(template, _ngram_containment)),
    )
    candidates = candidates.withColumn(
        "similarity", F.coalesce(F.array_max(similarities), F.lit(0.0))
    )
    is_confirmed = (F.col("probability") >= min_probability) & (
        F.col("similarity") >= min_similarity
    )
    notices = candidates.select(*keys, "family", "probability", "similarity")
    return notices.withColumn("confirmed", is_confirmed)


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = MIN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return each document's sorted licence ``families`` confirmed by :func:`classify_paragraphs`.

    ``family`` is the most probable of them, or ``unknown``, with its ``probability`` and
    ``similarity``. ``n_notices`` counts confirmed paragraphs, and ``n_doubtful`` counts unconfirmed
    predictions, which should be reviewed.

    Null or empty text is classified as ``unknown``, and long text is not truncated. Null and
    duplicate ids are handled as in :func:`~gearhum.llm.documents.deduplicate_by_id`. Extra columns
    are ignored, and empty input returns an empty DataFrame.
    """
    is_confirmed = F.col("confirmed")
    notices = classify_paragraphs(docs, model, min_probability, min_similarity)
    doc_licences = notices.groupBy("doc_id").agg(
        F.max(
            F.when(is_confirmed, F.struct("probability", "similarity", "family"))
        ).alias("best"),
        F.sort_array(F.collect_set(F.when(is_confirmed, F.col("family")))).alias(
            "families"
        ),
        F.count_if(is_confirmed).alias("n_notices"),
        F.count_if(~is_confirmed).alias("n_doubtful"),
    )
    results = (
        select_document_texts(docs)
        .select("doc_id")
        .join(doc_licences, "doc_id", "left")
    )
    return results.fillna(0, ["n_notices", "n_doubtful"]).select(
        "doc_id",
        F.coalesce("best.family", F.lit(UNKNOWN)).alias("family"),
        "best.probability",
        "best.similarity",
        F.coalesce("families", F.array()).alias("families"),
        "n_notices",
        "n_doubtful",
    )


def _ngram_containment(grams: Column) -> Column:
    return F.try_divide(F.size(F.array_intersect(grams, "grams")), F.size(grams))


def _build_templates(
    template_grams: dict[str, list[list[str]]],
) -> dict[str, list[Template]]:
    family_counts = Counter(
        gram
        for gram_lists in template_grams.values()
        for gram in set().union(*gram_lists)
    )
    distinctive = {
        gram for gram, count in family_counts.items() if 2 * count < len(template_grams)
    }
    return {
        family: [
            Template(grams, sorted(distinctive.intersection(grams)))
            for grams in gram_lists
        ]
        for family, gram_lists in template_grams.items()
    }


def _extract_ngrams(
    paragraphs: DataFrame, keys: list[str], first_word_filter: Column
) -> DataFrame:
    """Explode ``text`` into ``gram`` rows whose first ``word`` satisfies ``first_word_filter``."""
    normalized_text = F.replace(F.lower("text"), F.lit("licence"), F.lit("license"))
    words = F.regexp_extract_all(normalized_text, F.lit(r"[\p{L}0-9]+"), 0)
    tokens = paragraphs.select(*keys, words.alias("words"))
    tokens = tokens.select("*", F.posexplode_outer("words").alias("at", "word")).filter(
        first_word_filter
    )
    grams = [F.col("word")]
    for offset in range(1, _MAX_NGRAM_SIZE):
        grams.append(
            F.concat(grams[-1], F.lit(" "), F.get("words", F.col("at") + offset))
        )
    return tokens.select(*keys, F.explode(F.array(*grams)).alias("gram")).dropna(
        subset="gram"
    )


def _fit_calibration(
    predictions: list, families: list[str]
) -> tuple[float, list[float]]:
    """Grid-search for the temperature and per-family biases with the lowest holdout log loss."""

    def log_loss(params: tuple[float, list[float]]) -> float:
        temperature, biases = params
        loss = 0.0
        for label, logits in predictions:
            scaled = [logit / temperature + bias for logit, bias in zip(logits, biases)]
            loss += math.log(sum(math.exp(logit - scaled[label]) for logit in scaled))
        return loss

    bias_grid = (
        [bias * (family == UNKNOWN) for family in families] for bias in _UNKNOWN_BIASES
    )
    return min(product(_TEMPERATURES, bias_grid), key=log_loss)


def _materialize_rows(spark: SparkSession, rows, **column_types: str) -> DataFrame:
    """Create a small DataFrame from tuples, materialized to keep its values out of query plans."""
    rows_json = json.dumps([dict(zip(column_types, row, strict=True)) for row in rows])
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in column_types.items()
    )
    values = F.inline(F.from_json(F.lit(rows_json), f"array<struct<{fields}>>"))
    return materialized(spark.range(1, numPartitions=1).select(values))
