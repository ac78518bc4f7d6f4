"""Toxicity filtering with a convolutional classifier and per-language calibrated thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricewright.functions.sql import named_columns
from pricewright.llm.documents import remove, texts
from pricewright.llm.learning import SampleLimits, binary_labels, fit_on_sample
from pricewright.llm.text_cnn import Segments, TextCnn, fit_text_cnn
from pricewright.llm.words import map_texts
from pricewright.sources.scratch import stage

DEFAULT_THRESHOLD = 0.3
CANDIDATE_THRESHOLDS = tuple(step / 20 for step in range(1, 20))

# Penalty, in errors per unit of threshold change, that keeps languages with few labels near the default.
THRESHOLD_INERTIA = 10


def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    language: str = "lang",
    limits: SampleLimits = SampleLimits(),
) -> DataFrame:
    """Return each row's key, ``lang``, ``score``, per-language ``threshold`` and ``rejected`` flag.

    The model is fitted on a bounded sample of the labelled documents, and the thresholds on all of them.
    Scores depend only on the text. A row is rejected if its score is at or above the threshold.

    Null and empty texts are scored as having no words, and long texts are not truncated. Null or unlabelled
    languages use the default threshold. Null labels are ignored; with no labels, every score is 0.1. Rows are
    classified independently, even with null or duplicate ids. Empty input produces empty output.
    """
    valid_labels = binary_labels(labels, label)
    model = fit_toxicity(docs, valid_labels, limits)
    text_df = texts(docs, col(language).cast("string").alias("lang"))
    scores = stage(
        map_texts(text_df, lambda batch: [model.probabilities(batch)], "score double"),
        "scores",
    )
    thresholds = stage(
        calibrate_thresholds(scores.join(valid_labels, "doc_id")), "thresholds"
    )
    with_thresholds = scores.join(thresholds, "lang", "left").fillna(
        {"threshold": DEFAULT_THRESHOLD}
    )
    return with_thresholds.selectExpr(
        *scores.columns, "threshold", "score >= threshold AS rejected"
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Drop the rows rejected by ``classify_toxicity``, preserving all columns.

    Rows with the same id and text are dropped together, even if their languages differ.
    """
    return remove(
        docs,
        stage(classify_toxicity(docs, labels, **options).where("rejected"), "toxic"),
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> TextCnn:
    """Train the classifier on a bounded sample of the documents that have a ``label``."""
    return fit_on_sample(
        docs, labels, limits, lambda batch: Segments.of(batch).by_text(), fit_text_cnn
    )


def calibrate_thresholds(labelled_scores: DataFrame) -> DataFrame:
    """Select the ``threshold`` per ``lang`` that minimises the penalised error count. Ties go to the lowest."""
    cost_exprs = [
        f"struct(count_if((score >= {threshold}D) != (label = 1))"
        f" + {THRESHOLD_INERTIA * abs(threshold - DEFAULT_THRESHOLD):.6f}D AS cost, {threshold}D AS threshold)"
        for threshold in CANDIDATE_THRESHOLDS
    ]
    return labelled_scores.groupBy("lang").agg(
        *named_columns(threshold=f"least({', '.join(cost_exprs)}).threshold")
    )
