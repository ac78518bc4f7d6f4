"""Tests for the quality and toxicity classifiers: held-out accuracy, calibration, gradients and edge cases."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from pricewright.llm import queries
from pricewright.llm.learning import SampleLimits, binary_labels, fit_on_sample, sigmoid
from pricewright.llm.quality_classifier import fit_quality_classifier, fit_temperature
from pricewright.llm.random_indexing import WordVectors, fit_word_vectors
from pricewright.llm.text_cnn import Segments, _embedding_rows, fit_text_cnn
from pricewright.llm.toxicity import calibrate_thresholds, classify_toxicity
from tests.llm.corpora import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    inject_toxic_words,
)
from tests.support import assert_same_rows, frame, collect_as_dict, collect_rows

EDGE_CASE_LABELS = [(None, 1, 1), (9001, None, None), (77_777, 0, 1), (0, None, None)]


def generate_low_quality_text(seed: int) -> str:
    words = generate_text(seed).split()
    return " | ".join(words) if seed % 2 else " ".join(words[:2] * 40)


def get_pooled_vectors(spark, vectors: WordVectors, words: list[str]) -> np.ndarray:
    pooled = vectors.pool(documents(spark, enumerate(words)).select("doc_id", "text"))
    return np.array(
        [vector[: vectors.dimensions] for _, vector in sorted(collect_rows(pooled))]
    )


def test_words_in_similar_contexts_get_similar_vectors(spark):
    rng = random.Random(0)
    templates = {
        "we feed the {} every day": ("cat", "dog"),
        "prices rose by {} last year": ("half", "tenfold"),
    }
    texts = [
        template.format(rng.choice(words))
        for template, words in templates.items()
        for _ in range(50)
    ]
    vectors = fit_word_vectors(documents(spark, enumerate(texts)))
    cat, dog, half = get_pooled_vectors(spark, vectors, ["cat", "dog", "half"])
    assert cat @ dog > 0.99 and cat @ half < 0.5


def test_vector_lookup_is_correct_for_large_sharded_vocabulary(spark):
    words = [f"w{i}" for i in range(40_000)]
    texts = [f"{('feed', 'sell')[i % 2]} {word}" for i, word in enumerate(words)]
    vectors = fit_word_vectors(documents(spark, enumerate(texts)), shard_bytes=100_000)
    pooled = get_pooled_vectors(
        spark, vectors, words[:2000] + [f"unseen{i}" for i in range(100)]
    )
    assert np.allclose(pooled[0:2000:2], pooled[0]) and np.allclose(
        pooled[1:2000:2], pooled[1]
    )
    assert (
        pooled[0] @ pooled[0] == pytest.approx(1)
        and pooled[0] @ pooled[1] < 0.6
        and not pooled[2000:].any()
    )


def test_quality_classifier_is_accurate_and_scores_edge_case_rows(spark):
    rows = [
        (i, generate_low_quality_text(i) if i % 5 == 0 else generate_text(i))
        for i in range(400)
    ]
    labels = frame(
        spark,
        LABELS_SCHEMA,
        [(i, int(i % 5 > 0), 0) for i in range(300)] + EDGE_CASE_LABELS,
    )
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    scores = collect_rows(
        fit_quality_classifier(docs, labels).score(docs), "doc_id", "score"
    )
    assert len(scores) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    scores_by_id = dict(scores)
    assert (
        np.mean([(scores_by_id[i] >= 0.5) == (i % 5 > 0) for i in range(300, 400)])
        >= 0.97
    )
    assert scores_by_id[9001] == pytest.approx(scores_by_id[9002]) == scores_by_id[9003]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(len(logits)) < sigmoid(logits)).astype(float)
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.06)


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    docs = documents(
        spark, [(i, generate_text(i)) for i in range(200)] + [(200, "x" * 9000)]
    )
    labels = binary_labels(
        frame(spark, LABELS_SCHEMA, [(i, 1, 0) for i in range(5000)]), "quality"
    )

    def sample_texts(corpus, **limits) -> list[str]:
        return fit_on_sample(
            corpus,
            labels,
            SampleLimits(**limits),
            pa.Array.to_pylist,
            lambda texts, targets: texts,
        )

    assert (
        len(sample_texts(docs, rows=50)) == 50
        and len(sample_texts(docs.union(docs), longest_text=8999)) == 200
    )
    sampled = sample_texts(docs, text_bytes=8000)
    assert 7000 < sum(map(len, sampled)) <= 8000 and sampled == sample_texts(
        docs.repartition(5), text_bytes=8000
    )


def test_toxicity_classifier_rejects_toxic_text_and_keeps_edge_case_rows(spark):
    rows = [
        (
            i,
            inject_toxic_words(generate_text(i), i) if i % 5 == 0 else generate_text(i),
            "north",
        )
        for i in range(400)
    ]
    uppercase_row = (
        500,
        f"{generate_text(1, 100)} {inject_toxic_words('so', 1).upper()}!!",
        "unlabelled",
    )
    labels = frame(
        spark,
        LABELS_SCHEMA,
        [(i, 1, int(i % 5 == 0)) for i in range(300)] + EDGE_CASE_LABELS,
    )
    classified = classify_toxicity(
        documents(spark, [*rows, uppercase_row, *EDGE_CASE_ROWS]), labels
    )
    expected = [(i, i % 5 == 0) for i in (*range(400), 500)] + [
        (doc_id, False) for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows(collect_rows(classified, "doc_id", "rejected"), expected)


def test_wider_cnn_filters_learn_word_order():
    def make_text(seed: int) -> str:
        phrase = "go away" if seed % 2 else "away go"
        return f"{generate_text(seed, seed % 130)} {phrase} {generate_text(-seed, 5)}"

    texts = Segments.of(pa.array(map(make_text, range(3000)))).by_text()
    model = fit_text_cnn(texts, np.arange(3000, dtype=np.float32) % 2)
    scores = model.probabilities(pa.array(map(make_text, range(3000, 3260))))
    assert ((scores > 0.5) == np.arange(260) % 2).mean() > 0.98


def test_cnn_generalizes_to_unseen_toxic_word_variants_from_few_examples():
    def make_text(seed: int) -> str:
        # The toxic word is synthetic: a fixed stem with random suffixes.
        variants = (
            [f"grob{suffix}" for suffix in generate_text(f"endings {seed}", 4).split()]
            if seed % 50 == 0
            else []
        )
        words = generate_text(seed).split() + variants
        return " ".join(random.Random(seed).sample(words, len(words)))

    texts = Segments.of(pa.array(map(make_text, range(200)))).by_text()
    model = fit_text_cnn(texts, (np.arange(200) % 50 == 0).astype(np.float32))
    scores = model.probabilities(pa.array(map(make_text, range(200, 1200))))
    assert list(np.flatnonzero(scores >= 0.3)) == list(range(0, 1000, 50))


def test_gradients_match_finite_differences():
    batch = pa.array([generate_text(1, 150), generate_text(2, 9), generate_text(3, 70)])
    targets = np.array([1, 0, 0], np.float32)
    rng, model = np.random.default_rng(0), fit_text_cnn([], np.empty(0, np.float32))
    model = replace(model, embeddings=model.embeddings.astype(np.float32))
    model.embeddings[1:] = rng.normal(0, 0.5, model.embeddings[1:].shape)
    model.output_weights[:] = rng.normal(0, 0.2, model.output_weights.shape)

    def estimate_derivative(weights: np.ndarray, direction: np.ndarray) -> float:
        losses = []
        for step in (1e-3, -2e-3, 1e-3):
            weights += step * direction / np.linalg.norm(direction)
            losses.append(
                -np.log(np.abs(1 - targets - model.probabilities(batch))).mean()
            )
        return (losses[0] - losses[1]) / 2e-3

    dense_grads, codes, word_grads = model.gradients(Segments.of(batch), targets)
    embedding_grads = np.zeros_like(model.embeddings)
    for rows in _embedding_rows(codes):
        np.add.at(embedding_grads, rows, word_grads)
    parameters = (
        model.filters,
        model.filter_bias,
        model.output_weights,
        model.output_bias,
        model.embeddings,
    )
    for weights, gradient in zip(
        parameters, [*dense_grads, embedding_grads], strict=True
    ):
        assert estimate_derivative(weights, gradient) == pytest.approx(
            np.linalg.norm(gradient), rel=0.02
        )


def test_thresholds_are_calibrated_per_language(spark):
    rows = [
        ("noisy", 0.62, 0),
        ("noisy", 0.9, 1),
        ("faint", 0.01, 0),
        ("faint", 0.15, 1),
    ] * 20 + [("rare", 0.8, 0)]
    thresholds = calibrate_thresholds(
        frame(spark, "lang string, score double, label int", rows)
    )
    assert collect_as_dict(thresholds, "lang", "threshold") == {
        "noisy": 0.65,
        "faint": 0.15,
        "rare": 0.3,
    }


def test_classifiers_handle_empty_tables(spark):
    empty_docs = documents(spark, [])
    single_doc = documents(spark, [(1, "words")])
    empty_labels = frame(spark, LABELS_SCHEMA, [])
    classifier = fit_quality_classifier(empty_docs, empty_labels)
    assert (
        classifier.score(empty_docs).isEmpty()
        and classify_toxicity(empty_docs, empty_labels).isEmpty()
    )
    assert collect_rows(classifier.score(single_doc), "score") == [(0.5,)]
    assert collect_rows(
        classify_toxicity(single_doc, empty_labels), "score", "rejected"
    ) == [(pytest.approx(0.1), False)]


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_queries_are_accurate_on_held_out_data_without_label_leakage(
    spark, data_root, tmp_path, query, label
):
    folder = f"{data_root}/sf0.1"
    labels = pd.read_parquet(f"{folder}/labels.parquet")
    scores = query(spark, folder).toPandas()
    held_out = scores[scores.held_out].merge(labels)
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().min() > 0.9

    labels.loc[labels.doc_id.isin(held_out.doc_id), label] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    assert_same_rows(
        collect_rows(query(spark, str(tmp_path))),
        list(scores.itertuples(index=False, name=None)),
    )
