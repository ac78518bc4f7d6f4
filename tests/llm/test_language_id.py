"""Test language identification on mixtures with known proportions and on held-out documents."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from pricewright.llm import queries
from pricewright.llm.language_id import fit_language_model, select_languages
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, collect_as_dict, collect_rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(doc_id, 200, language), language)
        for language in SYLLABLES
        for doc_id in range(10)
    ]
    return fit_language_model(
        documents(spark, [*rows, (1, "unlabelled", None), (2, None, "silent")])
    )


def test_recovers_mixture_languages_and_proportions(spark, model):
    mixtures = [
        {"east": 5},
        {"south": 300},
        {"north": 210, "south": 90},
        {"east": 250, "south": 150, "north": 100},
        {"north": 300, "east": 1},
    ]
    texts = [
        " ".join(
            generate_text("mixed", size, language) for language, size in mixture.items()
        )
        for mixture in mixtures
    ]
    predictions = collect_as_dict(
        model.identify(documents(spark, enumerate(texts))), "doc_id", "mixture"
    )
    for doc_id, mixture in enumerate([*mixtures[:-1], {"north": 1}]):
        assert [component.lang for component in predictions[doc_id]] == list(mixture)
        expected_shares = [size / sum(mixture.values()) for size in mixture.values()]
        assert [component.share for component in predictions[doc_id]] == pytest.approx(
            expected_shares, abs=0.02
        )


def test_mixture_weights_maximise_likelihood():
    rng = np.random.default_rng(0)
    samples = rng.normal(rng.choice([0, 2.5], 2000, p=[0.7, 0.3]))
    log_likelihoods = (-((samples - np.array([[0], [2.5]])) ** 2) / 2).astype(
        np.float32
    )
    grid = np.linspace(0, 1, 1001)
    best_weight = grid[
        np.log(np.column_stack([grid, 1 - grid]) @ np.exp(log_likelihoods))
        .sum(axis=1)
        .argmax()
    ]
    assert select_languages(log_likelihoods, np.array([0, 2000]), 12, 0.02)[
        0, 0
    ] == pytest.approx(best_weight, abs=0.003)
    assert select_languages(log_likelihoods, np.array([0, 2000]), 1e6, 0)[
        :, 0
    ].tolist() == [1, 0]


def test_handles_edge_case_rows(spark, model):
    long_mixed_text = f"{LONG_TEXT} {generate_text(0, 250_000, 'south').upper()}"
    rows = [row for row in EDGE_CASE_ROWS if row[0] not in (9004, 9005, 9006)]
    predictions = model.identify(
        documents(spark, [*rows, (1, "12 – 34 €"), (2, long_mixed_text, "north")])
    )
    expected = [
        (doc_id, "north" if (text or "").strip() else "und") for doc_id, text in rows
    ]
    results = collect_rows(predictions, "doc_id", "lang_pred", "score")
    assert_same_rows(
        [row[:2] for row in results], [*expected, (1, "und"), (2, "south")]
    )
    assert all(
        score == 0 if language == "und" else 0.5 < score <= 1
        for _, language, score in results
    )


def test_breaks_ties_alphabetically(spark):
    docs = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    assert (
        collect_rows(fit_language_model(docs).identify(docs), "lang_pred", "score")
        == [("a", 0.5)] * 2
    )


def test_empty_tables(spark, model):
    assert model.identify(documents(spark, [])).isEmpty()
    predictions = fit_language_model(documents(spark, [])).identify(
        documents(spark, [(1, "words")])
    )
    assert collect_rows(predictions, "lang_pred", "score", "mixture") == [
        ("und", 0, [])
    ]


def test_query_is_accurate_on_held_out_documents(spark, sample):
    rows = (
        queries.language_mixtures(spark, sample)
        .toPandas()
        .merge(pd.read_parquet(f"{sample}/documents.parquet"))
    )
    assert (
        len(rows) == 1000 and (rows.lang == rows.lang_pred)[rows.held_out].mean() > 0.98
    )
