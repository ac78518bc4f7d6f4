"""Test text quality metrics against a brute-force reference and host filtering on known examples."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from pricewright.llm import queries
from pricewright.llm.host_rules import apply_host_rules, fit_beta_prior
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    load_corpus_into_duckdb,
    split_words,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    frame,
    collect_as_dict,
    collect_rows,
)

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def measures(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(3)
    random_rows = [
        (doc_id, "".join(rng.choices("aA#é  \n\r", k=rng.randrange(400))))
        for doc_id in range(150)
    ]
    rows = random_rows + EDGE_CASE_ROWS
    result = apply_host_rules(documents(spark, rows))
    assert_same_rows(
        collect_rows(result, *METRIC_COLUMNS),
        [(doc_id, *measures(text)) for doc_id, text in rows],
    )
    assert all(
        kept != failed for kept, failed in collect_rows(result, "kept", "base_failed")
    )


def test_thresholds_are_inclusive(spark):
    vocab = [f"word{i}" for i in range(60)]
    texts = {
        49: vocab[:49],
        50: vocab[:50],
        1: vocab[:45] + vocab[:15],
        2: vocab[:44] + vocab[:15],
    }
    result = apply_host_rules(
        documents(spark, [(doc_id, " ".join(words)) for doc_id, words in texts.items()])
    )
    assert collect_as_dict(result, "doc_id", "base_failed") == {
        49: True,
        50: False,
        1: False,
        2: True,
    }


def test_blocks_host_only_with_sufficient_evidence(spark):
    host_stats = {"spam": (32, 40), "unlucky": (2, 3), None: (32, 40)}
    host_stats |= {f"good{i}": (i % 3, 20) for i in range(20)}
    pages = [
        (host, n < failures)
        for host, (failures, size) in host_stats.items()
        for n in range(size)
    ]
    rows = [
        (n, "too short" if fails else generate_text(n), None, host)
        for n, (host, fails) in enumerate(pages)
    ]
    passed_df = (
        apply_host_rules(documents(spark, rows))
        .where("NOT base_failed")
        .select("host", "kept")
        .distinct()
    )
    assert collect_as_dict(passed_df, "host", "kept") == {
        host: host != "spam" for host in host_stats
    }


def test_beta_prior_recovers_distribution_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 5000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    hosts = frame(
        spark,
        "documents long, failures long",
        zip(sizes.tolist(), failures.tolist(), strict=True),
    )
    assert fit_beta_prior(hosts) == pytest.approx((2, 8), rel=0.1)


def test_extracts_host_from_url(spark):
    docs = documents(spark, [(1, generate_text(1), None, "https://a.example/x?y")])
    assert collect_rows(
        apply_host_rules(docs, "parse_url(source, 'HOST')"), "host", "kept"
    ) == [("a.example", True)]


def test_empty_input_returns_no_rows(spark):
    assert apply_host_rules(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample):
    result = queries.host_quality_rules(spark, sample).select(*METRIC_COLUMNS)
    assert_matches_sql(result, load_corpus_into_duckdb(sample), "text_measures")
