"""Test the suffix tree model against a dict-based reference implementation and on held-out text."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from pricewright.llm import queries
from pricewright.llm.arrays import unpack
from pricewright.llm.context_tree import (
    ROOT,
    ContextTree,
    find_frequent_contexts,
    tokenize_batch,
)
from pricewright.llm.suffix_tree import TreeConfig, fit_suffix_tree
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    load_corpus_into_duckdb,
    split_words,
)
from tests.support import assert_matches_sql, collect_rows

END = ""


class ReferenceSuffixTree:
    def __init__(self, texts: list[str | None], config: TreeConfig) -> None:
        self.growth = config
        self.following = defaultdict(Counter)
        for text in texts:
            for context, token in self.steps(text):
                for start in range(len(context) + 1):
                    self.following[context[start:]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.following.items()
        }
        divergent = [
            context for context in self.following if context and self.diverges(context)
        ]
        self.retained = {
            (),
            *(
                context[start:]
                for context in divergent
                for start in range(len(context))
            ),
        }

    def steps(self, text: str | None) -> list[tuple[tuple, str]]:
        tokens = (END, *split_words(ascii_lower(text)), END)
        return [
            (tokens[max(i - self.growth.max_depth, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, context: tuple, token: str, leave_out: int = 0) -> float:
        counts = self.following[context]
        total = self.totals[context] - leave_out
        count = counts[token] - leave_out
        discount = self.growth.discount
        if not context:
            return (count + 0.5) / (total + 0.5 * (len(counts) + 1))
        backoff_mass = discount * (len(counts) - (leave_out and count == 0))
        return (
            max(count - discount, 0)
            + backoff_mass * self.probability(context[1:], token, leave_out)
        ) / total

    def diverges(self, context: tuple) -> bool:
        total = self.totals[context]
        n_tokens = self.totals[()]
        if total < max(self.growth.min_count, self.growth.min_share * n_tokens):
            return False
        gain = sum(
            count
            * math.log(
                self.probability(context, token, 1)
                / self.probability(context[1:], token, 1)
            )
            for token, count in self.following[context].items()
        )
        return gain > max(self.growth.min_divergence * total, math.log1p(n_tokens))

    def scores(self, text: str | None) -> tuple:
        ngrams, score = self.steps(text), 0
        for context, token in ngrams:
            while context not in self.retained:
                context = context[1:]
            score += math.log10(self.probability(context, token))
        base_score = sum(math.log10(self.probability((), token)) for _, token in ngrams)
        return (
            len(ngrams),
            sum(token in self.following[()] for _, token in ngrams),
            base_score,
            score,
        )


def generate_phrase_text(seed: int) -> str:
    """Generate random words mixed with fixed phrases whose endings depend on up to three preceding words."""
    rng = random.Random(seed)
    phrases = ["Red of the sea", "top of the hill", "out of time", "sea of red"]
    return " ".join(
        rng.choice(phrases) if rng.random() < 0.5 else generate_text((seed, n), 2)
        for n in range(seed % 25)
    )


def test_scores_match_reference_implementation(spark):
    config = TreeConfig(max_depth=3, min_share=0.002)
    train_rows = [(i, generate_phrase_text(i)) for i in range(300)] + [
        (None, None),
        (5, generate_phrase_text(5)),
    ]
    eval_rows = (
        train_rows[:40]
        + [(i, generate_phrase_text(i)) for i in range(300, 340)]
        + EDGE_CASE_ROWS
    )
    reference = ReferenceSuffixTree([text for _, text in train_rows], config)
    assert ("top", "of", "the") in reference.retained and (
        "out",
        "of",
        "time",
    ) not in reference.retained
    for context in reference.retained:
        assert sum(
            reference.probability(context, token)
            for token in [*reference.following[()], "?"]
        ) == pytest.approx(1)

    model = fit_suffix_tree(documents(spark, train_rows), config, shard_tokens=2000)
    actual = collect_rows(model.score(documents(spark, eval_rows), pairs_per_lane=1500))
    expected = [(doc_id, *reference.scores(text)) for doc_id, text in eval_rows]
    sorted_results = (
        sorted(rows, key=lambda row: (str(row[0]), row[3]))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert actual_row[:3] == expected_row[:3] and actual_row[3:] == pytest.approx(
            expected_row[3:], rel=1e-6
        )


def test_retains_rare_context_in_large_corpus(spark):
    train_texts = ["amber gate opens", "violet gate closes"] * 8 + [
        "tick tock " * 2000
    ] * 50
    model = fit_suffix_tree(documents(spark, enumerate(train_texts)))
    reference = ReferenceSuffixTree(train_texts, TreeConfig())
    eval_texts = ["amber gate opens", "amber gate closes"]
    assert ("amber",) in reference.retained and reference.totals[
        ("amber",)
    ] / model.train_tokens < 1 / 20_000
    actual = sorted(
        collect_rows(
            model.score(documents(spark, enumerate(eval_texts))), "doc_id", "score"
        )
    )
    assert [score for _, score in actual] == pytest.approx(
        [reference.scores(text)[-1] for text in eval_texts], rel=1e-6
    )


@pytest.mark.parametrize("shard_tokens", [100, 1_000_000])
def test_scores_are_independent_of_shard_size(spark, shard_tokens):
    train_texts = (
        [generate_phrase_text(i) for i in range(300)]
        + [generate_text("copied", 12)] * 60
        + [generate_text("rare", 12)] * 9
    )
    eval_texts = train_texts[::9] + [generate_phrase_text(i) for i in range(300, 340)]
    model = fit_suffix_tree(
        documents(spark, enumerate(train_texts)), shard_tokens=shard_tokens
    )
    reference = ReferenceSuffixTree(train_texts, TreeConfig())
    actual = sorted(
        collect_rows(
            model.score(documents(spark, enumerate(eval_texts))), "doc_id", "score"
        )
    )
    assert [score for _, score in actual] == pytest.approx(
        [reference.scores(text)[-1] for text in eval_texts], rel=1e-6
    )


def test_block_counts_each_token_once_and_emits_at_most_one_row_per_shard():
    hashes, _ = tokenize_batch(
        pa.array([f"out of the blue word{i}" for i in range(2000)])
    )
    tokens = pd.factorize(np.append(0, hashes))[0][1:]
    tree = ContextTree.of(
        pa.Table.from_batches(find_frequent_contexts(tokens, 4, 0.1)), len(tokens), 1000
    )
    successor_counts = pa.Table.from_batches(tree.successors(tokens))
    assert tree.depths.max() == 4 and successor_counts.num_rows <= tree.offsets[-1]
    total_count = sum(
        unpack(packed_counts)[1].sum() for packed_counts in successor_counts["tallies"]
    )
    assert total_count == (tree.longest_suffixes(tokens) != ROOT).sum()


def test_empty_tables(spark):
    model = fit_suffix_tree(documents(spark, []))
    assert model.score(documents(spark, [])).isEmpty()
    assert collect_rows(model.score(documents(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0, 0)
    ]


def test_unigram_baseline_matches_sql_and_model_outperforms_it_on_held_out_text(
    spark, sample
):
    scores = queries.suffix_tree_scores(spark, sample)
    rows = scores.toPandas()
    assert list(rows.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in rows.doc_id
    ]
    held_out = rows[rows.held_out].sum()
    assert (
        held_out.score / held_out.n_tokens
        > held_out.base_score / held_out.n_tokens + 0.1
    )

    connection = load_corpus_into_duckdb(sample)
    connection.register(
        "training_documents", pd.DataFrame({"doc_id": rows.doc_id[~rows.held_out]})
    )
    assert_matches_sql(scores.drop("held_out", "score"), connection, "unigram_scores")
