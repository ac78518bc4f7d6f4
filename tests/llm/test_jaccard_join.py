"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pricewright.llm import jaccard_join as joining
from pricewright.llm import queries
from pricewright.llm.jaccard_join import drop_near_duplicates, jaccard_join
from pricewright.llm.parity_sketch import SimilarityConfig, sketch_texts
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    load_corpus_into_duckdb,
    split_words,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_as_dict,
    collect_rows,
)


def shingles(text: str | None, width: int) -> frozenset[tuple]:
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def meets_jaccard_threshold(left: frozenset, right: frozenset, percent: int) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def compute_expected_clusters(
    rows: list[tuple], similarity: SimilarityConfig
) -> list[tuple]:
    shingle_sets = [shingles(text, similarity.words) for _, text in rows]
    labels = np.arange(len(rows))
    degrees = [0] * len(rows)
    for left, right in combinations(range(len(rows)), 2):
        if meets_jaccard_threshold(
            shingle_sets[left], shingle_sets[right], similarity.percent
        ):
            labels[labels == labels[right]] = labels[left]
            degrees[left] += 1
            degrees[right] += 1

    def get_min_doc_id(label: int) -> int | None:
        return min(
            (
                rows[i][0]
                for i in np.flatnonzero(labels == label)
                if rows[i][0] is not None
            ),
            default=None,
        )

    return [
        (rows[i][0], len(shingle_sets[i]), get_min_doc_id(labels[i]), degrees[i])
        for i in range(len(rows))
    ]


def generate_near_duplicate_texts() -> list[str]:
    """Generate variants by small substitutions, deletions and insertions, many near the similarity threshold."""
    rng, texts = random.Random(2), []
    for size, n_variants in (
        (2, 6),
        (11, 20),
        (30, 40),
        (75, 40),
        (160, 120),
        (700, 20),
    ):
        variants = [generate_text(size, size).split()]
        for i in range(n_variants):
            words, edit_len = list(rng.choice(variants)), rng.randint(0, size // 8 + 1)
            pos = rng.choice(
                [0, rng.randint(0, len(words)), max(len(words) - edit_len, 0)]
            )
            words[pos : pos + rng.choice([0, edit_len])] = generate_text(
                (size, i), rng.choice([0, edit_len])
            ).split()
            variants.append(words)
        texts += [rng.choice([" ", "\n"]).join(words) for words in variants]
    texts += [
        f"{generate_text(i, i % 40)} {generate_text('shared passage', 60)}"
        for i in range(80)
    ]
    return [*texts, texts[50].upper(), "É", "é"]


@pytest.mark.parametrize(
    ("similarity", "count_links"),
    [(SimilarityConfig(3, 90), True), (SimilarityConfig(5, 80), False)],
    ids=["counted", "spanning"],
)
def test_components_and_link_counts_match_brute_force(spark, similarity, count_links):
    texts = generate_near_duplicate_texts()
    rows = [
        *zip(random.Random(1).sample(range(1000), len(texts)), texts, strict=True),
        *EDGE_CASE_ROWS,
    ]
    rows += [(None, texts[100]), (9010, f"{LONG_TEXT} one more")]
    joined = jaccard_join(
        documents(spark, rows), similarity, count_links, chunk_rows=16
    )
    columns = ["doc_id", "n_shingles", "component_id", "n_links"][: 3 + count_links]
    assert_same_rows(
        collect_rows(joined, *columns),
        [row[: len(columns)] for row in compute_expected_clusters(rows, similarity)],
    )


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(1, 50, 0),
        SimilarityConfig(3, 90),
        SimilarityConfig(5, 80),
        SimilarityConfig(2, 100),
    ],
)
def test_signature_overlap_of_similar_texts_exceeds_spare_count(similarity):
    texts = generate_near_duplicate_texts()
    shingle_sets = [shingles(text, similarity.words) for text in texts]
    sketches = sketch_texts(pa.array(texts), similarity)[-1]
    bands = [
        [(band["spare"], set(band["signatures"])) for band in sketch]
        for sketch in sketches.to_pylist()
    ]
    pairs = combinations(range(len(texts)), 2)
    similar_pairs = [
        (i, j)
        for i, j in pairs
        if meets_jaccard_threshold(shingle_sets[i], shingle_sets[j], similarity.percent)
    ]
    assert similar_pairs
    for i, j in similar_pairs:
        assert any(
            len(left & right) > max(a, b)
            for a, left in bands[i]
            for b, right in bands[j]
        )


def test_connects_dense_cluster_without_all_pairs_comparison(spark, monkeypatch):
    tile_row_counts = []
    verify = joining._TileVerifier._verify
    monkeypatch.setattr(
        joining._TileVerifier,
        "_verify",
        lambda verifier, tiles: tile_row_counts.append(tiles.count())
        or verify(verifier, tiles),
    )
    docs = documents(
        spark,
        [
            (doc_id, f"{generate_text('page', 200)} visitor{doc_id}")
            for doc_id in range(1500)
        ],
    )
    joined = jaccard_join(docs, count_links=False, chunk_rows=50)
    assert set(collect_as_dict(joined, "doc_id", "component_id").values()) == {0}
    assert sum(tile_row_counts) < 2 * 1500


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    words = generate_text("tie", 14).split()
    threshold_rows = [
        (5, " ".join(words)),
        (4, " ".join(words[:12])),
        (3, " ".join(words[:10])),
    ]
    other_rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (None, generate_text(1)),
        (2, generate_text(2)),
        (2, generate_text(3)),
        (6, None),
        (7, ""),
    ]
    docs = documents(spark, threshold_rows + other_rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        collect_rows(deduped_df, "doc_id", "text"),
        [*threshold_rows[1:], other_rows[0], *other_rows[3:]],
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample):
    assert_matches_sql(
        queries.jaccard_components(spark, sample),
        load_corpus_into_duckdb(sample),
        "jaccard_components",
    )
