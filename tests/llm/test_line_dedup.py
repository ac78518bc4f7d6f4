"""Test line-level deduplication against a brute-force reference and on a known example."""

from __future__ import annotations

import random
from collections import defaultdict

from pricewright.llm import queries
from pricewright.llm.documents import WHITESPACE
from pricewright.llm.line_dedup import (
    _sort_line_hashes,
    apply_bitmaps,
    build_keep_bitmaps,
    build_filtered_texts,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    load_corpus_into_duckdb,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_as_dict,
    collect_rows,
)

FOOTER = "Follow us for more of this"


def compute_expected_rows(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(WHITESPACE))

    doc_lines = [
        (doc_id, -1 if doc_id is None else doc_id, (text or "").split("\n"))
        for doc_id, text in rows
    ]
    ranks_by_line = defaultdict(set)
    for _, rank, lines in doc_lines:
        for line in lines:
            ranks_by_line[normalize(line)].add(rank)
    max_rank_by_line = {
        line: max(ranks)
        for line, ranks in ranks_by_line.items()
        if len(line) >= 20 and len(ranks) >= 3
    }
    results = []
    for doc_id, rank, lines in doc_lines:
        kept_lines = [
            line
            for line in lines
            if max_rank_by_line.get(normalize(line), rank) == rank
        ]
        results.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return results


def test_deduplicated_texts_match_brute_force(spark):
    rng = random.Random(6)
    common = [FOOTER, f"\v {FOOTER.upper()}\r", "", "é" * 19, "é" * 20, "É" * 20]
    common += ["\U0001f600" * 19, "É A" * 9, "É a" * 9]
    rare = [generate_text(seed, 8) for seed in range(400)]
    ids = [*range(300), None, None, 7, 7]
    rows = [
        (doc_id, "\n".join(rng.choice(rng.choice([common, rare])) for _ in range(6)))
        for doc_id in ids
    ]
    rows += [
        rows[3],
        (500, f"{FOOTER}\nown\n" * 20_000),
        (501, FOOTER),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows)
    deduped_df = build_filtered_texts(docs, build_keep_bitmaps(docs)).fillna(
        {"kept_text": ""}
    )
    assert_same_rows(
        collect_rows(deduped_df, "doc_id", "n_lines", "n_dropped", "kept_text"),
        compute_expected_rows(rows),
    )


def test_bitmaps_are_run_length_encoded_and_preserve_schema_when_applied(spark):
    texts = {
        1: f"a\n{FOOTER}\n{FOOTER}\nb\nc",
        2: FOOTER,
        3: f"{FOOTER}\n{FOOTER}",
        4: None,
    }
    docs = documents(spark, texts.items())
    bitmaps = build_keep_bitmaps(docs)
    assert collect_as_dict(bitmaps, "doc_id", "keep") == {1: [(0, 1), (3, 2)], 2: []}
    deduped_df = apply_bitmaps(docs, bitmaps)
    assert deduped_df.dtypes == docs.dtypes
    expected = [
        (1, "a\nb\nc", 5),
        (2, "", 0),
        (3, texts[3], len(texts[3])),
        (4, None, None),
    ]
    assert sorted(collect_rows(deduped_df, "doc_id", "text", "n_chars")) == expected


def test_skewed_line_is_spread_across_range_partitions(spark):
    docs = documents(spark, [(doc_id, FOOTER) for doc_id in range(4000)])
    assert (
        max(
            collect_as_dict(
                _sort_line_hashes(docs, 20).groupBy("slice").count(), "slice", "count"
            ).values()
        )
        < 1000
    )
    assert {
        doc_id for (doc_id,) in collect_rows(build_keep_bitmaps(docs), "doc_id")
    } == set(range(3999))


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert apply_bitmaps(docs, build_keep_bitmaps(docs)).isEmpty()


def test_query_matches_reference_sql(spark, sample):
    assert_matches_sql(
        queries.line_dedup(spark, sample), load_corpus_into_duckdb(sample), "line_dedup"
    )
