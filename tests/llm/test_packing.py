"""Test that token IDs round-trip through sequence packing, and check bin packing against brute force."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from pricewright.llm import queries
from pricewright.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_lengths,
    pack_pieces,
)
from pricewright.llm.tokenizing import tokenize_pieces
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_rows

EDGE_CASE_TEXTS = [
    "it's ΟΔΟΣ x",
    "e ́é a b\x1cc\x85d",
    "a<|endoftext|>b <|startoftext|>",
    "12,5% ...",
]


def get_tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def compute_expected_chunks(rows, name: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    chunks = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return chunks


def assert_contiguous(manifest: pd.DataFrame, capacity: int) -> None:
    manifest = manifest.sort_values(["sequence_id", "offset"])
    ends = manifest.groupby("sequence_id").length.cumsum()
    assert (manifest.offset + manifest.length == ends).all() and ends.max() <= capacity


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)],
)
def test_token_ids_round_trip_through_packed_sequences(spark, name, word_by_word):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *(generate_text(n, n) for n in range(200))]),
        *EDGE_CASE_ROWS,
    ]
    chunks = tokenize_pieces(
        documents(spark, rows), get_tokenizer_path(name), 1, 256, word_by_word
    )
    packed = pack_pieces(chunks, 256, shard_pieces=1000)
    sequences = dict(
        collect_rows(assemble_sequences(packed), "sequence_id", "token_ids")
    )
    manifest = collect_rows(
        packed, "doc_id", "piece", "start", "length", "sequence_id", "offset"
    )
    actual = [
        (*key, size, sequences[seq_id][4 * offset : 4 * (offset + size)])
        for *key, size, seq_id, offset in manifest
    ]
    assert Counter(actual) == Counter(compute_expected_chunks(rows, name, 256))
    assert_contiguous(
        pd.DataFrame(
            [row[3:] for row in manifest], columns=["length", "sequence_id", "offset"]
        ),
        256,
    )


def test_subset_sum_matches_brute_force():
    rng = random.Random(9)
    for _ in range(300):
        lengths, capacity = rng.choices(
            range(1, 40, rng.randint(1, 7)), k=rng.randrange(9)
        ), rng.randrange(90)
        totals = (
            sum(subset)
            for size in range(len(lengths) + 1)
            for subset in combinations(lengths, size)
        )
        chosen = solve_subset_sum(sorted(set(lengths)), Counter(lengths), capacity)
        assert sum(chosen) == max(
            total for total in totals if total <= capacity
        ) and Counter(chosen) <= Counter(lengths)


def test_uses_fewer_bins_than_best_fit():
    bins, offsets = pack_lengths(np.array([5, 4, 3, 3, 3, 2]), 10)
    assert bins.tolist() == [0, 1, 0, 1, 1, 0] and offsets.tolist() == [
        0,
        0,
        7,
        4,
        7,
        5,
    ]


@pytest.mark.parametrize("length", [0, 11])
def test_rejects_out_of_range_lengths(length):
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        pack_lengths(np.array([length]), 10)


def test_empty_input_returns_no_rows(spark):
    assert queries.build_packing_manifest(documents(spark, [])).isEmpty()


def test_query_packs_corpus_into_minimum_sequence_count(spark, sample):
    packed = queries.sequence_packing(spark, sample).toPandas()
    docs = pd.read_parquet(f"{sample}/documents.parquet")
    expected_chunks = compute_expected_chunks(
        zip(docs.doc_id, docs.text, strict=True), queries.TOKENIZER_FILE, 4096
    )
    actual = packed[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(
        index=False, name=None
    )
    assert sorted(actual) == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_chunks
    )
    assert packed.sequence_id.nunique() == math.ceil(packed.length.sum() / 4096)
    assert_contiguous(packed, 4096)
