"""Test NumPy word splitting and hashing against a pure Python reference."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pricewright.llm.documents import texts
from pricewright.llm.words import (
    MAX_CHUNK_ROWS,
    chunks,
    map_texts,
    split_at_whitespace,
    split_alphanumeric,
)
from tests.llm.corpora import split_words
from tests.support import collect_rows


def decode_words(words) -> list[str]:
    return words.spell(np.arange(len(words.starts)))


@settings(database=None, deadline=None, derandomize=True)
@given(st.lists(st.text("ab \t\n\v\f\r\0\x1c é\U0001f600", max_size=40), max_size=8))
def test_words_and_hashes_match_regex_tokenization(batch):
    words = split_at_whitespace(pa.array(["skipped", *batch])[1:])
    expected = [word for text in batch for word in split_words(text)]
    assert decode_words(words) == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in batch]
    assert (
        len(set(zip(expected, words.hashes(), strict=True)))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_word_hash_depends_on_every_byte_and_position():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)] + [
        "a\0",
        "a",
        "a\0\0",
    ]
    assert len(set(split_at_whitespace(pa.array(variants)).hashes())) == len(variants)


def test_splits_on_unicode_punctuation():
    batch = pa.array(["«Ça» — va?!", "", "l’été 42"])
    assert decode_words(split_alphanumeric(batch)) == ["Ça", "va", "l", "été", "42"]
    assert decode_words(split_alphanumeric(batch[:1], with_signs=True)) == [
        "«",
        "Ça",
        "»",
        "—",
        "va",
        "?!",
    ]


def test_chunks_respect_size_limits_and_preserve_rows():
    batch = pa.record_batch(
        {"text": ["x" * 300] * 20_000 + ["y" * 3_000_000] + [""] * 50_000}
    )
    output_chunks = list(chunks([batch, batch[:0]]))
    assert pa.Table.from_batches(output_chunks).equals(pa.table(batch))
    assert all(0 < chunk.num_rows <= MAX_CHUNK_ROWS for chunk in output_chunks)
    assert all(
        sum(map(len, chunk["text"].to_pylist()[:-1])) <= 1 << 20
        for chunk in output_chunks
    )


def test_invalid_utf8_is_sanitized_before_processing(spark):
    # Synthetic text that is deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61E2' AS STRING) AS text")
    word_counts = map_texts(
        texts(invalid_df),
        lambda batch: [split_alphanumeric(batch).counts],
        "n_words long",
    )
    assert collect_rows(word_counts, "n_words") == [(1,)]
