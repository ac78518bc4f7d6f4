"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pricewright.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    ranges,
    run_sums,
)
from pricewright.llm.documents import texts
from pricewright.llm.words import CHUNK_BYTES, Words, map_chunks, split_at_whitespace

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"

# Each task clears its cache of tokenized words once it exceeds this size.
MAX_CACHED_WORDS = 1 << 21

# Returns the concatenated token ids for a batch of texts, and the token count of each text.
_Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str | Path,
    eos_id: int,
    max_tokens: int,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split into pieces of ``max_tokens`` (the last may be shorter).

    Each row has the zero-based ``piece`` index, its ``start`` in the document, its ``length``, and its ``token_ids``
    as little-endian unsigned 32-bit integers. The tokenizer file is read on the driver and shipped with the job.

    ``word_by_word`` tokenizes each distinct word once, which is several times faster. The ids are identical only
    if the tokenizer drops whitespace and splits both on whitespace and before a trailing full stop or comma.

    Null or empty text yields only ``eos_id``. Long texts are not truncated. Rows are tokenized independently,
    even with null or duplicate ids. Empty input produces empty output.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or _build_encoder(
                Tokenizer.from_str(tokenizer_json), word_by_word
            )
            ids, counts = encode(batch["text"])
            yield _split_into_pieces(
                batch["doc_id"],
                np.insert(ids, np.cumsum(counts), eos_id),
                counts + 1,
                max_tokens,
            )

    return map_chunks(
        texts(docs).select("doc_id", "text"),
        tokenize_partition,
        PIECE_SCHEMA,
        2 * CHUNK_BYTES,
    )


def _build_encoder(tokenizer: Tokenizer, word_by_word: bool) -> _Encoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _CachedWordEncoder(tokenizer)
        if word_by_word
        else lambda batch: _encode(tokenizer, batch.to_pylist())
    )


class _CachedWordEncoder:
    """Encodes texts using a per-word cache of token ids."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._special = {
            token_id: token.content
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._forget()

    def __call__(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._hashes) > MAX_CACHED_WORDS:
            self._forget()
        words = _split_trailing_punctuation(split_at_whitespace(batch))
        num_cached = len(self._hashes)
        cache_indices, self._hashes = pd.factorize(
            np.concatenate([self._hashes, words.hashes()])
        )
        cache_indices = cache_indices[num_cached:]
        word_positions = np.empty(len(self._hashes), np.int64)
        word_positions[cache_indices] = np.arange(len(cache_indices))
        ids, counts = self._encode_words(words.spell(word_positions[num_cached:]))
        self._ids, self._counts = np.concatenate([self._ids, ids]), np.concatenate(
            [self._counts, counts]
        )

        counts = self._counts[cache_indices]
        return self._ids[
            ranges(lengths_to_offsets(self._counts)[cache_indices], counts)
        ], run_sums(counts, words.offsets)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, joined by a special token to reduce per-string overhead unless a word contains that token."""
        for separator_id, separator in self._special.items():
            lines = [
                separator.join([*words[start : start + 32], ""])
                for start in range(0, len(words), 32)
            ]
            ids, _ = _encode(self._tokenizer, lines)
            ends = np.flatnonzero(ids == separator_id)
            if len(ends) == len(words):
                return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        return _encode(self._tokenizer, words)

    def _forget(self) -> None:
        self._hashes, self._ids, self._counts = (
            np.empty(0, np.uint64),
            np.empty(0, "<u4"),
            np.empty(0, np.int64),
        )


def _split_trailing_punctuation(words: Words) -> Words:
    """Split a trailing full stop or comma after a-z into its own word, to reduce the number of distinct words."""
    last_positions = words.starts + words.lengths - 1
    last_byte = words.data[last_positions]
    prev_byte = words.data[last_positions - 1]
    follows_letter = (
        (words.lengths > 1) & (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    )
    has_punctuation = follows_letter & (
        (last_byte == ord(".")) | (last_byte == ord(","))
    )
    split_indices = np.flatnonzero(has_punctuation)
    starts = np.insert(words.starts, split_indices + 1, last_positions[split_indices])
    lengths = np.insert(words.lengths - has_punctuation, split_indices + 1, 1)
    return Words(
        words.data,
        starts,
        lengths,
        words.offsets + np.searchsorted(split_indices, words.offsets),
    )


def _encode(tokenizer: Tokenizer, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Encode strings in small batches, because ``Encoding`` objects use far more memory than their ids."""
    ids = [
        encoding.ids
        for start in range(0, len(strings), 256)
        for encoding in tokenizer.encode_batch_fast(
            strings[start : start + 256], add_special_tokens=False
        )
    ]
    return np.fromiter(chain.from_iterable(ids), "<u4"), np.fromiter(
        map(len, ids), np.int64, len(ids)
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-counts // max_tokens)
    doc_indices = lengths_to_run_ids(piece_counts)
    piece_indices = ranges(0, piece_counts)
    lengths = np.minimum(counts[doc_indices] - piece_indices * max_tokens, max_tokens)
    byte_offsets = (lengths_to_offsets(lengths) * ids.itemsize).astype(np.int32)
    token_ids = pa.Array.from_buffers(
        pa.binary(),
        len(piece_indices),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
    )
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        piece_indices * max_tokens,
        lengths,
        token_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "token_ids"])
