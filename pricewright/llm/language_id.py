"""Language identification for monolingual and multilingual documents.

Each word is assumed to come from one language, with a likelihood computed from its byte n-grams. For a set of
languages, expectation-maximisation (EM) finds the mixture weights that maximise a document's likelihood.
Languages are added greedily while the likelihood gain exceeds a penalty (based on Lui et al., 2014).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pricewright.llm.arrays import (
    as_lists,
    hash_buckets,
    mix_hash,
    lengths_to_offsets,
    ranges,
    run_sums,
)
from pricewright.llm.documents import texts
from pricewright.llm.words import CHUNK_BYTES, map_chunks, map_texts, split_alphanumeric

UNDETERMINED = "und"
LONGEST_NGRAM = 4

# A model stores 2 ** NGRAM_BITS likelihoods per language, so its size is at most 64 MB.
NGRAM_BITS = 16
MAX_LANGUAGES = 256

# Weight of the cross-language mean when it is interpolated with each language's n-gram frequencies.
SMOOTHING = 0.01
# Cap on a single word's log-likelihood ratio, so that names and codes cannot dominate the prediction.
MAX_WORD_EVIDENCE = 12.0
EM_TOLERANCE = 1e-3


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-likelihoods of hashed n-grams.

    A language is added to a document's mixture only if it raises the log-likelihood by more than
    ``fixed_penalty`` plus ``word_penalty`` per word.
    """

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray
    fixed_penalty: float = 12.0
    word_penalty: float = 0.02

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return each row's key, primary language ``lang_pred``, ``score`` and language ``mixture``.

        The mixture lists each selected ``lang`` with its ``share`` of the words, in descending order. The score
        is the primary language's share, or its posterior probability if it is the only language selected.

        Null texts and texts without letters get ``und``, a score of 0 and an empty mixture, as do all texts if
        the model has no languages. Long texts are not truncated. Ties are broken by language name. Rows are
        classified independently, including those with null or duplicate ids. Empty input produces empty output.
        """
        prediction_schema = "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
        return map_texts(
            texts(docs),
            self._identify,
            prediction_schema,
            32 * CHUNK_BYTES // max(len(self.languages), 16),
        )

    def _identify(self, batch: pa.Array) -> list[pa.Array | np.ndarray]:
        weights = np.zeros((len(self.languages) + 1, len(batch)))
        scores = np.zeros(len(batch))
        has_letter = np.asarray(pc.match_substring_regex(batch, r"\pL"))
        if self.languages and has_letter.any():
            weights[1:, has_letter], scores[has_letter] = self._infer(
                batch.filter(has_letter)
            )

        languages = pa.array([UNDETERMINED, *self.languages])
        lang_idx, text_idx = np.nonzero(weights)
        order = np.lexsort((-weights[lang_idx, text_idx], text_idx))
        fields = [languages.take(lang_idx[order]), weights[lang_idx, text_idx][order]]
        mixtures = as_lists(
            pa.StructArray.from_arrays(fields, ["lang", "share"]),
            lengths_to_offsets((weights > 0).sum(axis=0)),
        )
        return [languages.take(weights.argmax(axis=0)), scores, mixtures]

    def _infer(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the language mixture weights and the score of each text."""
        ngrams = _NGrams.of(batch)
        byte_scores = (
            sum(
                self.log_likelihoods.take(buckets, axis=1) for buckets in ngrams.buckets
            )
            / LONGEST_NGRAM
        )
        word_scores = run_sums(byte_scores, ngrams.byte_offsets)
        log_likelihoods = np.maximum(
            word_scores - word_scores.max(axis=0), -MAX_WORD_EVIDENCE
        ).take(ngrams.words, axis=1)

        totals = run_sums(log_likelihoods, ngrams.word_offsets).astype(np.float64)
        weights = select_languages(
            log_likelihoods, ngrams.word_offsets, self.fixed_penalty, self.word_penalty
        )
        posterior = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
        return weights, np.where(
            (weights > 0).sum(axis=0) > 1, weights.max(axis=0), posterior
        )


def fit_language_model(docs: DataFrame, language_col: str = "lang") -> LanguageModel:
    """Fit a model on the n-gram counts of documents with a non-null ``language_col``.

    Languages with no words are omitted.
    """
    labelled = (
        texts(docs, col(language_col).cast("string").alias("lang"))
        .where("lang IS NOT NULL")
        .select("lang", "text")
    )
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(
            f"Column {language_col} holds more than {MAX_LANGUAGES} languages"
        )
    partial_counts = map_chunks(
        labelled, _count_ngrams, "lang string, bucket long, count long", 4 * CHUNK_BYTES
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages = pc.unique(totals["lang"]).sort()
    counts = np.zeros((len(languages), 1 << NGRAM_BITS))
    counts[
        np.asarray(pc.index_in(totals["lang"], languages)), np.asarray(totals["bucket"])
    ] = totals["count"]
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    background = (
        frequencies.sum(axis=0) / max(len(languages), 1) + SMOOTHING / counts.shape[1]
    )
    smoothed = (1 - SMOOTHING) * frequencies + SMOOTHING * background / background.sum()
    return LanguageModel(
        tuple(languages.to_pylist()), np.log(smoothed).astype(np.float32)
    )


def select_languages(
    log_likelihoods: np.ndarray,
    offsets: np.ndarray,
    fixed_penalty: float,
    word_penalty: float,
):
    """Return each text's mixture weights, given the log-likelihood of each word in each language.

    Uses greedy forward selection, starting from each text's most likely language. In each iteration, every
    active text tries the language with the largest potential gain on words that its mixture fits poorly.
    """
    lengths = np.diff(offsets)
    weights = np.zeros((len(log_likelihoods), len(lengths)), np.float32)
    weights[
        run_sums(log_likelihoods, offsets).argmax(axis=0), np.arange(len(lengths))
    ] = 1
    is_active = np.ones(len(lengths), bool)
    while is_active.any():
        indices = np.flatnonzero(is_active)
        scores = log_likelihoods[:, np.repeat(is_active, lengths)]
        active_lengths = lengths[indices]
        current = weights[:, indices]
        likelihoods = np.exp(scores)
        active_offsets = lengths_to_offsets(active_lengths)
        baseline = np.log(
            _weight_likelihoods(likelihoods, current, active_lengths).sum(axis=0)
        )
        potential_gains = np.where(
            current > 0, 0, run_sums(np.maximum(scores - baseline, 0), active_offsets)
        )
        penalty = fixed_penalty + word_penalty * active_lengths
        has_candidate = potential_gains.max(axis=0) > penalty

        trial = current * np.float32(0.9)
        trial[potential_gains.argmax(axis=0), np.arange(len(indices))] += 0.1
        _maximise_likelihood(trial, likelihoods, active_lengths, has_candidate)
        gain = run_sums(
            np.log(_weight_likelihoods(likelihoods, trial, active_lengths).sum(axis=0))
            - baseline,
            active_offsets,
        )
        is_active[indices] = is_improved = has_candidate & (gain > penalty)
        weights[:, indices[is_improved]] = trial[:, is_improved]
    return weights / weights.sum(axis=0, dtype=np.float64)


def _maximise_likelihood(
    weights: np.ndarray,
    likelihoods: np.ndarray,
    lengths: np.ndarray,
    is_active: np.ndarray,
) -> None:
    """Run EM on each active text until it converges, updating ``weights`` in place."""
    indices = np.arange(len(lengths))
    while is_active.any():
        likelihoods = likelihoods[:, np.repeat(is_active, lengths)]
        lengths = lengths[is_active]
        indices = indices[is_active]
        responsibilities = _weight_likelihoods(
            likelihoods, weights[:, indices], lengths
        )
        responsibilities /= responsibilities.sum(axis=0)
        updated = run_sums(responsibilities, lengths_to_offsets(lengths)) / lengths
        is_active = np.abs(updated - weights[:, indices]).max(axis=0) > EM_TOLERANCE
        weights[:, indices] = updated


def _weight_likelihoods(
    likelihoods: np.ndarray, weights: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return likelihoods * np.repeat(weights, lengths, axis=1)


@dataclass(frozen=True)
class _NGrams:
    """Texts encoded as word ids, with the hashed n-grams that end at each byte of each distinct word."""

    words: np.ndarray
    word_offsets: np.ndarray
    buckets: list[np.ndarray]
    byte_offsets: np.ndarray

    @classmethod
    def of(cls, batch: pa.Array) -> _NGrams:
        """Extract n-grams from lowercased words, padded with zero bytes to mark word boundaries."""
        words = split_alphanumeric(pc.utf8_lower(batch))
        word_ids, vocab = pd.factorize(words.hashes())
        occurrence_idx = np.empty(len(vocab), np.int64)
        occurrence_idx[word_ids] = np.arange(len(word_ids))

        padded_lengths = words.lengths[occurrence_idx] + 1
        byte_offsets = lengths_to_offsets(padded_lengths)
        positions = ranges(0, padded_lengths)
        word_bytes = words.data[
            np.repeat(words.starts[occurrence_idx], padded_lengths) + positions
        ].astype(np.int64)
        word_bytes[byte_offsets[1:] - 1] = 0
        ngram = np.ones(len(word_bytes), np.int64)
        buckets = []
        for lag in range(LONGEST_NGRAM):
            ngram = ngram << 8 | np.roll(word_bytes, lag) * (positions >= lag)
            buckets.append(hash_buckets(mix_hash(ngram), NGRAM_BITS))
        return cls(word_ids, words.offsets, buckets, byte_offsets)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << NGRAM_BITS))
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            ngrams = _NGrams.of(batch["text"].filter(pc.equal(batch["lang"], language)))
            occurrences = np.repeat(
                np.bincount(ngrams.words), np.diff(ngrams.byte_offsets)
            )
            for buckets in ngrams.buckets:
                counts[language.as_py()] += np.bincount(
                    buckets, occurrences, 1 << NGRAM_BITS
                )
    for language, bucket_counts in counts.items():
        nonzero = np.flatnonzero(bucket_counts)
        columns = {
            "lang": pa.repeat(language, len(nonzero)),
            "bucket": nonzero,
            "count": bucket_counts[nonzero].astype(np.int64),
        }
        yield pa.record_batch(columns)
