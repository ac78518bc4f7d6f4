"""A convolutional text classifier in NumPy (based on Kim, 2014) with hashed word embeddings.

Filters of several widths are convolved over the words. Their activations are max-pooled within each segment
of a text, and the output layer receives both the max and the mean across segments. The max detects a phrase
anywhere in a text; the mean distinguishes a text with many matches from a long one with an isolated match.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricewright.llm.arrays import (
    hash_buckets,
    mix_hash,
    lengths_to_offsets,
    lengths_to_run_ids,
    ranges,
)
from pricewright.llm.learning import Adam, minibatches, sigmoid
from pricewright.llm.words import split_alphanumeric

WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 6
DIMENSIONS = 8
SEGMENT_WORDS = 64

# A word's embedding is the sum of three hashed rows: the full word, a short stem and a long stem. The stems
# let inflected forms share weights. Row 0 is reserved for padding.
ROW_BITS = 19
STEM_BYTES = (4, 6)

# Maximum number of texts per minibatch. Long texts reduce the batch size.
BATCH_ROWS = 32
BATCH_SEGMENTS = 1024
MIN_STEPS = 400
EPOCHS = 3
EMBEDDING_LEARNING_RATE = 0.5
INIT_SCALE = 0.1
COMMON_USAGE_COUNT = 1000

_MAX_WIDTH = max(WIDTHS)
_NUM_FILTERS = len(WIDTHS) * FILTERS_PER_WIDTH
_SEGMENTS_PER_CHUNK = 256
# All filters are stored at the maximum width; this mask zeroes the taps beyond each filter's actual width.
_KERNEL_MASK = (
    np.arange(_MAX_WIDTH)[:, None, None] < np.repeat(WIDTHS, FILTERS_PER_WIDTH)
).astype(np.float32)


@dataclass(frozen=True)
class Segments:
    """Texts as padded segments, overlapping so that no phrase is split. Every text has at least one segment.

    Each entry in ``codes`` bit-packs a word's three embedding row indices.
    """

    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, batch: pa.Array) -> Segments:
        """Split texts into segments, ignoring case and punctuation."""
        words = split_alphanumeric(pc.utf8_lower(batch))
        codes = np.zeros(len(words.starts), np.int64)
        for hashes in (
            words.hashes(),
            *(mix_hash(words.hashes(size) + np.uint64(size)) for size in STEM_BYTES),
        ):
            codes = codes << ROW_BITS | np.maximum(hash_buckets(hashes, ROW_BITS), 1)
        counts = np.maximum(-(-words.counts // SEGMENT_WORDS), 1)
        text_indices = lengths_to_run_ids(counts)
        starts = words.offsets[text_indices] + SEGMENT_WORDS * ranges(0, counts)
        positions = starts[:, None] + np.arange(SEGMENT_WORDS + _MAX_WIDTH - 1)
        return cls(
            np.append(codes, 0)[
                np.where(
                    positions < words.offsets[text_indices + 1, None], positions, -1
                )
            ],
            counts,
        )

    @classmethod
    def join(cls, texts: Sequence[np.ndarray]) -> Segments:
        """Concatenate per-text code arrays. This is the inverse of ``by_text``."""
        return cls(np.concatenate(texts), np.array([len(codes) for codes in texts]))

    def by_text(self) -> list[np.ndarray]:
        """Split the codes into one array per text."""
        return np.split(self.codes, lengths_to_offsets(self.counts)[1:-1])


@dataclass(frozen=True)
class TextCnn:
    """The network weights. After fitting, embeddings are stored and serialised in half precision (8 MB)."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, batch: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        segments = Segments.of(batch)
        chunks = np.split(
            segments.codes,
            range(_SEGMENTS_PER_CHUNK, len(segments.codes), _SEGMENTS_PER_CHUNK),
        )
        maxima = np.concatenate(
            [self._responses(self._embed(chunk.T)).max(axis=0) for chunk in chunks]
        )
        pooled = _max_mean_pool(
            np.maximum(maxima + self.filter_bias, 0), segments.counts
        )
        return sigmoid(
            pooled.astype(np.float64) @ self.output_weights + self.output_bias
        )

    def gradients(
        self, segments: Segments, targets: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Backpropagate mean cross-entropy. Return dense gradients, word codes and their embedding gradients."""
        codes = segments.codes.T
        inputs = self._embed(codes)
        feature_maps = self._responses(inputs)
        max_positions = feature_maps.argmax(axis=0)
        maxima = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        pooled = _max_mean_pool(maxima, segments.counts)
        logit_grad = (
            sigmoid(pooled @ self.output_weights + self.output_bias) - targets
        ) / len(targets)

        text_indices = lengths_to_run_ids(segments.counts)
        starts = lengths_to_offsets(segments.counts)[:-1]
        is_max = (maxima == pooled[text_indices, :_NUM_FILTERS]).astype(np.float32)
        max_pool_grad = (
            self.output_weights[:_NUM_FILTERS]
            * is_max
            / np.add.reduceat(is_max, starts)[text_indices]
        )
        mean_pool_grad = (
            self.output_weights[_NUM_FILTERS:] / segments.counts[text_indices, None]
        )
        conv_grad = (
            logit_grad[text_indices, None]
            * (max_pool_grad + mean_pool_grad)
            * (maxima > 0)
        ).astype(np.float32)

        window_indices = (
            max_positions + np.arange(_MAX_WIDTH)[:, None, None],
            np.arange(len(text_indices))[:, None],
        )
        filter_grad = (
            np.einsum("tsfd,sf->tdf", inputs[window_indices], conv_grad) * _KERNEL_MASK
        )
        embedding_grad = np.einsum("tdf,sf->tsfd", self.filters, conv_grad).reshape(
            -1, DIMENSIONS
        )
        return (
            [filter_grad, conv_grad.sum(axis=0), logit_grad @ pooled, logit_grad.sum()],
            codes[window_indices].ravel(),
            embedding_grad,
        )

    @cached_property
    def _table(self) -> np.ndarray:
        return self.embeddings.astype(np.float32, copy=False)

    def _embed(self, codes: np.ndarray) -> np.ndarray:
        word, short_stem, long_stem = (
            self._table.take(rows, axis=0) for rows in _embedding_rows(codes)
        )
        return word + short_stem + long_stem

    def _responses(self, inputs: np.ndarray) -> np.ndarray:
        """Convolve (position, segment, dimension) embeddings into (position, segment, filter) feature maps."""
        shifted = (
            inputs[tap : tap + SEGMENT_WORDS].reshape(-1, DIMENSIONS)
            for tap in range(_MAX_WIDTH)
        )
        feature_maps = sum(
            vectors @ weights
            for vectors, weights in zip(shifted, self.filters, strict=True)
        )
        return feature_maps.reshape(SEGMENT_WORDS, -1, _NUM_FILTERS)


def fit_text_cnn(texts: Sequence[np.ndarray], targets: np.ndarray) -> TextCnn:
    """Train all weights on encoded texts by backpropagation, using a fixed seed.

    Max pooling passes gradients to few words, so random initialisation is slow to find the predictive ones.
    The first embedding dimension is therefore initialised to each word's association with label 1, and one
    filter of each width is initialised to read it (Li et al., 2017). The other dimensions are initialised
    randomly, but near zero for rare words, which would only let the network memorise individual texts.
    """
    rng = np.random.default_rng(0)
    usage_counts = _count_embedding_usage(texts, targets)
    embeddings = rng.standard_normal((1 << ROW_BITS, DIMENSIONS), np.float32)
    embeddings *= (
        INIT_SCALE
        * usage_counts.sum(axis=0)
        / (usage_counts.sum(axis=0) + COMMON_USAGE_COUNT)
    )[:, None]
    embeddings[:, 0] = _compute_label_associations(usage_counts)
    filters = rng.normal(0, 0.2, (_MAX_WIDTH, DIMENSIONS, _NUM_FILTERS)).astype(
        np.float32
    )
    filters[:, 0, ::FILTERS_PER_WIDTH] = 1
    prior_log_odds = np.log(
        (targets.sum() + 0.1) / (len(targets) - targets.sum() + 0.9)
    )
    dense_weights = [
        filters * _KERNEL_MASK,
        np.full(_NUM_FILTERS, 0.01),
        np.zeros(2 * _NUM_FILTERS),
        np.array([prior_log_odds]),
    ]
    dense_weights = [weights.astype(np.float32) for weights in dense_weights]
    model = TextCnn(embeddings, *dense_weights)

    batch_size = min(
        BATCH_ROWS, 1 + BATCH_SEGMENTS * len(texts) // max(sum(map(len, texts)), 1)
    )
    steps = max(MIN_STEPS, EPOCHS * len(targets) // batch_size)
    optimiser = Adam(dense_weights, rate=0.03, steps=steps, decay=0.01)
    for batch in minibatches(len(targets), batch_size, steps, rng):
        segments = Segments.join([texts[row] for row in batch])
        dense_grads, codes, embedding_grad = model.gradients(segments, targets[batch])
        optimiser.step(dense_grads)
        for rows in _embedding_rows(codes):
            flat_indices = rows[:, None] * DIMENSIONS + np.arange(DIMENSIONS)
            np.subtract.at(
                embeddings.reshape(-1),
                flat_indices.ravel(),
                EMBEDDING_LEARNING_RATE * embedding_grad.ravel(),
            )
        embeddings[0] = 0
    return replace(model, embeddings=embeddings.astype(np.float16))


def _count_embedding_usage(
    texts: Sequence[np.ndarray], targets: np.ndarray
) -> np.ndarray:
    """Count the uses of each embedding row by label. Repeated words count once per text."""
    usage_counts = np.zeros((2, 1 << ROW_BITS))
    for codes, target in zip(texts, targets, strict=True):
        np.add.at(
            usage_counts[int(target)],
            np.concatenate(_embedding_rows(np.unique(codes))),
            1.0,
        )
    usage_counts[:, 0] = 0
    return usage_counts


def _compute_label_associations(usage_counts: np.ndarray) -> np.ndarray:
    """Score each embedding row from 0 to 1 by how far its positive-label rate exceeds the base rate.

    With so many rows, some strong associations arise by chance. Each is therefore weighted by the posterior
    probability that it is real, given its likelihood ratio and low prior odds. Squaring suppresses weak
    associations, which all common words of a language share if its texts are often labelled positive.
    """
    base_rate = (usage_counts[1].sum() + 0.5) / (usage_counts.sum() + 1)
    positive_rate = (usage_counts[1] + base_rate) / (usage_counts.sum(axis=0) + 1)
    log_ratio = usage_counts[1] * np.log(positive_rate / base_rate) + usage_counts[
        0
    ] * np.log((1 - positive_rate) / (1 - base_rate))
    posterior = sigmoid(log_ratio - np.log1p(np.count_nonzero(usage_counts[1])))
    return posterior * (np.maximum(positive_rate - base_rate, 0) / (1 - base_rate)) ** 2


def _embedding_rows(codes: np.ndarray) -> list[np.ndarray]:
    return [
        codes >> shift & (1 << ROW_BITS) - 1 for shift in (2 * ROW_BITS, ROW_BITS, 0)
    ]


def _max_mean_pool(maxima: np.ndarray, counts: np.ndarray) -> np.ndarray:
    starts = lengths_to_offsets(counts)[:-1]
    means = np.add.reduceat(maxima, starts) / counts[:, None].astype(np.float32)
    return np.hstack([np.maximum.reduceat(maxima, starts), means])
