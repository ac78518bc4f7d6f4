"""Document quality classifier using pooled random-indexing vectors, a two-layer network and temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from pricewright.llm.arrays import flatten_lists
from pricewright.llm.documents import texts
from pricewright.llm.learning import (
    Adam,
    SampleLimits,
    binary_labels,
    labelled_sample,
    minibatches,
    sigmoid,
)
from pricewright.llm.random_indexing import WordVectors, fit_word_vectors

HIDDEN_UNITS = 32
TRAINING_STEPS = 1200
BATCH_ROWS = 128
CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class Network:
    """A feed-forward network with standardized inputs, one ReLU hidden layer and a single output."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of label 1 for each row."""
        hidden = np.maximum(
            (features - self.centre) / self.scale @ self.hidden_weights
            + self.hidden_bias,
            0,
        )
        return hidden @ self.output_weights + self.output_bias


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted classifier. Its word vectors are stored in a Spark table that grows with the vocabulary."""

    vectors: WordVectors
    network: Network
    temperature: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's key and ``score``, the probability that its text is high quality.

        Null and empty texts are scored as having no words, and long texts are not truncated. Rows are scored
        independently, including those with null or duplicate IDs. Empty input returns an empty DataFrame.
        """
        network = self.network
        temperature = self.temperature

        def predict_proba(pooled: np.ndarray) -> list[np.ndarray]:
            return [sigmoid(network.logits(pooled.astype(np.float64)) / temperature)]

        return self.vectors.map_pooled(texts(docs), predict_proba, "score double")


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_limits: SampleLimits = SampleLimits(),
) -> QualityClassifier:
    """Fit word vectors on all of ``docs`` and train the network on a bounded sample of labelled documents.

    Null labels are ignored. If there are no labels, every score is 0.5.
    """
    vectors = fit_word_vectors(docs)
    sample = (
        vectors.pool(
            labelled_sample(docs, binary_labels(labels, label_col), sample_limits)
        )
        .toArrow()
        .sort_by("place")
    )
    targets = np.asarray(sample["label"]).astype(np.float32)
    return QualityClassifier(
        vectors,
        *fit_calibrated_network(
            flatten_lists(sample["pooled"]), targets, vectors.pooled_size
        ),
    )


def fit_calibrated_network(
    pooled: np.ndarray, targets: np.ndarray, num_features: int
) -> tuple[Network, float]:
    """Return a network trained on all rows and a temperature fitted on out-of-fold logits."""
    features = np.array(pooled, np.float32).reshape(-1, num_features)
    out_of_fold_logits = np.zeros(len(targets))
    for fold in range(CALIBRATION_FOLDS):
        held_out = np.arange(len(targets)) % CALIBRATION_FOLDS == fold
        out_of_fold_logits[held_out] = fit_network(
            features[~held_out], targets[~held_out]
        ).logits(features[held_out])
    return fit_network(features, targets), fit_temperature(out_of_fold_logits, targets)


def fit_network(features: np.ndarray, targets: np.ndarray) -> Network:
    """Train the network with minibatch Adam on cross-entropy loss, using a fixed seed."""
    rng, (num_rows, num_features) = np.random.default_rng(0), features.shape
    mean = features.sum(axis=0) / max(num_rows, 1)
    scale = np.sqrt(((features - mean) ** 2).sum(axis=0) / max(num_rows, 1)) + 1e-3
    parameters = [
        rng.normal(0, 0.3 / np.sqrt(num_features), (num_features, HIDDEN_UNITS)).astype(
            np.float32
        ),
        *(np.zeros(size, np.float32) for size in (HIDDEN_UNITS, HIDDEN_UNITS, 1)),
    ]
    hidden_weights, hidden_bias, output_weights, output_bias = parameters
    optimizer = Adam(parameters, rate=0.01, steps=TRAINING_STEPS, decay=0.2)
    for batch in minibatches(num_rows, BATCH_ROWS, TRAINING_STEPS, rng):
        inputs = (features[batch] - mean) / scale
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        output_grad = (
            sigmoid(hidden @ output_weights + output_bias) - targets[batch]
        ) / len(batch)
        hidden_grad = np.outer(output_grad, output_weights) * (hidden > 0)
        optimizer.step(
            [
                inputs.T @ hidden_grad,
                hidden_grad.sum(axis=0),
                output_grad @ hidden,
                output_grad.sum(),
            ]
        )
    return Network(mean, scale, *parameters)


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Grid-search for the temperature that minimizes cross-entropy (Guo et al., 2017).

    Targets are smoothed as in Platt scaling to avoid overconfidence on a perfectly classified sample.
    """
    num_positives = targets.sum()
    soft_targets = np.where(
        targets > 0,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(targets) - num_positives + 2),
    )
    candidates = np.geomspace(0.1, 10, 201)
    losses = [
        np.sum(
            np.logaddexp(0, logits / temperature) - soft_targets * logits / temperature
        )
        for temperature in candidates
    ]
    return float(candidates[np.argmin(losses)])
