"""What the classifiers share: hold-out folds, a bounded labelled sample, and an optimiser."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    desc,
    lit,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)

from pricewright.llm.documents import texts
from pricewright.llm.words import map_chunks


@dataclass(frozen=True)
class SampleLimits:
    """The most labelled documents that a classifier is fitted on, their bytes in all, and the bytes of any one."""

    rows: int = 12_000
    text_bytes: int = 48 << 20
    longest_text: int = 256 << 10


def in_fold(folds: int, fold: int) -> Column:
    """Whether a ``doc_id`` falls into one of several folds, by the CRC-32 of its digits. A null id is in none."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % folds == fold, lit(False)
    )


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """One ``label`` per ``doc_id``. Null ids and values other than 0 and 1 are ignored, and 1 wins a conflict."""
    given = labels.select(
        col("doc_id").cast("long").alias("doc_id"),
        col(column).cast("int").alias("label"),
    )
    return (
        given.where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def fit_on_sample[Features, Model](
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits,
    encode: Callable[[pa.Array], Iterable[Features]],
    fit: Callable[[list[Features], np.ndarray], Model],
) -> Model:
    """What ``fit`` makes of the features and the ``label`` of a bounded sample of distinct, whole texts.

    The sample is chosen and ordered by hash, so it is the same on every run. It is encoded and fitted in a
    task, and only the model comes back.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, targets = [], []
        for batch in _take_within_byte_limit(batches, bound.text_bytes):
            features.extend(encode(batch["text"]))
            targets.extend(batch["label"].to_pylist())
        yield pa.record_batch(
            {"model": [cloudpickle.dumps(fit(features, np.array(targets, np.float32)))]}
        )

    models = map_chunks(
        _sample_candidates(docs, labels, bound), task, "model binary"
    ).toArrow()["model"]
    return (
        cloudpickle.loads(models[0].as_buffer())
        if len(models)
        else fit([], np.empty(0, np.float32))
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, bound: SampleLimits
) -> DataFrame:
    """The sample of ``fit_on_sample`` as a table of ``text``, ``label`` and ``place`` in its order."""
    rows = _sample_candidates(docs, labels, bound)
    sample = map_chunks(
        rows,
        lambda batches: _take_within_byte_limit(batches, bound.text_bytes),
        rows.schema,
    )
    return sample.withColumn("place", monotonically_increasing_id())


def _sample_candidates(
    docs: DataFrame, labels: DataFrame, bound: SampleLimits
) -> DataFrame:
    present = labels.join(texts(docs).select("doc_id"), "doc_id", "left_semi")
    chosen = present.orderBy(xxhash64("doc_id")).limit(bound.rows)
    eligible = (
        texts(docs)
        .join(broadcast(chosen), "doc_id")
        .where(octet_length("text") <= bound.longest_text)
    )
    sample = (
        eligible.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label")
    )
    return sample.repartition(1).sortWithinPartitions(xxhash64("text"), desc("label"))


def _take_within_byte_limit(
    batches: Iterator[pa.RecordBatch], room: int
) -> Iterator[pa.RecordBatch]:
    previous = None
    for batch in batches:
        taken = []
        for row, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
            if text != previous and len(text) <= room:
                taken.append(row)
                room, previous = room - len(text), text
        if taken:
            yield batch.take(taken)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """The logistic function, in a form that cannot overflow."""
    return 0.5 * (1 + np.tanh(0.5 * logits))


def minibatches(
    rows: int, size: int, steps: int, random: np.random.Generator
) -> Iterator[np.ndarray]:
    """The row numbers for each of ``steps`` steps, going through all rows in shuffled passes."""
    waiting = np.empty(0, np.int64)
    for _ in range(steps if rows else 0):
        if len(waiting) < size:
            waiting = np.concatenate([waiting, random.permutation(rows)])
        yield waiting[:size]
        waiting = waiting[size:]


class Adam:
    """The Adam optimiser with decoupled weight decay. Its rate falls linearly to zero over ``steps``."""

    def __init__(
        self, parameters: Sequence[np.ndarray], rate: float, steps: int, decay: float
    ) -> None:
        self._parameters = parameters
        self._rate = rate
        self._steps = steps
        self._decay = decay
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Move the parameters, in place, against their gradients."""
        rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        states = zip(
            self._parameters, gradients, self._means, self._squares, strict=True
        )
        for parameter, gradient, mean, square in states:
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            direction = (
                mean
                / (1 - 0.9**self._taken)
                / (np.sqrt(square / (1 - 0.999**self._taken)) + 1e-8)
            )
            parameter -= rate * (direction + self._decay * parameter)
