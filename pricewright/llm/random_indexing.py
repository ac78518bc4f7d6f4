"""Learn word vectors by random indexing (Kanerva et al., 2000) and pool them into document vectors.

Every word has a fixed sparse index vector, with one +1 and one -1 at positions derived from its hash. A word's
vector is the sum of its neighbours' index vectors over the whole corpus, so words in similar contexts get
similar vectors. Each word has its own vector, keyed by its 64-bit hash in a sharded Spark table. To pool a
block of texts, its distinct words are cogrouped with that table by shard to look up their vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, octet_length
from pyspark.sql.types import StructType

from pricewright.llm.arrays import (
    as_lists,
    flatten_lists,
    lengths_to_offsets,
    lengths_to_run_ids,
    pack,
    unpack,
)
from pricewright.llm.documents import texts
from pricewright.llm.words import map_chunks, split_alphanumeric
from pricewright.sources.scratch import shuffles_released, stage, stage_result

BLOCK_BYTES = 8 << 20
# Maximum number of lookup passes. Multiple passes limit how many fetched vectors are on disk at a time.
PASSES = 4
_BLOCKS_PER_PASS = 12

# Each pooled mean weights a word by its term frequency raised to one of these powers.
_POOL_POWERS = np.array([[0], [1], [2]], np.float32)
_SUMS_SCHEMA = "shard long, words array<long>, sums binary"
# Use small row groups for rows with large arrays, because readers load a whole row group into memory.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class WordVectors:
    """Case-sensitive, unit-norm word vectors. Unseen words map to zero, and runs of symbols count as words.

    ``table`` has one row per shard, with its ``words`` and the context ``sums`` their vectors are derived from.
    """

    table: DataFrame
    shards: int
    dimensions: int

    @property
    def pooled_size(self) -> int:
        """The number of features in a pooled document vector."""
        return len(_POOL_POWERS) * (self.dimensions + 1) + 2

    def pool(self, df: DataFrame) -> DataFrame:
        """Replace the non-null ``text`` column with a ``pooled`` vector, which is all zeros for a text without words.

        The vector concatenates three means of the word vectors (over distinct words, over all words, and weighted
        by squared term frequency), their norms, and ``log1p`` of the total and distinct word counts.
        """
        return self.map_pooled(
            df, lambda pooled: [pa.array(list(pooled))], "pooled array<float>"
        )

    def map_pooled(
        self, df: DataFrame, func: Callable[[np.ndarray], Sequence], added_schema: str
    ) -> DataFrame:
        """Replace ``text`` with the columns ``func`` computes from pooled vectors. ``text`` must not be the only column."""
        spark = df.sparkSession
        num_shards = self.shards
        dimensions = self.dimensions
        passthrough_schema = df.drop("text").schema
        output_schema = StructType(
            [*passthrough_schema, *StructType.fromDDL(added_schema)]
        )
        block_schema = f"kept array<{passthrough_schema.simpleString()}>, bag binary, asks array<struct<shard: long, words: array<long>>>"

        def pool_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            passthrough = pa.RecordBatch.from_struct_array(block["kept"][0].values)
            shard_vectors = [
                _normalize_vectors(unpack(sums))
                for sums in responses.sort_by("shard")["sums"]
            ]
            vectors = np.concatenate(
                [np.empty((0, dimensions), np.float32), *shard_vectors]
            )
            return pa.table(
                [
                    *passthrough.columns,
                    *func(
                        _pool_vectors(
                            unpack(block["bag"][0]), vectors, len(passthrough)
                        )
                    ),
                ],
                output_schema.names,
            )

        def lookup_and_pool(blocks_df: DataFrame) -> DataFrame:
            shard_groups = (
                blocks_df.selectExpr("block", "inline(asks)")
                .groupBy("shard")
                .cogroup(self.table.groupBy("shard"))
            )
            responses_df = shard_groups.applyInArrow(
                lambda requests, shard_table: _lookup_sums(
                    requests, shard_table, dimensions
                ),
                "block long, shard long, sums binary",
            )
            block_groups = (
                blocks_df.drop("asks")
                .groupBy("block")
                .cogroup(responses_df.groupBy("block"))
            )
            return stage(block_groups.applyInArrow(pool_block, output_schema), "turn")

        def run_passes() -> DataFrame:
            blocks_df = map_chunks(
                df,
                lambda batches: (_block(batch, num_shards) for batch in batches),
                block_schema,
                BLOCK_BYTES,
            )
            blocks_df = stage(
                blocks_df.withColumn("block", monotonically_increasing_id()),
                "blocks",
                _LARGE_ROW_WRITE_OPTIONS,
            )
            num_passes = min(blocks_df.count() // _BLOCKS_PER_PASS + 1, PASSES)
            pass_dfs = [
                lookup_and_pool(
                    blocks_df.where(f"pmod(xxhash64(block), {num_passes}) = {pass_id}")
                )
                for pass_id in range(num_passes)
            ]
            return reduce(lambda acc, pass_df: acc.union(pass_df), pass_dfs)

        with shuffles_released(spark):
            return stage_result(spark, run_passes, "pooled")


def fit_word_vectors(
    docs: DataFrame,
    dimensions: int = 48,
    window: int = 2,
    shard_bytes: int = BLOCK_BYTES,
) -> WordVectors:
    """Fit a vector for every word in ``docs``, using a context of ``window`` words on each side.

    One shard is created per ``shard_bytes`` of text. The shard count does not affect the vectors.
    """
    texts_df = texts(docs).select("text")
    num_shards = (
        texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // shard_bytes + 1

    def compute_context_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_ids, word_ids, sharded_vocab = _shard_words(batch["text"], num_shards)
            vocab = flatten_lists(sharded_vocab["words"])
            sums = np.zeros((len(vocab), dimensions), np.int64)
            _accumulate_contexts(sums, vocab[word_ids], word_ids, text_ids, window)
            shard_sums = np.split(sums, np.asarray(sharded_vocab["words"].offsets)[1:])[
                :-1
            ]
            yield sharded_vocab.append_column(
                "sums",
                pa.array(
                    [pack(_zigzag_encode(part)) for part in shard_sums], pa.binary()
                ),
            )

    def merge_partial_sums(partials: pa.Table) -> pa.Table:
        vocab = np.unique(flatten_lists(partials["words"]))
        totals = np.zeros((len(vocab), dimensions), np.int64)
        for words, sums in zip(partials["words"], partials["sums"], strict=True):
            totals[np.searchsorted(vocab, np.asarray(words.values))] += _zigzag_decode(
                unpack(sums)
            )
        return pa.table(
            {
                "shard": partials["shard"][:1],
                "words": as_lists(vocab),
                "sums": [pack(_zigzag_encode(totals))],
            }
        )

    with shuffles_released(docs.sparkSession):
        sums_df = (
            map_chunks(texts_df, compute_context_sums, _SUMS_SCHEMA, BLOCK_BYTES)
            .groupBy("shard")
            .applyInArrow(merge_partial_sums, _SUMS_SCHEMA)
        )
        return WordVectors(
            stage(sums_df, "vectors", _LARGE_ROW_WRITE_OPTIONS), num_shards, dimensions
        )


def _shard_words(
    batch: pa.Array, num_shards: int
) -> tuple[np.ndarray, np.ndarray, pa.RecordBatch]:
    """Return each word's text index and vocabulary index, plus the vocabulary as one row of ``words`` per ``shard``."""
    words = split_alphanumeric(batch, with_signs=True)
    codes, vocab = pd.factorize(words.hashes().view(np.int64))
    order = np.lexsort((vocab, vocab % num_shards))
    shard_ids, shard_sizes = np.unique(vocab % num_shards, return_counts=True)
    sharded_vocab = pa.record_batch(
        {
            "shard": shard_ids,
            "words": as_lists(vocab[order], lengths_to_offsets(shard_sizes)),
        }
    )
    return lengths_to_run_ids(words.counts), np.argsort(order)[codes], sharded_vocab


def _block(batch: pa.RecordBatch, num_shards: int) -> pa.RecordBatch:
    """Encode a batch of texts as one row, whose ``bag`` holds delta-encoded (text, word) keys and their counts."""
    text_ids, word_ids, sharded_vocab = _shard_words(batch["text"], num_shards)
    pair_keys, counts = np.unique(
        text_ids * len(sharded_vocab["words"].values) + word_ids, return_counts=True
    )
    passthrough, requests = (
        as_lists(rows.to_struct_array())
        for rows in (batch.drop_columns("text"), sharded_vocab)
    )
    return pa.record_batch(
        {
            "kept": passthrough,
            "bag": [pack([np.diff(pair_keys, prepend=0), counts])],
            "asks": requests,
        }
    )


def _lookup_sums(
    requests: pa.Table, shard_table: pa.Table, dimensions: int
) -> pa.Table:
    vocab = pd.Index(flatten_lists(shard_table["words"]))
    sums = np.concatenate(
        [*map(unpack, shard_table["sums"]), np.zeros((1, dimensions), np.int64)]
    )
    responses = [
        pack(sums[vocab.get_indexer(np.asarray(words.values))])
        for words in requests["words"]
    ]
    return requests.select(["block", "shard"]).append_column(
        "sums", pa.array(responses, pa.binary())
    )


def _normalize_vectors(encoded_sums: np.ndarray) -> np.ndarray:
    sums = _zigzag_decode(encoded_sums).astype(np.float32)
    # The square root stops the most frequent context words, which all words share, from dominating the direction.
    damped = np.copysign(np.sqrt(np.abs(sums)), sums)
    return damped / np.maximum(np.linalg.norm(damped, axis=1, keepdims=True), 1)


def _pool_vectors(
    bag_of_words: np.ndarray, vectors: np.ndarray, num_texts: int
) -> np.ndarray:
    (text_ids, word_ids), counts = (
        np.divmod(np.cumsum(bag_of_words[0]), len(vectors)),
        bag_of_words[1],
    )
    distinct_counts = np.bincount(text_ids, minlength=num_texts)
    word_counts = np.bincount(text_ids, counts, minlength=num_texts)
    weights = counts.astype(np.float32) ** _POOL_POWERS
    offsets = lengths_to_offsets(distinct_counts)

    means = np.zeros((num_texts, len(_POOL_POWERS), vectors.shape[1]), np.float32)
    for text_id in np.flatnonzero(distinct_counts):
        span = slice(offsets[text_id], offsets[text_id + 1])
        means[text_id] = (
            weights[:, span]
            @ vectors[word_ids[span]]
            / weights[:, span].sum(axis=1, keepdims=True)
        )
    features = [
        means.reshape(num_texts, -1),
        np.linalg.norm(means, axis=2),
        *np.log1p([word_counts, distinct_counts]),
    ]
    return np.column_stack(features).astype(np.float32)


def _zigzag_encode(values: np.ndarray) -> np.ndarray:
    """Move the sign to the lowest bit so that small negative integers pack efficiently."""
    return (values << 1) ^ (values >> 63)


def _zigzag_decode(values: np.ndarray) -> np.ndarray:
    return (values >> 1) ^ -(values & 1)


def _accumulate_contexts(
    sums: np.ndarray,
    hashes: np.ndarray,
    word_ids: np.ndarray,
    text_ids: np.ndarray,
    window: int,
) -> None:
    dimensions = sums.shape[1]
    row_starts = word_ids * dimensions
    flat_sums = sums.reshape(-1)
    low_bits = hashes & 0xFFFFFFFF
    positive_dims = low_bits % dimensions
    negative_dims = (
        positive_dims + 1 + low_bits // dimensions % (dimensions - 1)
    ) % dimensions
    for distance in range(1, window + 1):
        left = slice(None, -distance)
        right = slice(distance, None)
        same_text = (text_ids[left] == text_ids[right]).astype(np.int64)
        for target, context in ((left, right), (right, left)):
            np.add.at(flat_sums, row_starts[target] + positive_dims[context], same_text)
            np.subtract.at(
                flat_sums, row_starts[target] + negative_dims[context], same_text
            )
