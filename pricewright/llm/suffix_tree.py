"""Word-level language model using the probabilistic suffix tree of Ron, Singer and Tishby (1996).

The vocabulary, contexts and counts all grow with the corpus, so they are kept in Spark tables. Contexts are
sharded by their most recent token. A context too frequent for one shard has its children partitioned by the
preceding token, and its own counts are replicated to their shards. Each token is sent to one shard along with
its context for counting or scoring. These windows are shuffled in compressed lists rather than one per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, monotonically_increasing_id

from pricewright.functions.sql import with_columns, named_columns
from pricewright.llm.arrays import (
    as_lists,
    flatten_lists,
    lengths_to_offsets,
    lengths_to_run_ids,
    pack,
    indices_by_group,
    unpack,
)
from pricewright.llm.context_tree import (
    CONTEXT_SCHEMA,
    END,
    ContextTree,
    TokenFrequencies,
    TreeConfig,
    TreeLevel,
    ShardPredictor,
    find_frequent_contexts,
    tokenize_batch,
    build_context_windows,
)
from pricewright.llm.documents import texts
from pricewright.llm.words import map_chunks
from pricewright.sources.scratch import (
    scratch_path,
    scratch_scope,
    shuffles_released,
    stage,
    stage_result,
)

BLOCK_BYTES = 8 << 20
PAIRS_PER_TASK = 2_000_000

_BLOCK_SCHEMA = "doc_ids array<long>, sizes array<long>, tokens binary, words array<long>, counts array<long>"
_LEVEL_SCHEMA = "depth long, contexts binary, pairs binary"
_BASE_SCORE_SCHEMA = "block long, doc_id array<long>, n_tokens array<long>, n_known array<long>, base_score array<double>"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
# Use small row groups for rows with large arrays, because readers load a whole row group into memory.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted model. ``vocabulary`` maps words to ids, and ``levels`` holds each shard's retained contexts."""

    predictor: ShardPredictor
    tree: ContextTree
    vocabulary: DataFrame
    levels: DataFrame

    @property
    def train_tokens(self) -> int:
        """The number of tokens the model was trained on."""
        return self.predictor.frequencies.total

    def score(self, docs: DataFrame, pairs_per_lane: int = PAIRS_PER_TASK) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``base_score`` and ``score`` per row.

        Both scores are the log10 probability of the text including its end token; ``base_score`` ignores context.
        Words are split on ASCII whitespace, and A-Z are lowercased. A shard that has to score more than
        ``pairs_per_lane`` token-context pairs is replicated across several tasks.

        Null or empty text counts as a single end token. Long texts are not truncated. Rows are scored
        independently, even with null or duplicate ids. A model trained on no text scores 0. Empty input
        produces empty output.
        """
        spark = docs.sparkSession
        predictor = self.predictor
        tree = self.tree
        frequencies = predictor.frequencies
        max_depth = predictor.growth.max_depth
        with shuffles_released(spark):
            blocks = stage_result(
                spark,
                lambda: _encode_blocks(
                    _build_token_blocks(docs), self.vocabulary, frequencies
                ),
                "numbered",
                _LARGE_ROW_WRITE_OPTIONS,
            )
        task_counts = broadcast(
            _count_tasks_per_shard(blocks, tree, max_depth, pairs_per_lane)
        )

        requests = _shard_windows(blocks, tree, max_depth, with_owners=True).join(
            task_counts, "shard"
        )
        salted_requests = (
            with_columns(requests, lane="pmod(xxhash64(block), lanes)")
            .drop("lanes")
            .groupBy("shard", "lane")
        )
        replicated_levels = with_columns(
            self.levels.join(task_counts, "shard"),
            lane="explode(sequence(0L, lanes - 1))",
        ).drop("lanes")
        partial_scores = salted_requests.cogroup(
            replicated_levels.groupBy("shard", "lane")
        ).applyInArrow(
            lambda shard_requests, shard_levels: _score_requests(
                shard_requests, shard_levels, predictor
            ),
            "block long, shard long, owners binary, scores array<float>",
        )
        base_scores = _map_blocks(
            blocks,
            lambda block: [_compute_base_scores(block, frequencies)],
            _BASE_SCORE_SCHEMA,
        )
        return (
            base_scores.groupBy("block")
            .cogroup(partial_scores.groupBy("block"))
            .applyInArrow(_sum_scores, _SCORE_SCHEMA)
        )


def fit_suffix_tree(
    docs: DataFrame, config: TreeConfig = TreeConfig(), shard_tokens: int = 1_000_000
) -> SuffixTreeModel:
    """Fit on all tokens in ``docs``. ``shard_tokens`` is the target shard size and does not affect results."""
    spark = docs.sparkSession
    vocabulary_path = scratch_path(spark, "vocabulary")
    levels_path = scratch_path(spark, "levels")
    with shuffles_released(spark), scratch_scope(spark):
        blocks = _build_token_blocks(docs)
        _build_vocabulary(blocks).write.parquet(vocabulary_path)
        vocabulary = spark.read.parquet(vocabulary_path)
        predictor = ShardPredictor(_collect_frequencies(vocabulary), config)
        blocks = stage(
            _encode_blocks(blocks, vocabulary, predictor.frequencies),
            "numbered",
            _LARGE_ROW_WRITE_OPTIONS,
        )
        tree = _find_common_contexts(blocks, predictor, shard_tokens)
        _build_retained_levels(blocks, tree, predictor).write.options(
            **_LARGE_ROW_WRITE_OPTIONS
        ).parquet(levels_path)
    return SuffixTreeModel(predictor, tree, vocabulary, spark.read.parquet(levels_path))


def _build_token_blocks(docs: DataFrame) -> DataFrame:
    """Stage one row per text chunk: distinct ``words``, their ``counts``, and ``tokens`` as indices into ``words``."""

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, sizes = tokenize_batch(batch["text"])
            word_indices, words = pd.factorize(tokens)
            doc_ids, sizes, words, counts = map(
                as_lists, (batch["doc_id"], sizes, words, np.bincount(word_indices))
            )
            columns = [doc_ids, sizes, [pack([word_indices])], words, counts]
            yield pa.record_batch(
                columns, ["doc_ids", "sizes", "tokens", "words", "counts"]
            )

    blocks = map_chunks(
        texts(docs).select("doc_id", "text"),
        tokenize_partition,
        _BLOCK_SCHEMA,
        BLOCK_BYTES,
    )
    return stage(
        blocks.withColumn("block", monotonically_increasing_id()),
        "blocks",
        _LARGE_ROW_WRITE_OPTIONS,
    )


def _build_vocabulary(blocks: DataFrame) -> DataFrame:
    """Return each ``word`` with its ``count`` and id (``number``): 0 for ``END``, then by descending frequency."""
    counts = blocks.selectExpr("inline(arrays_zip(words, counts)) AS (word, count)")
    counts = stage(counts.groupBy("word").agg(F.sum("count").alias("count")), "words")
    ordered = counts.orderBy(col("word") != END, desc("count"), "word")
    ordered = stage(
        with_columns(
            ordered, part="spark_partition_id()", place="monotonically_increasing_id()"
        ),
        "ordered",
    )
    partitions = sorted(
        ordered.groupBy("part")
        .agg(*named_columns(first="min(place)", size="count(*)"))
        .collect()
    )
    starts = lengths_to_offsets([partition.size for partition in partitions])[
        :-1
    ].tolist()
    id_offsets = [
        (partition.part, start - partition.first)
        for partition, start in zip(partitions, starts, strict=True)
    ]
    with_offsets = ordered.join(
        _create_broadcast_table(blocks, id_offsets, "part", "shift"), "part"
    )
    return with_offsets.selectExpr("word", "count", "place + shift AS number")


def _collect_frequencies(vocabulary: DataFrame) -> TokenFrequencies:
    runs = vocabulary.groupBy("count", col("word") == END).agg(
        *named_columns(first="min(number)", size="count(*)")
    )
    runs = runs.toArrow().sort_by("first")
    return TokenFrequencies(
        lengths_to_offsets(np.asarray(runs["size"])), np.append(runs["count"], 0)
    )


def _encode_blocks(
    blocks: DataFrame, vocabulary: DataFrame, frequencies: TokenFrequencies
) -> DataFrame:
    """Replace the block-local indices in ``tokens`` with vocabulary ids."""

    def encode_block(block: pa.Table, block_vocab: pa.Table) -> pa.Table:
        (word_indices,) = unpack(block["tokens"][0])
        vocab_ids = np.full(word_indices.max() + 1, frequencies.distinct)
        vocab_ids[np.asarray(block_vocab["place"])] = np.asarray(block_vocab["number"])
        return block.drop_columns("tokens").append_column(
            "tokens", pa.array([pack([vocab_ids[word_indices]])])
        )

    words = blocks.selectExpr("block AS asker", "posexplode(words) AS (place, word)")
    matched_words = words.join(vocabulary.hint("shuffle_hash"), "word").select(
        "asker", "place", "number"
    )
    token_blocks = blocks.drop("words", "counts")
    return (
        token_blocks.groupBy("block")
        .cogroup(matched_words.groupBy("asker"))
        .applyInArrow(encode_block, token_blocks.schema)
    )


def _find_common_contexts(
    blocks: DataFrame, predictor: ShardPredictor, shard_tokens: int
) -> ContextTree:
    """Build a tree containing every candidate context that is too frequent for a single shard.

    Each block reports only contexts whose local frequency reaches half a shard's share of the corpus. A context's
    unreported counts sum to less than half of ``shard_tokens``, so none is missed, and at most two contexts per
    shard and depth are collected.
    """
    config = predictor.growth
    total_tokens = predictor.frequencies.total
    half_shard = shard_tokens / 2
    partial_counts = _map_blocks(
        blocks,
        lambda block: find_frequent_contexts(
            _unpack_tokens(block), config.max_depth, half_shard / total_tokens
        ),
        CONTEXT_SCHEMA,
    )
    contexts = partial_counts.groupBy("depth", "key", "parent").agg(
        F.sum("count").alias("count")
    )
    common_contexts = contexts.where(
        col("count") >= max(half_shard, config.least_count(total_tokens))
    )
    return ContextTree.of(common_contexts.toArrow(), total_tokens, shard_tokens)


def _build_retained_levels(
    blocks: DataFrame, tree: ContextTree, predictor: ShardPredictor
) -> DataFrame:
    """Return the retained contexts, one row per shard and depth. ``common`` rows replicate the tree's states."""

    def propagate_counts(shard_counts: pa.Table) -> pa.Table:
        states = tree.suffixes(shard_counts["shard"][0].as_py())
        return pa.table(
            {
                "state": states,
                "tallies": [pack(_merge_token_counts(shard_counts))] * len(states),
            }
        )

    def build_state_level(state_counts: pa.Table) -> pa.Table:
        state = state_counts["state"][0].as_py()
        level = TreeLevel(np.zeros(1, np.int64), *_merge_token_counts(state_counts))
        return pa.Table.from_pylist(
            [{"state": state, "depth": tree.depths[state], **level.stored()}]
        )

    counts = _map_blocks(
        blocks,
        lambda block: tree.successors(_unpack_tokens(block)),
        "shard long, tallies binary",
    )
    counts = counts.groupBy("shard").applyInArrow(
        propagate_counts, "state long, tallies binary"
    )
    common_levels = stage(
        counts.groupBy("state").applyInArrow(
            build_state_level, f"state long, {_LEVEL_SCHEMA}"
        ),
        "common",
        _LARGE_ROW_WRITE_OPTIONS,
    )
    shard_states = [
        (shard, state)
        for shard in range(tree.offsets[-1])
        for state in tree.suffixes(shard)
    ]
    replicas = common_levels.join(
        _create_broadcast_table(blocks, shard_states, "shard", "state"), "state"
    )

    windows = _shard_windows(
        blocks, tree, predictor.growth.max_depth, with_owners=False
    ).groupBy("shard")
    fitted_levels = windows.cogroup(replicas.groupBy("shard")).applyInArrow(
        lambda key, window_rows, common_rows: _fit_shard(
            key[0].as_py(), window_rows, common_rows, predictor
        ),
        f"shard long, {_LEVEL_SCHEMA}",
    )
    fitted_levels = stage(fitted_levels, "grown", _LARGE_ROW_WRITE_OPTIONS)
    retained_states = {
        state
        for row in fitted_levels.select("shard").distinct().collect()
        for state in tree.suffixes(row.shard)
    }
    replicas = common_levels.join(
        _create_broadcast_table(
            blocks,
            [pair for pair in shard_states if pair[1] in retained_states],
            "shard",
            "state",
        ),
        "state",
    )
    local_levels = with_columns(
        fitted_levels.where("contexts IS NOT NULL"), common="false"
    )
    return local_levels.unionByName(with_columns(replicas.drop("state"), common="true"))


def _merge_token_counts(rows: pa.Table) -> list[np.ndarray]:
    """Merge all ``tallies`` into distinct tokens, sorted ascending, and their total counts."""
    tokens, counts = np.concatenate(
        [unpack(packed) for packed in rows["tallies"]], axis=1
    )
    unique_tokens, inverse = np.unique(tokens, return_inverse=True)
    return [unique_tokens, np.bincount(inverse, counts).astype(np.int64)]


def _fit_shard(
    shard: int, window_rows: pa.Table, common_rows: pa.Table, predictor: ShardPredictor
) -> pa.Table:
    """Return a shard's retained levels.

    Any output row also marks the shard's common suffixes as retained. A row of nulls serves only as that marker.
    """
    common_levels = TreeLevel.read(common_rows)
    local_levels = (
        predictor.grow(common_levels, _unpack_windows(window_rows))
        if window_rows.num_rows
        else []
    )
    rows = [
        {"shard": shard, "depth": depth, **level.stored()}
        for depth, level in enumerate(local_levels, len(common_levels) + 1)
    ]
    if not rows and common_levels and predictor.diverges(common_levels):
        rows = [{"shard": shard}]
    schema = pa.schema(
        {
            "shard": pa.int64(),
            "depth": pa.int64(),
            "contexts": pa.binary(),
            "pairs": pa.binary(),
        }
    )
    return pa.Table.from_pylist(rows, schema)


def _shard_windows(
    blocks: DataFrame, tree: ContextTree, max_depth: int, with_owners: bool
) -> DataFrame:
    """Pack each block's ``windows`` into one row per shard. ``with_owners`` appends each window's document index."""

    def shard_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        windows = build_context_windows(_unpack_tokens(block), max_depth)
        shards, indices_by_shard = indices_by_group(tree.shards_of(windows))
        columns = (
            [*windows, lengths_to_run_ids(flatten_lists(block["sizes"]))]
            if with_owners
            else windows
        )
        # Sort windows by their most recent context token to improve compression.
        indices_by_shard = [
            indices[np.argsort(windows[min(max_depth, 1), indices], kind="stable")]
            for indices in indices_by_shard
        ]
        packed = [
            pack([column[indices] for column in columns])
            for indices in indices_by_shard
        ]
        output_columns = [
            pa.repeat(block["block"][0], len(shards)),
            shards,
            list(map(len, indices_by_shard)),
            packed,
        ]
        yield pa.record_batch(output_columns, ["block", "shard", "size", "windows"])

    return _map_blocks(
        blocks, shard_block, "block long, shard long, size long, windows binary"
    )


def _count_tasks_per_shard(
    blocks: DataFrame, tree: ContextTree, max_depth: int, pairs_per_lane: int
) -> DataFrame:
    """Return the number of tasks (``lanes``) to spread each ``shard``'s requests across."""

    def count_windows(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = np.bincount(
            tree.shards_of(build_context_windows(_unpack_tokens(block), max_depth))
        )
        yield pa.record_batch([np.arange(len(sizes)), sizes], ["shard", "size"]).filter(
            sizes > 0
        )

    sizes_by_shard = _map_blocks(
        blocks, count_windows, "shard long, size long"
    ).groupBy("shard")
    return stage(
        sizes_by_shard.agg(*named_columns(lanes=f"sum(size) div {pairs_per_lane} + 1")),
        "lanes",
    )


def _score_requests(
    requests: pa.Table, level_rows: pa.Table, predictor: ShardPredictor
) -> pa.Table:
    """Sum the log10 probabilities of the windows in each request by document."""
    if not requests.num_rows:
        return pa.table({})
    levels = TreeLevel.read(level_rows)
    num_common = sum(level_rows["common"].to_pylist())
    windows = _unpack_windows(requests)
    log_probs = np.log10(
        predictor.probabilities(levels[:num_common], levels[num_common:], windows)
    )
    split_points = np.cumsum(np.asarray(requests["size"]))[:-1]
    packed_doc_indices = []
    scores = []
    for doc_indices, request_log_probs in zip(
        np.split(windows[-1], split_points),
        np.split(log_probs, split_points),
        strict=True,
    ):
        unique_docs = np.flatnonzero(np.bincount(doc_indices))
        packed_doc_indices.append(pack([np.diff(unique_docs, prepend=0)]))
        scores.append(
            np.bincount(doc_indices, request_log_probs)[unique_docs].astype(np.float32)
        )
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "owners": packed_doc_indices,
            "scores": scores,
        }
    )


def _compute_base_scores(
    block: pa.RecordBatch, frequencies: TokenFrequencies
) -> pa.RecordBatch:
    tokens = _unpack_tokens(block)
    doc_indices = lengths_to_run_ids(flatten_lists(block["sizes"]))
    return pa.record_batch(
        {
            "block": block["block"],
            "doc_id": block["doc_ids"],
            "n_tokens": block["sizes"],
            "n_known": as_lists(
                np.bincount(doc_indices, tokens < frequencies.distinct).astype(np.int64)
            ),
            "base_score": as_lists(
                np.bincount(doc_indices, np.log10(frequencies.probabilities(tokens)))
            ),
        }
    )


def _sum_scores(bases: pa.Table, answers: pa.Table) -> pa.Table:
    answers = answers.sort_by("shard")
    doc_indices = np.concatenate(
        [np.cumsum(unpack(deltas)) for deltas in answers["owners"]]
    )
    columns = {
        name: bases[name][0].values for name in bases.drop_columns("block").column_names
    }
    return pa.table(
        {**columns, "score": np.bincount(doc_indices, flatten_lists(answers["scores"]))}
    )


def _map_blocks(
    blocks: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield from func(batch.slice(row, 1))

    return blocks.mapInArrow(process_partition, schema)


def _create_broadcast_table(
    df: DataFrame, rows: list[tuple[int, ...]], *names: str
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return broadcast(df.sparkSession.createDataFrame(pa.table(list(columns), names)))


def _unpack_tokens(block: pa.RecordBatch) -> np.ndarray:
    return unpack(block["tokens"][0])[0]


def _unpack_windows(window_rows: pa.Table) -> np.ndarray:
    return np.concatenate(
        [unpack(windows) for windows in window_rows["windows"]], axis=1
    )
