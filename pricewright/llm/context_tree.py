"""Executor-side code for the suffix tree model, with contexts and next-token counts stored as arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pricewright.llm.arrays import (
    mix_hash,
    lengths_to_offsets,
    pack,
    indices_by_group,
    unpack,
)
from pricewright.llm.words import split_at_whitespace

CONTEXT_SCHEMA = "depth long, key long, parent long, count long"

# End-of-text token. As the oldest token of a context, it marks the start of a text.
END = 0
# Hash key and state index of the empty context.
ROOT = 0

# A (state, token ID) pair is packed into one integer, with the token ID in this many low bits.
_TOKEN_BITS = 36


def tokenize_batch(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes, with ``END`` after each text, and the token count per text."""
    words = split_at_whitespace(pc.ascii_lower(batch))
    return (
        np.insert(words.hashes().view(np.int64), words.offsets[1:], END),
        words.counts + 1,
    )


def find_frequent_contexts(
    tokens: np.ndarray, max_depth: int, min_share: float
) -> Iterator[pa.RecordBatch]:
    """Yield ``CONTEXT_SCHEMA`` batches of the contexts that precede at least ``min_share`` of the tokens."""
    column_names = ["depth", "key", "parent", "count"]
    yield pa.record_batch([[0], [ROOT], [ROOT], [len(tokens)]], column_names)
    positions = np.arange(len(tokens))
    parents = np.full(len(tokens), ROOT)
    for depth in range(1, max_depth + 1):
        oldest_tokens = tokens[positions - depth]
        context_ids, keys = pd.factorize(_combine_hashes(parents, oldest_tokens))
        counts = np.bincount(context_ids)
        parent_keys = np.empty_like(keys)
        parent_keys[context_ids] = parents
        is_frequent = counts >= min_share * len(tokens)
        yield pa.record_batch(
            [np.full(len(keys), depth), keys, parent_keys, counts], column_names
        ).filter(is_frequent)
        can_extend = is_frequent[context_ids] & (oldest_tokens != END)
        positions = positions[can_extend]
        parents = keys[context_ids[can_extend]]


def build_context_windows(tokens: np.ndarray, max_depth: int) -> np.ndarray:
    """Return one column per token, where row d holds the token at lag d, or ``END`` before the start of its text."""
    windows = np.empty((max_depth + 1, len(tokens)), np.int64)
    for depth in range(max_depth + 1):
        windows[depth] = np.where(
            _can_extend_context(windows, depth - 1), np.roll(tokens, depth), END
        )
    return windows


@dataclass(frozen=True)
class TreeConfig:
    """Pruning and smoothing parameters for a context tree.

    A context of up to ``max_depth`` tokens is a candidate if it precedes at least ``min_count`` training tokens.
    It passes the divergence test if its log-likelihood gain over its parent exceeds both ``min_divergence`` nats
    per occurrence and, in total, the log of the token count. Passing contexts are retained with all their suffixes.
    For a smaller model, set ``min_share`` to also require a minimum fraction of the training tokens.
    """

    max_depth: int = 4
    min_share: float = 0.0
    min_count: int = 5
    min_divergence: float = 0.05
    discount: float = 0.9

    def least_count(self, num_tokens: int) -> float:
        """Return the minimum count for a candidate context. The leave-one-out test needs at least 2."""
        return max(self.min_count, self.min_share * num_tokens, 2)

    def passes(
        self, gains: np.ndarray, totals: np.ndarray, num_tokens: int
    ) -> np.ndarray:
        """Return which contexts pass the divergence test, given their ``gains`` in nats and occurrence ``totals``."""
        return gains > np.maximum(self.min_divergence * totals, np.log1p(num_tokens))


@dataclass(frozen=True)
class TokenFrequencies:
    """Run-length encoded token counts. Token IDs are ordered by count, and ``firsts`` holds each run's first ID.

    The last run represents unknown tokens. A corpus of n tokens has at most about ``sqrt(2 * n)`` runs.
    """

    firsts: np.ndarray
    counts: np.ndarray

    @property
    def distinct(self) -> int:
        """The vocabulary size, which is also the ID assigned to unknown tokens."""
        return int(self.firsts[-1])

    @property
    def total(self) -> int:
        """The total number of token occurrences."""
        return int(np.diff(self.firsts) @ self.counts[:-1])

    def of(self, tokens: np.ndarray) -> np.ndarray:
        """Return the count of each token."""
        return self.counts[np.searchsorted(self.firsts, tokens, side="right") - 1]

    def probabilities(self, tokens: np.ndarray, unseen: int = 0) -> np.ndarray:
        """Return unigram probabilities with add-0.5 smoothing over the vocabulary plus one unknown token."""
        return (self.of(tokens) - unseen + 0.5) / (
            self.total + 0.5 * (self.distinct + 1)
        )


@dataclass(frozen=True)
class ContextTree:
    """Contexts too frequent for a single shard, indexed by their hashed ``keys``. Used only for partitioning.

    A state is a context's index in these arrays, and dropping its oldest token gives its parent. State s owns
    the shards in ``range(offsets[s], offsets[s + 1])``. Its children outside this tree are hash-partitioned across them.
    """

    keys: pd.Index
    parents: np.ndarray
    depths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, contexts: pa.Table, num_tokens: int, tokens_per_shard: int
    ) -> ContextTree:
        """Build the tree from ``CONTEXT_SCHEMA`` rows, which must include every parent context."""
        contexts = contexts.filter(pc.field("depth") > 0).sort_by("key")
        keys = pd.Index(np.append(ROOT, contexts["key"]))
        parents = keys.get_indexer(np.append(ROOT, contexts["parent"]))
        tokens_per_state = np.append(num_tokens, contexts["count"])
        np.subtract.at(tokens_per_state, parents[1:], np.asarray(contexts["count"]))
        return cls(
            keys,
            parents,
            np.append(0, contexts["depth"]),
            lengths_to_offsets(tokens_per_state // tokens_per_shard + 1),
        )

    def longest_suffixes(self, tokens: np.ndarray) -> np.ndarray:
        """Return the state of the longest context matching a suffix of each token's history."""
        states = np.full(len(tokens), ROOT)
        positions = np.arange(len(tokens))
        depth = 1
        while positions.size:
            oldest_tokens = tokens[positions - depth]
            children = self.children(states[positions], oldest_tokens)
            states[positions] = np.where(children > 0, children, states[positions])
            positions = positions[(children > 0) & (oldest_tokens != END)]
            depth = depth + 1
        return states

    def children(self, states: np.ndarray, oldest_tokens: np.ndarray) -> np.ndarray:
        """Return the child state reached by prepending a token to each context, or -1 if there is none."""
        return self.keys.get_indexer(
            _combine_hashes(self.keys.to_numpy()[states], oldest_tokens)
        )

    def shards_of(self, windows: np.ndarray) -> np.ndarray:
        """Assign each window to a shard that holds all its contexts, salting by position if several qualify."""
        states = self.longest_suffixes(windows[0])
        positions = np.arange(windows.shape[1])
        depths = self.depths[states]
        max_depth = len(windows) - 1
        can_extend = (depths < max_depth) & (
            (states == ROOT) | (windows[depths, positions] != END)
        )
        partition_keys = np.where(
            can_extend, windows[np.minimum(depths + 1, max_depth), positions], positions
        )
        return (
            self.offsets[states]
            + mix_hash(partition_keys).view(np.int64) % np.diff(self.offsets)[states]
        )

    def suffixes(self, shard: int) -> list[int]:
        """Return the states whose counts a shard needs: its owning state and all ancestors, excluding the root."""
        state = int(np.searchsorted(self.offsets, shard, side="right")) - 1
        states = []
        while state != ROOT:
            states.append(state)
            state = int(self.parents[state])
        return states

    def successors(self, tokens: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield one row per non-root ``shard``, with its state's next-token counts packed in ``tallies``.

        A token is counted only under its longest context and always hashes to the same shard of that state.
        """
        states = self.longest_suffixes(tokens)
        pairs, counts = np.unique(
            _encode_pairs(states, tokens)[states != ROOT], return_counts=True
        )
        states, tokens = _decode_pairs(pairs)
        if pairs.size:
            buckets = mix_hash(tokens).view(np.int64) % np.diff(self.offsets)[states]
            shards, indices_per_shard = indices_by_group(self.offsets[states] + buckets)
            packed_counts = [
                pack([tokens[indices], counts[indices]])
                for indices in indices_per_shard
            ]
            yield pa.record_batch([shards, packed_counts], ["shard", "tallies"])


@dataclass(frozen=True)
class TreeLevel:
    """A shard's contexts at one depth, with their next-token ``counts``.

    Here a state is an index into ``contexts``, whose entries encode (parent state, oldest token).
    Entries of ``pairs`` encode (state, next token).
    """

    contexts: np.ndarray
    pairs: np.ndarray
    counts: np.ndarray

    @classmethod
    def read(cls, table: pa.Table) -> list[TreeLevel]:
        """Deserialize one level per row, in order of increasing depth."""
        table = table.sort_by("depth")
        unpacked = zip(
            map(unpack, table["contexts"]), map(unpack, table["pairs"]), strict=True
        )
        return [
            cls(_encode_pairs(*contexts), _encode_pairs(*pairs[:2]), pairs[2].copy())
            for contexts, pairs in unpacked
        ]

    def stored(self) -> dict[str, bytes]:
        """Serialize the level to the binary columns expected by ``read``."""
        return {
            "contexts": pack(_decode_pairs(self.contexts)),
            "pairs": pack([*_decode_pairs(self.pairs), self.counts]),
        }

    @cached_property
    def totals(self) -> np.ndarray:
        """The occurrence count of each context."""
        return np.bincount(self.pairs >> _TOKEN_BITS, self.counts)

    def children(self, parents: np.ndarray, oldest_tokens: np.ndarray) -> np.ndarray:
        """Return the state reached by prepending a token to each parent-level context, or -1 if there is none."""
        return pd.Index(self.contexts).get_indexer(
            _encode_pairs(parents, oldest_tokens)
        )

    def lookup(self, states: np.ndarray | int, tokens: np.ndarray) -> np.ndarray:
        """Return the count of each (state, token) pair, or 0 if it was never observed."""
        return np.append(self.counts, 0)[
            pd.Index(self.pairs).get_indexer(_encode_pairs(states, tokens))
        ]

    def smooth(
        self,
        states: np.ndarray | int,
        counts: np.ndarray,
        backoff_probs: np.ndarray,
        discount: float,
        unseen: int = 0,
    ) -> np.ndarray:
        """Convert next-token counts to smoothed probabilities, holding out ``unseen`` occurrences.

        Uses interpolated absolute discounting: ``discount`` is subtracted from each count, and the removed mass
        is redistributed in proportion to ``backoff_probs``.
        """
        counts = counts - unseen
        num_distinct = np.bincount(self.pairs >> _TOKEN_BITS)
        backoff_mass = discount * (num_distinct[states] - unseen * (counts == 0))
        return (np.maximum(counts - discount, 0) + backoff_mass * backoff_probs) / (
            self.totals[states] - unseen
        )

    def keep(self, mask: np.ndarray, parent_mask: np.ndarray) -> TreeLevel:
        """Filter the contexts by ``mask`` and reindex the remaining states and their parents."""
        (parents, oldest_tokens), (states, tokens) = _decode_pairs(
            self.contexts[mask]
        ), _decode_pairs(self.pairs)
        contexts = _encode_pairs(np.cumsum(parent_mask)[parents] - 1, oldest_tokens)
        pair_mask = mask[states]
        return TreeLevel(
            contexts,
            _encode_pairs(np.cumsum(mask)[states[pair_mask]] - 1, tokens[pair_mask]),
            self.counts[pair_mask],
        )


@dataclass(frozen=True)
class ShardPredictor:
    """Fits the contexts of one shard and uses them to score tokens.

    All of a shard's contexts share the suffixes in ``shared_levels``, which has one context per level, shortest first.
    The divergence test uses leave-one-out probabilities, because any sparse context would otherwise
    appear to diverge.
    """

    frequencies: TokenFrequencies
    growth: TreeConfig

    def diverges(self, shared_levels: Sequence[TreeLevel]) -> bool:
        """Return whether the longest shared suffix passes the divergence test."""
        level = shared_levels[-1]
        backoff_probs = self._inherited(shared_levels[:-1], level.pairs, unseen=1)
        probs = level.smooth(
            0, level.counts, backoff_probs, self.growth.discount, unseen=1
        )
        gain = np.sum(level.counts * np.log(probs / backoff_probs))
        return bool(self.growth.passes(gain, level.totals[0], self.frequencies.total))

    def grow(
        self, shared_levels: Sequence[TreeLevel], windows: np.ndarray
    ) -> list[TreeLevel]:
        """Build and prune the deeper levels. ``windows`` must include every occurrence of their contexts."""
        config = self.growth
        num_tokens = self.frequencies.total
        positions = np.arange(windows.shape[1])
        states = np.zeros(windows.shape[1], np.int64)
        backoff_probs = self._inherited(shared_levels, windows[0], unseen=1)
        levels = []
        keep_masks = [np.ones(1, bool)]
        for depth in range(len(shared_levels) + 1, config.max_depth + 1):
            can_extend = _can_extend_context(windows, depth - 1)[positions]
            positions = positions[can_extend]
            backoff_probs = backoff_probs[can_extend]
            states, contexts = pd.factorize(
                _encode_pairs(states[can_extend], windows[depth, positions])
            )
            is_candidate = np.bincount(states) >= config.least_count(num_tokens)
            is_active = is_candidate[states]
            positions = positions[is_active]
            backoff_probs = backoff_probs[is_active]
            states = np.cumsum(is_candidate)[states[is_active]] - 1

            pairs, pair_ids, counts = np.unique(
                _encode_pairs(states, windows[0, positions]),
                return_inverse=True,
                return_counts=True,
            )
            level = TreeLevel(contexts[is_candidate], pairs, counts)
            probs = level.smooth(
                states, counts[pair_ids], backoff_probs, config.discount, unseen=1
            )
            levels.append(level)
            keep_masks.append(
                config.passes(
                    np.bincount(states, np.log(probs / backoff_probs)),
                    level.totals,
                    num_tokens,
                )
            )
            backoff_probs = probs

        levels_with_masks = list(
            zip(levels, keep_masks[1:], keep_masks[:-1], strict=True)
        )
        for level, mask, parent_mask in reversed(levels_with_masks):
            parent_mask[level.contexts[mask] >> _TOKEN_BITS] = True
        return [
            level.keep(mask, parent_mask)
            for level, mask, parent_mask in levels_with_masks
            if mask.any()
        ]

    def probabilities(
        self,
        shared_levels: Sequence[TreeLevel],
        deeper_levels: Sequence[TreeLevel],
        windows: np.ndarray,
    ) -> np.ndarray:
        """Return the probability of each window's token given its longest retained context."""
        positions = np.arange(windows.shape[1])
        states = np.zeros(windows.shape[1], np.int64)
        probs = self._inherited(shared_levels, windows[0])
        for depth, level in enumerate(deeper_levels, len(shared_levels) + 1):
            states = level.children(states, windows[depth, positions])
            positions = positions[states >= 0]
            states = states[states >= 0]
            counts = level.lookup(states, windows[0, positions])
            probs[positions] = level.smooth(
                states, counts, probs[positions], self.growth.discount
            )
        return probs

    def _inherited(
        self, shared_levels: Sequence[TreeLevel], tokens: np.ndarray, unseen: int = 0
    ) -> np.ndarray:
        inverse_indices, unique_tokens = pd.factorize(tokens)
        probs = self.frequencies.probabilities(unique_tokens, unseen)
        for level in shared_levels:
            probs = level.smooth(
                0, level.lookup(0, unique_tokens), probs, self.growth.discount, unseen
            )
        return probs[inverse_indices]


def _can_extend_context(windows: np.ndarray, depth: int) -> np.ndarray:
    return windows[depth] != END if depth > 0 else np.ones(windows.shape[1], bool)


def _encode_pairs(states: np.ndarray | int, tokens: np.ndarray) -> np.ndarray:
    return states << _TOKEN_BITS | tokens


def _decode_pairs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return codes >> _TOKEN_BITS, codes & (1 << _TOKEN_BITS) - 1


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix_hash(mix_hash(left) ^ right.view(np.uint64)).view(np.int64)
