"""Parity sketches of shingle sets: the executor-side part of the Jaccard join.

Each shingle flips one sketch bit, selected by its hash. Shingles shared by two sets cancel out, so the
Hamming distance between their sketches is a lower bound on the size of their symmetric difference. If that
size is at most k and the sketches are split into k + 1 + s segments, at least 1 + s segments match.

For candidate generation, a sketch has one bit per possible hash to avoid chance segment matches. It is never
materialized: each segment is represented by the XOR of its set bit positions. For comparing a candidate pair,
the sketch is folded down to a few bits per shingle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pricewright.llm.arrays import (
    as_lists,
    flatten_lists,
    mix_hash,
    lengths_to_offsets,
    lengths_to_run_ids,
    ranges,
    run_sums,
)
from pricewright.llm.words import split_at_whitespace

SKETCH_SCHEMA = "n_shingles long, high long, low long, bands array<struct<spare: long, signatures: array<long>>>"

# Inclusive upper bound on set size for each size band.
_BAND_UPPER_BOUNDS = np.unique((1.4 ** np.arange(66)).astype(np.int64))
_FOLDED_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Match settings: the shingle width (``words``) and minimum Jaccard similarity (``percent``).

    ``spare_share`` controls the number of extra segments, which let a text skip its largest buckets. It never
    affects the result. Increase it for corpora in which long passages recur across many different texts.
    """

    words: int = 5
    percent: int = 80
    spare_share: float = 0.5

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100 or self.spare_share < 0:
            raise ValueError(f"Invalid {self}")


@dataclass(frozen=True)
class SetBatch:
    """A batch of sets, stored as a flat ``members`` array and per-set ``sizes``."""

    members: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> SetBatch:
        """Return the sets at the given indices."""
        return SetBatch(
            self.members[
                ranges(lengths_to_offsets(self.sizes)[indices], self.sizes[indices])
            ],
            self.sizes[indices],
        )


def shingle_sets(batch: pa.Array, width: int) -> SetBatch:
    """Return each text's distinct shingle hashes. A text under ``width`` words has one, or none if it has no words."""
    words = split_at_whitespace(pc.ascii_lower(batch))
    offsets = lengths_to_offsets(np.maximum(words.counts, width))
    padded_hashes = np.zeros(offsets[-1] + width, np.uint64)
    padded_hashes[ranges(offsets[:-1], words.counts)] = words.hashes()
    window_hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        window_hashes = mix_hash(
            window_hashes ^ padded_hashes[shift : shift + len(window_hashes)]
        )

    window_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = window_hashes[ranges(offsets[:-1], window_counts)]
    text_ids = lengths_to_run_ids(window_counts)
    is_first = ~pd.Index(shingles + text_ids.view(np.uint64)).duplicated()
    return SetBatch(
        shingles[is_first], np.bincount(text_ids[is_first], minlength=len(batch))
    )


def sketch_texts(
    batch: pa.Array, config: SimilarityConfig
) -> list[np.ndarray | pa.Array]:
    """Compute the ``SKETCH_SCHEMA`` columns for each text: set size, 128-bit set hash and signatures per size band.

    Pairs are joined in the smaller set's band, so a set also gets signatures for lower bands that could hold a match.
    """
    sets = shingle_sets(batch, config.words)
    min_bands = np.searchsorted(
        _BAND_UPPER_BOUNDS, -(-config.percent * sets.sizes // 100)
    )
    band_counts = (np.searchsorted(_BAND_UPPER_BOUNDS, sets.sizes) - min_bands + 1) * (
        sets.sizes > 0
    )
    bands = _compute_signatures(
        sets.take(lengths_to_run_ids(band_counts)),
        ranges(min_bands, band_counts),
        config,
    )
    hash_halves = [
        run_sums(hashes, lengths_to_offsets(sets.sizes)).view(np.int64)
        for hashes in (sets.members, mix_hash(sets.members))
    ]
    return [sets.sizes, *hash_halves, as_lists(bands, lengths_to_offsets(band_counts))]


def _compute_signatures(
    sets: SetBatch, bands: np.ndarray, config: SimilarityConfig
) -> pa.StructArray:
    """Return each set's segment signatures and the number that can still be dropped (``spare``).

    If every set drops its first s signatures in a global order, two sets that share 1 + s still share one.
    Empty segments produce the largest buckets, so they come first in that order and are dropped here.
    """
    required_counts = (
        _BAND_UPPER_BOUNDS[bands] * (100 - config.percent) // config.percent + 1
    )
    spare_counts = np.ceil(config.spare_share * required_counts).astype(np.int64) + 3
    segment_counts = required_counts + spare_counts
    offsets = lengths_to_offsets(segment_counts)
    segment_ids = (sets.members >> np.uint64(32)).view(np.int64) * np.repeat(
        segment_counts, sets.sizes
    ) >> 32
    digests = np.zeros(offsets[-1], np.uint64)
    np.bitwise_xor.at(
        digests, np.repeat(offsets[:-1], sets.sizes) + segment_ids, sets.members
    )

    empty_cumsum = lengths_to_offsets(digests == 0)
    is_emitted = (digests != 0) | (
        empty_cumsum[1:]
        > np.repeat(empty_cumsum[offsets[:-1]] + spare_counts, segment_counts)
    )
    emitted_counts = run_sums(is_emitted.astype(np.int64), offsets)
    signatures = (digests ^ mix_hash(ranges(bands << 48, segment_counts)))[
        is_emitted
    ].view(np.int64)
    return pa.StructArray.from_arrays(
        [
            emitted_counts - required_counts,
            as_lists(signatures, lengths_to_offsets(emitted_counts)),
        ],
        ["spare", "signatures"],
    )


def link_tile(
    tile: pa.Table, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """For each row in a tile, return its connected component's minimum ``node`` and its matches' total ``copies``.

    A tile is a self-join of one ``chunk`` of texts or a cross join of two. Pairs whose ``earlier`` lists overlap
    are handled by another tile. The rest are filtered by Hamming distance and then verified exactly.
    """
    sets = shingle_sets(tile["text"].combine_chunks(), config.words)
    chunk_ids, copies, roots = (
        tile[name].to_numpy().copy() for name in ("chunk", "copies", "node")
    )
    is_self_join = tile["first"][0] == tile["second"][0]
    diffs = _diff_from_majority(sets)
    sketches = _fold_sketches(sets)
    diff_overlap = _OverlapCounter(diffs)
    earlier_overlap = _OverlapCounter(
        SetBatch(
            flatten_lists(tile["earlier"]),
            np.asarray(pc.list_value_length(tile["earlier"])),
        )
    )

    def filter_by_distance(
        row: int, candidates: np.ndarray, pair_distances: np.ndarray
    ) -> np.ndarray:
        total_sizes = sets.sizes[row] + sets.sizes[candidates]
        return candidates[
            (100 + config.percent) * pair_distances
            <= (100 - config.percent) * total_sizes
        ]

    link_counts = np.zeros(len(roots), np.int64)
    for row in np.flatnonzero(chunk_ids == chunk_ids.min()):
        candidates = (
            np.arange(row + 1, len(roots))
            if is_self_join
            else np.flatnonzero(chunk_ids != chunk_ids[row])
        )
        distances = np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(
            axis=1, dtype=np.int64
        )
        candidates = filter_by_distance(row, candidates, distances)
        if candidates.size:
            candidates = candidates[earlier_overlap.between(row, candidates) == 0]
            overlaps = diff_overlap.between(row, candidates)
            matches = filter_by_distance(
                row,
                candidates,
                diffs.sizes[row] + diffs.sizes[candidates] - 2 * overlaps,
            )
            link_counts[row] += copies[matches].sum()
            link_counts[matches] += copies[row]
            merged_roots = np.unique(np.append(roots[matches], roots[row]))
            roots[np.isin(roots, merged_roots[1:])] = merged_roots[0]
    return roots, link_counts


def _fold_sketches(sets: SetBatch) -> np.ndarray:
    """Return the folded sketches as equal-width rows of 64-bit words."""
    width = int(sets.sizes.max()) * _FOLDED_BITS_PER_SHINGLE // 64 + 1
    sketches = np.zeros(len(sets.sizes) * width, np.uint64)
    word_indices = lengths_to_run_ids(sets.sizes) * width + (
        (sets.members >> np.uint64(32)).view(np.int64) * width >> 32
    )
    np.bitwise_xor.at(
        sketches, word_indices, np.uint64(1) << (sets.members & np.uint64(63))
    )
    return sketches.reshape(-1, width)


def _diff_from_majority(sets: SetBatch) -> SetBatch:
    """Return each set's symmetric difference with the set of members found in more than half of the sets.

    This preserves pairwise symmetric differences while making near-duplicate sets very small.
    """
    codes, _ = pd.factorize(sets.members)
    set_ids = lengths_to_run_ids(sets.sizes)
    is_majority_code = 2 * np.bincount(codes) > len(sets.sizes)
    majority_codes = np.flatnonzero(is_majority_code)
    in_majority = is_majority_code[codes]
    is_missing = np.ones((len(sets.sizes), len(majority_codes)), bool)
    is_missing[
        set_ids[in_majority], np.searchsorted(majority_codes, codes[in_majority])
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    set_ids = np.append(set_ids[~in_majority], missing_rows)
    members = np.append(codes[~in_majority], majority_codes[missing_cols])
    return SetBatch(
        members[np.argsort(set_ids, kind="stable")],
        np.bincount(set_ids, minlength=len(sets.sizes)),
    )


class _OverlapCounter:
    """Computes exact intersection sizes between one set and several others."""

    def __init__(self, sets: SetBatch) -> None:
        self._numbers, uniques = pd.factorize(sets.members)
        self._sizes = sets.sizes
        self._offsets = lengths_to_offsets(sets.sizes)
        self._marks = np.zeros(len(uniques), np.int32)

    def between(self, set_id: int, other_ids: np.ndarray) -> np.ndarray:
        codes = self._numbers[self._offsets[set_id] : self._offsets[set_id + 1]]
        sizes = self._sizes[other_ids]
        self._marks[codes] = 1
        overlaps = run_sums(
            self._marks[self._numbers[ranges(self._offsets[other_ids], sizes)]],
            lengths_to_offsets(sizes),
        )
        self._marks[codes] = 0
        return overlaps
