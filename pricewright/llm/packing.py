"""Pack tokenized pieces into training sequences with the minimum bin slack heuristic (Gupta and Ho, 1999).

Pieces are hash-partitioned into shards of bounded size, and each shard is packed independently. Shards are
large enough that nearly all sequences are full, so the overhead is about one sequence per shard.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, struct

from pricewright.functions.sql import named_columns
from pricewright.llm.arrays import lengths_to_offsets, lengths_to_run_ids
from pricewright.sources.scratch import stage


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = 50_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` such that no sequence exceeds ``capacity``.

    Only ``length`` is used; other columns pass through. Pieces in a sequence are contiguous from offset 0.
    Equal-length and duplicate pieces are placed individually, in input order. The job fails if a length is
    null, non-positive or above the capacity. Empty input returns an empty DataFrame.
    """
    piece_struct = struct(
        *(
            pieces[f"`{name}`"]
            for name in pieces.columns
            if name not in ("sequence_id", "offset")
        )
    )
    indexed_df = stage(
        pieces.select(
            monotonically_increasing_id().alias("number"), piece_struct.alias("piece")
        ),
        "pieces",
    )
    num_shards = indexed_df.count() // shard_pieces + 1
    lengths_df = indexed_df.select(
        "number",
        "piece.length",
        *named_columns(shard=f"pmod(xxhash64(number), {num_shards})"),
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("number")
        bin_ids, offsets = pack_lengths(
            np.asarray(shard["length"].fill_null(0)), capacity
        )
        sequence_ids = bin_ids * num_shards + np.asarray(shard["shard"])
        return pa.table(
            {"number": shard["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    # Shards are small in bytes but slow to pack, so repartition explicitly to stop Spark from coalescing them.
    shard_groups = lengths_df.repartitionByRange(num_shards, "shard").groupBy("shard")
    assignments_df = shard_groups.applyInArrow(
        pack_shard, "number long, sequence_id long, offset long"
    )
    return indexed_df.join(assignments_df.hint("shuffle_hash"), "number").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length``, concatenated ``token_ids``, ``doc_ids`` and their ``offsets``."""
    parts_df = packed_df.groupBy("sequence_id").agg(
        *named_columns(
            length="sum(length)",
            parts="sort_array(collect_list(struct(offset, doc_id, token_ids)))",
        )
    )
    concat_expr = (
        "aggregate(parts.token_ids, X'', (so_far, next) -> concat(so_far, next))"
    )
    columns = named_columns(
        token_ids=concat_expr, doc_ids="parts.doc_id", offsets="parts.offset"
    )
    return parts_df.select("sequence_id", "length", *columns)


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based bin index of each length and its offset within that bin."""
    if not np.all((lengths > 0) & (lengths <= capacity)):
        raise ValueError(f"Every piece must have 1 to {capacity} tokens")
    bins = list(_fill_bins(Counter(lengths.tolist()), capacity))
    slot_lengths = np.array(
        [length for contents in bins for length in contents], np.int64
    )
    slots_per_bin = np.array([len(contents) for contents in bins], np.int64)
    slot_bins = lengths_to_run_ids(slots_per_bin)
    global_offsets = lengths_to_offsets(slot_lengths)
    slot_offsets = (
        global_offsets[:-1]
        - global_offsets[lengths_to_offsets(slots_per_bin)[slot_bins]]
    )

    slot_indices = np.empty(len(lengths), np.int64)
    slot_indices[np.argsort(lengths, kind="stable")] = np.argsort(
        slot_lengths, kind="stable"
    )
    return slot_bins[slot_indices], slot_offsets[slot_indices]


def _fill_bins(length_counts: Counter[int], capacity: int) -> Iterator[list[int]]:
    """Yield the piece lengths in each bin until ``length_counts`` is exhausted.

    Each bin starts with the longest remaining piece, which must be placed and only gets harder to combine
    (Fleszar and Hindi, 2002). A combination stays optimal while its lengths are available, so it is reused.
    """
    available_lengths = sorted(length_counts)
    while available_lengths:
        longest = available_lengths[-1]
        length_counts[longest] -= 1
        contents = [
            longest,
            *solve_subset_sum(available_lengths, length_counts, capacity - longest),
        ]
        length_counts[longest] += 1
        required_counts = Counter(contents)
        repeats = min(
            length_counts[length] // count for length, count in required_counts.items()
        )
        for length, count in required_counts.items():
            length_counts[length] -= count * repeats
            if not length_counts[length]:
                del available_lengths[bisect_right(available_lengths, length) - 1]
        yield from [contents] * repeats


def solve_subset_sum(
    available_lengths: list[int], length_counts: Counter[int], capacity: int
) -> list[int]:
    """Return the piece lengths with the largest sum up to ``capacity``. ``available_lengths`` must be ascending.

    Uses a bitset in which bit ``i`` is set if some combination leaves a slack of exactly ``i``. Pieces are tried
    longest first and the search stops at zero slack, which saves short pieces for bins that need them.
    """
    slack_bits, history = 1 << capacity, []
    for index in reversed(range(bisect_right(available_lengths, capacity))):
        length = available_lengths[index]
        for _ in range(length_counts[length]):
            updated_bits = slack_bits | slack_bits >> length
            if updated_bits == slack_bits:
                break
            history.append((length, slack_bits))
            slack_bits = updated_bits
        if slack_bits & 1:
            break

    slack = (slack_bits & -slack_bits).bit_length() - 1
    selected = []
    for length, previous_bits in reversed(history):
        if not previous_bits >> slack & 1:
            selected.append(length)
            slack += length
    return selected
