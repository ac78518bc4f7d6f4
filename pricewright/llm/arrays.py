"""NumPy and Arrow utilities for executor-side code: hashing, ragged arrays and integer compression."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = (
    np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed uint64 values using the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64, copy=False) + _GOLDEN
    mixed ^= mixed >> np.uint64(30)
    mixed *= _FIRST
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_buckets(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Return the top ``num_bits`` bits of each hash as a bucket index."""
    return (hashes >> np.uint64(64 - num_bits)).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run along the last axis. Empty runs sum to 0."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros((*values.shape[:-1], len(is_nonempty)), values.dtype)
    sums[..., is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], axis=-1)
    return sums


def as_lists(
    values: np.ndarray | pa.Array, offsets: np.ndarray | None = None
) -> pa.ListArray:
    """Split ``values`` into Arrow lists at ``offsets``, or wrap them in a single list if omitted."""
    return pa.ListArray.from_arrays(
        pa.array([0, len(values)] if offsets is None else offsets, pa.int32()), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array."""
    return np.asarray(pc.list_flatten(lists))


def pack(columns: Sequence[np.ndarray] | np.ndarray) -> bytes:
    """Losslessly compress equal-length arrays of non-negative integers, one zstd frame per byte plane."""
    values = np.ascontiguousarray(columns, "<i8")
    byte_width = max(int(values.max(initial=0)).bit_length() + 7, 8) // 8
    byte_planes = values.reshape(-1, 1).view(np.uint8).T[:byte_width]
    frames = (
        pa.compress(np.ascontiguousarray(plane), "zstd", asbytes=True)
        for plane in byte_planes
    )
    return b"".join([np.array([*values.shape, byte_width], "<i4").tobytes(), *frames])


def unpack(packed: pa.BinaryScalar) -> np.ndarray:
    """Decompress the output of ``pack`` into a matrix with one row per original array."""
    data = packed.as_buffer()
    num_columns, length, byte_width = np.frombuffer(data, "<i4", 3).tolist()
    byte_planes = np.frombuffer(
        pa.decompress(data[12:], byte_width * num_columns * length, "zstd"), np.uint8
    )
    values = np.zeros((num_columns * length, 8), np.uint8)
    for byte_index, plane in enumerate(
        byte_planes.reshape(byte_width, num_columns * length)
    ):
        values[:, byte_index] = plane
    return values.view("<i8").reshape(num_columns, length)


def indices_by_group(group_ids: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct group IDs in ascending order and the indices of each group's elements."""
    sizes = np.bincount(group_ids)
    order = np.argsort(group_ids.astype(np.min_scalar_type(len(sizes))), kind="stable")
    unique_ids = np.flatnonzero(sizes)
    return unique_ids, np.split(order, np.cumsum(sizes[unique_ids]))[:-1]
