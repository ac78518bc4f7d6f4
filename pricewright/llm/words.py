"""Vectorised word splitting and hashing for batches of texts, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import StructType

from pricewright.llm.arrays import mix_hash, lengths_to_offsets, ranges
from pricewright.llm.documents import WHITESPACE

# Approximate amount of text a task processes at a time. A longer text gets its own chunk.
CHUNK_BYTES = 1 << 20
MAX_CHUNK_ROWS = 1 << 14

_SPACE, _LETTER, _SIGN = 0, 1, 2
_BYTE_CLASSES = bytes(
    (
        _SPACE
        if chr(byte) in WHITESPACE
        else _LETTER if byte > 127 or chr(byte).isalnum() else _SIGN
    )
    for byte in range(256)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, as byte spans of ``data``. The words of text i start at index ``offsets[i]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes``, reading eight bytes at a time."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        hashes = mix_hash(self._block(self.starts, lengths) ^ mix_hash(lengths))
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_blocks)
        byte_offsets = 8 * ranges(1, extra_blocks)
        block_hashes = mix_hash(
            self._block(
                self.starts[word_indices] + byte_offsets,
                lengths[word_indices] - byte_offsets,
            )
            ^ mix_hash(-byte_offsets)
        )
        hashes[long_words] += np.add.reduceat(
            block_hashes, lengths_to_offsets(extra_blocks)[:-1]
        )
        return hashes

    def spell(self, indices: np.ndarray) -> list[str]:
        """Decode the words at ``indices`` to strings."""
        data = self.data.tobytes()
        starts = self.starts[indices]
        spans = zip(
            starts.tolist(), (starts + self.lengths[indices]).tolist(), strict=True
        )
        return [data[start:end].decode() for start, end in spans]

    def _block(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def split_at_whitespace(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    data, text_offsets, byte_classes = _classify_bytes(texts)
    return _find_byte_runs(data, text_offsets, byte_classes != _SPACE)


def split_alphanumeric(texts: pa.Array, with_signs: bool = False) -> Words:
    """Split texts into alphanumeric words. ``with_signs`` also emits each run of punctuation or symbols as a word."""
    data, text_offsets, byte_classes = _classify_bytes(texts)
    # In UTF-8, Latin-1 symbols start with C2, and general punctuation and symbols with E2 80 to E2 AF.
    e2_positions = np.flatnonzero(data == 0xE2)
    for lead_positions, size in (
        (np.flatnonzero(data == 0xC2), 2),
        (e2_positions[data[e2_positions + 1] < 0xB0], 3),
    ):
        byte_classes[lead_positions[:, None] + np.arange(size)] = _SIGN
    return _find_byte_runs(
        data, text_offsets, byte_classes if with_signs else byte_classes == _LETTER
    )


def map_chunks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like ``mapInArrow``, but limits the amount of ``text`` per batch and ensures it is valid UTF-8."""
    valid_df = df.withColumn("text", make_valid_utf8("text"))
    return valid_df.mapInArrow(
        lambda batches: func(chunks(batches, chunk_bytes)), schema
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    added_schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace the non-null ``text`` column with the ``added_schema`` columns, computed by ``func`` for each chunk."""
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(added_schema)])
    names = schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *func(batch["text"])], names
            )

    return map_chunks(df, process_partition, schema, chunk_bytes)


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into similarly sized chunks of up to roughly ``chunk_bytes`` of text."""
    for batch in batches:
        row_offsets = lengths_to_offsets(
            np.asarray(pc.binary_length(batch["text"]))
            + (chunk_bytes // MAX_CHUNK_ROWS + 1)
        )
        num_chunks = row_offsets[-1] // chunk_bytes + 1
        boundaries = np.unique(
            np.searchsorted(
                row_offsets, np.arange(num_chunks + 1) * row_offsets[-1] // num_chunks
            )
        )
        for start, end in zip(boundaries[:-1], boundaries[1:], strict=True):
            yield batch.slice(start, end - start)


def _classify_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated text bytes padded with eight zeros, the text offsets, and each byte's class."""
    texts = texts.cast(pa.large_binary())
    _, offsets, values = texts.buffers()
    text_offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = bytearray(memoryview(values or b"")[text_offsets[0] : text_offsets[-1]])
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    return (
        np.frombuffer(data + bytes(8), np.uint8),
        text_offsets - text_offsets[0],
        byte_classes,
    )


def _find_byte_runs(
    data: np.ndarray, text_offsets: np.ndarray, byte_classes: np.ndarray
) -> Words:
    """Find runs of same-class bytes within each text, skipping class 0."""
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
    starts = boundaries[word_runs]
    return Words(
        data,
        starts,
        boundaries[word_runs + 1] - starts,
        np.searchsorted(starts, text_offsets),
    )
