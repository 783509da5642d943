"""Compressed serialization of integer arrays and bigram counts, so one Spark row can hold thousands of values."""

from __future__ import annotations

import struct
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BIGRAM_SCHEMA = "part long, left binary, right binary, count binary"

_HEADER = struct.Struct("<qB")


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers. Bytes of equal significance are grouped to improve the compression ratio."""
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    planes = (
        np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8)[:, :width].T
    )
    return _HEADER.pack(len(values), width) + pa.compress(
        planes.tobytes(), "zstd", asbytes=True
    )


def unpack(packed: pa.BinaryScalar) -> np.ndarray:
    buffer = packed.as_buffer()
    size, width = _HEADER.unpack_from(buffer)
    planes = np.frombuffer(
        pa.decompress(buffer[_HEADER.size :], size * width, "zstd", asbytes=True),
        np.uint8,
    )
    values = np.zeros((size, 8), np.uint8)
    for byte_index, plane in enumerate(planes.reshape(width, size)):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()


class BigramCounts(NamedTuple):
    """Parallel arrays in which the bigram (``left[i]``, ``right[i]``) occurs ``count[i]`` times."""

    left: np.ndarray
    right: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch) -> BigramCounts:
        left, right, count = (
            [unpack(value) for value in batch[name]] for name in cls._fields
        )
        return cls(
            np.concatenate([deltas.cumsum() for deltas in left]),
            np.concatenate(right),
            np.concatenate(count),
        )

    def take(self, indexer: np.ndarray) -> BigramCounts:
        return BigramCounts(*(values[indexer] for values in self))

    def summed(self) -> BigramCounts:
        """Sum the counts for each distinct bigram, sorted by (``left``, ``right``)."""
        keys = self.left << 32 | self.right
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        return BigramCounts(
            self.left[order[starts]],
            self.right[order[starts]],
            np.add.reduceat(self.count[order], starts),
        )

    def rows(self, partition_ids: np.ndarray) -> pa.RecordBatch:
        """Serialize to one ``BIGRAM_SCHEMA`` row per partition. Bigrams must already be sorted by ``left``."""
        order = np.argsort(
            partition_ids.astype(np.min_scalar_type(partition_ids.max())), kind="stable"
        )
        rows = []
        for indices in np.split(
            order, np.flatnonzero(np.diff(partition_ids[order])) + 1
        ):
            left, right, count = self.take(indices)
            packed = map(pack, (np.diff(left, prepend=0), right, count))
            rows.append(
                {
                    "part": int(partition_ids[indices[0]]),
                    **dict(zip(self._fields, packed)),
                }
            )
        return pa.RecordBatch.from_pylist(rows)
