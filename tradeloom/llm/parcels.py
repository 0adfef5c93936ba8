"""Pack many small integer records into one binary value per bucket for shuffling.

Each blob uses a byte-transposed layout: the first byte of every record, then the second byte, and so on. This produces
long runs that Spark's shuffle codec compresses well. Encoding and decoding are vectorised across blobs, so the cost per
record stays constant even when a large corpus has many buckets with few records each.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tradeloom.llm.words import ragged_range


@dataclass(frozen=True)
class PackedRecordFormat:
    """Binary format for an (n_fields, n_records) matrix. ``ranges`` holds the inclusive bounds of each field."""

    ranges: tuple[tuple[int, int], ...]

    @property
    def _widths(self) -> list[int]:
        return [((high - low).bit_length() + 7) // 8 for low, high in self.ranges]

    def _places(self, offsets: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield each field index and byte index, with the buffer position of that byte for every record."""
        counts = np.diff(offsets) // sum(self._widths)
        positions = ragged_range(offsets[:-1], counts)
        strides = np.repeat(counts, counts)
        for field_idx, width in enumerate(self._widths):
            for byte_idx in range(width):
                yield field_idx, byte_idx, positions
                positions += strides

    def pack(
        self, records: np.ndarray, buckets: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the distinct bucket ids and one packed blob per bucket. ``buckets`` must be non-negative."""
        order = np.argsort(
            buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
        )
        starts = np.flatnonzero(np.diff(buckets[order], prepend=-1))
        offsets = np.r_[starts, len(order)] * sum(self._widths)
        fields = [
            (field[order] - low).astype("<i8", copy=False)
            for field, (low, _) in zip(records, self.ranges)
        ]
        data = np.empty(offsets[-1], np.uint8)
        for field_idx, byte_idx, positions in self._places(offsets):
            data[positions] = fields[field_idx].view(np.uint8)[byte_idx::8]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return buckets[order[starts]], pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        )

    def unpack(self, blobs: pa.Array) -> np.ndarray:
        """Decode the blobs into a single (n_fields, n_records) matrix."""
        blobs = blobs.cast(pa.large_binary())
        _, offsets, data = (
            np.frombuffer(buffer or b"", np.uint8) for buffer in blobs.buffers()
        )
        offsets = offsets.view(np.int64)[blobs.offset : blobs.offset + len(blobs) + 1]
        records = np.zeros(
            (len(self.ranges), (offsets[-1] - offsets[0]) // sum(self._widths)), "<i8"
        )
        for field_idx, byte_idx, positions in self._places(offsets):
            records[field_idx].view(np.uint8)[byte_idx::8] = data[positions]
        records += np.array([[low] for low, _ in self.ranges])
        return records
