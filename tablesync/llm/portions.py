"""Arrow batches cut into portions of bounded text size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a worker holds at once, as objects and arrays that can take 80 times their memory.
#: A longer text makes a portion of its own.
PORTION_BYTES = 2 << 20


def portions(batches: Iterable[pa.RecordBatch], column: str, limit: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches, in order, with at most ``limit`` bytes in ``column`` (or one row)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column's texts; a null text counts as an empty one."""
    return [text or "" for text in batch[column].to_pylist()]


def binary_column(data: bytes | memoryview, sizes: np.ndarray) -> pa.Array:
    """Consecutive stretches of ``data``, ``sizes`` bytes each, as one binary column."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())
