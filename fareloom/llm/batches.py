"""Helpers for processing Arrow batches as flat NumPy buffers in memory-bounded slices.

A ragged column is represented as a flat array of values plus *offsets*: item ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Bytes of text processed per slice. Intermediate arrays use tens of times this much memory.
SLICE_BYTES = 2 * 1024 * 1024


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = lengths
    return np.cumsum(offsets, out=offsets)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_size``; oversized items get their own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def release_memory() -> None:
    """Release unused memory to the operating system.

    Arrow and NumPy retain freed pages in separate allocators. Because Spark reuses Python
    workers, memory retained from earlier steps would otherwise add to each step's footprint.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sliced_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield whole texts in order, in slices of about ``max_bytes``. Nulls become empty strings."""
    for row_slice in slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes
    ):
        yield texts[row_slice].fill_null("")


def sliced_rows(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Apply ``sliced_texts`` to the ``text`` column, yielding ``(rows, texts)`` for each slice."""
    release_memory()
    for batch in batches:
        start = 0
        for texts in sliced_texts(batch["text"], max_bytes):
            yield batch.slice(start, len(texts)), texts
            start += len(texts)


def unpack_binary_column(
    column: pa.Array, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a string or binary column, viewed as ``dtype``."""
    is_large = pa.types.is_large_binary(column.type) or pa.types.is_large_string(
        column.type
    )
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, dtype), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary_column(
    values: np.ndarray, offsets: np.ndarray, as_text: bool = False
) -> pa.Array:
    """Build a binary or string column backed by ``values``. Inverse of ``unpack_binary_column``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(
        pa.string() if as_text else pa.binary(), len(offsets) - 1, buffers
    )


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list column from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
