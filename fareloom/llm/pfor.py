"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are encoded in blocks of 128. The block minimum is subtracted, and the differences are
bit-packed at the width needed for a given percentile. The high bits of the few larger values are
stored in an exception list. The binary layout is little-endian::

    header       number of values (8 bytes), bytes per exception value (8 bytes)
    block index  minimum, plane offset, exception offset (4 bytes each) per block, plus a sentinel
    planes       per block, one bit plane of 128 values (16 bytes) for each bit of its width
    exceptions   each exception's position in its block (1 byte), then each exception's high bits
"""

import math
import struct

import numpy as np

from fareloom.llm.batches import lengths_to_offsets

BLOCK_SIZE = 128

_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER = "<QQ"
_INDEX_ENTRY = np.dtype([("minimum", "<u4"), ("plane", "<u4"), ("exception", "<u4")])

# Encode blocks in batches so that temporary arrays fit in the CPU cache.
_BLOCKS_PER_BATCH = 1024


def pack(values: np.ndarray, percentile: float = 0.95) -> bytes:
    """Encode ``values``, choosing bit widths that fit at least ``percentile`` of each block."""
    if not 0 < percentile <= 1:
        raise ValueError("The percentile must be above 0 and at most 1.")
    batch_size = _BLOCKS_PER_BATCH * BLOCK_SIZE
    starts = range(0, max(len(values), 1), batch_size)
    batches = [
        _pack_blocks(values[start : start + batch_size], percentile) for start in starts
    ]
    minima, widths, n_exceptions, planes, positions, high_bits = zip(
        *batches, strict=True
    )
    index = np.zeros(math.ceil(len(values) / BLOCK_SIZE) + 1, _INDEX_ENTRY)
    index["minimum"][:-1] = np.concatenate(minima)
    index["plane"] = lengths_to_offsets(np.concatenate(widths))
    index["exception"] = lengths_to_offsets(np.concatenate(n_exceptions))
    high_bits = np.concatenate(high_bits)
    high_bits = high_bits.astype(
        np.min_scalar_type(high_bits.max(initial=0)).newbyteorder("<")
    )
    header = struct.pack(_HEADER, len(values), high_bits.itemsize)
    return b"".join([header, index, *planes, *positions, high_bits])


def _pack_blocks(values: np.ndarray, percentile: float) -> tuple[np.ndarray, ...]:
    padding = np.repeat(values[-1:], -len(values) % BLOCK_SIZE)
    blocks = (
        np.concatenate([values, padding])
        .astype(np.uint32, copy=False)
        .reshape(-1, BLOCK_SIZE)
    )
    sorted_blocks = np.sort(blocks, axis=1)
    minima = sorted_blocks[:, 0].copy()
    _, widths = np.frexp(
        sorted_blocks[:, math.ceil(percentile * BLOCK_SIZE) - 1] - minima
    )
    blocks -= minima[:, None]
    high_bits = blocks >> widths[:, None].astype(np.uint32)
    exceptions = np.flatnonzero(high_bits > 0)
    planes = np.empty((len(blocks), widths.max(initial=0), _PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        if bit % 8 == 0:
            byte_values = (blocks >> bit).astype(np.uint8)
        bits = np.packbits(byte_values & (1 << bit % 8), bitorder="little")
        planes[:, bit] = bits.reshape(-1, _PLANE_BYTES)
    return (
        minima,
        widths,
        np.bincount(exceptions // BLOCK_SIZE, minlength=len(blocks)),
        planes[np.arange(planes.shape[1]) < widths[:, None]].ravel(),
        (exceptions % BLOCK_SIZE).astype(np.uint8),
        high_bits.ravel()[exceptions],
    )


class PackedValues:
    """Random-access reader for ``pack`` output that decodes only the blocks it needs."""

    def __init__(self, content: bytes | memoryview) -> None:
        self._length, exception_bytes = struct.unpack_from(_HEADER, content)
        offset = struct.calcsize(_HEADER)

        def read_section(dtype: np.dtype | str, count: int) -> np.ndarray:
            nonlocal offset
            values = np.frombuffer(content, dtype, count, offset)
            offset += values.nbytes
            return values

        self._index = read_section(
            _INDEX_ENTRY, math.ceil(self._length / BLOCK_SIZE) + 1
        )
        _, n_planes, n_exceptions = self._index[-1].tolist()
        self._planes = read_section("u1", n_planes * _PLANE_BYTES).reshape(
            -1, _PLANE_BYTES
        )
        self._places = read_section("u1", n_exceptions)
        self._highs = read_section(f"<u{exception_bytes}", n_exceptions)

    def __len__(self) -> int:
        return self._length

    def read(self, start: int, stop: int) -> np.ndarray:
        """Decode the values from ``start`` (inclusive) to ``stop`` (exclusive)."""
        if not 0 <= start <= stop <= self._length:
            raise IndexError(f"{start}:{stop} is not within {self._length} values.")
        index = self._index[start // BLOCK_SIZE : math.ceil(stop / BLOCK_SIZE) + 1]
        widths = np.diff(index["plane"])
        planes = np.zeros((len(widths), widths.max(initial=0), _PLANE_BYTES), np.uint8)
        stored_planes = self._planes[index["plane"][0] : index["plane"][-1]]
        planes[np.arange(planes.shape[1]) < widths[:, None]] = stored_planes
        values = np.repeat(index["minimum"][:-1], BLOCK_SIZE)
        for low_bit in range(0, planes.shape[1], 8):
            byte_values = np.zeros(len(values), np.uint8)
            for bit in reversed(range(low_bit, min(low_bit + 8, planes.shape[1]))):
                byte_values += byte_values + np.unpackbits(
                    planes[:, bit], bitorder="little"
                )
            values += byte_values.astype(np.uint32) << low_bit
        exception_slice = slice(index["exception"][0], index["exception"][-1])
        block_ids = np.repeat(np.arange(len(widths)), np.diff(index["exception"]))
        patches = self._highs[exception_slice].astype(np.uint32) << widths[block_ids]
        values[block_ids * BLOCK_SIZE + self._places[exception_slice]] += patches
        return values[start % BLOCK_SIZE :][: stop - start]
