"""Split text into words on ASCII whitespace and hash them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fareloom.llm.batches import lengths_to_offsets, unpack_binary_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Multiplicative hashing constant: the odd integer nearest to 2^64 divided by the golden ratio.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)

# LOW_BYTES[n] is a bitmask for the n lowest bytes of a 64-bit integer.
LOW_BYTES = np.array([256**n - 1 for n in range(9)], np.uint64)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in all texts and the per-text offsets."""
    splits = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(splits.values).to_numpy() > 0
    return (
        splits.values.filter(is_word),
        lengths_to_offsets(is_word)[splits.offsets.to_numpy()],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def byte_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each offset as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word, deterministic across processes."""
    data, offsets = unpack_binary_column(words)
    lengths = np.diff(offsets)
    n_chunks = (lengths + 7) >> 3
    chunk_offsets = lengths_to_offsets(n_chunks)
    # Hash each word in 8-byte chunks, mixing in the byte count from the chunk start to the word end.
    remaining = np.repeat(lengths + 8 * chunk_offsets[:-1], n_chunks) - 8 * np.arange(
        chunk_offsets[-1]
    )
    chunks = byte_windows(data)[np.repeat(offsets[1:], n_chunks) - remaining]
    chunks &= LOW_BYTES.take(remaining, mode="clip")
    return np.add.reduceat(
        mix64(chunks + remaining.view(np.uint64) * GOLDEN), chunk_offsets[:-1]
    )
