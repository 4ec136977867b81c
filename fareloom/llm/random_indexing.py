"""Random-indexing word vectors (Kanerva et al., 2000), pooled into document features.

Each word has a fixed, sparse *index vector* with +1 or -1 at positions determined by its hash.
Its *context vector* is the sum of its neighbours' index vectors across the corpus, so words in
similar contexts get similar vectors. Every word has its own vector, keyed by a 64-bit hash.

A word's *shape* (case, trailing punctuation, length) is embedded in the same way, and is the only
useful signal for most rare words. A word's full vector is the concatenation of the two.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fareloom.llm.batches import lengths_to_offsets, sliced_texts, unpack_binary_column
from fareloom.llm.keyed_tallies import (
    KeyedCounts,
    Rows,
    numbered,
    lookup_indices,
    aggregate_counts_by_key,
)
from fareloom.llm.words import hash_words, mix64, split_words

DIMENSIONS = 64

# Target standard deviation per feature, so vector components don't dominate the five summaries.
FEATURE_SPREADS = np.repeat([0.25, 1], [2 * DIMENSIONS, 5])

# Number of non-zero entries in an index vector.
_N_ENTRIES = 4

# Word and shape hashes with their vectors, each either unit length or zero.
VectorTable = tuple[np.ndarray, np.ndarray]

# Number of word vectors processed at a time, to limit memory use.
_POOLED_WORDS = 4096

# Bytes of text per chunk when hashing a batch's words and looking up their vectors.
_HASHED_BYTES = 512 * 1024

# Character classes for word shapes: letters and digits are grouped, ASCII punctuation is kept.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[128:] = ord("a")


@dataclass(frozen=True)
class WordVectors:
    """A broadcast table of the most frequent words and shapes, and a partitioned table of the rest."""

    frequent: Broadcast
    tally: KeyedCounts

    def map_features(
        self,
        docs: DataFrame,
        func: Callable[[pa.RecordBatch, np.ndarray], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply ``func(batch, features)`` to batches of ``docs``, covering each row once."""
        frequent = self.frequent

        def process_batch(
            batch: pa.RecordBatch, texts: pa.Array, rare: Rows | None
        ) -> pa.Table:
            return func(batch, _block_features(frequent.value, rare, texts))

        return self.tally.map_blocks(docs, _vocabulary, process_batch, schema)


def learn_word_vectors(docs: DataFrame, word_rows: int = 2**16) -> WordVectors:
    """Learn context vectors from the ``text`` column of ``docs``.

    The ``word_rows`` most frequent entries are broadcast and the rest are looked up with a join.
    This split does not affect the vectors.
    """
    frequent, counts = aggregate_counts_by_key(
        docs, _count_contexts, _merge_contexts, word_rows
    )
    return WordVectors(
        docs.sparkSession.sparkContext.broadcast(_vector_table(frequent)), counts
    )


def compute_pooled_features(
    tables: Sequence[VectorTable], texts: pa.Array
) -> np.ndarray:
    """Return one feature row per full text, using zero vectors for keys missing from ``tables``.

    The features are the mean word vector and, separately for its word and shape halves, the
    average similarity of each word to that mean and to the previous word. The last feature is
    the log word count.
    """
    return _pool_vectors(partial(_lookup_vectors, tables), texts)


def _block_features(
    frequent: VectorTable, rare: Rows | None, texts: pa.Array
) -> np.ndarray:
    """Compute the same features as ``compute_pooled_features``, one chunk at a time.

    Vectors for ``rare`` words stay as compact integers until they are looked up.
    """

    def get_vectors(keys: np.ndarray) -> np.ndarray:
        vectors = _lookup_vectors([frequent], keys)
        if rare:
            rare_keys, _, sums = rare
            indices = lookup_indices(rare_keys, keys)
            vectors[indices[indices >= 0]] = _normalize_vectors(sums[indices >= 0])
        return vectors

    return np.vstack(
        [
            _pool_vectors(get_vectors, chunk)
            for chunk in sliced_texts(texts, _HASHED_BYTES)
        ]
    )


def _lookup_vectors(tables: Sequence[VectorTable], keys: np.ndarray) -> np.ndarray:
    vectors = np.zeros((len(keys), DIMENSIONS), np.float32)
    for table_keys, table_vectors in tables:
        indices = lookup_indices(table_keys, keys)
        vectors[indices[indices >= 0]] = table_vectors[indices >= 0]
    return vectors


def _pool_vectors(
    get_vectors: Callable[[np.ndarray], np.ndarray], texts: pa.Array
) -> np.ndarray:
    words, offsets = split_words(texts)
    keys, rows = _hash_words(words)
    vectors = get_vectors(keys)
    sums = np.zeros((len(texts), 2, DIMENSIONS))
    similarity_sums = np.zeros((len(texts), 2))
    for doc_idx, (start, stop) in enumerate(pairwise(offsets.tolist())):
        for offset in range(start, stop, _POOLED_WORDS):
            chunk = vectors.take(
                rows[offset : min(offset + _POOLED_WORDS + 1, stop)], axis=0
            )
            sums[doc_idx] += chunk[:_POOLED_WORDS].sum(axis=0)
            similarity_sums[doc_idx] += np.einsum(
                "whd,whd->hd", chunk[1:], chunk[:-1]
            ).sum(axis=1)
    n_words = np.diff(offsets)[:, None]
    means = sums / np.maximum(n_words, 1)[:, :, None]
    features = [
        means.reshape(len(texts), 2 * DIMENSIONS),
        (means**2).sum(axis=2),
        similarity_sums / np.maximum(n_words - 1, 1),
        np.log1p(n_words),
    ]
    return np.hstack(features, dtype=np.float32)


def _hash_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct word and shape hashes, and each word's pair of indices into them."""
    data, offsets = unpack_binary_column(words)
    first, last = offsets[:-1], offsets[1:] - 1
    shapes = np.minimum(last - first, 12).astype(np.uint64) // 3
    for pos in (first, np.maximum(last - 1, first), last):
        shapes = shapes << 8 | _BYTE_CLASSES[data[pos]]
    keys, rows = numbered(
        np.stack([hash_words(words), mix64(shapes)], axis=1).reshape(-1)
    )
    return keys, rows.reshape(-1, 2).astype(np.int64)


def _vocabulary(texts: pa.Array) -> np.ndarray:
    chunks = sliced_texts(texts, _HASHED_BYTES)
    keys = [_hash_words(split_words(chunk)[0].unique())[0] for chunk in chunks]
    return numbered(np.concatenate(keys))[0]


def _count_contexts(texts: pa.Array) -> Rows:
    """Return each word's hash, count, and the sum of its own and adjacent words' index vectors."""
    words, offsets = split_words(texts)
    keys, key_indices = _hash_words(words)
    is_interior = np.ones(len(words) + 1, bool)
    is_interior[offsets] = False
    same_text = is_interior[1:-1]
    flat_sums = np.zeros(len(keys) * DIMENSIONS, np.int32)
    for rows in key_indices.T:
        starts, hashes = rows * DIMENSIONS, keys[rows]
        for entry in range(_N_ENTRIES):
            hash_bytes = (hashes >> 8 * entry).astype(np.uint8)
            dims = hash_bytes & (DIMENSIONS - 1)
            signs = (hash_bytes >> 7).astype(np.int32) * 2 - 1
            np.add.at(flat_sums, starts + dims, signs)
            np.add.at(flat_sums, starts[1:] + dims[:-1], signs[:-1] * same_text)
            np.add.at(flat_sums, starts[:-1] + dims[1:], signs[1:] * same_text)
    return keys, np.bincount(key_indices.reshape(-1)), flat_sums.reshape(-1, DIMENSIONS)


def _merge_contexts(parts: Sequence[Rows]) -> Rows:
    keys, indices = numbered(np.concatenate([part[0] for part in parts]))
    max_abs_sum = sum(int(np.abs(part[2]).max(initial=0)) for part in parts)
    counts = np.zeros(len(keys), np.int64)
    sums = np.zeros((len(keys), DIMENSIONS), np.min_scalar_type(-max_abs_sum - 1))
    bounds = pairwise(lengths_to_offsets([len(part[0]) for part in parts]))
    for (_, part_counts, part_sums), (start, stop) in zip(parts, bounds, strict=True):
        counts[indices[start:stop]] += part_counts
        sums[indices[start:stop]] += part_sums
    return keys, counts, sums


def _vector_table(rows: Rows) -> VectorTable:
    keys, _, sums = rows
    return keys, _normalize_vectors(sums)


def _normalize_vectors(sums: np.ndarray) -> np.ndarray:
    vectors = np.empty(sums.shape, np.float32)
    for start in range(0, len(sums), _POOLED_WORDS):
        chunk = sums[start : start + _POOLED_WORDS].astype(np.float64)
        norms = np.linalg.norm(chunk, axis=1, keepdims=True)
        vectors[start : start + _POOLED_WORDS] = chunk / np.maximum(norms, 1)
    return vectors
