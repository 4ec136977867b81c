"""Sort each document's word shingles by global document frequency, rarest first.

Texts are packed into size-bounded *blocks*. Each block pre-aggregates its shingle counts, which are
shuffled to hash buckets (the ``counter`` column) and summed. Shingles found in multiple documents
are then joined back to their blocks. This limits skew: a passage that appears in a third of the
corpus costs only one entry per block. Shingles unique to one document cannot contribute to an
overlap, so they are counted and then dropped.

A shingle is identified by a 56-bit hash. Counting uses a truncated hash, so collisions can
overestimate a shingle's frequency but never underestimate it.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, zeroifnull

from fareloom.llm.batches import (
    Batches,
    list_column,
    lengths_to_offsets,
    pack_binary_column,
    concat_ranges,
    run_offsets,
    sliced_rows,
    unpack_binary_column,
)
from fareloom.llm.words import GOLDEN, hash_words, mix64, split_words
from fareloom.scratch import materialize_with_metrics

_HASH_BITS = 56

# Number of hash bits used as the key within a bucket. They follow the bits that select the bucket.
_KEY_BITS = 32

_ORDERED_SHINGLES_SCHEMA = "n_shingles long, fingerprint binary, shared array<long>"


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets."""
    words, word_offsets = split_words(pc.ascii_lower(texts))
    lengths = np.diff(word_offsets)
    n_pad = n_words - 1
    # Trailing zero padding separates texts and completes the single shingle of a short text.
    padded = np.insert(hash_words(words), np.repeat(word_offsets[1:], n_pad), 0)
    rolling = padded[: len(padded) - n_pad].copy()
    for step in range(1, n_words):
        rolling *= GOLDEN
        rolling += padded[step : step + len(rolling)]
    counts = np.maximum(lengths - n_pad, lengths > 0)
    starts = word_offsets[:-1] + n_pad * np.arange(len(lengths))
    hashes = mix64(rolling[concat_ranges(starts, counts)]) >> 64 - _HASH_BITS
    offsets = lengths_to_offsets(counts)
    _sort_segments(hashes, offsets)
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return (
        hashes[is_first[:-1]].view(np.int64),
        lengths_to_offsets(is_first[:-1])[offsets],
    )


def ordered_shingles(
    docs: DataFrame, n_words: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Replace the ``text`` column with ``n_shingles``, ``fingerprint`` and ``shared``.

    ``shared`` lists shingles that may also occur in other documents, encoded as integers that
    ascend in global frequency order. It is empty if there are too few to reach the similarity
    ``threshold``. Documents with identical shingle sets have the same ``fingerprint``, which is
    null if the set is known to be unique.
    """
    blocks = docs.mapInArrow(
        lambda batches: _pack_blocks(batches, block_bytes),
        "n_bytes long, content binary",
    )
    blocks, metrics = materialize_with_metrics(
        blocks.withColumn("block", monotonically_increasing_id()),
        n_bytes=zeroifnull(F.sum("n_bytes")),
    )
    # Size each bucket to hold roughly two to four blocks' worth of entries.
    bucket_bits = min(
        (metrics["n_bytes"] // (4 * block_bytes)).bit_length(), _HASH_BITS - _KEY_BITS
    )
    unused_bits = _HASH_BITS - _KEY_BITS - bucket_bits

    def count_shingles(batches: Batches) -> Batches:
        for batch in batches:
            for block_id, content in zip(batch["block"], batch["content"], strict=True):
                hashes, _ = shingle_sets(_unpack_block(content)["text"], n_words)
                yield _count_block_keys(block_id.as_py(), hashes >> unused_bits)

    def sort_shingles(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        rows = _unpack_block(block["content"][0])
        hashes, offsets = shingle_sets(rows["text"], n_words)
        levels = _lookup_frequency_levels(hashes >> unused_bits, frequencies)
        passthrough_columns = {
            name: rows[name] for name in rows.column_names if name != "text"
        }
        return pa.table(
            passthrough_columns
            | _order_by_frequency(hashes, offsets, levels, threshold)
        )

    contents = blocks.select("block", "content")
    frequencies = (
        contents.mapInArrow(
            count_shingles, "counter long, block long, keys binary, counts binary"
        )
        .groupBy("counter")
        .applyInArrow(
            _compute_frequency_levels,
            "counter long, block long, keys binary, levels binary",
        )
    )
    schema = (
        f"{docs.drop('text').schema.toNullable().toDDL()}, {_ORDERED_SHINGLES_SCHEMA}"
    )
    return (
        contents.groupBy("block")
        .cogroup(frequencies.groupBy("block"))
        .applyInArrow(sort_shingles, schema)
    )


def _pack_blocks(batches: Batches, block_bytes: int) -> Batches:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch, texts in sliced_rows(batches, block_bytes):
        rows = batch.drop_columns("text").append_column("text", pc.ascii_lower(texts))
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
            writer.write_batch(rows)
        yield pa.record_batch(
            {"n_bytes": [texts.nbytes], "content": [sink.getvalue().to_pybytes()]}
        )


def _unpack_block(content: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(content.as_py(), options=options).read_next_batch()


def _count_block_keys(block_id: int, keys: np.ndarray) -> pa.RecordBatch:
    """Return a block's distinct keys and their document counts, one row per hash bucket."""
    keys = np.sort(keys)
    key_offsets = run_offsets(keys)
    keys = keys[key_offsets[:-1]]
    offsets = run_offsets(keys >> _KEY_BITS)
    columns = {
        "counter": keys[offsets[:-1]] >> _KEY_BITS,
        "block": np.full(len(offsets) - 1, block_id),
        "keys": pack_binary_column(keys.astype(np.uint32), offsets),
        "counts": pack_binary_column(np.diff(key_offsets).astype(np.uint32), offsets),
    }
    return pa.record_batch(columns)


def _compute_frequency_levels(reports: pa.Table) -> pa.Table:
    """Return each block's shared keys with their frequency level, ``3 * log2(total count)``."""
    keys, offsets = unpack_binary_column(reports["keys"].combine_chunks(), np.uint32)
    counts, _ = unpack_binary_column(reports["counts"].combine_chunks(), np.uint32)
    # Sorting keys with their indices packed into the low bits is several times faster than argsort.
    packed = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    order = packed.astype(np.uint32)
    runs = run_offsets(packed >> 32)
    totals = np.diff(lengths_to_offsets(counts[order])[runs])
    levels = np.empty(len(keys), np.uint8)
    levels[order] = np.repeat(
        np.minimum(3 * np.log2(totals), 127).astype(np.uint8), np.diff(runs)
    )
    offsets = lengths_to_offsets(levels > 0)[offsets]
    columns = {
        "counter": reports["counter"],
        "block": reports["block"],
        "keys": pack_binary_column(keys[levels > 0], offsets),
        "levels": pack_binary_column(levels[levels > 0], offsets),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def _lookup_frequency_levels(keys: np.ndarray, frequencies: pa.Table) -> np.ndarray:
    """Return the frequency level of each key, or 0 if it is missing from ``frequencies``."""
    if not len(frequencies):
        return np.zeros(len(keys), np.uint8)
    frequencies = frequencies.sort_by("counter")
    short_keys, offsets = unpack_binary_column(
        frequencies["keys"].combine_chunks(), np.uint32
    )
    shared_keys = (
        np.repeat(frequencies["counter"].to_numpy(), np.diff(offsets)) << _KEY_BITS
        | short_keys
    )
    levels, _ = unpack_binary_column(frequencies["levels"].combine_chunks())
    indices = np.searchsorted(shared_keys[:-1], keys)
    return levels[indices] * (shared_keys[indices] == keys)


def _order_by_frequency(
    hashes: np.ndarray, offsets: np.ndarray, levels: np.ndarray, threshold: Fraction
) -> dict[str, np.ndarray | pa.Array]:
    sizes = np.diff(offsets)
    n_shared = np.diff(lengths_to_offsets(levels > 0)[offsets])
    is_candidate = n_shared * threshold.denominator >= sizes * threshold.numerator
    shared_mask = (levels > 0) & np.repeat(is_candidate, sizes)
    shared = levels[shared_mask].astype(np.int64) << _HASH_BITS | hashes[shared_mask]
    offsets = lengths_to_offsets(n_shared * is_candidate)
    _sort_segments(shared, offsets)
    fingerprints = [None] * len(sizes)
    for row in np.flatnonzero(np.diff(offsets)):
        doc_shingles = shared[offsets[row] : offsets[row + 1]]
        size = int(sizes[row])
        if len(doc_shingles) == size:
            fingerprints[row] = xxhash.xxh3_128_digest(doc_shingles)
    return {
        "n_shingles": sizes,
        "fingerprint": pa.array(fingerprints, pa.binary()),
        "shared": list_column(shared, offsets),
    }


def _sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
