"""Corpus-wide counts by key, stored in a table with separate rows for every key.

The table is hash-partitioned by key into *buckets*, whose number scales with the corpus size. The
most frequent keys are broadcast to executors. Texts are read in *blocks*, and each block looks up
its remaining keys in the buckets, so results do not depend on which keys were broadcast.

Lookup requests and responses are several times larger than the texts. The texts are therefore
processed in a few sequential *waves*, and each wave's files are deleted before the next begins.
"""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise
from typing import Any, Literal, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    inline,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from fareloom.llm.batches import (
    Batches,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    run_offsets,
    sliced_rows,
)
from fareloom.llm.words import mix64
from fareloom.scratch import (
    IterationState,
    materialize,
    limit_arrow_batch_size,
    eager_shuffle_cleanup,
)

# Equal-length columns: 64-bit keys, occurrence counts, and any additional integer columns.
Rows = tuple[np.ndarray, ...]

# Bytes of text per block, and bytes of corpus text per bucket.
_BLOCK_BYTES = 4 * 1024 * 1024
_BUCKET_BYTES = 16 * 1024 * 1024
_MIN_BUCKETS = 64

# Every wave scans the whole table, so the number of waves must not grow with the corpus.
_MAX_WAVES = 8
_LEAST_WAVE_BYTES = 16 * 1024 * 1024

# A task merges its buffered partial counts once they reach this size.
_FLUSH_BYTES = 32 * 1024 * 1024

_BUCKETED_KEYS_TYPE = pa.list_(pa.struct({"bucket": pa.int64(), "keys": pa.binary()}))
_LOOKUP_RESULT_SCHEMA = pa.schema({"block": pa.int64(), "rows": pa.binary()})


@dataclass(frozen=True)
class KeyedCounts:
    """The sorted keys whose rows are broadcast, and the other keys' ``rows`` by ``bucket``."""

    frequent_keys: Broadcast
    others: DataFrame
    n_buckets: int
    corpus_bytes: int

    def map_blocks(
        self,
        docs: DataFrame,
        extract_keys: Callable[[pa.Array], np.ndarray],
        map_fn: Callable[[pa.RecordBatch, pa.Array, Rows | None], pa.Table],
        schema: StructType | str,
        max_waves: int = _MAX_WAVES,
    ) -> DataFrame:
        """Split ``docs`` into disjoint blocks and apply ``map_fn(block, texts, rows)`` to each.

        ``rows`` holds the non-broadcast rows for ``extract_keys(texts)``, or None if there are
        none. Rows with the same key are contiguous. ``docs`` is scanned once per wave, in at most
        ``max_waves`` waves, and must produce the same rows on every scan.
        """
        n_bytes = _total_text_bytes(docs)
        capacity_bytes = max(n_bytes, self.corpus_bytes, max_waves * _LEAST_WAVE_BYTES)
        n_waves = max(-(-max_waves * n_bytes // capacity_bytes), 1)
        waves = [
            docs.filter(pmod(xxhash64("text"), n_waves) == n) for n in range(n_waves)
        ]
        with eager_shuffle_cleanup(docs.sparkSession), limit_arrow_batch_size(
            docs.sparkSession
        ):
            results = [
                self._serve(wave, extract_keys, map_fn, schema) for wave in waves
            ]
        return reduce(DataFrame.union, results)

    def _serve(
        self,
        docs: DataFrame,
        extract_keys: Callable[[pa.Array], np.ndarray],
        map_fn: Callable[[pa.RecordBatch, pa.Array, Rows | None], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Process one wave and return its materialized results."""
        frequent_keys = self.frequent_keys
        n_buckets = self.n_buckets

        def build_blocks(batches: Batches) -> Batches:
            for batch, texts in sliced_rows(batches, _BLOCK_BYTES):
                keys = extract_keys(texts)
                keys = keys[lookup_sorted_indices(keys, frequent_keys.value) < 0]
                requests = pa.array(
                    [list(_partition_by_bucket((keys,), n_buckets))],
                    _BUCKETED_KEYS_TYPE,
                )
                yield pa.record_batch(
                    {"docs": [_serialize_batch(batch)], "asked": requests}
                )

        def lookup_in_bucket(requests: pa.Table, bucket_table: pa.Table) -> pa.Table:
            responses = []
            for rows in map(_deserialize_sparse_rows, bucket_table["rows"]):
                for block, cell in zip(
                    requests["block"].to_pylist(), requests["keys"], strict=True
                ):
                    (keys,) = _deserialize_rows(cell)
                    starts, stops = (
                        rows[0].searchsorted(keys, side) for side in ("left", "right")
                    )
                    if len(matches := concat_ranges(starts, stops - starts)):
                        responses.append(
                            {
                                "block": block,
                                "rows": _serialize_rows(_take_rows(rows, matches)),
                            }
                        )
            return pa.Table.from_pylist(responses, _LOOKUP_RESULT_SCHEMA)

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            release_memory()
            batch = pa.ipc.open_stream(block["docs"][0].as_py()).read_next_batch()
            rows = concat_rows([_deserialize_rows(cell) for cell in responses["rows"]])
            return map_fn(batch, batch["text"].fill_null(""), rows or None)

        raw_blocks = docs.mapInArrow(
            build_blocks, "docs binary, asked array<struct<bucket long, keys binary>>"
        )
        # Materialize the block IDs so they stay stable across task retries.
        state = IterationState()
        blocks, _ = state.advance(
            raw_blocks.withColumn("block", monotonically_increasing_id())
        )
        requests = blocks.select("block", inline("asked")).groupBy("bucket")
        responses = requests.cogroup(self.others.groupBy("bucket")).applyInArrow(
            lookup_in_bucket, "block long, rows binary"
        )
        cogrouped = (
            blocks.select("block", "docs")
            .groupBy("block")
            .cogroup(responses.groupBy("block"))
        )
        return state.advance(cogrouped.applyInArrow(process_block, schema))[0]


def aggregate_counts_by_key(
    docs: DataFrame,
    count: Callable[[pa.Array], Rows],
    merge: Callable[[Sequence[Rows]], Rows],
    max_frequent_rows: int,
) -> tuple[Rows, KeyedCounts]:
    """Aggregate ``count(texts)`` over the ``text`` column, summing partial counts with ``merge``.

    Returns up to ``max_frequent_rows`` rows for the most frequent keys, and a table of the rest.
    """
    n_bytes = _total_text_bytes(docs)
    n_buckets = max(-(-n_bytes // _BUCKET_BYTES), _MIN_BUCKETS)

    def count_by_bucket(batches: Batches) -> Batches:
        slice_counts = (count(texts) for _, texts in sliced_rows(batches))
        for bucket, cell in _sum_by_bucket(slice_counts, merge, n_buckets):
            yield pa.record_batch({"bucket": [bucket], "rows": [cell]})

    def sum_bucket(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        merged = []
        for parts in _batch_parts(
            _deserialize_rows(cell) for batch in batches for cell in batch["rows"]
        ):
            merged = [merge(merged + parts)]
        splits = [
            _serialize_rows(rows)
            for rows in _split_by_frequency(merged[0], max_frequent_rows // n_buckets)
        ]
        columns = {
            "bucket": [key[0].as_py()] * 2,
            "is_frequent": [True, False],
            "rows": splits,
        }
        yield pa.record_batch(columns)

    partial_counts = docs.select("text").mapInArrow(
        count_by_bucket, "bucket long, rows binary"
    )
    schema = "bucket long, is_frequent boolean, rows binary"
    with eager_shuffle_cleanup(docs.sparkSession), limit_arrow_batch_size(
        docs.sparkSession
    ):
        table = materialize(
            partial_counts.groupBy("bucket").applyInArrow(sum_bucket, schema)
        )
    cells = table.filter("is_frequent").select("rows").toArrow()["rows"]
    frequent = concat_rows(
        [
            _take_rows(count(pa.array([""])), np.arange(0)),
            *map(_deserialize_rows, cells),
        ]
    )
    keys = docs.sparkSession.sparkContext.broadcast(np.sort(numbered(frequent[0])[0]))
    infrequent = table.filter("NOT is_frequent").drop("is_frequent")
    return frequent, KeyedCounts(keys, infrequent, n_buckets, n_bytes)


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``keys``, returning the distinct keys and each key's index among them."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def lookup_indices(keys: np.ndarray, known_keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``known_keys``, or -1 if it is missing."""
    return (
        pc.index_in(keys, pa.array(known_keys))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def lookup_sorted_indices(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Like ``lookup_indices``, but by binary search with no hash table. Fastest if ``keys`` is sorted too."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = sorted_keys.searchsorted(keys)
    return np.where(sorted_keys.take(indices, mode="clip") == keys, indices, -1)


def concat_rows(parts: Sequence[Rows]) -> Rows:
    """Concatenate the rows of all parts."""
    return tuple(map(np.concatenate, zip(*parts, strict=True)))


def _total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]


def _take_rows(rows: Rows, indices: np.ndarray) -> Rows:
    return tuple(column.take(indices, axis=0) for column in rows)


def _batch_parts(parts: Iterator[Rows]) -> Iterator[list[Rows]]:
    """Group ``parts`` into batches of about ``_FLUSH_BYTES`` for merging."""
    buffer = []
    for part in parts:
        buffer.append(tuple(map(_downcast_integers, part)))
        if sum(column.nbytes for rows in buffer for column in rows) >= _FLUSH_BYTES:
            yield buffer
            buffer.clear()
    if buffer:
        yield buffer


def _sum_by_bucket(
    parts: Iterator[Rows], merge: Callable[[Sequence[Rows]], Rows], n_buckets: int
) -> Iterator[tuple[int, bytes]]:
    """Yield partial sums by bucket. Parts are buffered serialized and merged one bucket at a time."""
    buffers, n_bytes = defaultdict(list), 0

    def flush() -> Iterator[tuple[int, bytes]]:
        while buffers:
            bucket, cells = buffers.popitem()
            yield bucket, _serialize_rows(
                merge(
                    [_deserialize_rows(cell) for cell in pa.array(cells, pa.binary())]
                )
            )

    for part in parts:
        for bucket, cell in _partition_by_bucket(part, n_buckets):
            buffers[bucket].append(cell)
            n_bytes += len(cell)
        if n_bytes >= _FLUSH_BYTES:
            yield from flush()
            n_bytes = 0
    yield from flush()


def _partition_by_bucket(rows: Rows, n_buckets: int) -> Iterator[tuple[int, bytes]]:
    """Hash-partition ``rows`` by key and yield each non-empty bucket with its serialized rows."""
    buckets = (mix64(rows[0]) % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    for start, stop in pairwise(run_offsets(buckets[order])):
        yield int(buckets[order[start]]), _serialize_rows(
            _take_rows(rows, order[start:stop])
        )


def _split_by_frequency(rows: Rows, limit: int) -> tuple[Rows, Rows]:
    """Split into all rows of the most frequent keys (at most ``limit``) and the rest, both sorted by key."""
    order = np.argsort(rows[0])
    offsets = run_offsets(rows[0][order])
    totals = np.add.reduceat(rows[1][order], offsets[:-1], dtype=np.int64)
    frequency_order = np.argsort(-totals)
    lengths = np.diff(offsets)
    within_limit = np.empty(len(totals), bool)
    within_limit[frequency_order] = np.cumsum(lengths[frequency_order]) <= limit
    is_frequent = np.repeat(within_limit, lengths)
    return _take_rows(rows, order[is_frequent]), _take_rows(rows, order[~is_frequent])


def _downcast_integers(column: np.ndarray) -> np.ndarray:
    """Downcast a signed integer column to the smallest dtype that fits its values."""
    if column.dtype.kind != "i":
        return column
    max_abs = max(int(column.max(initial=0)), -int(column.min(initial=0)))
    return column.astype(np.min_scalar_type(-max_abs - 1), copy=False)


@dataclass(frozen=True)
class _SparseMatrix:
    """A sparse matrix stored as one bitmask per row plus the nonzero values."""

    width: int
    masks: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Self:
        is_nonzero = matrix != 0
        values = matrix.take(np.flatnonzero(is_nonzero))
        return cls(matrix.shape[1], np.packbits(is_nonzero, axis=1), values)

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(
            np.einsum("rb->r", np.bitwise_count(self.masks), dtype=np.int32)
        )

    def take(self, indices: np.ndarray, axis: Literal[0]) -> Self:
        starts = self._offsets[indices]
        values = self.values.take(
            concat_ranges(starts, self._offsets[indices + 1] - starts)
        )
        return type(self)(self.width, self.masks.take(indices, axis), values)

    def dense(self) -> np.ndarray:
        is_nonzero = np.unpackbits(self.masks, axis=1, count=self.width).view(bool)
        cells = np.zeros(is_nonzero.size, self.values.dtype)
        cells[np.flatnonzero(is_nonzero)] = self.values
        return cells.reshape(is_nonzero.shape)


def _serialize_rows(rows: Sequence[np.ndarray | _SparseMatrix]) -> bytes:
    return _pickle_and_compress([_encode_column(column) for column in rows])


def _deserialize_sparse_rows(cell: pa.Scalar) -> tuple[np.ndarray | _SparseMatrix, ...]:
    columns = _decompress_and_unpickle(cell.as_py())
    return tuple(
        _decode_sparse_matrix(*column) if isinstance(column, tuple) else column
        for column in columns
    )


def _deserialize_rows(cell: pa.Scalar) -> Rows:
    columns = _deserialize_sparse_rows(cell)
    return tuple(
        column.dense() if isinstance(column, _SparseMatrix) else column
        for column in columns
    )


def _encode_column(
    column: np.ndarray | _SparseMatrix,
) -> np.ndarray | tuple[int, bytes, bytes]:
    """Downcast a 1-D column, or encode a matrix as bitmasks and zigzag-encoded byte planes."""
    if isinstance(column, np.ndarray):
        return (
            _downcast_integers(column)
            if column.ndim == 1
            else _encode_column(_SparseMatrix.of(column))
        )
    values = _downcast_integers(column.values)
    zigzag = (values << 1) ^ (values >> 8 * values.itemsize - 1)
    planes = zigzag.view(np.uint8).reshape(-1, values.itemsize).T.copy()
    return (
        column.width,
        _pickle_and_compress(column.masks),
        _pickle_and_compress(planes),
    )


def _decode_sparse_matrix(width: int, masks: bytes, values: bytes) -> _SparseMatrix:
    planes = _decompress_and_unpickle(values)
    zigzag = np.stack(list(planes), axis=1).view(f"u{len(planes)}").reshape(-1)
    decoded = ((zigzag >> 1) ^ -(zigzag & 1)).view(f"i{len(planes)}")
    return _SparseMatrix(width, _decompress_and_unpickle(masks), decoded)


def _pickle_and_compress(value: Any) -> bytes:
    data = pickle.dumps(value, pickle.HIGHEST_PROTOCOL)
    return len(data).to_bytes(8) + pa.compress(data, "zstd", asbytes=True)


def _decompress_and_unpickle(data: bytes) -> Any:
    return pickle.loads(pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd"))


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()
