"""Exact top-k inner product search by no-random-access aggregation (Fagin, Lotem and Naor, 2003).

Rows are hash-partitioned into shards, each stored as one sorted list per dimension. The lists are
scanned from both ends at once because query weights can be positive or negative. Unread values lie
between the two most recently read values, which gives lower and upper bounds on each row's score.
A query terminates once no other row can enter its top ``k``, and only those top rows are scored
exactly. Queries are batched to share a single pass over the lists.
"""

import heapq
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    explode,
    format_string,
    lit,
    pmod,
    raise_error,
    sequence,
    when,
    xxhash64,
)

from fareloom.llm.vectors import (
    QUERIES_PER_TILE,
    as_matrices,
    top_k_hits,
    filter_finite_vectors,
    kth_largest,
    paired_inner_products,
    rank_hits,
    search_shards,
)

# Maximum number of queries whose score bounds are held in memory at once.
_QUERIES_PER_PASS = 256

# Up to this squared norm, the inner product of any two vectors fits in a 64-bit integer.
_MAX_SQUARED_LENGTH = 9.2e18

# Scores are ranked as decimals. Those that overflow a long are clamped to just outside its range.
_LEAST_SCORE = -(2**63)
_GREATEST_SCORE = 2**63 - 1
_HITS = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.decimal128(19)}
)


def top_inner_products(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: float = 256,
    shard_rows: int = 4096,
    queries_per_tile: int = QUERIES_PER_TILE,
) -> DataFrame:
    """Return each query's top ``k`` hits as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must have ``vec_id`` and ``embedding`` columns. Each component ``x`` is quantized to
    ``floor(scale * x)``, and the score is the exact inner product. A query never matches the row
    with its own id. Ties go to the smaller id. If there are fewer than ``k`` candidates, all are
    returned.

    Rows with a null id, a null vector, or a null or non-finite component are skipped. The job fails
    if a score in the result overflows a long. Duplicate ids are deduplicated by keeping the
    smallest vector. Shorter vectors are zero-padded. Other columns are ignored, and an empty input
    produces an empty result.
    """

    def search_shard(query_table: pa.Table, shard_table: pa.Table) -> pa.Table:
        weights, values = as_matrices(query_table, shard_table)
        query_ids = query_table["vec_id"].to_numpy()
        vec_ids = shard_table["vec_id"].to_numpy()
        is_safe_query = _is_overflow_safe(weights, scale)
        is_safe_row = _is_overflow_safe(values, scale)
        hits = [_HITS.empty_table()]
        for search_fn, query_mask, row_mask in (
            (_top_hits_pruned, is_safe_query, is_safe_row),
            (_top_hits_bigint, is_safe_query, ~is_safe_row),
            (_top_hits_bigint, ~is_safe_query, np.ones_like(is_safe_row)),
        ):
            if query_mask.any() and row_mask.any():
                search_args = (
                    query_ids[query_mask],
                    weights[query_mask],
                    vec_ids[row_mask],
                    values[row_mask],
                )
                hits.append(search_fn(*search_args, scale, k))
        return pa.concat_tables(hits).combine_chunks()

    n_shards = max(-(-embeddings.count() // shard_rows), 1)
    all_shards = explode(sequence(lit(0).cast("long"), lit(n_shards - 1)))
    sharded_rows = filter_finite_vectors(embeddings).withColumn(
        "shard", pmod(xxhash64("vec_id"), n_shards)
    )
    replicated_queries = filter_finite_vectors(queries).withColumn("shard", all_shards)
    top_hits = rank_hits(
        search_shards(
            sharded_rows,
            replicated_queries,
            search_shard,
            "decimal(19)",
            queries_per_tile,
        ),
        k,
    )
    overflow_message = format_string(
        "The score of %d and %d does not fit a long.", "query_id", "vec_id"
    )
    score = when(
        top_hits["score"].between(_LEAST_SCORE, _GREATEST_SCORE),
        top_hits["score"].cast("long"),
    )
    return top_hits.withColumn("score", score.otherwise(raise_error(overflow_message)))


class SortedLists:
    """A per-column index of a matrix's rows, sorted by value."""

    def __init__(self, matrix: np.ndarray) -> None:
        self._rows = np.argsort(matrix, axis=0)
        self._values = np.take_along_axis(matrix, self._rows, axis=0)

    def contenders(
        self, weights: np.ndarray, is_excluded: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the scan depth and the (query, row) pairs of the queries finishing in each round.

        A query's pairs cover its top ``k`` non-excluded rows, including ties.
        """
        queries = np.arange(len(weights))
        rows = np.arange(len(self._rows))
        # Very large sums lose precision as doubles, so widen the bounds by the worst-case error.
        max_abs_scores = np.abs(weights) @ np.abs(self._values).max(axis=0, initial=0)
        rounding_error = max_abs_scores[:, None] * weights.shape[1] * 2.0**-50
        for depth, midpoints, radii in self._read():
            estimates = weights[queries] @ midpoints[rows].T
            estimates[is_excluded] = -np.inf
            margins = np.abs(weights[queries]) @ radii[rows].T + rounding_error[queries]
            is_candidate = (
                estimates + margins >= kth_largest(estimates - margins, k)
            ) & ~is_excluded
            is_active = (is_candidate.sum(axis=1) > k) & radii.any()
            query_indices, row_indices = np.nonzero(is_candidate[~is_active])
            yield depth, queries[~is_active][query_indices], rows[row_indices]
            if not is_active.any():
                return
            is_candidate_row = is_candidate[is_active].any(axis=0)
            queries = queries[is_active]
            rows = rows[is_candidate_row]
            is_excluded = is_excluded[is_active][:, is_candidate_row]

    def _read(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Scan the lists in rounds, reading half of the remaining entries each time.

        Yields the scan depth and, for each matrix cell, the midpoint and radius of the interval
        known to contain its value.
        """
        n_rows, n_dims = self._rows.shape
        known_values = np.zeros((n_rows, n_dims))
        is_unread = np.ones((n_rows, n_dims), bool)
        depth = 0
        while 2 * depth < n_rows:
            next_depth = depth + -(-(n_rows - 2 * depth) // 4)
            for batch in (
                slice(depth, next_depth),
                slice(n_rows - next_depth, n_rows - depth),
            ):
                np.put_along_axis(
                    known_values, self._rows[batch], self._values[batch], axis=0
                )
                np.put_along_axis(is_unread, self._rows[batch], False, axis=0)
            depth = next_depth
            low = self._values[next_depth - 1]
            high = self._values[n_rows - next_depth]
            yield depth, known_values + is_unread * (low + high) / 2, is_unread * (
                high - low
            ) / 2


def _is_overflow_safe(matrix: np.ndarray, scale: float) -> np.ndarray:
    with np.errstate(over="ignore"):
        return (np.floor(scale * matrix) ** 2).sum(axis=1) <= _MAX_SQUARED_LENGTH


def _top_hits_pruned(
    query_ids: np.ndarray,
    weights: np.ndarray,
    vec_ids: np.ndarray,
    values: np.ndarray,
    scale: float,
    k: int,
) -> pa.Table:
    """Return the top hits among vectors whose norms are small enough to rule out overflow."""
    weights = np.floor(scale * weights)
    values = np.floor(scale * values)
    sorted_lists = SortedLists(values)
    candidates = [np.zeros((2, 0), np.int64)]
    for batch_start in range(0, len(weights), _QUERIES_PER_PASS):
        batch = slice(batch_start, batch_start + _QUERIES_PER_PASS)
        for _, query_indices, row_indices in sorted_lists.contenders(
            weights[batch], query_ids[batch, None] == vec_ids, k
        ):
            candidates.append(np.stack([batch_start + query_indices, row_indices]))
    query_indices, row_indices = np.hstack(candidates)
    scores = paired_inner_products(
        weights.astype(np.int64), values.astype(np.int64), query_indices, row_indices
    )
    return top_k_hits(query_ids[query_indices], vec_ids[row_indices], scores, k).cast(
        _HITS
    )


def _top_hits_bigint(
    query_ids: np.ndarray,
    weights: np.ndarray,
    vec_ids: np.ndarray,
    values: np.ndarray,
    scale: float,
    k: int,
) -> pa.Table:
    """Return the top hits by brute force, using Python integers to avoid overflow."""
    values = _quantize_to_ints(values, scale)
    hits = []
    for query_id, query in zip(query_ids, weights, strict=True):
        pairs = zip(-(values @ _quantize_to_ints(query, scale)), vec_ids, strict=True)
        for neg_score, vec_id in heapq.nsmallest(
            k, (pair for pair in pairs if pair[1] != query_id)
        ):
            score = min(max(-neg_score, _LEAST_SCORE - 1), _GREATEST_SCORE + 1)
            hits.append({"query_id": query_id, "vec_id": vec_id, "score": score})
    return pa.Table.from_pylist(hits, _HITS)


def _quantize_to_ints(components: np.ndarray, scale: float) -> np.ndarray:
    def quantize(x: float) -> int:
        return math.floor(
            scale * x if math.isfinite(scale * x) else Fraction(scale) * Fraction(x)
        )

    with np.errstate(over="ignore"):
        return np.frompyfunc(quantize, 1, 1)(components)
