"""Shared vector search utilities: input cleaning, tiling of vectors and queries, and ranking."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    dense_rank,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fareloom.llm.batches import run_offsets
from fareloom.scratch import materialize_with_count
from fareloom.sizing import broadcast_if_small, measure_and_broadcast_if_small

# Approximate number of queries searched against one shard per call.
QUERIES_PER_TILE = 8192

# Number of vector pairs gathered per batch.
_PAIRS_PER_BATCH = 4096


def filter_finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` where both are non-null and all components are finite.

    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    is_finite = forall("embedding", lambda component: F.abs(component) < float("inf"))
    df = embeddings.select(col("vec_id").cast("long"), "embedding").dropna(
        subset="vec_id"
    )
    duplicate_ids, n_duplicate_ids = materialize_with_count(
        df.groupBy("vec_id").count().filter(col("count") > 1).select("vec_id")
    )
    df = df.filter(is_finite)
    duplicate_ids = broadcast_if_small(duplicate_ids, n_duplicate_ids)
    if not n_duplicate_ids:
        return df
    min_embedding = F.min("embedding").alias("embedding")
    deduped_df = (
        df.join(duplicate_ids, "vec_id", "left_semi")
        .groupBy("vec_id")
        .agg(min_embedding)
    )
    return df.join(duplicate_ids, "vec_id", "left_anti").unionByName(deduped_df)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    """Stack vectors as float64 rows, zero-padded to the longest vector and at least ``min_width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def as_matrices(queries: pa.Table, corpus: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Convert the ``embedding`` columns of both tables to matrices of equal width."""
    query_vecs = as_matrix(queries["embedding"])
    corpus_vecs = as_matrix(corpus["embedding"], query_vecs.shape[1])
    return (
        np.pad(query_vecs, [(0, 0), (0, corpus_vecs.shape[1] - query_vecs.shape[1])]),
        corpus_vecs,
    )


def paired_inner_products(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner products of row pairs. Equal vectors give bitwise-identical results."""
    products = np.empty(len(left_rows), left.dtype)
    for start in range(0, len(products), _PAIRS_PER_BATCH):
        chunk = slice(start, start + _PAIRS_PER_BATCH)
        products[chunk] = (left[left_rows[chunk]] * right[right_rows[chunk]]).sum(
            axis=1
        )
    return products


def kth_largest(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a column of each row's ``k``-th largest score, or its minimum if the row is shorter."""
    kth_index = max(scores.shape[1] - k, 0)
    return np.partition(scores, kth_index, axis=1)[:, [kth_index]]


def top_k_hits(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    """Deduplicate scored pairs and return the top ``k`` per query, breaking ties by smaller id."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = order[
        np.union1d(run_offsets(query_ids[order]), run_offsets(vec_ids[order]))[:-1]
    ]
    offsets = run_offsets(query_ids[order])
    top_k = order[np.arange(len(order)) - np.repeat(offsets[:-1], np.diff(offsets)) < k]
    return pa.table(
        {"query_id": query_ids[top_k], "vec_id": vec_ids[top_k], "score": scores[top_k]}
    )


def search_shards(
    corpus: DataFrame,
    probes: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
    queries_per_tile: int,
) -> DataFrame:
    """Cogroup ``probes`` and ``corpus`` by ``shard`` and apply ``search_fn(queries, corpus)``.

    To handle skew, a hot shard's probes are salted across several *tiles* and its vectors are
    replicated to each one. This bounds both inputs to a call regardless of the probe count.
    """
    n_tiles = ceil(count("*") / queries_per_tile).alias("n_tiles")
    tile_counts = measure_and_broadcast_if_small(probes.groupBy("shard").agg(n_tiles))
    probe_tile = pmod(xxhash64("shard", "vec_id"), "n_tiles")
    all_tiles = explode(sequence(lit(0), col("n_tiles") - 1))

    def group_by_tile(df: DataFrame, tile: Column) -> GroupedData:
        tiled_df = (
            df.join(tile_counts, "shard").withColumn("tile", tile).drop("n_tiles")
        )
        # Both sides may share lineage, so re-alias the columns to avoid ambiguous references.
        return tiled_df.toDF(*tiled_df.columns).groupBy("shard", "tile")

    tiles = group_by_tile(probes, probe_tile).cogroup(group_by_tile(corpus, all_tiles))
    return tiles.applyInArrow(
        search_fn, f"query_id long, vec_id long, score {score_type}"
    )


def rank_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct hits per query: ``query_id``, ``rank``, ``vec_id``, ``score``."""
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked_df = hits.select(
        "query_id", dense_rank().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(col("rank") <= k).distinct()
