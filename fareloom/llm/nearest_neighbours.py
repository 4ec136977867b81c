"""Approximate nearest neighbours by cosine, from balanced posting lists (Chen et al., 2021).

Every row is put in the list of its nearest centroid, and a row near a boundary in the lists
beyond it too. A query finds centroids through a graph that each task holds in memory, and reads
the lists whose distance is within some ratio of the nearest. The beam of that graph search and
the ratio are set by measuring recall against brute force.

The lists are laid end to end and cut into shards of equal size. Short lists then share a task,
and a list that copies have made long is read by many.
"""

import logging
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    exists,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fareloom.llm.batches import Batches, list_column, lengths_to_offsets, run_offsets
from fareloom.llm.centroid_graph import CentroidGraph, fit_balanced_centroids
from fareloom.llm.vectors import (
    QUERIES_PER_TILE,
    as_matrices,
    as_matrix,
    top_k_hits,
    filter_finite_vectors,
    kth_largest,
    paired_inner_products,
    rank_hits,
    search_shards,
)
from fareloom.scratch import materialize
from fareloom.sources.tables import literal_table

log = logging.getLogger(__name__)

# Centroids that are considered for a row, and how much farther than the nearest one may be.
_INDEXING_BEAM = 16
_BOUNDARY_RATIO = 1.25

# Added to distances before their ratio is taken, since the nearest may be zero.
_DISTANCE_FLOOR = 0.01

# Cosines that are held at once, and by how much a matrix product may misjudge one.
_COSINES_PER_BATCH = 2**21
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class IndexSettings:
    """How an index is built.

    Centroids are fitted on at most ``sample_rows`` rows, chosen by a hash of their id, and there
    is at most one for every eight of them. All rows are indexed, each in up to ``max_replicas``
    lists. ``trial_queries`` further rows are searched by brute force against all rows, and the
    search is made wide enough to find ``target_recall`` of their ``k`` nearest.
    """

    k: int = 5
    target_recall: float = 0.98
    sample_rows: int = 32_768
    trial_queries: int = 256
    max_replicas: int = 4
    seed: int = 0


@dataclass(frozen=True)
class VectorIndex:
    """A stored table of each row's ``lists``, with what is needed to choose lists for a query."""

    rows: DataFrame
    graph: Broadcast
    list_sizes: np.ndarray
    settings: IndexSettings
    beam: int
    max_ratio: float
    measured_recall: float


def build_index(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Index every row of a table with ``vec_id`` and ``embedding``.

    Rows take no part if the id or the vector is null, the vector is zero, or a component is null
    or not finite. A repeated id counts once, with its smallest vector. Shorter vectors are filled
    up with zeros. Other columns are ignored, and an empty table gives an empty index.
    """
    vectors = _filter_valid_vectors(embeddings)
    sample = _normalize_rows(
        as_matrix(_sample(vectors, settings.sample_rows, settings.seed)["embedding"])
    )
    points = (
        np.unique(sample.astype(np.float32), axis=0) if len(sample) else np.ones((1, 1))
    )
    n_lists = max(min(2 * math.isqrt(embeddings.count()), len(points) // 8), 1)
    graph = CentroidGraph.over(
        fit_balanced_centroids(points, n_lists, settings.seed), settings.seed
    )
    shared = embeddings.sparkSession.sparkContext.broadcast(tuple(graph))

    @arrow_udf("array<int>")
    def home_lists(batch: pa.Array) -> pa.Array:
        return _assign_lists(CentroidGraph(*shared.value), batch, settings.max_replicas)

    rows = materialize(vectors.withColumn("lists", home_lists("embedding")))
    list_sizes = np.zeros(n_lists, np.int64)
    for number, size in rows.select(explode("lists")).groupBy("col").count().collect():
        list_sizes[number] = size
    beam, max_ratio, recall = _calibrate(rows, graph, settings)
    log.info(
        "%d lists; beam %d and ratio %.3f give recall %.3f",
        n_lists,
        beam,
        max_ratio,
        recall,
    )
    return VectorIndex(rows, shared, list_sizes, settings, beam, max_ratio, recall)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    shard_rows: int = 16_384,
    queries_per_tile: int = QUERIES_PER_TILE,
) -> DataFrame:
    """Each query's ``k`` nearest rows found: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the cosine of the original vectors in double precision, and ties go to the
    smaller id. A query never finds the row with its own id, and with fewer than ``k`` candidates
    it finds them all. ``queries`` are read as ``build_index`` reads its rows.
    """
    k, sizes = index.settings.k, index.list_sizes
    # Lists with this many entries surely hold k rows besides the query's own.
    enough = (k + 1) * index.settings.max_replicas
    choose = partial(
        _select_probe_lists, index.graph, sizes, index.beam, index.max_ratio, enough
    )

    @arrow_udf("array<int>")
    def probed_lists(batch: pa.Array) -> pa.Array:
        return choose(batch)

    extents = zip(
        range(len(sizes)),
        lengths_to_offsets(sizes)[:-1].tolist(),
        sizes.tolist(),
        strict=True,
    )
    layout = literal_table(
        queries.sparkSession, extents, "list int, start long, size long"
    )

    def by_list(rows: DataFrame) -> DataFrame:
        entries = rows.select("vec_id", "embedding", explode("lists").alias("list"))
        return entries.join(broadcast(layout.filter(col("size") > 0)), "list")

    first, last, own = (
        floor((col("start") + within) / shard_rows)
        for within in (0, col("size") - 1, pmod(xxhash64("vec_id"), "size"))
    )
    postings = by_list(index.rows).select(
        own.alias("shard"), "list", "vec_id", "embedding"
    )
    asked = _filter_valid_vectors(queries)
    visits = (
        by_list(asked.withColumn("lists", probed_lists("embedding")))
        .select("vec_id", "list", explode(sequence(first, last)).alias("shard"))
        .groupBy("shard", "vec_id")
        .agg(collect_list("list").alias("lists"))
    )
    probes = materialize(visits).join(asked, "vec_id")

    def search(asked: pa.Table, stored: pa.Table) -> pa.Table:
        return _top_cosine_hits(asked, stored, _group_by_list(asked, stored), k)

    return rank_hits(
        search_shards(postings, probes, search, "double", queries_per_tile), k
    )


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    return filter_finite_vectors(embeddings).filter(
        exists("embedding", lambda component: component != 0)
    )


def _sample(rows: DataFrame, n_rows: int, seed: int) -> pa.Table:
    """The rows with the smallest hashes of their ids. Only ids are sorted."""
    chosen = rows.select("vec_id").orderBy(xxhash64(lit(seed), "vec_id")).limit(n_rows)
    return rows.join(broadcast(chosen), "vec_id").toArrow().sort_by("vec_id")


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled by powers of two, which is exact, so that their squares stay in range."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix = _rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_nearest_lists(
    graph: CentroidGraph, vectors: pa.Array, beam: int
) -> tuple[np.ndarray, ...]:
    """The lists near each vector, their distances, and the ratios of these to the nearest."""
    lists, distances = graph.search(
        _normalize_rows(as_matrix(vectors, graph.centroids.shape[1])), beam
    )
    return (
        lists,
        distances,
        (distances + _DISTANCE_FLOOR) / (distances[:, :1] + _DISTANCE_FLOOR),
    )


def _select_lists(lists: np.ndarray, is_chosen: np.ndarray) -> pa.Array:
    return list_column(
        lists[is_chosen].astype(np.int32), lengths_to_offsets(is_chosen.sum(axis=1))
    )


def _assign_lists(
    graph: CentroidGraph, vectors: pa.Array, max_replicas: int
) -> pa.Array:
    """The nearest list of each vector, and others almost as near that lie in other directions."""
    lists, distances, ratios = _find_nearest_lists(graph, vectors, _INDEXING_BEAM)
    is_open = ratios <= _BOUNDARY_RATIO
    is_home = np.zeros(lists.shape, bool)
    for _ in range(max_replicas):
        rows = np.flatnonzero(is_open.any(axis=1))
        places = is_open[rows].argmax(axis=1)
        is_home[rows, places], is_open[rows, places] = True, False
        # A centroid nearer to a home than to the vector would be read along with that home.
        homes = graph.centroids[lists[rows, places]]
        for place in range(lists.shape[1]):
            apart = 1 - np.einsum(
                "rd,rd->r", homes, graph.centroids[lists[rows, place]]
            )
            is_open[rows, place] &= apart >= distances[rows, place]
    return _select_lists(lists, is_home)


def _select_probe_lists(
    shared_graph: Broadcast,
    sizes: np.ndarray,
    beam: int,
    max_ratio: float,
    enough: int,
    vectors: pa.Array,
) -> pa.Array:
    """The lists within ``max_ratio`` of each query, and more until they have ``enough`` entries."""
    graph = CentroidGraph(*shared_graph.value)
    # However short the lists in a beam of this width are, together they have enough.
    beam = max(beam, int(np.searchsorted(np.cumsum(np.sort(sizes)), enough)) + 1)
    step = max(_COSINES_PER_BATCH // beam, 1)
    chosen = []
    for start in range(0, len(vectors), step):
        lists, _, ratios = _find_nearest_lists(
            graph, vectors[start : start + step], beam
        )
        entries_before = np.cumsum(sizes[lists], axis=1) - sizes[lists]
        chosen.append(
            _select_lists(lists, (ratios <= max_ratio) | (entries_before < enough))
        )
    return pa.concat_arrays(chosen)


def _group_by_list(
    asked: pa.Table, stored: pa.Table
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each list of a shard, the numbers of the queries that read it and of its rows."""

    def members(lists: np.ndarray, numbers: np.ndarray) -> dict[int, np.ndarray]:
        order = np.argsort(lists, kind="stable")
        starts = run_offsets(lists[order])[:-1]
        return dict(
            zip(lists[order][starts], np.split(numbers[order], starts)[1:], strict=True)
        )

    probed = asked["lists"].combine_chunks()
    readers = members(
        probed.flatten().to_numpy(), pc.list_parent_indices(probed).to_numpy()
    )
    rows = members(stored["list"].to_numpy(), np.arange(len(stored)))
    return [(readers[number], rows[number]) for number in readers.keys() & rows.keys()]


def _top_cosine_hits(
    asked: pa.Table,
    stored: pa.Table,
    meetings: list[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> pa.Table:
    """Each query's ``k`` nearest among the rows that it meets."""
    query_ids = asked["vec_id"].to_numpy()
    vec_ids = stored["vec_id"].to_numpy()
    left, right = map(_rescale_rows, as_matrices(asked, stored))
    left_norms = np.linalg.norm(left, axis=1)
    right_norms = np.linalg.norm(right, axis=1)
    shortlist = [np.zeros((2, 0), np.int64)]
    for readers, rows in meetings:
        directions = (right[rows] / right_norms[rows, None]).T
        for part in np.array_split(
            readers, len(readers) * len(rows) // _COSINES_PER_BATCH + 1
        ):
            cosines = (left[part] / left_norms[part, None]) @ directions
            # One more than k, since the query's own row may be among them.
            which, places = np.nonzero(
                cosines >= kth_largest(cosines, k + 1) - _ROUNDING_TOLERANCE
            )
            shortlist.append(np.stack([part[which], rows[places]]))
    pairs = np.hstack(shortlist)
    which, rows = pairs[:, query_ids[pairs[0]] != vec_ids[pairs[1]]]
    scores = paired_inner_products(left, right, which, rows) / (
        left_norms[which] * right_norms[rows]
    )
    return top_k_hits(query_ids[which], vec_ids[rows], scores, k)


def _calibrate(
    rows: DataFrame, graph: CentroidGraph, settings: IndexSettings
) -> tuple[int, float, float]:
    """A narrow beam and the ratio that reach the target on trial queries, and their recall."""
    trials = _sample(rows.drop("lists"), settings.trial_queries, settings.seed + 1)

    def brute_force(batches: Batches) -> Batches:
        for batch in batches:
            everything = [(np.arange(len(trials)), np.arange(len(batch)))]
            yield from _top_cosine_hits(
                trials, pa.table(batch), everything, settings.k
            ).to_batches()

    hits = rows.drop("lists").mapInArrow(
        brute_force, "query_id long, vec_id long, score double"
    )
    nearest = broadcast(rank_hits(hits, settings.k))
    truth = rows.join(nearest, "vec_id").select("query_id", "lists").toArrow()
    n_lists = len(graph.centroids)
    if not len(truth):
        return n_lists, math.inf, 1.0
    homes = truth["lists"].combine_chunks()
    neighbours = pc.list_parent_indices(homes).to_numpy()
    askers = np.searchsorted(trials["vec_id"].to_numpy(), truth["query_id"].to_numpy())[
        neighbours
    ]
    beam = _INDEXING_BEAM
    while True:
        lists, _, ratios = _find_nearest_lists(graph, trials["embedding"], beam)
        ratio_of_list = np.full((len(trials), n_lists), np.inf, np.float32)
        np.put_along_axis(ratio_of_list, lists, ratios, axis=1)
        # The smallest ratio at which each true neighbour is found.
        needed = np.full(len(truth), np.inf, np.float32)
        np.minimum.at(
            needed, neighbours, ratio_of_list[askers, homes.flatten().to_numpy()]
        )
        # Half of the misses that the target allows are left to the ratio.
        if (
            np.isfinite(needed).mean() >= (1 + settings.target_recall) / 2
            or beam >= n_lists
        ):
            max_ratio = np.quantile(
                needed, settings.target_recall, method="inverted_cdf"
            )
            return beam, float(max_ratio), float((needed <= max_ratio).mean())
        beam += beam // 2
