"""Shortest paths and connected components of edge tables with columns ``src`` and ``dst``.

``graph_keys`` identify separate graphs in one table, such as one network per year; all of them
are processed in the same Spark jobs. State is materialized between iterations, so losing an
executor costs at most one iteration.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from fareloom.scratch import IterationState, materialize, materialize_with_count

log = logging.getLogger(__name__)

# Salt buckets used to mitigate join skew on hub nodes. Edges are replicated once per salt.
_HUB_SALTS = 8


def shortest_path_lengths(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Return the minimum number of ``hops`` from each ``src`` to every other reachable ``dst``.

    Runs a breadth-first search from all nodes at once. Only the frontier is expanded, and
    candidates are checked only against the visited pairs of sources that are still active. The
    search has no depth limit and ends when it finds no new pairs.
    """
    source_keys = [*graph_keys, "src"]
    pair_keys = [*graph_keys, "src", "dst"]

    def get_distinct_pairs(paths: DataFrame, hops: int) -> DataFrame:
        endpoints = paths.filter(col("src") != col("dst")).select(pair_keys)
        return endpoints.distinct().withColumn("hops", lit(hops))

    frontier, n_new = materialize_with_count(get_distinct_pairs(edges, 1))
    salts = explode(sequence(lit(0), lit(_HUB_SALTS - 1)))
    salted_edges = frontier.select(
        *graph_keys, col("src").alias("via"), "dst", salts.alias("salt")
    )
    visited, hops = frontier, 1
    while n_new:
        hops += 1
        salted_frontier = frontier.withColumn("salt", pmod(F.hash("src"), _HUB_SALTS))
        candidates = salted_frontier.withColumnRenamed("dst", "via").join(
            salted_edges, [*graph_keys, "via", "salt"]
        )
        active_visited = visited.join(
            frontier.select(source_keys).distinct(), source_keys, "left_semi"
        )
        frontier, n_new = materialize_with_count(
            get_distinct_pairs(candidates, hops).join(
                active_visited, pair_keys, "left_anti"
            )
        )
        visited = visited.unionByName(frontier)
    log.info("The longest shortest path has %d hops", hops - 1)
    return visited


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, identified by its smallest node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which need about
    log(n) iterations even on a chain. Both use only a minimum per node, never an adjacency list.
    Edges are oriented from the larger endpoint, ``node``, to the smaller endpoint, ``other``.
    """
    oriented_edges = edges.select(greatest("src", "dst"), least("src", "dst")).toDF(
        "node", "other"
    )
    oriented_edges = materialize(oriented_edges.distinct())
    nodes = oriented_edges.select(
        explode(array("node", "other")).alias("node")
    ).distinct()
    oriented_edges = oriented_edges.filter(col("node") != col("other"))
    state, iterations = IterationState(), 0
    while not _is_star_forest(oriented_edges):
        oriented_edges, _ = state.advance(_small_star(_large_star(oriented_edges)))
        iterations += 1
    log.info("Connected components found after %d iterations", iterations)
    return nodes.join(oriented_edges, "node", "left").select(
        "node", coalesce("other", "node").alias("component")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    symmetric_edges = edges.union(edges.select("other", "node"))
    node_stats = symmetric_edges.groupBy("node").agg(
        count("*").alias("degree"), F.min("other").alias("smallest")
    )
    return node_stats.filter(
        (col("smallest") < col("node")) & (col("degree") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    parents = edges.groupBy(col("node").alias("other")).agg(
        F.min("other").alias("parent")
    )
    return edges.join(parents, "other", "left").select(
        "node", coalesce("parent", "other").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    parents = edges.groupBy("node").agg(F.min("other").alias("parent"))
    child = when(col("other") == col("parent"), col("node")).otherwise(col("other"))
    return (
        edges.join(parents, "node")
        .select(child, "parent")
        .toDF("node", "other")
        .distinct()
    )
