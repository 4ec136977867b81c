"""Weighted PageRank by power iteration, computed for all graphs in an edge table at once.

A dangling node (no outgoing edges) distributes its score uniformly over all nodes. This is
equivalent to dropping its score and normalizing at the end (Del Corso, Gulli and Romani, 2005), so
an iteration is one join and one sum: each node's *mass* (unnormalized score) becomes 1 plus its
incoming contributions.

Plain power iteration needs over a hundred such shuffles. To converge faster, each batch of
iterations restarts from the best linear combination of the previous batch's iterates (reduced rank
extrapolation; Sidi, 2008), which takes only a few aggregates to compute.
"""

import logging
from collections.abc import Sequence
from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, isnull, lit

from fareloom.errors import ConvergenceError
from fareloom.scratch import IterationState, materialize

log = logging.getLogger(__name__)

# Number of iterations that run as a single query between checkpoints.
_STEPS_PER_BATCH = 8

_MASS_COLUMNS = [f"mass_{step}" for step in range(_STEPS_PER_BATCH + 1)]


def pagerank(
    edges: DataFrame,
    graph_keys: Sequence[str],
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_steps: int = 400,
) -> DataFrame:
    """Compute each ``node``'s ``score`` from edges with ``src``, ``dst`` and a positive ``weight``.

    ``graph_keys`` identify separate graphs, and scores sum to 1 within each graph. Iteration stops
    when the maximum relative change in a step is at most ``tolerance``.
    """
    keys = list(graph_keys)
    node_keys = [*graph_keys, "node"]
    edges = materialize(edges.withColumnRenamed("src", "node"))
    out_weights = edges.groupBy(node_keys).agg(F.sum("weight").alias("outgoing"))
    share = (damping * col("weight") / col("outgoing")).alias("share")
    nodes = edges.select(*keys, explode(array("node", "dst")).alias("node")).distinct()
    # Self-loops with a null share carry each node's previous masses into the next iteration.
    links = materialize(
        edges.join(out_weights, node_keys)
        .select(*node_keys, "dst", share)
        .unionByName(nodes.withColumn("dst", col("node")), allowMissingColumns=True)
    )

    state = IterationState()
    final_mass = col(_MASS_COLUMNS[-1])
    masses = links.filter(isnull("share"))
    initial_mass = lit(1 / (1 - damping))
    for n_steps in range(_STEPS_PER_BATCH, max_steps + 1, _STEPS_PER_BATCH):
        iterates = _run_power_iterations(
            links, masses.select(*node_keys, initial_mass.alias(_MASS_COLUMNS[0])), keys
        )
        masses, metrics = state.advance(iterates, **_build_convergence_metrics())
        if (metrics["change"] or 0) <= tolerance:
            log.info("PageRank converged after %d steps", n_steps)
            totals = masses.groupBy(keys).agg(F.sum(final_mass).alias("total"))
            return masses.join(totals, keys).select(
                *node_keys, (final_mass / col("total")).alias("score")
            )
        initial_mass = _extrapolate_masses(metrics["products"])
    raise ConvergenceError(f"PageRank did not converge in {max_steps} steps.")


def _run_power_iterations(
    links: DataFrame, masses: DataFrame, keys: list[str]
) -> DataFrame:
    for step, (prev_col, next_col) in enumerate(pairwise(_MASS_COLUMNS), start=1):
        history_exprs = [
            f"max(if(share is null, {name}, null)) as {name}"
            for name in _MASS_COLUMNS[:step]
        ]
        update_expr = f"1 + coalesce(sum(share * {prev_col}), 0) as {next_col}"
        contributions = links.join(masses, [*keys, "node"]).groupBy(
            *keys, col("dst").alias("node")
        )
        masses = contributions.agg(*map(expr, [*history_exprs, update_expr]))
    return masses


def _build_convergence_metrics() -> dict[str, Column]:
    """Build aggregates for the last step's max relative change and the deltas' inner products."""
    deltas = [
        f"({next_col} - {prev_col})" for prev_col, next_col in pairwise(_MASS_COLUMNS)
    ]
    scale = f"greatest({_MASS_COLUMNS[-1]}, 1)"
    pairs = combinations_with_replacement(deltas, 2)
    inner_products = ", ".join(
        f"sum({left} * {right} / {scale})" for left, right in pairs
    )
    return {
        "change": expr(f"max(abs{deltas[-1]} / {scale})"),
        "products": expr(f"array({inner_products})"),
    }


def _extrapolate_masses(inner_products: list[float]) -> Column:
    """Return the weighted mean of the iterates, with weights that minimize the residual norm."""
    gram = np.zeros((_STEPS_PER_BATCH,) * 2)
    upper_indices = np.triu_indices(_STEPS_PER_BATCH)
    gram[upper_indices] = gram.T[upper_indices] = inner_products
    *earlier, latest = np.eye(_STEPS_PER_BATCH)
    directions = earlier - latest
    coefficients, *_ = np.linalg.lstsq(
        directions @ gram @ directions.T, -directions @ gram @ latest, rcond=1e-13
    )
    weights = (latest + coefficients @ directions).tolist()
    return sum(
        weight * col(name)
        for weight, name in zip(weights, _MASS_COLUMNS[1:], strict=True)
    )
