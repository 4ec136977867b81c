"""Least squares with two-way fixed effects of arbitrary cardinality.

The first set of effects is absorbed exactly by demeaning. The remaining linear system in the
second set is solved by conjugate gradients. Its vectors are DataFrames and its matrix is never
formed, so only a few aggregates per iteration are collected to the driver.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from fareloom.errors import ConvergenceError
from fareloom.functions.numeric import weighted_mean
from fareloom.scratch import IterationState, materialize
from fareloom.sizing import broadcast_if_small

log = logging.getLogger(__name__)


def fit_two_way_effects(
    df: DataFrame,
    outcome: str,
    first_keys: Sequence[str],
    second_keys: Sequence[str],
    tolerance: float = 1e-9,
    max_iterations: int = 1000,
) -> DataFrame:
    """Fit two-way fixed effects by least squares and add each row's prediction as ``fitted``.

    The mean residual is exactly 0 in each ``first_keys`` group and within ``tolerance`` in each
    ``second_keys`` group. ``first_keys`` should have the higher cardinality. Keys must not be null.
    ``df`` is read twice, so it should already be materialized.
    """
    first_keys = list(first_keys)
    second_keys = list(second_keys)
    cell_means = materialize(
        df.groupBy(*first_keys, *second_keys).agg(
            count("*").alias("n"), avg(outcome).alias("value")
        )
    )
    # Shuffle and sort once. Lost cached partitions are recomputed from the materialized means.
    sorted_means = (
        cell_means.repartition(*first_keys).sortWithinPartitions(*first_keys).persist()
    )
    try:
        second_effects = _solve_second_effects(
            sorted_means, first_keys, second_keys, tolerance, max_iterations
        )
    finally:
        sorted_means.unpersist()
    first_effects = (
        cell_means.join(second_effects, second_keys)
        .withColumn("value", col("value") - col("effect"))
        .groupBy(first_keys)
        .agg(weighted_mean("value", "n").alias("first_effect"))
    )
    fitted = (col("first_effect") + col("effect")).alias("fitted")
    return (
        df.join(second_effects, second_keys)
        .join(first_effects, first_keys)
        .select(*df.columns, fitted)
    )


def _demeaned_sums(
    df: DataFrame,
    first_keys: list[str],
    second_keys: list[str],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Demean ``value`` by ``first_keys``, then aggregate by ``second_keys``.

    Returns each group's observation count as ``size`` and its weighted demeaned sum as ``net``.
    A window partition has at most one row per ``second_keys`` group, regardless of source size.
    """
    n = col("n")
    value = col("value")
    window = Window.partitionBy(first_keys)
    mean = F.sum(n * value).over(window) / F.sum(n).over(window)
    return (
        df.withColumn("net", n * (value - mean))
        .groupBy(*second_keys, *passthrough_cols)
        .agg(F.sum(n).alias("size"), F.sum("net").alias("net"))
    )


def _solve_second_effects(
    cell_means: DataFrame,
    first_keys: list[str],
    second_keys: list[str],
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    """Run conjugate gradients preconditioned by group size, materializing state each iteration."""
    residual, direction, net, size = map(col, ("residual", "direction", "net", "size"))
    vector_cols = ["effect", "residual", "direction"]
    state = IterationState()
    state_df, counts = state.advance(
        _demeaned_sums(cell_means, first_keys, second_keys), n_groups=count("*")
    )
    state_df = state_df.select(*second_keys, lit(0.0), net, net / size).toDF(
        *second_keys, *vector_cols
    )
    for iteration in range(max_iterations + 1):
        joined_df = cell_means.join(
            broadcast_if_small(state_df, counts["n_groups"]), second_keys
        )
        state_df, metrics = state.advance(
            _demeaned_sums(
                joined_df.withColumn("value", direction),
                first_keys,
                second_keys,
                vector_cols,
            ),
            worst=F.max(F.abs(residual / size)),
            norm=F.sum(residual * residual / size),
            curvature=F.sum(direction * net),
            overlap=F.sum(residual * net / size),
            net_norm=F.sum(net * net / size),
        )
        if (metrics["worst"] or 0) <= tolerance:
            log.info("Fixed effects converged after %d iterations", iteration)
            return state_df.select(*second_keys, "effect")
        step = metrics["norm"] / metrics["curvature"]
        # Derive the next residual norm from these aggregates to avoid a second pass.
        next_norm = (
            metrics["norm"]
            - 2 * step * metrics["overlap"]
            + step**2 * metrics["net_norm"]
        )
        next_residual = residual - step * net
        state_df = state_df.select(
            *second_keys,
            col("effect") + step * direction,
            next_residual,
            next_residual / size + max(next_norm, 0) / metrics["norm"] * direction,
        ).toDF(*second_keys, *vector_cols)
    raise ConvergenceError(
        f"Fixed effects did not converge in {max_iterations} iterations."
    )
