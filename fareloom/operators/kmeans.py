"""Deterministic k-means that starts from a given cluster assignment and only improves on it.

MLlib's k-means samples its initial centres per partition, which makes its clusters depend on how
the input is partitioned.
"""

import json
import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, expr, struct

from fareloom.errors import ConvergenceError

log = logging.getLogger(__name__)

# Round centres so that floating-point summation order cannot change a cluster assignment.
_CENTRE_DIGITS = 9


def nearest_centre(features: Sequence[str], centres: np.ndarray) -> Column:
    """Return the index of each row's nearest centre, breaking ties by lowest index."""
    return _nearest_centre_struct(features, centres)["number"]


def fit_centres(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    initial_labels: Column,
    tolerance: float = 0.005,
    max_iterations: int = 300,
) -> np.ndarray:
    """Run Lloyd's algorithm from at most ``k`` initial clusters, with one pass per iteration.

    Converges when the fraction of points closer to another cluster's mean than to their own is at
    most ``tolerance``. A missing or empty cluster is reinitialized at the point farthest from all
    centres, so ``k`` centres are returned unless there are fewer distinct points.
    """
    means, _ = _group_means(points, features, initial_labels, initial_labels)
    if not len(means):
        return means
    prev_centres = None
    for iteration in range(1, max_iterations + 1):
        centres = _add_farthest_points(points, features, means, k)
        labels = nearest_centre(features, centres)
        is_comparable = prev_centres is not None and len(prev_centres) == len(
            means
        ) == len(centres)
        prev_labels = (
            nearest_centre(features, prev_centres) if is_comparable else labels
        )
        means, reassigned_fraction = _group_means(points, features, labels, prev_labels)
        if is_comparable and reassigned_fraction <= tolerance:
            log.info("K-means converged after %d iterations", iteration)
            return prev_centres
        prev_centres = centres
    raise ConvergenceError(f"K-means did not converge in {max_iterations} iterations.")


def _nearest_centre_struct(features: Sequence[str], centres: np.ndarray) -> Column:
    """Return a struct with the nearest centre's squared ``distance`` and index (``number``).

    The centres are passed as a single array literal so all iterations reuse the generated code.
    """
    centres_sql = f"from_json('{json.dumps(centres.tolist())}', 'array<array<double>>')"
    distance_sql = " + ".join(
        f"pow(`{name}` - at[{axis}], 2)" for axis, name in enumerate(features)
    )
    lambda_sql = (
        f"(at, number) -> named_struct('distance', {distance_sql}, 'number', number)"
    )
    return expr(f"array_min(transform({centres_sql}, {lambda_sql}))")


def _group_means(
    points: DataFrame, features: Sequence[str], labels: Column, prev_labels: Column
) -> tuple[np.ndarray, float]:
    """Return the non-empty clusters' means in label order and the fraction of points reassigned."""
    labelled_df = points.select(
        *features, labels.alias("_now"), prev_labels.alias("_before")
    )
    stats_df = labelled_df.groupBy("_now").agg(
        count("*").alias("size"),
        count_if(col("_now") != col("_before")).alias("moved"),
        array(*map(avg, features)).alias("mean"),
    )
    clusters = sorted(stats_df.collect())
    means = np.array([row.mean for row in clusters]).reshape(-1, len(features))
    n_reassigned = sum(row.moved for row in clusters)
    n_points = sum(row.size for row in clusters)
    return means.round(_CENTRE_DIGITS), n_reassigned / max(n_points, 1)


def _add_farthest_points(
    points: DataFrame, features: Sequence[str], centres: np.ndarray, k: int
) -> np.ndarray:
    rounding_error = len(features) * 10.0 ** (-2 * _CENTRE_DIGITS)
    while len(centres) < k:
        nearest_distance = _nearest_centre_struct(features, centres)["distance"]
        distance, *point = points.agg(
            F.max(struct(nearest_distance, *features))
        ).first()[0]
        if distance <= rounding_error:
            break
        centres = np.vstack([centres, point])
    return centres
