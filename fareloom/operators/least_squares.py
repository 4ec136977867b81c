"""Linear models fitted from cross-product matrices.

A single aggregation reduces any number of rows to a small matrix of sums per group. Only that
matrix, whose size depends on the number of terms alone, is collected and passed to NumPy.
"""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, lit

# Terms are treated as collinear if their scaled cross-product matrix has an eigenvalue below this.
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Moments:
    """Pairwise cross products of the named variables, summed over ``n_rows`` rows."""

    names: tuple[str, ...]
    sums: np.ndarray
    n_rows: int

    def block(self, row_names: Sequence[str], col_names: Sequence[str]) -> np.ndarray:
        """Return the cross-product submatrix for the given row and column variables."""
        indices = [
            [self.names.index(name) for name in names]
            for names in (row_names, col_names)
        ]
        return self.sums[np.ix_(*indices)]


@dataclass(frozen=True)
class RegressionResult:
    """Coefficient estimates in term order, with their classical standard errors."""

    coefficients: list[float]
    std_errors: list[float]


def compute_cross_products(
    df: DataFrame,
    variables: Mapping[str, Column],
    keys: Sequence[str] = (),
    weight_col: str | None = None,
) -> dict[tuple, Moments]:
    """Compute moments of non-null ``variables`` grouped by low-cardinality ``keys``, e.g. year."""
    names = tuple(variables)
    upper_indices = np.triu_indices(len(names))
    values_df = df.select(
        *keys,
        (col(weight_col) if weight_col else lit(1)).alias("w"),
        *(
            value.cast("double").alias(f"v{i}")
            for i, value in enumerate(variables.values())
        ),
    )
    pairs = itertools.combinations_with_replacement(range(len(names)), 2)
    products = [expr(f"coalesce(sum(w * v{i} * v{j}), 0)") for i, j in pairs]
    moments = {}
    for *key, n_rows, sums in (
        values_df.groupBy(*keys).agg(count("*"), array(*products)).collect()
    ):
        matrix = np.zeros((len(names), len(names)))
        matrix[upper_indices] = matrix.T[upper_indices] = sums
        moments[tuple(key)] = Moments(names, matrix, n_rows)
    return moments


def invert_cross_products(matrix: np.ndarray) -> np.ndarray | None:
    """Invert a cross-product matrix, or return None if its variables are linearly dependent."""
    diagonal = np.diag(matrix)
    if not (np.isfinite(matrix).all() and (diagonal > 0).all()):
        return None
    scale = np.sqrt(np.outer(diagonal, diagonal))
    if np.linalg.eigvalsh(matrix / scale)[0] < _RANK_TOLERANCE:
        return None
    return np.linalg.inv(matrix / scale) / scale


def fit_least_squares(
    moments: Moments, outcome: str, terms: Sequence[str]
) -> list[float] | None:
    """Return the least-squares coefficients of ``terms``, or None if they are not identified."""
    inverse = invert_cross_products(moments.block(terms, terms))
    return (
        None
        if inverse is None
        else (inverse @ moments.block(terms, [outcome]))[:, 0].tolist()
    )


def fit_two_stage_least_squares(
    moments: Moments, outcome: str, terms: Sequence[str], instruments: Sequence[str]
) -> RegressionResult | None:
    """Return the 2SLS fit, or None if it is not identified or has no residual degrees of freedom.

    ``instruments`` must include the exogenous terms.
    """
    residual_dof = moments.n_rows - len(terms)
    weight_matrix = invert_cross_products(moments.block(instruments, instruments))
    if weight_matrix is None or residual_dof <= 0:
        return None
    first_stage = moments.block(terms, instruments) @ weight_matrix
    inverse = invert_cross_products(first_stage @ moments.block(instruments, terms))
    if inverse is None:
        return None
    coefficients = (inverse @ first_stage @ moments.block(instruments, [outcome]))[:, 0]
    residual_coefs = np.append(-coefficients, 1)
    rss = (
        residual_coefs
        @ moments.block([*terms, outcome], [*terms, outcome])
        @ residual_coefs
    )
    variances = max(rss, 0) / residual_dof * np.diag(inverse)
    return RegressionResult(coefficients.tolist(), np.sqrt(variances).tolist())
