"""Mixed logit demand with a random price coefficient (Berry, Levinsohn and Pakes, 1995).

Markets are independent, so Spark distributes them across tasks and each task solves many at once.
A market has one row per product, so its size does not grow with the number of tickets.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, bool_and, col, size, when
from pyspark.sql.types import StructType

from fareloom.errors import ConvergenceError
from fareloom.operators import choice_math
from fareloom.operators.choice_math import invert_shares, rebatch_by_market
from fareloom.operators.least_squares import (
    compute_cross_products,
    invert_cross_products,
)

log = logging.getLogger(__name__)

# Pickle the executor-side code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(choice_math)

# Each pass over the products evaluates this many sigma values and narrows the search tenfold.
_CANDIDATES_PER_PASS = 21


def solve_mean_utilities(
    products: DataFrame,
    market: Sequence[str],
    price_coefs: Sequence[float],
    max_iterations: int = 200,
) -> DataFrame:
    """Add the ``delta`` that reproduces each ``share``, with ``iterations`` and ``converged``.

    Each price coefficient defines an equally weighted consumer type, whose utility for a product is
    ``delta + coefficient * price``. The shares of a market must sum to less than 1.
    """

    def solve_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf, offsets in rebatch_by_market(batches, market):
            type_utilities = np.outer(pdf["price"], price_coefs)
            shares = pdf["share"].to_numpy()
            result = invert_shares(
                shares, type_utilities, offsets, max_iterations=max_iterations
            )
            yield pdf.assign(**result._asdict())

    result_schema = StructType.fromDDL(
        "delta double, iterations int, converged boolean"
    )
    schema = StructType(products.schema.fields + result_schema.fields)
    return _repartition_by_market(products, market).mapInPandas(solve_partition, schema)


@dataclass(frozen=True)
class DemandFit:
    """Linear-term estimates followed by sigma, the standard deviation of the price coefficient.

    A sigma of 0 lies on the boundary of the parameter space and has no standard error.
    ``converged`` indicates that the search bracketed a minimum within its tolerance.
    """

    coefficients: list[float]
    std_errors: list[float | None]
    objective: float
    n_rows: int
    converged: bool


def discretize_standard_normal(n_types: int) -> np.ndarray:
    """Approximate a standard normal with equally weighted points, scaled to unit variance."""
    points = np.array(
        [NormalDist().inv_cdf((i + 0.5) / n_types) for i in range(n_types)]
    )
    return points / points.std()


def estimate_demand(
    products: DataFrame,
    market: Sequence[str],
    terms: Sequence[str],
    instruments: Sequence[str],
    first_range: float = 2.0,
    tolerance: float = 0.005,
    max_passes: int = 8,
    n_types: int = 7,
) -> DemandFit | None:
    """Estimate mean coefficients for ``terms`` and the ``price`` coefficient's sigma by GMM.

    For a given sigma (standard deviation), share inversion gives the mean utilities and two-stage
    least squares gives the linear coefficients. Only sigma needs a grid search, initially from 0 to
    ``first_range``. The grid is widened while its best point is the upper bound, and otherwise
    refined until its step size is within ``tolerance``. Standard errors are clustered by market.
    A product with a null term or instrument is included in share inversion but excluded from the
    moments. Returns None if the model is not identified.

    ``products`` is read once per grid, so it should already be materialized.
    """
    terms, instruments = list(terms), list(instruments)
    variables = {name: col(name) for name in terms + instruments}
    moments = compute_cross_products(
        products.dropna(subset=list(variables)), variables
    )[()]
    weight_matrix = invert_cross_products(moments.block(instruments, instruments))
    if weight_matrix is None or len(instruments) <= len(terms):
        return None
    term_moments = moments.block(instruments, terms)
    if (projection := _compute_influence_matrix(term_moments, weight_matrix)) is None:
        return None

    aggregator = _MomentAggregator(
        products, market, terms, instruments, discretize_standard_normal(n_types)
    )
    low, high, converged = 0.0, first_range, False
    for pass_idx in range(max_passes):
        grid = np.linspace(low, high, _CANDIDATES_PER_PASS)
        try:
            sigmas, delta_moments = grid, aggregator.instrumented_utilities(grid)
        except ConvergenceError:
            if not pass_idx:
                raise
            break
        residual_moments = delta_moments - term_moments @ projection @ delta_moments
        objectives = np.einsum(
            "ik,ij,jk->k", residual_moments, weight_matrix, residual_moments
        )
        best_idx = int(objectives.argmin())
        is_bracketed = best_idx < len(sigmas) - 1
        if converged := bool(is_bracketed and sigmas[1] - sigmas[0] <= tolerance):
            break
        low = sigmas[max(best_idx - 1, 0)]
        high = sigmas[best_idx + 1] if is_bracketed else 3 * high

    sigma = float(sigmas[best_idx])
    linear_coefs = projection @ delta_moments[:, best_idx]
    if not converged:
        log.warning("The search for the spread of price tastes gave up at %s", sigma)
    influence = None
    if sigma > 0:
        gradient = np.gradient(delta_moments, sigmas, axis=1)[:, best_idx]
        influence = _compute_influence_matrix(
            np.column_stack([term_moments, -gradient]), weight_matrix
        )
    influence = projection if influence is None else influence
    variances = np.diag(
        influence @ aggregator.moment_scatter(sigma, linear_coefs) @ influence.T
    )
    std_errors = [*np.sqrt(np.abs(variances)).tolist(), None][: len(terms) + 1]
    estimates = [*linear_coefs.tolist(), sigma]
    return DemandFit(
        estimates, std_errors, float(objectives[best_idx]), moments.n_rows, converged
    )


def _compute_influence_matrix(
    jacobian: np.ndarray, weight_matrix: np.ndarray
) -> np.ndarray | None:
    """Return the matrix that maps moments to estimates, or None if they are not identified."""
    inverse = invert_cross_products(jacobian.T @ weight_matrix @ jacobian)
    return None if inverse is None else inverse @ jacobian.T @ weight_matrix


class _MomentAggregator:
    """Aggregates GMM moments across markets, with one pass over the products per call."""

    def __init__(
        self,
        products: DataFrame,
        market: Sequence[str],
        terms: list[str],
        instruments: list[str],
        types: np.ndarray,
    ) -> None:
        variables = list(dict.fromkeys(terms + instruments))
        is_complete = size(array_compact(array(variables))) == len(variables)
        masked_cols = {
            f"x_{name}": when(is_complete, col(name)).otherwise(0) for name in variables
        }
        self._products = products.withColumns(masked_cols).select(
            *market, "share", "price", *masked_cols
        )
        self._market = market
        self._terms = [f"x_{name}" for name in terms]
        self._instruments = [f"x_{name}" for name in instruments]
        self._types = types

    def instrumented_utilities(self, sigmas: np.ndarray) -> np.ndarray:
        """Return the sum of instrument times mean utility for each instrument and sigma."""
        instruments = self._instruments
        return self._sum(
            sigmas, lambda pdf, _, deltas: pdf[instruments].to_numpy().T @ deltas
        )

    def moment_scatter(self, sigma: float, linear_coefs: np.ndarray) -> np.ndarray:
        """Return the sum of the outer products of the per-market moment vectors."""
        terms = self._terms
        instruments = self._instruments

        def compute_scatter(
            pdf: pd.DataFrame, offsets: np.ndarray, deltas: np.ndarray
        ) -> np.ndarray:
            residuals = deltas - pdf[terms].to_numpy() @ linear_coefs[:, None]
            market_moments = np.add.reduceat(
                pdf[instruments].to_numpy() * residuals, offsets
            )
            return market_moments.T @ market_moments

        return self._sum([sigma], compute_scatter)

    def _sum(
        self, sigmas: Sequence[float], batch_fn: Callable[..., np.ndarray]
    ) -> np.ndarray:
        market, types = self._market, self._types

        def compute_partial_sums(
            batches: Iterable[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            for pdf, offsets in rebatch_by_market(batches, market):
                shares, type_utilities = pdf["share"].to_numpy(), np.outer(
                    pdf["price"], types
                )
                results = [
                    invert_shares(shares, sigma * type_utilities, offsets)
                    for sigma in sigmas
                ]
                values = batch_fn(
                    pdf, offsets, np.column_stack([result.delta for result in results])
                )
                yield pd.DataFrame(
                    {
                        "place": np.arange(values.size),
                        "value": values.ravel(),
                        "converged": all(result.converged.all() for result in results),
                    }
                )

        schema = "place int, value double, converged boolean"
        partial_sums = _repartition_by_market(self._products, market).mapInPandas(
            compute_partial_sums, schema
        )
        totals = (
            partial_sums.groupBy("place")
            .agg(F.sum("value"), bool_and("converged"))
            .collect()
        )
        _, values, converged = zip(*sorted(totals), strict=True)
        if not all(converged):
            raise ConvergenceError(
                f"Shares cannot be inverted for spreads up to {max(sigmas)}."
            )
        return np.reshape(values, (len(self._instruments), -1))


def _repartition_by_market(products: DataFrame, market: Sequence[str]) -> DataFrame:
    """Repartition and sort by market. An explicit partition count prevents AQE coalescing."""
    n_partitions = int(products.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return products.repartition(n_partitions, *market).sortWithinPartitions(*market)
