"""Executor-side NumPy routines for logit share inversion, vectorized over a batch's markets."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd


class Inversion(NamedTuple):
    """Each product's mean utility, with its market's iteration count and convergence flag."""

    delta: np.ndarray
    iterations: np.ndarray
    converged: np.ndarray


def rebatch_by_market(
    batches: Iterable[pd.DataFrame], keys: Sequence[str]
) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Yield batches of whole markets with their start offsets. Input must be sorted by ``keys``."""
    pending = None
    for batch in batches:
        pdf = (
            batch if pending is None else pd.concat([pending, batch], ignore_index=True)
        )
        market_offsets = np.flatnonzero(~pdf.duplicated(list(keys)))
        if len(market_offsets) > 1:
            yield pdf.iloc[: market_offsets[-1]], market_offsets[:-1]
        if len(market_offsets):
            pending = pdf.iloc[market_offsets[-1] :]
    if pending is not None:
        yield pending, np.zeros(1, dtype=int)


def invert_shares(
    shares: np.ndarray,
    type_utilities: np.ndarray,
    market_offsets: np.ndarray,
    tolerance: float = 1e-13,
    max_iterations: int = 200,
) -> Inversion:
    """Solve for the mean utilities that reproduce ``shares`` with equally weighted consumer types.

    ``type_utilities`` holds the type-specific utility of each product. Given the log of each type's
    logit denominator, the mean utilities have a closed form, so those few values per market are the
    only unknowns. They minimize a convex function, and damped Newton steps (Sun and Tran-Dinh,
    2019) converge from any starting point, even when the outside option's share is near zero.
    """
    n_types = type_utilities.shape[1]
    market_sizes = np.diff(market_offsets, append=len(shares))
    inside_share = np.add.reduceat(shares, market_offsets)
    log_denoms = np.repeat(
        -np.log(np.maximum(1 - inside_share, tolerance))[:, None], n_types, axis=1
    )
    delta = np.empty(len(shares))
    iterations = np.zeros(len(market_offsets), dtype=np.int32)
    active = np.ones(len(market_offsets), dtype=bool)
    for iteration in range(max_iterations + 1):
        row_mask = np.repeat(active, market_sizes)
        active_offsets = np.cumsum(market_sizes[active]) - market_sizes[active]
        logits = type_utilities[row_mask] - np.repeat(
            log_denoms[active], market_sizes[active], axis=0
        )
        max_logit = logits.max(axis=1, keepdims=True)
        type_probs = np.exp(logits - max_logit)
        normalizer = type_probs.sum(axis=1, keepdims=True)
        type_probs /= normalizer
        delta[row_mask] = (
            np.log(shares[row_mask] * n_types) - (max_logit + np.log(normalizer))[:, 0]
        )
        choice_probs = type_probs * (n_types * shares[row_mask, None])
        prob_sums = np.exp(-log_denoms[active]) + np.add.reduceat(
            choice_probs, active_offsets
        )

        unconverged = ~(np.abs(prob_sums - 1).max(axis=1) <= tolerance)
        iterations[active] = iteration
        active[np.flatnonzero(active)] = unconverged
        if not active.any():
            break
        cross_terms = np.add.reduceat(
            choice_probs[:, :, None] * type_probs[:, None, :], active_offsets
        )[unconverged]
        hessian = (
            np.eye(n_types) * (prob_sums[unconverged, :, None] + tolerance)
            - cross_terms
        )
        step = np.linalg.solve(hessian, prob_sums[unconverged, :, None] - 1)[:, :, 0]
        step_bound = 2 * np.abs(step).max(axis=1, keepdims=True)
        log_denoms[active] += step * np.log1p(step_bound) / step_bound
    return Inversion(
        delta, np.repeat(iterations, market_sizes), np.repeat(~active, market_sizes)
    )
