"""Demand estimation. Price is instrumented because carriers raise fares where demand is strong."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log1p

from fareloom.functions.periods import SERIES_YEARS, YearSpan
from fareloom.operators.least_squares import (
    compute_cross_products,
    fit_two_stage_least_squares,
)
from fareloom.operators.mixed_logit import estimate_demand
from fareloom.plans.demand.instruments import with_rival_instruments
from fareloom.plans.demand.shares import with_shares
from fareloom.plans.markets.geography import read_city_population
from fareloom.plans.panel.analysis import with_capacity, with_fuel_cost
from fareloom.plans.panel.capacity import capacity_panel
from fareloom.plans.panel.fares import (
    MARKET_QUARTER,
    aggregate_fare_products,
    read_fare_rows,
)
from fareloom.plans.supporting.energy import fuel_quarterly
from fareloom.scratch import materialize
from fareloom.sources.tables import literal_table, read_table

log = logging.getLogger(__name__)

# An estimate counts as identified if it is more than this many standard errors from zero.
_CRITICAL_VALUE = 1.96

_PRODUCT_COUNT_COLUMNS = ("n_own_other", "n_rival", "n_rival_nonstop", "n_rival_lcc")
_ESTIMATES_SCHEMA = "term string, coefficient double, std_error double, n_rows bigint"


def _build_utility_terms() -> dict[str, Column]:
    """Build utility regressors: price in hundreds of dollars, distance in thousands of miles."""
    return {
        "intercept": lit(1),
        "price": col("wtd_median_fare") / 100,
        "n_connections": col("n_connections"),
        "distance": col("mkt_distance") / 1000,
        "is_lcc": col("is_lcc"),
    }


def _fit_linear_demand(
    shares: DataFrame,
    terms: dict[str, Column],
    endogenous: Sequence[str],
    excluded_instruments: Sequence[str],
) -> DataFrame:
    """Fit ``mean_utility`` by two-stage least squares; estimates that are not unique are null."""
    required_columns = ["mean_utility", *excluded_instruments]
    variables = terms | {name: col(name) for name in required_columns}
    moments = compute_cross_products(shares.dropna(subset=required_columns), variables)[
        ()
    ]
    instruments = [
        *(name for name in terms if name not in endogenous),
        *excluded_instruments,
    ]
    term_stats = [(term, None, None) for term in terms]
    if fit := fit_two_stage_least_squares(
        moments, "mean_utility", list(terms), instruments
    ):
        term_stats = zip(terms, fit.coefficients, fit.std_errors, strict=True)
    estimates = [(*stats, moments.n_rows) for stats in term_stats]
    return literal_table(shares.sparkSession, estimates, _ESTIMATES_SCHEMA)


def fit_logit_demand(shares: DataFrame) -> DataFrame:
    """Fit logit demand, with fuel price times distance as the instrument for price."""
    return _fit_linear_demand(
        shares, _build_utility_terms(), ["price"], ["fuel_cost_iv"]
    )


def fit_nested_logit_demand(shares: DataFrame) -> DataFrame:
    """Fit nested logit demand, with all flights in one nest separate from the outside option.

    The coefficient of ``ln_within_share`` is 0 for plain logit and approaches 1 as substitution
    stays within the nest (Berry, 1994). ``shares`` must include the rival columns, because the
    counts of other products instrument that term.
    """
    terms = _build_utility_terms() | {"ln_within_share": F.log("within_share")}
    excluded_instruments = ["fuel_cost_iv", *_PRODUCT_COUNT_COLUMNS]
    return _fit_linear_demand(
        shares, terms, ["price", "ln_within_share"], excluded_instruments
    )


def fit_random_coefficients_demand(shares: DataFrame) -> DataFrame:
    """Fit demand with a normally distributed price coefficient (standard deviation ``price_sd``).

    ``shares`` must include the fuel cost, capacity and rival columns. Utility includes nonstop
    frequency in addition to the logit terms. Fuel cost instruments price, and the counts and
    characteristics of other products identify substitution patterns. Estimates are null if they
    are not unique. ``identified`` flags coefficients that differ significantly from zero, and
    ``converged`` indicates whether the optimization over ``price_sd`` reached a minimum.
    """
    terms = _build_utility_terms() | {
        "ln_frequency": log1p(coalesce("weekly_freq", lit(0)))
    }
    excluded_instruments = {
        "fuel_cost": col("fuel_cost_iv") / 1000,
        "rival_distance": col("rival_miles") / 1000,
        "rival_nearness": coalesce(100 / (100 + col("nearest_rival_gap")), lit(0)),
        **{name: col(name) for name in _PRODUCT_COUNT_COLUMNS},
    }
    variables = [
        value.cast("double").alias(name)
        for name, value in (terms | excluded_instruments).items()
    ]
    products = materialize(
        shares.filter(col("outside_share") > 0).select(
            *MARKET_QUARTER, "share", *variables
        )
    )
    instruments = [name for name in terms | excluded_instruments if name != "price"]
    term_names = [*terms, "price_sd"]
    if fit := estimate_demand(products, MARKET_QUARTER, list(terms), instruments):
        term_stats = list(
            zip(term_names, fit.coefficients, fit.std_errors, strict=True)
        )
        significant_terms = {
            name
            for name, coef, se in term_stats
            if se and abs(coef) > _CRITICAL_VALUE * se
        }
        if weak_terms := sorted({"price", "price_sd"} - significant_terms):
            log.warning(
                "The instruments identify %s only weakly", " and ".join(weak_terms)
            )
        model_stats = fit.n_rows, fit.objective, fit.converged
        estimates = [
            (*stats, *model_stats, stats[0] in significant_terms)
            for stats in term_stats
        ]
    else:
        log.warning("The instruments do not identify the demand model")
        estimates = [
            (name, None, None, None, None, False, False) for name in term_names
        ]
    schema = (
        f"{_ESTIMATES_SCHEMA}, objective double, converged boolean, identified boolean"
    )
    return literal_table(shares.sparkSession, estimates, schema)


def _read_shares(
    spark: SparkSession, data_dir: str, years: YearSpan, *statistics: str
) -> DataFrame:
    fare_rows = read_fare_rows(spark, data_dir)
    products = aggregate_fare_products(
        fare_rows, "wtd_median_fare", "mkt_distance", *statistics
    )
    fuel_prices = fuel_quarterly(read_table(spark, data_dir, "support_files"))
    return with_shares(
        with_fuel_cost(products, fuel_prices),
        read_city_population(spark, data_dir, years),
    )


def run_logit_demand_iv(
    spark: SparkSession, data_dir: str, years: YearSpan = SERIES_YEARS
) -> DataFrame:
    """Estimate logit demand on the panel."""
    return fit_logit_demand(_read_shares(spark, data_dir, years))


def run_nested_logit_demand(
    spark: SparkSession, data_dir: str, years: YearSpan = SERIES_YEARS
) -> DataFrame:
    """Estimate demand with all flights of a market in one nest."""
    shares = _read_shares(spark, data_dir, years, "mkt_miles")
    return fit_nested_logit_demand(with_rival_instruments(shares))


def run_random_coefficients_demand(
    spark: SparkSession, data_dir: str, years: YearSpan = SERIES_YEARS
) -> DataFrame:
    """Estimate the random-coefficients demand model, with cost and rival instruments."""
    shares = with_rival_instruments(_read_shares(spark, data_dir, years, "mkt_miles"))
    capacity = capacity_panel(read_table(spark, data_dir, "traffic_segments"))
    return fit_random_coefficients_demand(with_capacity(shares, capacity))
