"""Fare regression models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, log

from fareloom.functions.periods import QUARTER
from fareloom.operators.fixed_effects import fit_two_way_effects
from fareloom.operators.least_squares import compute_cross_products, fit_least_squares
from fareloom.plans.panel.fares import (
    PRODUCT_KEY,
    build_carrier_flags,
    aggregate_fare_products,
    read_fare_rows,
)
from fareloom.plans.panel.hubs import build_hub_table, with_hub_flags
from fareloom.scratch import materialize
from fareloom.sources.tables import literal_table


def estimate_hub_premium(fare_rows: DataFrame, hubs: DataFrame) -> DataFrame:
    """Fit a passenger-weighted regression of log fare on hub flags and controls for each year.

    A year's coefficients are null if its terms are linearly dependent.
    """
    terms = {
        "intercept": lit(1),
        "ln_miles": log("nonstop_miles"),
        "n_connections": col("n_connections"),
        "origin_is_hub": col("origin_is_hub"),
        "dest_is_hub": col("dest_is_hub"),
        "is_lcc": build_carrier_flags()["is_lcc"],
    }
    trips = with_hub_flags(fare_rows.filter(col("nonstop_miles") > 0), hubs)
    variables = terms | {"ln_fare": log("market_fare")}
    estimates = []
    for (year,), moments in compute_cross_products(
        trips, variables, ["year"], "passengers"
    ).items():
        coefficients = fit_least_squares(moments, "ln_fare", list(terms)) or [
            None
        ] * len(terms)
        for term, coefficient in zip(terms, coefficients, strict=True):
            estimates.append((year, term, coefficient, moments.n_rows))
    schema = "year smallint, term string, coefficient double, n_rows bigint"
    return literal_table(fare_rows.sparkSession, estimates, schema)


def fit_fare_fixed_effects(products: DataFrame) -> DataFrame:
    """Return each product's log fare and its fit from market and carrier-quarter fixed effects."""
    fares = materialize(
        products.select(*PRODUCT_KEY, log("wtd_median_fare").alias("ln_fare"))
    )
    return fit_two_way_effects(
        fares, "ln_fare", ["market_id"], [*QUARTER, "op_carrier"]
    )


def run_hub_premium_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fare premium for trips to and from a carrier's hubs, by year."""
    return estimate_hub_premium(read_fare_rows(spark, data_dir), build_hub_table(spark))


def run_fare_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit market and carrier-quarter fixed effects to log fares."""
    return fit_fare_fixed_effects(
        aggregate_fare_products(read_fare_rows(spark, data_dir), "wtd_median_fare")
    )
