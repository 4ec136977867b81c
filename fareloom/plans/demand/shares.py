"""Quantities and market shares used as inputs to demand models."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)

from fareloom.carriers import FOCUS_CARRIERS, SAMPLE_EXPANSION
from fareloom.functions.numeric import weighted_mean
from fareloom.functions.periods import QUARTER, SERIES_YEARS, YearSpan
from fareloom.operators.mixed_logit import solve_mean_utilities
from fareloom.plans.loads.tickets import DOMESTIC_COUNTRIES
from fareloom.plans.markets.geography import read_city_population, with_market_size
from fareloom.plans.panel.fares import (
    MARKET_QUARTER,
    PRODUCT_KEY,
    aggregate_fare_products,
    read_fare_rows,
)
from fareloom.scratch import materialize_with_metrics
from fareloom.sources.tables import read_table

log = logging.getLogger(__name__)

# Type-specific price coefficients (utility per fare dollar) for five equally weighted traveller types.
PRICE_TASTES = (-0.004, -0.002, 0.0, 0.002, 0.004)

_SHARE_COLUMNS = ("quantity", "share", "outside_share", "within_share", "mean_utility")


def aggregate_ticketing_products(markets: DataFrame) -> DataFrame:
    """Aggregate products by airport pair, ticketing carrier and connections, scaled to all trips.

    Unlike the fare panel, this keeps one-way trips, the US territories and every fare level.
    """
    is_valid_sale = (
        col("origin_country").isin(*DOMESTIC_COUNTRIES)
        & col("dest_country").isin(*DOMESTIC_COUNTRIES)
        & (col("bulk_fare") == 0)
        & (col("passengers") >= 1)
    )
    connections = (col("mkt_coupons").cast("int") - 1).alias("n_connections")
    return (
        markets.filter(is_valid_sale)
        .dropna(subset=["market_fare", "ticketing_carrier", "mkt_coupons"])
        .groupBy(*QUARTER, "origin", "dest", "ticketing_carrier", connections)
        .agg(
            (F.sum("passengers") * SAMPLE_EXPANSION).alias("quantity"),
            weighted_mean("market_fare", "passengers").alias("price"),
            F.max("nonstop_miles").alias("nonstop_miles"),
        )
    )


def with_shares(products: DataFrame, populations: DataFrame) -> DataFrame:
    """Add each product's share of its potential market, with not flying as the outside option.

    Products without a positive market size are dropped and logged. ``mean_utility`` is the plain
    logit inversion; it is null where total trips reach or exceed the market size.
    """
    market_size = col("market_size")
    passengers = col("passengers")
    market_passengers = F.sum(passengers).over(Window.partitionBy(*MARKET_QUARTER))
    outside_share = col("outside_share")
    has_size = coalesce(market_size > 0, lit(False))
    products_with_size, drop_metrics = materialize_with_metrics(
        with_market_size(products, populations),
        n_products=count_if(~has_size),
        years=sort_array(collect_set(when(~has_size, col("year")))),
    )
    if drop_metrics["n_products"]:
        log.warning(
            "%(n_products)d products of %(years)s are left out: no market size",
            drop_metrics,
        )
    share_exprs = {
        "quantity": passengers * SAMPLE_EXPANSION,
        "share": passengers * SAMPLE_EXPANSION / market_size,
        "outside_share": 1 - market_passengers * SAMPLE_EXPANSION / market_size,
        "within_share": passengers / market_passengers,
    }
    mean_utility = when(outside_share > 0, F.log("share") - F.log(outside_share))
    return (
        products_with_size.filter(has_size)
        .withColumns(share_exprs)
        .withColumn("mean_utility", mean_utility)
    )


def compute_diversion_ratios(
    shares: DataFrame, focus: tuple[str, str] = FOCUS_CARRIERS
) -> DataFrame:
    """Compute diversion ratios for the two focus carriers' products in markets that both serve.

    Under logit demand, lost passengers divert to the alternatives in proportion to share.
    ``to_partner`` is the fraction that a merger of the two carriers would recapture. Multiplying
    it by the partner's mean fare gives ``recaptured_fare``, an upper bound on the product's upward
    pricing pressure.
    """
    market_window = Window.partitionBy(*MARKET_QUARTER)
    carrier_window = Window.partitionBy(*MARKET_QUARTER, "op_carrier")
    quantity = col("quantity")
    revenue = quantity * col("avg_fare")
    alternatives_quantity = col("market_size") - quantity
    partner_quantity = F.sum(quantity).over(market_window) - F.sum(quantity).over(
        carrier_window
    )
    partner_revenue = F.sum(revenue).over(market_window) - F.sum(revenue).over(
        carrier_window
    )
    return (
        shares.filter(col("op_carrier").isin(*focus) & (col("outside_share") > 0))
        .select(
            *PRODUCT_KEY,
            "avg_fare",
            (partner_quantity / alternatives_quantity).alias("to_partner"),
            (col("outside_share") / (1 - col("share"))).alias("to_outside"),
            (partner_revenue / alternatives_quantity).alias("recaptured_fare"),
        )
        .filter(col("to_partner") > 0)
    )


def invert_mean_utilities(shares: DataFrame, max_iterations: int = 200) -> DataFrame:
    """Solve for each product's mean utility ``delta``, given heterogeneous ``PRICE_TASTES``.

    Markets that do not converge trigger a warning, and their products get a null ``delta``.
    """
    products = shares.filter(col("outside_share") > 0).select(
        *PRODUCT_KEY, "share", col("wtd_median_fare").alias("price")
    )
    failed_market = when(~col("converged"), struct(*MARKET_QUARTER))
    utilities, metrics = materialize_with_metrics(
        solve_mean_utilities(products, MARKET_QUARTER, PRICE_TASTES, max_iterations),
        iterations=F.max("iterations"),
        n_failed=count(failed_market),
        example=F.min(failed_market),
    )
    log.info(
        "Shares inverted in at most %d iterations per market",
        metrics["iterations"] or 0,
    )
    if metrics["n_failed"]:
        log.warning(
            "%(n_failed)d products did not converge, such as those of %(example)s",
            metrics,
        )
    delta = when(col("converged"), col("delta"))
    return utilities.select(*PRODUCT_KEY, "share", delta.alias("delta"))


def run_ticketing_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build demand products by airport pair and ticketing carrier."""
    return aggregate_ticketing_products(read_table(spark, data_dir, "survey_markets"))


def _read_shares(
    spark: SparkSession, data_dir: str, years: YearSpan, *statistics: str
) -> DataFrame:
    products = aggregate_fare_products(read_fare_rows(spark, data_dir), *statistics)
    return with_shares(products, read_city_population(spark, data_dir, years))


def run_demand_shares(
    spark: SparkSession, data_dir: str, years: YearSpan = SERIES_YEARS
) -> DataFrame:
    """Convert the panel's passenger counts in ``years`` to market shares with an outside option."""
    return _read_shares(spark, data_dir, years).select(*PRODUCT_KEY, *_SHARE_COLUMNS)


def run_diversion_ratios(
    spark: SparkSession,
    data_dir: str,
    focus: tuple[str, str] = FOCUS_CARRIERS,
    years: YearSpan = SERIES_YEARS,
) -> DataFrame:
    """Measure how closely the products of the two focus carriers compete with each other."""
    return compute_diversion_ratios(_read_shares(spark, data_dir, years), focus)


def run_mean_utility_inversion(
    spark: SparkSession, data_dir: str, years: YearSpan = SERIES_YEARS
) -> DataFrame:
    """Recover mean utilities from observed shares, the inner loop of demand estimation."""
    return invert_mean_utilities(
        _read_shares(spark, data_dir, years, "wtd_median_fare")
    )
