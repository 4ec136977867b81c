"""The fare panel: sampled tickets aggregated by carrier, market, quarter and connection count."""

from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, try_divide

from fareloom.carriers import FLAGGED_CARRIERS, LEGACY_CARRIERS, LOW_COST_CARRIERS
from fareloom.functions.geo import market_id
from fareloom.functions.numeric import indicator
from fareloom.functions.periods import QUARTER
from fareloom.operators.order_statistics import (
    InterpolatedQuantile,
    LowerQuantile,
    compute_group_statistics,
)
from fareloom.operators.resume import build_missing_periods
from fareloom.scratch import resolve_output_dir
from fareloom.sources.store import StoredTable
from fareloom.sources.tables import read_table

CITY_PAIR = ("origin_mkt_id", "dest_mkt_id")
MARKET_QUARTER = (*QUARTER, "market_id")

# A product is what one carrier sells in one market and quarter with a given number of connections.
PRODUCT_KEY = (*MARKET_QUARTER, "op_carrier", "n_connections")

_ORDER_STATISTICS = {
    "wtd_median_fare": LowerQuantile("market_fare", 50, weight="passengers"),
    "p10_fare": InterpolatedQuantile("market_fare", 10),
    "mkt_miles": InterpolatedQuantile("market_miles_flown", 50),
    "nonstop_miles": InterpolatedQuantile("nonstop_miles", 50),
    "mkt_distance": InterpolatedQuantile("market_distance", 50),
}

_PANEL_COLUMNS = (
    *MARKET_QUARTER,
    *CITY_PAIR,
    "op_carrier",
    "n_connections",
    "passengers",
    "wtd_median_fare",
    "avg_fare",
    "p10_fare",
    "mkt_miles",
    "nonstop_miles",
    "mkt_distance",
    "n_itineraries",
)

# Maps the ticket columns that identify a product to their panel column names.
_KEY_RENAMES = {
    "origin_city_market_id": "origin_mkt_id",
    "dest_city_market_id": "dest_mkt_id",
    "operating_carrier": "op_carrier",
    "num_changes": "n_connections",
}


@dataclass(frozen=True)
class FareRules:
    """Filter rules that restrict sampled trips to ordinary paid travel.

    The fare bounds remove award tickets and data entry errors. ``carriers``, if given, keeps only
    those operating carriers.
    """

    min_fare: float = 20.0
    max_fare: float = 5000.0
    min_passengers: int = 1
    domestic_only: bool = True
    carriers: tuple[str, ...] | None = None

    def tests(self) -> dict[str, Column]:
        """Return the named predicates a row must satisfy, in order. A null result fails."""
        checks = {}
        if self.domestic_only:
            checks["country"] = (col("origin_country") == "US") & (
                col("dest_country") == "US"
            )
        checks["fare"] = col("market_fare").between(self.min_fare, self.max_fare)
        checks["passengers"] = col("passengers") >= self.min_passengers
        checks["bulk"] = col("bulk_fare") == 0
        checks["roundtrip"] = col("roundtrip") == 1
        checks["null_key"] = reduce(and_, map(isnotnull, _KEY_RENAMES))
        if self.carriers is not None:
            checks["carrier"] = col("operating_carrier").isin(*self.carriers)
        return checks


STANDARD_RULES = FareRules()


def filter_fare_rows(
    markets: DataFrame, rules: FareRules = STANDARD_RULES
) -> DataFrame:
    """Filter market records by ``rules``, rename the product key columns and add ``market_id``."""
    valid_rows = markets.filter(reduce(and_, rules.tests().values()))
    return valid_rows.withColumnsRenamed(_KEY_RENAMES).withColumn(
        "market_id", market_id()
    )


def read_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read market records, keeping NaN fares, which fail the ``filter_fare_rows`` upper bound."""
    return read_table(spark, data_dir, "survey_markets", keep_nan=["market_fare"])


def read_fare_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the market records in ``data_dir`` that pass the standard rules."""
    return filter_fare_rows(read_markets(spark, data_dir))


def build_carrier_flags() -> dict[str, Column]:
    """Build 0/1 indicator columns for the business model and carrier code of ``op_carrier``."""
    carrier = col("op_carrier")
    return {
        "is_lcc": indicator(carrier.isin(*LOW_COST_CARRIERS)),
        "is_legacy": indicator(carrier.isin(*LEGACY_CARRIERS)),
        **{
            f"is_{code.lower()}": indicator(carrier == code)
            for code in FLAGGED_CARRIERS
        },
    }


def aggregate_fare_products(fare_rows: DataFrame, *statistics: str) -> DataFrame:
    """Aggregate ``filter_fare_rows`` output by product, with only the named order statistics.

    Each median or percentile needs a sort that the optimizer cannot prune, so jobs request only
    those they use. Without any, this is a single aggregation.
    """
    products = compute_group_statistics(
        fare_rows,
        [*QUARTER, *_KEY_RENAMES.values()],
        {name: _ORDER_STATISTICS[name] for name in statistics},
        sums={
            "passengers": col("passengers"),
            "revenue": col("market_fare") * col("passengers"),
            "n_itineraries": lit(1),
        },
    ).withColumns(
        {"market_id": market_id(), "avg_fare": try_divide("revenue", "passengers")}
    )
    output_columns = [name for name in _PANEL_COLUMNS if name in products.columns]
    return products.select(output_columns).withColumns(build_carrier_flags())


def summarize_fares(fare_rows: DataFrame) -> DataFrame:
    """Aggregate ``filter_fare_rows`` output into the fare panel with all order statistics."""
    return aggregate_fare_products(fare_rows, *_ORDER_STATISTICS)


def fare_panel(markets: DataFrame, rules: FareRules = STANDARD_RULES) -> DataFrame:
    """Return one row per product, with its passengers, fares, distances and carrier flags.

    The price of a product is its passenger-weighted median fare, which is always an observed
    fare. Records are not deduplicated.
    """
    return summarize_fares(filter_fare_rows(markets, rules))


def fare_table(spark: SparkSession, out_dir: str) -> StoredTable:
    """Return the fare panel table, partitioned by year and quarter."""
    return StoredTable(spark, f"{out_dir}/fare_panel", QUARTER)


def store_fare_panel(
    markets: DataFrame,
    out_dir: str,
    rules: FareRules = STANDARD_RULES,
    periods: Column | None = None,
) -> DataFrame:
    """Store the fare panel, building only quarter partitions not yet written for ``rules``.

    ``periods`` filters the quarters; selected quarters with no source records are stored empty.
    """
    table = fare_table(markets.sparkSession, out_dir)
    build = partial(fare_panel, rules=rules)
    return build_missing_periods(table, markets, build, repr(rules), periods)


def run_fare_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: FareRules = STANDARD_RULES,
) -> DataFrame:
    """Clean the ticket sample and store fares per carrier, market, quarter and connection count."""
    markets = read_markets(spark, data_dir)
    return store_fare_panel(markets, resolve_output_dir(spark, out_dir), rules)
