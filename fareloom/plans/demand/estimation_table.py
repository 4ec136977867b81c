"""Pipeline that builds the demand estimation table from zipped survey, traffic and fuel files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, try_divide

from fareloom.carriers import SAMPLE_EXPANSION
from fareloom.concurrency import run_concurrently
from fareloom.functions.numeric import weighted_mean
from fareloom.functions.periods import QUARTER, SERIES_YEARS, YearSpan
from fareloom.plans.demand.instruments import compute_carrier_fuel_prices
from fareloom.plans.loads.finance import FUEL
from fareloom.plans.loads.loader import Layout, load_dataset, build_shared_catalog
from fareloom.plans.loads.tickets import MARKET
from fareloom.plans.loads.traffic import SEGMENT
from fareloom.plans.markets.geography import compute_city_population, with_market_size
from fareloom.plans.markets.prices import with_deflator
from fareloom.plans.panel.fares import CITY_PAIR
from fareloom.plans.supporting.airports import build_airport_city_lookup
from fareloom.plans.supporting.energy import JET_FUEL_SERIES, store_energy_prices
from fareloom.plans.supporting.population import store_population_vintages
from fareloom.plans.supporting.price_index import run_cpi_monthly
from fareloom.scratch import resolve_output_dir
from fareloom.sizing import measure_and_broadcast_if_small
from fareloom.sources.store import StoredTable
from fareloom.sources.tables import read_table

_ROUTE_KEY = [*QUARTER, *CITY_PAIR, "carrier"]


def aggregate_city_pair_products(
    markets: DataFrame, city_lookup: DataFrame
) -> DataFrame:
    """Aggregate loaded market records into products by city pair, ticketing carrier and connections.

    Quantities are scaled up from the sample to all trips.
    """
    sales = (
        markets.filter((col("bulkfare") == 0) & (col("passengers") >= 1))
        .dropna(subset=[*QUARTER, "tkcarrier", "mktcoupons", "mktfare"])
        .withColumns(
            {"carrier": col("tkcarrier"), "fare": col("mktfare").cast("double")}
        )
    )
    connections = (col("mktcoupons").cast("int") - 1).alias("n_connections")
    sales_by_product = _join_endpoint_cities(sales, city_lookup).groupBy(
        *_ROUTE_KEY, connections
    )
    return sales_by_product.agg(
        (F.sum("passengers") * SAMPLE_EXPANSION).alias("quantity"),
        weighted_mean("fare", "passengers").alias("price"),
        F.max("nonstopmiles").cast("double").alias("nonstop_miles"),
    )


def aggregate_city_pair_service(
    segments: DataFrame, city_lookup: DataFrame
) -> DataFrame:
    """Aggregate loaded segment records by city pair, operating carrier and quarter."""
    city_segments = _join_endpoint_cities(
        segments.withColumn("carrier", col("unique_carrier")), city_lookup
    )
    return city_segments.groupBy(_ROUTE_KEY).agg(
        F.sum("departures_performed").alias("departures"),
        F.sum("seats").alias("seats"),
        try_divide(F.sum("passengers"), F.sum("seats")).alias("load_factor"),
    )


def estimation_table(
    markets: DataFrame,
    segments: DataFrame,
    fuel_filings: DataFrame,
    energy_prices: DataFrame,
    price_indexes: DataFrame,
    population: DataFrame,
    airports: DataFrame,
) -> DataFrame:
    """Return each product with its real price, share, capacity and two fuel cost instruments.

    Products missing any of these values are kept, with nulls in those columns.
    """
    city_lookup = measure_and_broadcast_if_small(build_airport_city_lookup(airports))
    carrier_fuel_prices = compute_carrier_fuel_prices(fuel_filings).withColumnRenamed(
        "op_carrier", "carrier"
    )
    spot_by_quarter = energy_prices.filter(col("series_id") == JET_FUEL_SERIES).groupBy(
        *QUARTER
    )
    products = with_deflator(
        aggregate_city_pair_products(markets, city_lookup), price_indexes
    )
    return (
        with_market_size(products, compute_city_population(airports, population))
        .join(aggregate_city_pair_service(segments, city_lookup), _ROUTE_KEY, "left")
        .join(carrier_fuel_prices, [*QUARTER, "carrier"], "left")
        # Safe to broadcast: one row per calendar quarter, regardless of ticket volume.
        .join(
            broadcast(spot_by_quarter.agg(avg("value").alias("spot_price"))),
            list(QUARTER),
            "left",
        )
        .select(
            *_ROUTE_KEY,
            "n_connections",
            "quantity",
            "price",
            (col("price") * col("deflator")).alias("real_price"),
            "nonstop_miles",
            "market_size",
            try_divide("quantity", "market_size").alias("share"),
            "departures",
            "seats",
            "load_factor",
            (col("nonstop_miles") * col("carrier_fuel_price")).alias("carrier_fuel_iv"),
            (col("nonstop_miles") * col("spot_price")).alias("spot_fuel_iv"),
        )
        .withColumnsRenamed(
            {"origin_mkt_id": "origin_city", "dest_mkt_id": "dest_city"}
        )
    )


def _join_endpoint_cities(df: DataFrame, city_lookup: DataFrame) -> DataFrame:
    for airport_col, city_col in zip(("origin", "dest"), CITY_PAIR, strict=True):
        df = df.join(city_lookup.toDF(airport_col, city_col), airport_col)
    return df


def run_estimation_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: YearSpan | None = None,
    force: bool = False,
) -> DataFrame:
    """Load the required archives and write the estimation table, partitioned by quarter.

    ``years`` filters the archives and the products. Loaded datasets and supporting tables use the
    same paths as a full load, and completed outputs are reused unless ``force`` is set.
    """
    out_dir, read = resolve_output_dir(spark, out_dir), partial(
        read_table, spark, data_dir
    )
    year_filter = lit(True) if years is None else years.holds()
    series_years = SERIES_YEARS.including(years or SERIES_YEARS)
    archives = read("source_archives").filter(year_filter)
    support_files = read("support_files")
    catalog = build_shared_catalog(archives, [MARKET, SEGMENT, FUEL], out_dir, force)

    def load_records(subdir: str, layout: Layout) -> DataFrame:
        load_result = load_dataset(
            archives, layout, f"{out_dir}/{subdir}", force, catalog
        )
        return load_result.records.filter(year_filter)

    supporting_dir = f"{out_dir}/supporting"
    inputs = run_concurrently(
        spark,
        [
            partial(load_records, "survey", MARKET),
            partial(load_records, "traffic", SEGMENT),
            partial(load_records, "finance", FUEL),
            partial(
                store_energy_prices, support_files, supporting_dir, series_years, force
            ),
            partial(
                run_cpi_monthly, spark, data_dir, supporting_dir, force, series_years
            ),
            partial(
                store_population_vintages,
                support_files,
                supporting_dir,
                series_years,
                force,
            ),
        ],
    )
    table = StoredTable(spark, f"{out_dir}/estimation_table", QUARTER)
    return table.write(estimation_table(*inputs, read("airports")))
