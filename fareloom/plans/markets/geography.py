"""Map airports to cities and metro areas to derive market boundaries, sizes and distances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    min_by,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from fareloom.carriers import SAMPLE_EXPANSION
from fareloom.functions.geo import great_circle_miles
from fareloom.functions.numeric import total
from fareloom.functions.periods import QUARTER, SERIES_YEARS, YearSpan
from fareloom.plans.panel.fares import CITY_PAIR, read_fare_rows
from fareloom.plans.supporting.airports import (
    build_airport_city_lookup,
    airport_coordinates,
    report_airports_without_city,
)
from fareloom.plans.supporting.delineation import parse_metro_delineation
from fareloom.plans.supporting.population import combine_population_vintages
from fareloom.scratch import materialize, resolve_output_dir
from fareloom.sources.tables import read_table

_ENDPOINTS = ("origin", "dest")


def aggregate_airport_pair_traffic(
    markets: DataFrame, airports: DataFrame
) -> DataFrame:
    """Sum sample-expanded passengers per airport pair and quarter, and add each endpoint's city."""
    nonstop_pax = when(col("mkt_coupons") == 1, col("passengers"))
    pairs = markets.groupBy(*QUARTER, *_ENDPOINTS).agg(
        (total("passengers") * SAMPLE_EXPANSION).alias("quantity"),
        (total(nonstop_pax) * SAMPLE_EXPANSION).alias("nonstop_quantity"),
    )
    for endpoint in _ENDPOINTS:
        pairs = pairs.join(
            build_airport_city_lookup(airports).toDF(endpoint, f"{endpoint}_city"),
            endpoint,
            "left",
        )
    return pairs


def aggregate_by_city_pair(pairs: DataFrame) -> DataFrame:
    """Roll up ``aggregate_airport_pair_traffic`` output by city pair, dropping null cities."""
    return (
        pairs.dropna(subset=["origin_city", "dest_city"])
        .groupBy(*QUARTER, "origin_city", "dest_city")
        .agg(
            count("*").alias("n_airport_pairs"),
            F.sum("quantity").alias("quantity"),
            F.sum("nonstop_quantity").alias("nonstop_quantity"),
        )
    )


def compute_city_population(airports: DataFrame, population: DataFrame) -> DataFrame:
    """Return the metro area ``population`` for each ``city_market_id`` and ``year``."""
    city_metros = airports.groupBy("city_market_id").agg(
        F.min("cbsa").alias("cbsa_code")
    )
    metro_population = population.groupBy("cbsa_code", "year").agg(
        F.max("population").alias("population")
    )
    return city_metros.join(metro_population, "cbsa_code").select(
        "city_market_id", "year", "population"
    )


def read_city_population(
    spark: SparkSession, data_dir: str, years: YearSpan = SERIES_YEARS
) -> DataFrame:
    """Read airport and population data and materialize ``compute_city_population`` for ``years``."""
    population = combine_population_vintages(
        read_table(spark, data_dir, "support_files"), years
    )
    return materialize(
        compute_city_population(read_table(spark, data_dir, "airports"), population)
    )


def with_market_size(df: DataFrame, populations: DataFrame) -> DataFrame:
    """Add the origin and destination populations, and their geometric mean as ``market_size``."""
    for endpoint in _ENDPOINTS:
        endpoint_population = populations.toDF(
            f"{endpoint}_mkt_id", "year", f"{endpoint}_population"
        )
        df = df.join(endpoint_population, [f"{endpoint}_mkt_id", "year"], "left")
    product = col("origin_population").cast("double") * col("dest_population")
    return df.withColumn("market_size", when(product >= 0, sqrt(product)))


def compute_market_sizes(fares: DataFrame, populations: DataFrame) -> DataFrame:
    """Compute market size for each market and year in the ``filter_fare_rows`` output."""
    markets = fares.select("year", "market_id", *CITY_PAIR).distinct()
    return with_market_size(markets, populations).select(
        "year", "market_id", "origin_population", "dest_population", "market_size"
    )


def build_market_boundaries(delineation: DataFrame, airports: DataFrame) -> DataFrame:
    """Collect the sorted county and airport codes of each metro area."""
    county_fips = concat("fips_state_code", "fips_county_code")
    metro_areas = delineation.groupBy("cbsa_code").agg(
        F.min("cbsa_title").alias("cbsa_title"),
        sort_array(collect_set(county_fips)).alias("counties"),
    )
    metro_airports = airports.groupBy(col("cbsa").alias("cbsa_code")).agg(
        sort_array(collect_set("iata_code")).alias("airport_codes")
    )
    return (
        metro_areas.withColumn("n_counties", size("counties"))
        .join(metro_airports, "cbsa_code", "left")
        .withColumn("airport_codes", coalesce("airport_codes", array()))
    )


def check_great_circle_distances(
    markets: DataFrame, coordinates: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Compute great-circle ``miles`` per airport pair and count records outside ``tolerance``."""
    positions = coordinates.groupBy("iata").agg(min_by(struct("lat", "lon"), "icao"))
    distance_counts = markets.groupBy(*_ENDPOINTS, "nonstop_miles").count()
    for endpoint in _ENDPOINTS:
        distance_counts = distance_counts.join(
            positions.toDF(endpoint, f"{endpoint}_at"), endpoint, "left"
        )
    miles = great_circle_miles(
        "origin_at.lat", "origin_at.lon", "dest_at.lat", "dest_at.lon"
    )
    exceeds_tolerance = F.abs(col("nonstop_miles") - col("miles")) > tolerance * col(
        "miles"
    )
    return (
        distance_counts.withColumn("miles", miles)
        .groupBy(*_ENDPOINTS)
        .agg(
            F.sum("count").alias("n_rows"),
            F.max("miles").alias("miles"),
            total(when(exceeds_tolerance, col("count"))).alias("n_off"),
        )
    )


def run_city_pair_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Roll airport pairs up to city pairs, and write the airport codes with no matching city."""
    markets = read_table(spark, data_dir, "survey_markets")
    pairs = materialize(
        aggregate_airport_pair_traffic(markets, read_table(spark, data_dir, "airports"))
    )
    unmatched_path = f"{resolve_output_dir(spark, out_dir)}/airports_without_city"
    report_airports_without_city(
        pairs,
        {endpoint: f"{endpoint}_city" for endpoint in _ENDPOINTS},
        "quantity",
        unmatched_path,
    )
    return aggregate_by_city_pair(pairs)


def run_market_size(
    spark: SparkSession, data_dir: str, years: YearSpan = SERIES_YEARS
) -> DataFrame:
    """Compute market size as the geometric mean of the origin and destination populations."""
    populations = read_city_population(spark, data_dir, years)
    return compute_market_sizes(read_fare_rows(spark, data_dir), populations)


def run_market_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define each metro market by its counties and airports."""
    delineation = parse_metro_delineation(read_table(spark, data_dir, "support_files"))
    return build_market_boundaries(delineation, read_table(spark, data_dir, "airports"))


def run_great_circle_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute great-circle miles per airport pair and count mismatched reported distances."""
    coordinates = airport_coordinates(read_table(spark, data_dir, "airports"))
    return check_great_circle_distances(
        read_table(spark, data_dir, "survey_markets"), coordinates
    )
