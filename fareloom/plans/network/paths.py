"""Compute connections and shortest paths between cities within each carrier's network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    least,
    lit,
    min_by,
    stack,
    struct,
    when,
)

from fareloom.functions.numeric import total
from fareloom.functions.periods import QUARTER
from fareloom.operators.graph import shortest_path_lengths
from fareloom.plans.panel.capacity import (
    WEEKS_PER_QUARTER,
    capacity_panel,
    filter_flown_legs,
)
from fareloom.plans.panel.fares import (
    CITY_PAIR,
    MARKET_QUARTER,
    aggregate_fare_products,
    read_fare_rows,
)
from fareloom.scratch import materialize
from fareloom.sources.tables import read_table

_NETWORK_KEY = [*QUARTER, "op_carrier"]


def _explode_legs_by_city(capacity: DataFrame) -> DataFrame:
    """Emit a row for each endpoint ``city`` of a flown leg, with ``leaves`` true for the origin."""
    origin, dest = map(col, CITY_PAIR)
    endpoints = stack(lit(2), lit(True), origin, dest, lit(False), dest, origin)
    return (
        filter_flown_legs(capacity)
        .filter(origin != dest)
        .withColumnRenamed("carrier", "op_carrier")
        .select(
            *_NETWORK_KEY, endpoints.alias("leaves", "city", "via"), "dep_performed"
        )
    )


def compute_connecting_frequency(products: DataFrame, capacity: DataFrame) -> DataFrame:
    """Compute each one-stop product's connection count, weekly frequency and busiest connection.

    A connection's frequency is the minimum of its two legs' departures. Candidate cities are
    generated from the endpoint with the lower degree and then joined to the other endpoint's
    legs, which avoids a quadratic self-join on a hub's legs.
    """
    legs = materialize(_explode_legs_by_city(capacity))
    is_outbound = col("leaves")
    origin, dest = map(col, CITY_PAIR)
    legs_by_city = legs.groupBy(*_NETWORK_KEY, "city")
    out_degrees = legs_by_city.agg(count_if(is_outbound)).toDF(
        *_NETWORK_KEY, "origin_mkt_id", "n_out"
    )
    in_degrees = legs_by_city.agg(count_if(~is_outbound)).toDF(
        *_NETWORK_KEY, "dest_mkt_id", "n_in"
    )
    one_stop = (
        products.filter(col("n_connections") == 1)
        .join(out_degrees, [*_NETWORK_KEY, "origin_mkt_id"], "left")
        .join(in_degrees, [*_NETWORK_KEY, "dest_mkt_id"], "left")
        .withColumn("leaves", col("n_out") <= col("n_in"))
        .withColumn("city", when(is_outbound, origin).otherwise(dest))
        .withColumn("far_city", when(is_outbound, dest).otherwise(origin))
    )
    far_legs = legs.withColumn("leaves", ~is_outbound).withColumnsRenamed(
        {"city": "far_city", "dep_performed": "far_departures"}
    )
    departures = when(
        isnotnull("far_departures"), least("dep_performed", "far_departures")
    )
    via_sort_key = when(departures.isNotNull(), struct(-departures, "via"))
    return (
        one_stop.join(legs, [*_NETWORK_KEY, "leaves", "city"], "left")
        .join(far_legs, [*_NETWORK_KEY, "leaves", "far_city", "via"], "left")
        .groupBy(*MARKET_QUARTER, "op_carrier")
        .agg(
            count(departures).alias("n_via"),
            (total(departures) / WEEKS_PER_QUARTER).alias("weekly_freq"),
            min_by("via", via_sort_key).alias("best_via"),
        )
    )


def compute_carrier_min_legs(capacity: DataFrame) -> DataFrame:
    """Compute the minimum number of legs for each reachable city pair, per carrier and year."""
    edge_renames = dict(zip(CITY_PAIR, ("src", "dst"), strict=True))
    path_lengths = shortest_path_lengths(
        filter_flown_legs(capacity).withColumnsRenamed(edge_renames),
        ["year", "carrier"],
    )
    return path_lengths.toDF("year", "carrier", *CITY_PAIR, "min_legs")


def run_connecting_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the flight frequency of one-stop products from their carrier's nonstop legs."""
    capacity = capacity_panel(read_table(spark, data_dir, "traffic_segments"))
    return compute_connecting_frequency(
        aggregate_fare_products(read_fare_rows(spark, data_dir)), capacity
    )


def run_carrier_min_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's minimum legs between cities to show where it could compete."""
    return compute_carrier_min_legs(
        capacity_panel(read_table(spark, data_dir, "traffic_segments"))
    )
