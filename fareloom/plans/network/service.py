"""Carrier service metrics: aircraft capacity, airport presence and route service spells."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    min_by,
    rank,
    row_number,
    struct,
    try_divide,
)

from fareloom.functions.numeric import total
from fareloom.functions.periods import QUARTER, quarter_index
from fareloom.plans.panel.capacity import (
    capacity_panel,
    filter_carrier_segments,
    filter_flown_legs,
)
from fareloom.plans.supporting.lookups import parse_aircraft_types
from fareloom.sources.tables import read_table


def aggregate_aircraft_capacity(segments: DataFrame, types: DataFrame) -> DataFrame:
    """Aggregate seats and departures by year, carrier and aircraft type, with type descriptions.

    Duplicate lookup codes resolve to their minimum description, so the join does not fan out.
    """
    group_keys = ["year", "carrier", "aircraft_type"]
    descriptions = types.groupBy(col("code").alias("aircraft_type")).agg(
        F.min("description").alias("description")
    )
    fleet_seats = F.sum("seats").over(Window.partitionBy("year", "carrier"))
    return (
        filter_carrier_segments(segments)
        .groupBy(group_keys)
        .agg(
            total("seats").alias("seats"),
            total("departures_performed").alias("departures"),
        )
        .join(descriptions, "aircraft_type", "left")
        .select(
            *group_keys,
            "description",
            "seats",
            "departures",
            try_divide("seats", "departures").alias("seats_per_departure"),
            try_divide("seats", fleet_seats).alias("seat_share"),
        )
    )


def compute_airport_presence(segments: DataFrame) -> DataFrame:
    """Compute each carrier's count and share of nonstop destinations and seats per airport."""
    airport_quarter = [*QUARTER, "airport"]
    routes = (
        filter_carrier_segments(segments)
        .filter((col("seats") > 0) & (col("departures_performed") > 0))
        .groupBy(*QUARTER, col("origin").alias("airport"), "carrier", "dest")
        .agg(F.sum("seats").alias("seats"))
        .repartition(*airport_quarter)
    )
    # Flag one carrier per destination, so summing the flags gives a distinct destination count.
    dest_window = Window.partitionBy(*airport_quarter, "dest").orderBy("carrier")
    carrier_totals = (
        routes.withColumn("credited", row_number().over(dest_window) == 1)
        .groupBy(*airport_quarter, "carrier")
        .agg(
            count("*").alias("n_destinations"),
            F.sum("seats").alias("seats"),
            count_if("credited").alias("credits"),
        )
    )
    airport_window = Window.partitionBy(*airport_quarter)
    return carrier_totals.withColumns(
        {
            "destination_share": col("n_destinations")
            / F.sum("credits").over(airport_window),
            "seat_share": col("seats") / F.sum("seats").over(airport_window),
            "seat_rank": rank().over(airport_window.orderBy(desc("seats"))),
        }
    ).drop("credits")


def find_service_spells(capacity: DataFrame) -> DataFrame:
    """Find each spell of consecutive quarters in which a carrier served a market.

    Starting in the panel's first quarter is not an entry, and ending in its last is not an exit,
    since the service may extend beyond the observed range.
    """
    indexed = capacity.withColumn("period", quarter_index())
    bounds = indexed.agg(
        struct(F.min("period").alias("first"), F.max("period").alias("last"))
    )
    # Gaps and islands: the quarter index minus the row number is constant within a spell.
    service_window = Window.partitionBy("carrier", "market_id").orderBy("period")
    return (
        filter_flown_legs(indexed)
        .withColumn("spell", col("period") - row_number().over(service_window))
        .groupBy("carrier", "market_id", "spell")
        .agg(
            min_by("year", "period").alias("start_year"),
            min_by("quarter", "period").alias("start_quarter"),
            count("*").cast("int").alias("n_quarters"),
            F.sum("seats").alias("seats"),
            F.min("period").alias("start"),
            F.max("period").alias("end"),
        )
        .withColumn("span", bounds.scalar())
        .withColumn("is_entry", col("start") > col("span.first"))
        .withColumn("is_exit", col("end") < col("span.last"))
        .drop("spell", "start", "end", "span")
    )


def run_aircraft_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each carrier's annual capacity by aircraft type."""
    types = parse_aircraft_types(read_table(spark, data_dir, "support_files"))
    return aggregate_aircraft_capacity(
        read_table(spark, data_dir, "traffic_segments"), types
    )


def run_airport_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each carrier's presence at each airport by destinations and seats."""
    return compute_airport_presence(read_table(spark, data_dir, "traffic_segments"))


def run_route_service_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each carrier entered and exited each nonstop market."""
    return find_service_spells(
        capacity_panel(read_table(spark, data_dir, "traffic_segments"))
    )
