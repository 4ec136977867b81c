"""Reconstruct trips from flight legs to derive routings, connections and codeshares."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    col,
    concat_ws,
    get,
    inline_outer,
    isnotnull,
    lit,
    row_number,
    size,
    transform,
    when,
)

from fareloom.carriers import SAMPLE_EXPANSION
from fareloom.functions.numeric import total
from fareloom.functions.periods import QUARTER
from fareloom.plans.itineraries.linkage import COUPON_KEY, TRIP_KEY, collect_legs
from fareloom.sources.tables import read_table

UNKNOWN_CARRIER = "--"


def build_trip_legs(coupons: DataFrame, *columns: str) -> DataFrame:
    """Return one row per trip with an ordered ``legs`` array.

    Each leg has ``seq_num``, ``origin``, ``dest`` and ``columns``, followed by ``arrived_at`` (the
    previous leg's destination) and ``connects`` (whether it connects from the previous leg). The
    last two are null for the first leg.
    """
    trips = collect_legs(coupons, "origin", "dest", *columns)

    def add_connection_fields(leg: Column, index: Column) -> Column:
        previous_leg = get("legs", index - 1)
        is_consecutive = previous_leg["seq_num"].cast("int") + 1 == leg["seq_num"]
        is_connection = is_consecutive & (previous_leg["dest"] == leg["origin"])
        return leg.withField("arrived_at", previous_leg["dest"]).withField(
            "connects", is_connection
        )

    return trips.withColumn("legs", transform("legs", add_connection_fields))


def build_itinerary_routings(coupons: DataFrame) -> DataFrame:
    """Return each trip's airports, carriers and miles, and flag trips that appear to lack a leg.

    If a leg's origin differs from the previous leg's destination, both airports are listed.
    """

    def format_airports(leg: Column) -> Column:
        is_new_origin = ~leg["origin"].eqNullSafe(leg["arrived_at"])
        return concat_ws(":", when(is_new_origin, leg["origin"]), leg["dest"])

    return build_trip_legs(coupons, "operating_carrier", "distance").select(
        *TRIP_KEY,
        (size("legs") - 1).alias("n_connections"),
        array_join(transform("legs", format_airports), ":").alias("routing"),
        array_join("legs.operating_carrier", ":", UNKNOWN_CARRIER).alias("carriers"),
        aggregate(
            "legs.distance", lit(0.0), lambda acc, distance: acc + distance
        ).alias("miles"),
        array_contains("legs.connects", False).eqNullSafe(True).alias("has_gap"),
    )


def aggregate_connecting_traffic(coupons: DataFrame) -> DataFrame:
    """Aggregate total and connecting boardings by airport, ticketing carrier and quarter."""
    legs = build_trip_legs(coupons, *QUARTER, "ticketing_carrier", "passengers")
    passengers = col("passengers")
    return (
        legs.select(inline_outer("legs"))
        .filter((passengers >= 1) & isnotnull("ticketing_carrier"))
        .groupBy(*QUARTER, col("origin").alias("airport"), "ticketing_carrier")
        .agg(
            (F.sum(passengers) * SAMPLE_EXPANSION).alias("boardings"),
            (total(when(col("connects"), passengers)) * SAMPLE_EXPANSION).alias(
                "connecting"
            ),
        )
        .withColumn("connecting_share", col("connecting") / col("boardings"))
    )


def build_codeshare_matrix(coupons: DataFrame) -> DataFrame:
    """Sum sampled passengers by year and carrier pair, flagging each operator's top ticketing carrier."""
    group_keys = ["year", "operating_carrier", "ticketing_carrier"]
    passengers = col("passengers")
    operating_window = Window.partitionBy("year", "operating_carrier")
    ticketing_window = Window.partitionBy("year", "ticketing_carrier")
    ticketing_rank = row_number().over(
        operating_window.orderBy(passengers.desc(), "ticketing_carrier")
    )
    return (
        coupons.filter(passengers >= 1)
        .select(*COUPON_KEY, *group_keys, passengers)
        .dropna()
        .distinct()
        .groupBy(group_keys)
        .agg(F.sum(passengers).alias("passengers"))
        .withColumns(
            {
                "share_of_operator": passengers
                / F.sum(passengers).over(operating_window),
                "share_of_seller": passengers
                / F.sum(passengers).over(ticketing_window),
                "is_main_seller": ticketing_rank == 1,
            }
        )
    )


def run_itinerary_routings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the route of each directional trip from its coupons."""
    return build_itinerary_routings(read_table(spark, data_dir, "survey_coupons"))


def run_connecting_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split boardings into local and connecting passengers to identify hub airports."""
    return aggregate_connecting_traffic(read_table(spark, data_dir, "survey_coupons"))


def run_codeshare_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map operating carriers to ticketing carriers, as input for an ownership matrix."""
    return build_codeshare_matrix(read_table(spark, data_dir, "survey_coupons"))
