"""Join each flight leg to its market record and ticket."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    inline_outer,
    lit,
    sort_array,
    struct,
)

from fareloom.functions.periods import QUARTER
from fareloom.scratch import resolve_output_dir
from fareloom.sources.store import StoredTable
from fareloom.sources.tables import read_table

COUPON_KEY = ("itin_id", "seq_num")
TRIP_KEY = ("itin_id", "mkt_id")


def collect_legs(coupons: DataFrame, *columns: str) -> DataFrame:
    """Collect each trip's distinct ``legs`` as sorted structs of ``seq_num`` and ``columns``.

    Duplicates are removed before the shuffle and ``seq_num`` is a tinyint, so a trip has at most
    256 legs.
    """
    legs = sort_array(collect_set(struct("seq_num", *columns)))
    return coupons.groupBy(*TRIP_KEY).agg(legs.alias("legs"))


def join_survey_tables(
    coupons: DataFrame, markets: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Return one joined row per coupon, with ``has_market`` and ``has_ticket`` match flags.

    Each side is deduplicated on its join key, so deduplication and the join share one shuffle.
    Right-side keys are then unique and an itinerary has few legs, so neither join can be skewed.
    """
    coupon_columns = [*QUARTER, "origin", "dest", "operating_carrier"]
    market_columns = {
        "market_origin": col("origin"),
        "market_dest": col("dest"),
        "market_fare": col("market_fare"),
        "n_connections": col("mkt_coupons").cast("int") - 1,
    }
    ticket_columns = ["itin_fare", "roundtrip", "dollar_cred"]
    trips = markets.select(
        *TRIP_KEY, *(expr.alias(name) for name, expr in market_columns.items())
    )
    trips = trips.dropDuplicates(list(TRIP_KEY)).withColumn("has_market", lit(True))
    fares = tickets.select("itin_id", *ticket_columns)
    fares = fares.dropDuplicates(["itin_id"]).withColumn("has_ticket", lit(True))
    return (
        collect_legs(coupons, *coupon_columns)
        .join(trips, list(TRIP_KEY), "left")
        .join(fares, "itin_id", "left")
        .select("*", inline_outer("legs"))
        .select(
            *COUPON_KEY,
            "mkt_id",
            *coupon_columns,
            *market_columns,
            *ticket_columns,
            "has_market",
            "has_ticket",
        )
        .fillna(False)
    )


def run_ticket_linkage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every coupon joined to its market record and ticket, partitioned by quarter."""
    table_names = ("survey_coupons", "survey_markets", "survey_tickets")
    table = StoredTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/linked_coupons", QUARTER
    )
    return table.write(
        join_survey_tables(*(read_table(spark, data_dir, name) for name in table_names))
    )
