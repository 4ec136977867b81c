"""The carrier hub lookup table and route-level hub flags.

Hubs are airports while the fare panel has city-level grain, so the flags are added to rows that
still have airport columns.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, least, lit

from fareloom.carriers import CARRIER_HUBS
from fareloom.functions.numeric import weighted_mean
from fareloom.functions.periods import QUARTER
from fareloom.plans.panel.fares import PRODUCT_KEY, read_fare_rows
from fareloom.scratch import resolve_output_dir
from fareloom.sources.store import StoredTable
from fareloom.sources.tables import literal_table

Hubs = Mapping[str, Sequence[str]]


def build_hub_table(spark: SparkSession, hubs: Hubs = CARRIER_HUBS) -> DataFrame:
    """Build a lookup table with one row per carrier and hub airport."""
    pairs = {
        (carrier, airport) for carrier, airports in hubs.items() for airport in airports
    }
    hub_lookup = literal_table(
        spark, sorted(pairs), "carrier string, hub_airport string"
    )
    return hub_lookup.withColumn("is_hub", lit(1).cast("tinyint"))


def with_hub_flags(routes: DataFrame, hubs: DataFrame) -> DataFrame:
    """Flag whether ``origin``, ``dest`` or both are hubs of ``op_carrier``."""
    # Safe to broadcast: a manually maintained list of a few airports per carrier.
    hub_lookup = broadcast(hubs.select("carrier", "hub_airport", "is_hub"))
    flagged = routes
    for endpoint in ("origin", "dest"):
        endpoint_hubs = hub_lookup.toDF("op_carrier", endpoint, f"{endpoint}_is_hub")
        flagged = flagged.join(endpoint_hubs, ["op_carrier", endpoint], "left").fillna(
            0, [f"{endpoint}_is_hub"]
        )
    hub_to_hub = least("origin_is_hub", "dest_is_hub").alias("hub_to_hub")
    return flagged.select(*routes.columns, "origin_is_hub", "dest_is_hub", hub_to_hub)


def aggregate_hub_routes(fare_rows: DataFrame, hubs: DataFrame) -> DataFrame:
    """Sum passengers in ``fare_rows`` by carrier, airport pair and quarter, and add hub flags."""
    routes = fare_rows.groupBy(*QUARTER, "op_carrier", "origin", "dest")
    return with_hub_flags(routes.agg(F.sum("passengers").alias("passengers")), hubs)


def compute_product_hub_shares(fare_rows: DataFrame, hubs: DataFrame) -> DataFrame:
    """Compute the passenger share for each hub flag per fare panel product."""
    routes = fare_rows.groupBy(*PRODUCT_KEY, "origin", "dest").agg(
        F.sum("passengers").alias("carried")
    )
    share_flags = {
        "origin_hub_share": "origin_is_hub",
        "dest_hub_share": "dest_is_hub",
        "hub_to_hub_share": "hub_to_hub",
    }
    return (
        with_hub_flags(routes, hubs)
        .groupBy(*PRODUCT_KEY)
        .agg(
            *(
                weighted_mean(flag, "carried").alias(name)
                for name, flag in share_flags.items()
            )
        )
    )


def store_hub_table(
    spark: SparkSession, out_dir: str, hubs: Hubs = CARRIER_HUBS
) -> DataFrame:
    """Store the hub table, rewriting it only when ``hubs`` changes."""
    table = StoredTable(spark, f"{out_dir}/carrier_hubs")
    return table.ensure(
        lambda: build_hub_table(spark, hubs).coalesce(1), stamp=repr(hubs)
    )


def run_hub_flags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the hub table and flag the routes that start or end at their carrier's hubs."""
    hubs = store_hub_table(spark, resolve_output_dir(spark, out_dir))
    return aggregate_hub_routes(read_fare_rows(spark, data_dir), hubs)


def run_product_hub_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fare panel row's share of passengers from, to and between hubs."""
    return compute_product_hub_shares(
        read_fare_rows(spark, data_dir), build_hub_table(spark)
    )
