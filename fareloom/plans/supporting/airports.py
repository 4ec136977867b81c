"""Coordinate and city lookups for airports with scheduled traffic."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    isnull,
    min_by,
    when,
)

from fareloom.scratch import resolve_output_dir
from fareloom.sources.store import StoredTable
from fareloom.sources.tables import read_table

log = logging.getLogger(__name__)

AIRPORT_TYPES = ("large_airport", "medium_airport")


def airport_coordinates(airports: DataFrame) -> DataFrame:
    """Return large and medium US airports with an IATA code and coordinates; codes may repeat."""
    is_in_scope = col("airport_type").isin(*AIRPORT_TYPES) & (
        col("iso_country") == "US"
    )
    us_airports = airports.filter(is_in_scope).select(
        col("ident").alias("icao"),
        "airport_name",
        col("latitude_deg").alias("lat"),
        col("longitude_deg").alias("lon"),
        col("municipality").alias("city"),
        col("iata_code").alias("iata"),
    )
    return us_airports.dropna(subset=["iata", "lat", "lon"])


def build_airport_city_lookup(airports: DataFrame) -> DataFrame:
    """Map each IATA code to a city market, resolving duplicates by the lowest ``ident``."""
    return (
        airports.dropna(subset=["iata_code", "city_market_id"])
        .groupBy("iata_code")
        .agg(min_by("city_market_id", "ident").alias("city_market_id"))
    )


def report_airports_without_city(
    routes: DataFrame, city_cols: Mapping[str, str], metric_col: str, path: str
) -> None:
    """Write each ``airport`` with no matching city and the sum of ``metric_col`` over its routes.

    ``city_cols`` maps each airport column in ``routes`` to its city column.
    """
    unmatched_codes = [
        when(isnull(city), col(airport)) for airport, city in city_cols.items()
    ]
    unmatched_df = routes.withColumn(
        "airport", explode(array_compact(array(*unmatched_codes)))
    )
    table = StoredTable(routes.sparkSession, path)
    if n_codes := table.write(
        unmatched_df.groupBy("airport").agg(F.sum(metric_col).alias(metric_col))
    ).count():
        log.warning(
            "%d airport codes have no city; they are listed in %s", n_codes, path
        )


def run_airport_coordinates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, force: bool = False
) -> DataFrame:
    """Materialize the coordinates of large and medium US airports."""
    table = StoredTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/airport_coordinates"
    )
    airports = read_table(spark, data_dir, "airports")
    return table.ensure(lambda: airport_coordinates(airports), force=force)
