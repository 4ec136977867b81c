"""The capacity panel: seats and departures per carrier, market and quarter."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, isnotnull, try_divide

from fareloom.carriers import SCHEDULED_CLASSES
from fareloom.functions.geo import market_id
from fareloom.functions.numeric import clip, total
from fareloom.functions.periods import QUARTER
from fareloom.operators.resume import build_missing_periods
from fareloom.plans.panel.fares import CITY_PAIR
from fareloom.scratch import resolve_output_dir
from fareloom.sources.store import StoredTable
from fareloom.sources.tables import read_table

WEEKS_PER_QUARTER = 13

CAPACITY_KEY = (*QUARTER, "carrier", "market_id")


def filter_carrier_segments(
    segments: DataFrame, classes: Sequence[str] = SCHEDULED_CLASSES
) -> DataFrame:
    """Filter segments by service class and non-null ``unique_carrier``, renamed to ``carrier``."""
    predicate = col("service_class").isin(*classes) & col("unique_carrier").isNotNull()
    return segments.filter(predicate).withColumnRenamed("unique_carrier", "carrier")


def capacity_panel(
    segments: DataFrame,
    classes: Sequence[str] = SCHEDULED_CLASSES,
    **extra_aggs: Column,
) -> DataFrame:
    """Aggregate monthly segment filings by quarter and add load factor and weekly frequency.

    Duplicate and amended filings are all counted. ``extra_aggs`` specifies additional aggregates.
    ``segments`` may be a streaming DataFrame.
    """
    measures = {
        "seats": total("seats"),
        "passengers_t100": total("passengers"),
        "dep_performed": total("departures_performed"),
        "dep_scheduled": total("departures_scheduled"),
        "distance_t100": avg("distance"),
        "air_time": avg("air_time"),
    }
    city_renames = {
        "origin_city_market_id": "origin_mkt_id",
        "dest_city_market_id": "dest_mkt_id",
    }
    return (
        filter_carrier_segments(segments, classes)
        .withColumnsRenamed(city_renames)
        .filter(isnotnull("origin_mkt_id") & isnotnull("dest_mkt_id"))
        .groupBy(*QUARTER, "carrier", *CITY_PAIR)
        .agg(*(expr.alias(name) for name, expr in (measures | extra_aggs).items()))
        .withColumns(
            {
                "market_id": market_id(),
                "load_factor": clip(try_divide("passengers_t100", "seats"), 0, 1),
                "weekly_freq": col("dep_performed") / WEEKS_PER_QUARTER,
            }
        )
        .select(
            *CAPACITY_KEY,
            *CITY_PAIR,
            *measures,
            "load_factor",
            "weekly_freq",
            *extra_aggs,
        )
    )


def filter_flown_legs(capacity: DataFrame) -> DataFrame:
    """Return the capacity panel rows with at least one performed departure."""
    return capacity.filter(col("dep_performed") > 0)


def capacity_table(spark: SparkSession, out_dir: str) -> StoredTable:
    """Return the capacity panel table, partitioned by year."""
    return StoredTable(spark, f"{out_dir}/capacity_panel", ["year"])


def store_capacity_panel(
    segments: DataFrame,
    out_dir: str,
    classes: Sequence[str] = SCHEDULED_CLASSES,
    periods: Column | None = None,
) -> DataFrame:
    """Store the capacity panel, building only year partitions not yet written for ``classes``."""
    return build_missing_periods(
        capacity_table(segments.sparkSession, out_dir),
        segments,
        lambda df: capacity_panel(df, classes),
        stamp=repr(sorted(classes)),
        scope=periods,
    )


def run_capacity_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    classes: Sequence[str] = SCHEDULED_CLASSES,
) -> DataFrame:
    """Store seats, passengers and departures per carrier, market and quarter."""
    segments = read_table(spark, data_dir, "traffic_segments")
    return store_capacity_panel(segments, resolve_output_dir(spark, out_dir), classes)
