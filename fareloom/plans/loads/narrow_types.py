"""Downcast the traffic table to the narrowest types that fit its values across all years."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, struct

from fareloom.operators.narrowing import profile_integer_ranges, downcast_doubles
from fareloom.scratch import materialize_with_metrics, resolve_output_dir
from fareloom.sources.store import StoredTable
from fareloom.sources.tables import read_table

_INTEGER_COLUMNS = (
    "quarter",
    "month",
    "origin_city_market_id",
    "dest_city_market_id",
    "seats",
    "passengers",
    "departures_scheduled",
    "departures_performed",
)


def store_downcast_segments(segments: DataFrame, out_dir: str) -> DataFrame:
    """Write segments partitioned by year with one downcast schema; return the profiled ranges."""
    ranges, metrics = materialize_with_metrics(
        profile_integer_ranges(segments, "year", _INTEGER_COLUMNS),
        types=collect_set(struct("column_name", "table_type")),
    )
    downcast_columns = {
        name: col(name).cast(sql_type) for name, sql_type in metrics["types"]
    }
    table = StoredTable(
        segments.sparkSession, f"{out_dir}/narrow_segments", ["year"], "snappy"
    )
    table.write(downcast_doubles(segments.withColumns(downcast_columns)))
    return ranges.withColumnRenamed("period_type", "year_type")


def run_narrow_column_types(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the narrowest integer type per column and year, and write the downcast table."""
    segments = read_table(spark, data_dir, "traffic_segments")
    return store_downcast_segments(segments, resolve_output_dir(spark, out_dir))
