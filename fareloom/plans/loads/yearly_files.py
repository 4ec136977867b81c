"""Aggregate traffic from yearly segment files whose schemas were downcast independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from fareloom.functions.periods import QUARTER
from fareloom.sources.period_files import read_yearly_files

_WIDENED_SCHEMA = (
    "quarter bigint, seats bigint, departures_performed bigint, distance double"
)


def summarize_segment_files(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quarterly row count, seats, departures and mean distance from ``segment_YYYY`` files.

    A metric is null, not 0, when the files contain no values for it.
    """
    return (
        read_yearly_files(spark, folder, "segment", _WIDENED_SCHEMA)
        .withColumn("quarter", col("quarter").cast("tinyint"))
        .groupBy(*QUARTER)
        .agg(
            count("*").alias("n_rows"),
            F.sum("seats").alias("seats"),
            F.sum("departures_performed").alias("departures"),
            avg("distance").alias("mean_distance"),
        )
    )
