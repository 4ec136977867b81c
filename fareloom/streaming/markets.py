"""Maintain market totals and overlap alerts from a stream of market records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, when

from fareloom.carriers import FOCUS_CARRIERS
from fareloom.functions.numeric import weighted_mean
from fareloom.plans.panel.fares import MARKET_QUARTER, filter_fare_rows
from fareloom.scratch import resolve_output_dir
from fareloom.sources.store import StoredTable
from fareloom.sources.tables import stream_table
from fareloom.streaming.runner import keep_current


def maintain_market_totals(markets_df: DataFrame, out_dir: str) -> DataFrame:
    """Apply the fare filters, deduplicate records and aggregate them by market and quarter."""
    deduplicated_df = filter_fare_rows(markets_df).dropDuplicates(["mkt_id"])
    updates_df = deduplicated_df.groupBy(*MARKET_QUARTER).agg(
        count("*").alias("n_records"),
        F.sum("passengers").alias("passengers"),
        weighted_mean("market_fare", "passengers").alias("avg_fare"),
        F.max("received_at").alias("last_received_at"),
    )
    totals_table = StoredTable(
        markets_df.sparkSession, f"{out_dir}/market_totals", ["year"]
    )
    return keep_current(totals_table, updates_df, MARKET_QUARTER)


def maintain_overlap_alerts(markets_df: DataFrame, out_dir: str) -> DataFrame:
    """Maintain one alert per market served by both focus carriers, with the overlap start time.

    A late record can move an alert's timestamps earlier, but never creates a duplicate alert.
    """
    first_seen = {
        f"{code.lower()}_first_at": F.min(
            when(col("op_carrier") == code, col("received_at"))
        )
        for code in FOCUS_CARRIERS
    }
    overlaps_df = (
        filter_fare_rows(markets_df)
        .filter(col("op_carrier").isin(*FOCUS_CARRIERS))
        .groupBy("market_id")
        .agg(*(expr.alias(name) for name, expr in first_seen.items()))
        .dropna()
        .withColumn("overlap_since", greatest(*first_seen))
    )
    alerts_table = StoredTable(markets_df.sparkSession, f"{out_dir}/overlap_alerts")
    return keep_current(alerts_table, overlaps_df, ["market_id"])


def run_stream_market_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update passenger totals and mean fares per market and quarter from the available files."""
    markets_df = stream_table(spark, data_dir, "survey_markets")
    return maintain_market_totals(markets_df, resolve_output_dir(spark, out_dir))


def run_stream_overlap_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the list of markets served by both focus carriers from the available files."""
    markets_df = stream_table(spark, data_dir, "survey_markets")
    return maintain_overlap_alerts(markets_df, resolve_output_dir(spark, out_dir))
