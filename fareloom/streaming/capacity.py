"""Maintain the capacity panel from a stream of monthly traffic filings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from fareloom.functions.numeric import count_distinct_tinyints
from fareloom.functions.periods import month_start_utc
from fareloom.plans.panel.capacity import CAPACITY_KEY, capacity_panel
from fareloom.scratch import resolve_output_dir
from fareloom.sources.store import StoredTable
from fareloom.sources.tables import stream_table
from fareloom.streaming.runner import keep_current

# A filing is late this many months after its reporting month starts, e.g. from May 1 for January.
LATE_AFTER_MONTHS = 4


def maintain_capacity_panel(segments_df: DataFrame, out_dir: str) -> DataFrame:
    """Run the batch aggregation as a stream and upsert into a table partitioned by year.

    Each row also includes the number of months reported, the number of late filings and the
    latest filing time.
    """
    updates_df = capacity_panel(
        segments_df,
        n_months=count_distinct_tinyints("month"),
        n_late=count_if(col("filed_at") >= month_start_utc(LATE_AFTER_MONTHS)),
        last_filed_at=F.max("filed_at"),
    )
    panel_table = StoredTable(
        segments_df.sparkSession, f"{out_dir}/live_capacity_panel", ["year"]
    )
    return keep_current(panel_table, updates_df, CAPACITY_KEY)


def run_stream_capacity_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the capacity panel from the available traffic filings."""
    segments_df = stream_table(spark, data_dir, "traffic_segments")
    return maintain_capacity_panel(segments_df, resolve_output_dir(spark, out_dir))
