"""Maintain each URL's cache state from a stream of out-of-order manifest events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, struct, when

from fareloom.plans.manifest.events import EVENT_ORDER, is_upsert_event
from fareloom.scratch import resolve_output_dir
from fareloom.sources.store import StoredTable
from fareloom.sources.tables import stream_table
from fareloom.streaming.runner import keep_current


def maintain_manifest_state(events_df: DataFrame, out_dir: str) -> DataFrame:
    """Track each URL's latest event, its event count and whether a checksummed file is cached."""
    checksum = when(is_upsert_event() & (col("sha256") != ""), col("sha256"))
    state = struct(
        col("log_id").alias("last_log_id"),
        col("logged_at").alias("last_logged_at"),
        checksum.isNotNull().alias("is_cached"),
        checksum.alias("sha256"),
    )
    updates_df = (
        events_df.dropDuplicates(["log_id"])
        .groupBy("url")
        .agg(
            max_by(state, struct(*EVENT_ORDER)).alias("state"),
            count("*").alias("n_events"),
        )
        .select("url", "state.*", "n_events")
    )
    state_table = StoredTable(events_df.sparkSession, f"{out_dir}/manifest_state")
    return keep_current(state_table, updates_df, ["url"])


def run_stream_manifest_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each URL's cache state from the available manifest events."""
    events_df = stream_table(spark, data_dir, "manifest_log")
    return maintain_manifest_state(events_df, resolve_output_dir(spark, out_dir))
