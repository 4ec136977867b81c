"""Maintain the download manifest as the latest event per URL.

Invalidation events are retained as tombstones. If the row were deleted instead, an older
``record`` event arriving in a later batch would restore the entry.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from fareloom.functions.periods import format_utc
from fareloom.operators.latest import latest_per_key
from fareloom.operators.upsert import BACKFILL_END, batches_by_time, merge_batch
from fareloom.scratch import resolve_output_dir
from fareloom.sources.schemas import TABLE_SCHEMAS
from fareloom.sources.store import StoredTable
from fareloom.sources.tables import literal_table, read_table

EVENT_ORDER = ("logged_at", "log_id")


def is_upsert_event() -> Column:
    """Return whether an event upserts an entry; any other event kind is a delete."""
    return col("event_kind").eqNullSafe("record")


def last_events(events: DataFrame) -> DataFrame:
    """Return the latest event for each URL."""
    return latest_per_key(events, ["url"], EVENT_ORDER)


def get_manifest_table(spark: SparkSession, out_dir: str) -> StoredTable:
    """Return the manifest table under ``out_dir``."""
    return StoredTable(spark, f"{out_dir}/manifest")


def apply_events(manifest: StoredTable, events: DataFrame) -> None:
    """Merge a batch of events into the manifest. Merges are idempotent and order-independent."""
    merge_batch(manifest, events, last_events)


def read_stored_events(manifest: StoredTable) -> DataFrame:
    """Return the latest event per URL, or an empty DataFrame if the manifest does not exist."""
    if manifest.exists():
        return manifest.read()
    return literal_table(manifest.spark, [], TABLE_SCHEMAS["manifest_log"])


def read_manifest_entries(manifest: StoredTable) -> DataFrame:
    """Read the downloaded URLs and their file metadata, excluding tombstones."""
    downloaded_at = format_utc("logged_at").alias("downloaded_at")
    entries = read_stored_events(manifest).filter(is_upsert_event())
    return entries.select("url", "local_path", "size_bytes", "sha256", downloaded_at)


def run_manifest_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[datetime] = (BACKFILL_END,),
) -> DataFrame:
    """Apply the event log to the stored manifest, in batches that end at ``cutoffs``."""
    manifest = get_manifest_table(spark, resolve_output_dir(spark, out_dir))
    for batch in batches_by_time(
        read_table(spark, data_dir, "manifest_log"), "logged_at", cutoffs
    ):
        apply_events(manifest, batch)
    return read_manifest_entries(manifest)
