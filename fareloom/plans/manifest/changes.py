"""Detect new, changed and missing archives by comparing checksums with the manifest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from fareloom.functions import content
from fareloom.operators.latest import latest_per_key
from fareloom.plans.manifest.events import (
    apply_events,
    is_upsert_event,
    get_manifest_table,
    read_stored_events,
)
from fareloom.scratch import materialize, resolve_output_dir
from fareloom.sources.archives import FETCH_ORDER
from fareloom.sources.store import StoredTable
from fareloom.sources.tables import read_table


def hash_latest_files(archives: DataFrame) -> DataFrame:
    """Return the size and hashes of the latest fetch of each URL.

    Hashing happens before deduplication so that file contents are never shuffled.
    """
    hashed = archives.select(
        "url",
        *FETCH_ORDER,
        content.size_bytes().alias("size_bytes"),
        content.sha256().alias("sha256"),
        content.quick_hash().alias("hash_1mb"),
    )
    return latest_per_key(hashed, ["url"], FETCH_ORDER)


def compare_with_manifest(files: DataFrame, events: DataFrame) -> DataFrame:
    """Assign a change ``status`` to each URL that has a current file or a manifest entry.

    Changes are detected by the full hash only, since a revised file can have the same size and
    leading bytes.
    """
    stored_events = events.withColumnsRenamed(
        {"size_bytes": "noted_size", "sha256": "noted_sha256"}
    )
    has_file = isnotnull("fetch_id")
    status = (
        when(~has_file, "missing")
        .when(~is_upsert_event(), "new")
        .when(col("sha256") == col("noted_sha256"), "unchanged")
        .otherwise("changed")
    )
    same_size = (
        has_file & is_upsert_event() & col("size_bytes").eqNullSafe(col("noted_size"))
    )
    joined = files.join(stored_events, "url", "full").filter(
        has_file | is_upsert_event()
    )
    return joined.withColumns({"status": status, "same_size": same_size})


def detect_changes(archives: DataFrame, manifest: StoredTable) -> DataFrame:
    """Diff the archives against the manifest, upsert new and changed ones, and return the diff."""
    diff = materialize(
        compare_with_manifest(hash_latest_files(archives), read_stored_events(manifest))
    )
    after_last_event = timestamp_micros(unix_micros("logged_at") + 1)
    upsert_events = diff.filter(col("status").isin("new", "changed")).select(
        lit(None).cast("bigint").alias("log_id"),
        "url",
        lit("record").alias("event_kind"),
        "local_path",
        "size_bytes",
        "sha256",
        greatest("fetched_at", after_last_event).alias("logged_at"),
    )
    apply_events(manifest, upsert_events)
    return diff.select("url", "status", "size_bytes", "sha256", "hash_1mb", "same_size")


def run_archive_change_detection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the event log to the stored manifest, then detect archive changes against it."""
    manifest = get_manifest_table(spark, resolve_output_dir(spark, out_dir))
    apply_events(manifest, read_table(spark, data_dir, "manifest_log"))
    return detect_changes(read_table(spark, data_dir, "source_archives"), manifest)
