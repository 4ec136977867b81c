"""Upsert amended and late-arriving traffic filings, keeping the latest filing per key."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fareloom.operators.latest import latest_per_key
from fareloom.operators.upsert import BACKFILL_END, batches_by_time, merge_batch
from fareloom.scratch import resolve_output_dir
from fareloom.sources.store import StoredTable
from fareloom.sources.tables import read_table

FILING_KEY = (
    "year",
    "month",
    "unique_carrier",
    "origin",
    "dest",
    "aircraft_type",
    "service_class",
)
_METRIC_COLUMNS = ("seats", "passengers", "departures_performed")


def newest_filings(filings: DataFrame) -> DataFrame:
    """Return the latest filing per key as a whole row, breaking ties by the larger metrics."""
    projected = filings.select(*FILING_KEY, *_METRIC_COLUMNS, "filed_at")
    return latest_per_key(projected, FILING_KEY, ["filed_at", *_METRIC_COLUMNS])


def get_filings_table(spark: SparkSession, out_dir: str) -> StoredTable:
    """Return the table of current filings, partitioned by year."""
    return StoredTable(spark, f"{out_dir}/current_traffic", ["year"])


def upsert_filings(table: StoredTable, filings: DataFrame) -> None:
    """Upsert a batch into the affected year partitions. Idempotent and order-independent."""
    merge_batch(table, filings, newest_filings)


def run_amended_traffic_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[datetime] = (BACKFILL_END,),
) -> DataFrame:
    """Upsert all filings into the target table, in batches split at ``cutoffs``."""
    table = get_filings_table(spark, resolve_output_dir(spark, out_dir))
    filings = read_table(spark, data_dir, "traffic_segments")
    for batch in batches_by_time(filings, "filed_at", cutoffs):
        upsert_filings(table, batch)
    return table.read()
