"""Ingest downloaded files into the input tables of a data directory."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from fareloom.plans.loads.finance import AIRCRAFT_COSTS
from fareloom.sizing import measure_and_broadcast_if_small
from fareloom.sources import folders
from fareloom.sources.filesystem import Folder
from fareloom.sources.store import StoredTable, compute_content_fingerprint
from fareloom.sources.tables import literal_table, read_table

log = logging.getLogger(__name__)


def ingest_downloads(
    spark: SparkSession, download_dir: str, data_dir: str
) -> DataFrame:
    """Update each input table from the downloaded files and return the resulting row counts.

    A replaced archive is appended as a new fetch. Any other changed file overwrites the version
    stored under the same file name.
    """
    # Table name -> (path relative to the download directory, reader, update function).
    sources = {
        "source_archives": (
            "archives",
            partial(_read_archives, costs=False),
            _append_fetches,
        ),
        "cost_archives": (
            "archives",
            partial(_read_archives, costs=True),
            _append_fetches,
        ),
        "support_files": (
            "supporting",
            folders.read_support_folder,
            _overwrite_if_changed,
        ),
        "price_index_lines": (
            "price_index",
            folders.read_flat_files,
            _overwrite_if_changed,
        ),
        "airports": ("airports.csv", folders.read_airport_list, _overwrite_if_changed),
    }
    report = []
    for name, (relative_path, read, update) in sources.items():
        if not Folder(spark, download_dir).has(relative_path):
            log.info("There is no %s in %s", relative_path, download_dir)
            continue
        table_exists = Folder(spark, data_dir).has(f"{name}.parquet")
        stored = read_table(spark, data_dir, name) if table_exists else None
        update(
            f"{data_dir}/{name}.parquet",
            stored,
            read(spark, f"{download_dir}/{relative_path}"),
        )
        report.append((name, read_table(spark, data_dir, name).count()))
    return literal_table(spark, report, "table_name string, n_rows bigint")


def _read_archives(spark: SparkSession, folder: str, costs: bool) -> DataFrame:
    is_cost_archive = col("dataset") == AIRCRAFT_COSTS.dataset
    return folders.read_archive_folder(spark, folder).filter(is_cost_archive == costs)


def _append_fetches(path: str, stored: DataFrame | None, rows: DataFrame) -> None:
    if stored is not None:
        rows = rows.join(
            measure_and_broadcast_if_small(stored.select("fetch_id")),
            "fetch_id",
            "left_anti",
        )
        # This timestamp needs only the file listing; filtering on it lets the reader skip older files.
        min_fetched_at = rows.agg(F.min(unix_micros("fetched_at"))).first()[0]
        if min_fetched_at is None:
            return
        rows = rows.filter(col("fetched_at") >= timestamp_micros(lit(min_fetched_at)))
    rows.write.parquet(path, mode="append")


def _overwrite_if_changed(path: str, stored: DataFrame | None, rows: DataFrame) -> None:
    """Rewrite the table if its content has changed, replacing rows by ``file_name``.

    A table without that column is treated as a single source file and replaced in full.
    """
    if stored is not None and "file_name" in rows.columns:
        file_names = measure_and_broadcast_if_small(rows.select("file_name").distinct())
        rows = rows.unionByName(stored.join(file_names, "file_name", "left_anti"))
    if stored is None or compute_content_fingerprint(
        rows
    ) != compute_content_fingerprint(stored):
        StoredTable(rows.sparkSession, path).write(rows)
