"""Reload fuel and price index files that are appended to or revised in place.

File name and size cannot distinguish versions, so each table is tagged with the checksums of its
source files. Tables are always fully refreshed, never appended to.
"""

import hashlib
import itertools
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnull, xxhash64

from fareloom.functions import content
from fareloom.functions.periods import SERIES_YEARS, YearSpan
from fareloom.operators.narrowing import downcast_doubles
from fareloom.plans.supporting.energy import (
    WEEKLY_FUEL_SHEET,
    fuel_quarterly,
    fuel_table,
)
from fareloom.plans.supporting.price_index import (
    FLAT_FILE_SERIES,
    dated_observations,
    flat_file_observations,
    get_index_table,
    build_monthly_indexes,
)
from fareloom.scratch import materialize
from fareloom.sizing import measure_and_broadcast_if_small
from fareloom.sources.store import StoredTable, compute_content_fingerprint
from fareloom.sources.tables import literal_table

_VALUE_KEY = ["series", "year", "period"]


def compute_file_checksums(
    files: DataFrame, lines: DataFrame, cache_table: StoredTable
) -> DataFrame:
    """Return the ``file_name`` and ``sha256`` of each supporting file and flat file.

    Flat files are identified by a *fingerprint*, a sum of line hashes computed in parallel.
    Only files whose fingerprint is missing from ``cache_table`` are rehashed and then cached.
    """
    fingerprints_df = materialize(_compute_fingerprints(lines))

    def build() -> DataFrame:
        schema = "file_name string, fingerprint string, sha256 string"
        stored_df = (
            cache_table.read()
            if cache_table.exists()
            else literal_table(cache_table.spark, [], schema)
        )
        unchanged_df = fingerprints_df.join(stored_df, fingerprints_df.columns)
        changed_df = fingerprints_df.join(
            stored_df, fingerprints_df.columns, "left_anti"
        )
        changed_df = measure_and_broadcast_if_small(
            changed_df.withColumnRenamed("file_name", "name")
        )
        join_condition = col("file_name").eqNullSafe(col("name"))
        hashed_df = _flat_checksums(lines.join(changed_df, join_condition, "left_semi"))
        return unchanged_df.unionByName(
            hashed_df.join(changed_df, join_condition).drop("name")
        )

    flat_files_df = cache_table.ensure(
        build, compute_content_fingerprint(fingerprints_df)
    ).drop("fingerprint")
    return files.select("file_name", content.sha256().alias("sha256")).unionByName(
        flat_files_df
    )


def _compute_fingerprints(lines: DataFrame) -> DataFrame:
    """Fingerprint each file's lines and their order, regardless of the starting line number."""
    offsets_df = lines.groupBy(col("file_name").alias("name")).agg(
        F.min("line_no").alias("first")
    )
    joined_df = lines.join(
        measure_and_broadcast_if_small(offsets_df),
        col("file_name").eqNullSafe(col("name")),
    )
    line_index = col("line_no") - col("first")
    line_hash = xxhash64(
        line_index, "line_text", isnull(line_index), isnull("line_text")
    )
    fingerprint = concat_ws(":", count("*"), F.sum(line_hash.cast("decimal(20)")))
    return joined_df.groupBy("file_name").agg(fingerprint.alias("fingerprint"))


def _flat_checksums(lines: DataFrame) -> DataFrame:
    """Compute the ``sha256`` of each ``file_name`` in ``lines``.

    The hash covers the file's lines in order, each terminated by a line feed. SHA-256 cannot be
    parallelized, so all lines of a file are streamed through a single task.
    """

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for file_name, file_rows in itertools.groupby(rows, itemgetter(0)):
            digest = hashlib.sha256()
            for _, text in file_rows:
                digest.update(f"{text}\n".encode())
            yield pa.record_batch(
                {"file_name": [file_name], "sha256": [digest.hexdigest()]}
            )

    sorted_df = lines.repartition("file_name").sortWithinPartitions(
        "file_name", "line_no", "line_text"
    )
    return sorted_df.select("file_name", "line_text").mapInArrow(
        hash_lines, "file_name string, sha256 string"
    )


def reload_supporting_files(
    files: DataFrame,
    lines: DataFrame,
    out_dir: str,
    force: bool = False,
    years: YearSpan = SERIES_YEARS,
) -> DataFrame:
    """Refresh the quarterly fuel prices and monthly indexes in ``out_dir`` from the given files.

    Returns the ``old_value`` and ``new_value`` of every ``series``, ``year`` and ``period`` with
    a non-null current value. The file checksums are written last, to ``supporting_manifest``.
    """
    spark = files.sparkSession
    fuel_price_table = fuel_table(spark, out_dir)
    index_table = get_index_table(spark, out_dir)
    old_df = materialize(
        _read_stored_values(fuel_price_table, index_table, "old_value")
    )
    cache_table = StoredTable(spark, f"{out_dir}/flat_file_editions")
    checksums_df = materialize(compute_file_checksums(files, lines, cache_table))
    is_fuel = col("file_name") == WEEKLY_FUEL_SHEET

    def build_indexes() -> DataFrame:
        source_dfs = [flat_file_observations(lines), dated_observations(files)]
        return downcast_doubles(build_monthly_indexes(source_dfs, years))

    fuel_price_table.ensure(
        lambda: fuel_quarterly(files),
        compute_content_fingerprint(checksums_df.filter(is_fuel)),
        force,
    )
    index_table.ensure(
        build_indexes,
        f"{years}{compute_content_fingerprint(checksums_df.filter(~is_fuel))}",
        force,
    )
    manifest_table = StoredTable(spark, f"{out_dir}/supporting_manifest")
    manifest_table.ensure(
        lambda: checksums_df, compute_content_fingerprint(checksums_df)
    )
    new_df = _read_stored_values(fuel_price_table, index_table, "new_value").dropna(
        subset="new_value"
    )
    return new_df.join(old_df, _VALUE_KEY, "left").select(
        *_VALUE_KEY, "old_value", "new_value"
    )


def _read_stored_values(
    fuel_price_table: StoredTable, index_table: StoredTable, name: str
) -> DataFrame:
    schema = f"year smallint, period tinyint, series string, {name} double"
    values_df = literal_table(fuel_price_table.spark, [], schema)
    for table, period_column, series_columns in (
        (fuel_price_table, "quarter", ["jet_fuel_qtr_avg"]),
        (index_table, "month", list(FLAT_FILE_SERIES.values())),
    ):
        if table.exists():
            values_df = values_df.union(
                table.read().unpivot(
                    ["year", period_column], series_columns, "series", name
                )
            )
    return values_df
