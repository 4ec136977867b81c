"""Read records from fetched zip archives.

Reading takes two passes so that selecting fetches never shuffles archive bytes. The first pass
builds the *catalog*, with one small metadata row per fetch. Selections such as "the latest usable
fetch per URL" run on the catalog, and the second pass extracts only the selected fetches.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from fareloom.functions import content
from fareloom.functions.numeric import total
from fareloom.operators.latest import latest_per_key
from fareloom.sizing import MEBIBYTE, broadcast_if_small, get_parallelism
from fareloom.sources import cell_shapes, unzip
from fareloom.sources.store import StoredTable

log = logging.getLogger(__name__)

# Pickle the executor-side modules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(unzip)
cloudpickle.register_pickle_by_value(cell_shapes)

# Records are read from the first archive member whose name matches.
CSV_MEMBER_PATTERN = r"(?i)\.csv\Z"

# Members above this uncompressed size are parsed by multiple tasks. The rest are parsed by the task
# that decompresses them, so no task exceeds its target input size by more than one block.
LARGE_CSV_BYTES = unzip.BLOCK_BYTES

# Target uncompressed bytes per task. The parsed records use many times more memory when a
# partitioned write sorts them, and a scan sizes its tasks by compressed bytes only.
TASK_CSV_BYTES = 32 * MEBIBYTE

# Output partition columns, if present in the archives.
_PERIOD_COLUMNS = ("archive_year", "archive_quarter")

# Hash buckets per period, so that fetch sizes can be summed in parallel.
_NUM_BUCKETS = 64

FETCH_ORDER = ("fetched_at", "fetch_id")

_INSPECTION_SCHEMA = """
    intact boolean, member_name string, csv_bytes bigint, header array<string>, n_records bigint
"""


def is_usable() -> Column:
    """Return a predicate matching catalog rows for intact zips with a CSV member."""
    return col("problem").isNull()


def inspect_archives(
    archives: DataFrame,
    member_pattern: str = CSV_MEMBER_PATTERN,
    count_records: bool = False,
) -> DataFrame:
    """Build the catalog of ``archives``, replacing each fetch's content with inspection metadata.

    ``problem`` is ``not_zip``, ``corrupt``, ``no_csv`` or null. Usable fetches also have their
    ``member_name``, ``csv_bytes``, raw ``header`` and, if requested, ``n_records``.
    """
    enriched_df = archives.withColumns(
        {
            "size_bytes": content.size_bytes(),
            "sha256": content.sha256(),
            "is_zip": content.has_zip_signature(),
        }
    )
    inspect = partial(
        unzip.inspect, member_pattern=member_pattern, count_records=count_records
    )
    problem = (
        when(~col("is_zip"), "not_zip")
        .when(~col("intact"), "corrupt")
        .when(col("member_name").isNull(), "no_csv")
    )
    inspected_df = enriched_df.mapInArrow(
        inspect, _replace_content_field(enriched_df, _INSPECTION_SCHEMA)
    )
    return inspected_df.withColumn("problem", problem).drop("is_zip", "intact")


def update_catalog(
    archives: DataFrame,
    path: str,
    member_pattern: str = CSV_MEMBER_PATTERN,
    count_records: bool = False,
    force: bool = False,
) -> DataFrame:
    """Return the catalog of ``archives``, persisted at ``path`` so each fetch is inspected only once."""
    table = StoredTable(archives.sparkSession, path)
    if force or not table.exists():
        return table.write(inspect_archives(archives, member_pattern, count_records))
    fetch_ids_df = archives.select("fetch_id")
    new_ids_df = fetch_ids_df.join(table.read(), "fetch_id", "left_anti")
    n_new, min_id, max_id = new_ids_df.agg(*_fetch_range_metrics()).first()
    if n_new:
        new_df = archives.filter(col("fetch_id").between(min_id, max_id))
        new_df = new_df.join(
            broadcast_if_small(new_ids_df, n_new), "fetch_id", "left_semi"
        )
        table.write(
            table.read().unionByName(
                inspect_archives(new_df, member_pattern, count_records)
            )
        )
    return table.read().join(fetch_ids_df, "fetch_id", "left_semi")


def log_unusable_fetches(catalog: DataFrame, log_prefix: str) -> None:
    """Log the number of unusable fetches per problem; the catalog lists the individual fetches."""
    by_problem = catalog.filter(~is_usable()).groupBy("problem")
    for problem, n_fetches, example_url in by_problem.agg(
        count("*"), F.min("url")
    ).collect():
        log.warning(
            "%s: %d fetches are %s, such as %s",
            log_prefix,
            n_fetches,
            problem,
            example_url,
        )


def get_latest_usable_fetches(
    catalog: DataFrame, keys: Sequence[str] = ("dataset", "url")
) -> DataFrame:
    """Return the latest usable catalog row per key, ignoring any newer unusable fetches."""
    return latest_per_key(catalog.filter(is_usable()), keys, FETCH_ORDER)


def read_columns(
    archives: DataFrame,
    selected_fetches: DataFrame,
    types: Mapping[str, str],
    member_pattern: str = CSV_MEMBER_PATTERN,
    trim_headers: bool = True,
    assumed: Mapping[str, Mapping[str, str]] | None = None,
    large_csv_bytes: int = LARGE_CSV_BYTES,
) -> DataFrame:
    """Read the records for the selected catalog rows, with a column per lowercase header in ``types``.

    Columns are matched by header, ignoring order and case. A ``bigint`` or ``double`` is null if it
    cannot be parsed as that type. A ``string`` is null only if the file has no such column. ``assumed``
    maps a header to the column values to use when a file lacks that header. Columns of
    ``archives`` other than ``fetch_id`` and ``content`` are passed through to each record.
    """
    converter = partial(
        cell_shapes.as_columns,
        types=types,
        trim_headers=trim_headers,
        assumed=assumed or {},
    )
    cells_ddl = ", ".join(f"`{name}` {sql_type}" for name, sql_type in types.items())
    return _extract_records(
        archives,
        selected_fetches,
        member_pattern,
        converter,
        cells_ddl,
        large_csv_bytes,
    )


def read_cell_maps(
    archives: DataFrame,
    selected_fetches: DataFrame,
    large_csv_bytes: int = LARGE_CSV_BYTES,
) -> DataFrame:
    """Like ``read_columns``, but return all named cells as strings in one map column, ``cells``."""
    cells_ddl = "cells map<string, string>"
    return _extract_records(
        archives,
        selected_fetches,
        CSV_MEMBER_PATTERN,
        cell_shapes.as_map,
        cells_ddl,
        large_csv_bytes,
    )


def _extract_records(
    archives: DataFrame,
    selected_fetches: DataFrame,
    member_pattern: str,
    shape: unzip.CellConverter,
    cells: str,
    large_csv_bytes: int,
) -> DataFrame:
    is_large = col("csv_bytes") > large_csv_bytes
    large_bytes_expr = zeroifnull(F.sum(when(is_large, col("csv_bytes"))))
    stats_df = selected_fetches.agg(
        *_fetch_range_metrics(), total("csv_bytes"), large_bytes_expr
    )
    n_selected, min_id, max_id, csv_bytes, large_bytes = stats_df.first()
    in_range_df = archives.filter(col("fetch_id").between(min_id, max_id))
    record_schema = _replace_content_field(archives, cells)
    block_bytes = min(unzip.BLOCK_BYTES, large_csv_bytes)
    decompress = partial(
        unzip.inflate, member_pattern=member_pattern, block_bytes=block_bytes
    )
    parse = partial(unzip.parse, shape=shape)

    def get_archives_by_id(ids_df: DataFrame) -> DataFrame:
        matched_df = in_range_df.join(
            broadcast_if_small(ids_df, n_selected), "fetch_id", "left_semi"
        )
        return matched_df.select(archives.columns)

    def get_archives_with_offsets(condition: Column) -> DataFrame:
        offsets_df = _compute_text_offsets(
            selected_fetches.filter(condition), archives.columns
        )
        matched_df = in_range_df.join(
            broadcast_if_small(offsets_df, n_selected), "fetch_id"
        )
        return matched_df.select(*archives.columns, "_start")

    if (small_bytes := csv_bytes - large_bytes) > TASK_CSV_BYTES:
        small_df = _repartition_by_offset(
            get_archives_with_offsets(~is_large), small_bytes
        )
    else:
        small_df = get_archives_by_id(
            selected_fetches.filter(~is_large).select("fetch_id")
        )
    records_df = small_df.mapInArrow(
        lambda batches: parse(decompress(batches)), record_schema
    )
    if large_bytes:
        # A deflate stream is not splittable, but the decompressed text is.
        large_df = get_archives_with_offsets(is_large)
        block_schema = _replace_content_field(large_df, "block_no bigint, block binary")
        block_offset = col("_start") + col("block_no") * block_bytes
        blocks_df = large_df.mapInArrow(decompress, block_schema).withColumn(
            "_start", block_offset
        )
        repartitioned_df = _repartition_by_offset(blocks_df, large_bytes)
        records_df = records_df.unionByName(
            repartitioned_df.mapInArrow(parse, record_schema)
        )
    return records_df.drop("fetch_id")


def _compute_text_offsets(
    catalog: DataFrame, archive_columns: Sequence[str]
) -> DataFrame:
    """Compute each fetch's byte offset (``_start``) in the concatenated CSV text, ordered by period."""

    def sum_preceding_bytes(window: WindowSpec) -> Column:
        return F.sum("size").over(window) - col("size")

    period_columns = [
        name
        for name in _PERIOD_COLUMNS
        if name in archive_columns and name in catalog.columns
    ]
    bucket_key = concat_ws(
        "/", *period_columns, pmod(xxhash64("fetch_id"), _NUM_BUCKETS)
    )
    sizes_df = catalog.groupBy("fetch_id").agg(
        F.max(bucket_key).alias("lot"), F.max("csv_bytes").alias("size")
    )
    buckets_df = sizes_df.groupBy("lot").agg(F.sum("size").alias("size"))
    buckets_df = buckets_df.select(
        "lot", sum_preceding_bytes(Window.orderBy("lot")).alias("lot_start")
    )
    offset = col("lot_start") + sum_preceding_bytes(
        Window.partitionBy("lot").orderBy("fetch_id")
    )
    return sizes_df.join(broadcast(buckets_df), "lot").select(
        "fetch_id", offset.alias("_start")
    )


def _repartition_by_offset(df: DataFrame, csv_bytes: int) -> DataFrame:
    """Repartition archives or blocks into equal byte ranges by their ``_start`` offset."""
    n_partitions = max(-(-csv_bytes // TASK_CSV_BYTES), get_parallelism(df))
    partition_id = (col("_start") / (csv_bytes + 1) * n_partitions).cast("int")
    return df.repartitionById(n_partitions, partition_id).drop("_start")


def _fetch_range_metrics() -> list[Column]:
    """Return count and min/max ``fetch_id`` aggregates. The ID range enables row group pruning."""
    return [count("*"), F.min("fetch_id"), F.max("fetch_id")]


def _replace_content_field(archives: DataFrame, new_fields_ddl: str) -> StructType:
    passthrough_fields = [field for field in archives.schema if field.name != "content"]
    return StructType(
        passthrough_fields + StructType.fromDDL(new_fields_ddl).fields
    ).toNullable()
