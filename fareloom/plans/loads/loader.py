"""Generic archive loader, configured per dataset by a ``Layout``."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, isnull, lit, when, xxhash64

from fareloom.functions.cells import (
    NULL_TOKENS,
    NUMBER_PATTERN,
    null_if_out_of_range,
    parse_text,
    widest_type,
)
from fareloom.functions.numeric import total
from fareloom.operators.resume import build_periods
from fareloom.scratch import resolve_output_dir
from fareloom.sources.archives import (
    CSV_MEMBER_PATTERN,
    get_latest_usable_fetches,
    read_columns,
    log_unusable_fetches,
    update_catalog,
)
from fareloom.sources.schemas import get_column_types
from fareloom.sources.store import Period, StoredTable
from fareloom.sources.tables import read_table

# Rename the archive's period columns to avoid colliding with the records' own year and quarter.
ARCHIVE_PERIOD = {"year": "archive_year", "quarter": "archive_quarter"}

# Typical line length in a period file, used to estimate row counts.
_BYTES_PER_RECORD = 200

_NUMBER_REGEX = re.compile(NUMBER_PATTERN.replace(r"\z", r"\Z"))


@dataclass(frozen=True)
class Layout:
    """Configuration for parsing a dataset's CSV files into a table.

    Attributes:
        dataset: Name that identifies the dataset's archives and output table.
        schema: Columns to load, matched to CSV headers by case-insensitive name.
        quarterly: Whether a file covers a quarter rather than a year.
        headers: Mapping from column name to lowercase CSV header, where the two differ.
        trim_headers: Whether to ignore spaces around headers.
        member_pattern: Pattern that selects the archive member containing the records.
        null_tokens: Values to parse as null.
        allowed: Allowed values per header, used to filter records if the file has that header.
        assumed: Per header, the default values for every record if the file lacks that header.
        derived: Callable that returns float columns derived from the typed columns.
        check: Callback that validates the stored rows and logs data quality issues.
    """

    dataset: str
    schema: str
    quarterly: bool = False
    headers: Mapping[str, str] = field(default_factory=dict)
    trim_headers: bool = True
    member_pattern: str = CSV_MEMBER_PATTERN
    null_tokens: Sequence[str] = NULL_TOKENS
    allowed: Mapping[str, Sequence[str]] = field(default_factory=dict)
    assumed: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    derived: Callable[[], dict[str, Column]] = field(default=dict, repr=False)
    check: Callable[[DataFrame], None] | None = field(default=None, repr=False)

    def with_null_tokens(self, null_tokens: Sequence[str]) -> "Layout":
        """Return a copy of this layout with the given null tokens."""
        return replace(self, null_tokens=tuple(null_tokens))

    @property
    def partition_by(self) -> tuple[str, ...]:
        """The partition columns of the output table."""
        return (
            ("archive_year", "archive_quarter") if self.quarterly else ("archive_year",)
        )


@dataclass(frozen=True)
class Load:
    """A completed load: its fetch catalog, stored rows and ``compute_period_metadata`` output."""

    catalog: DataFrame
    stored: DataFrame
    stamps: dict[Period, str]
    sizes: dict[Period, int]

    @property
    def records(self) -> DataFrame:
        """The stored rows without the archive period columns."""
        return self.stored.drop(*ARCHIVE_PERIOD.values())


def parse_archive_records(
    archives: DataFrame, selected_fetches: DataFrame, layout: Layout
) -> DataFrame:
    """Parse the archives in ``selected_fetches`` into one schema, whatever columns each file has.

    Columns of ``archives`` other than ``fetch_id`` and ``content`` are passed through after the
    layout's columns.
    """
    column_types = get_column_types(layout.schema)
    headers = {name: layout.headers.get(name, name) for name in column_types}
    read_types = dict.fromkeys(layout.allowed, "string")
    read_types |= {
        headers[name]: widest_type(sql_type) for name, sql_type in column_types.items()
    }
    raw_df = read_columns(
        archives,
        selected_fetches,
        read_types,
        layout.member_pattern,
        layout.trim_headers,
        layout.assumed,
    )
    passthrough_columns = [name for name in raw_df.columns if name not in read_types]
    for header, allowed_values in layout.allowed.items():
        raw_df = raw_df.filter(isnull(header) | col(header).isin(*allowed_values))

    null_sentinels = [
        float(token) for token in layout.null_tokens if _NUMBER_REGEX.match(token)
    ]

    def parse_column(name: str) -> Column:
        raw_value = col(headers[name])
        if column_types[name] == "string":
            return parse_text(raw_value, layout.null_tokens).alias(name)
        number = (
            when(~raw_value.isin(null_sentinels), raw_value)
            if null_sentinels
            else raw_value
        )
        return null_if_out_of_range(number, column_types[name]).alias(name)

    parsed_df = raw_df.select(*map(parse_column, column_types), *passthrough_columns)
    return parsed_df.select(
        *(col(name).cast(sql_type) for name, sql_type in column_types.items()),
        *(expr.cast("float").alias(name) for name, expr in layout.derived().items()),
        *passthrough_columns,
    )


def compute_period_metadata(
    catalog: DataFrame,
    selected_fetches: DataFrame,
    partition_by: Sequence[str],
    settings: str = "",
) -> tuple[dict[Period, str], dict[Period, int]]:
    """Return a fingerprint and an estimated row count for each period in ``catalog``.

    Both are computed from ``selected_fetches``. The fingerprint changes when those files or
    ``settings`` change.
    """
    digest = xxhash64(lit(settings), "url", "sha256").alias("digest")
    files = selected_fetches.select(*partition_by, digest, "csv_bytes").unionByName(
        catalog.select(*partition_by), allowMissingColumns=True
    )
    period_stats = (
        files.groupBy(*partition_by)
        .agg(bit_xor("digest"), total("csv_bytes"))
        .collect()
    )
    fingerprints = {
        tuple(period): str(combined_digest)
        for *period, combined_digest, _ in period_stats
    }
    return fingerprints, {
        tuple(period): n_bytes // _BYTES_PER_RECORD + 1
        for *period, _, n_bytes in period_stats
    }


def get_dataset_table(spark: SparkSession, layout: Layout, out_dir: str) -> StoredTable:
    """Return the partitioned output table for a dataset."""
    path = f"{out_dir}/{layout.dataset}"
    return StoredTable(spark, path, layout.partition_by, "snappy", rebalance=False)


def build_shared_catalog(
    archives: DataFrame, layouts: Sequence[Layout], out_dir: str, force: bool = False
) -> DataFrame:
    """Build one catalog in a single pass for datasets that use the default CSV member pattern."""
    selected_archives = archives.filter(
        col("dataset").isin([layout.dataset for layout in layouts])
    )
    fetches = selected_archives.withColumnsRenamed(ARCHIVE_PERIOD)
    return update_catalog(fetches, f"{out_dir}/archive_catalog", force=force)


def load_dataset(
    archives: DataFrame,
    layout: Layout,
    out_dir: str,
    force: bool = False,
    catalog: DataFrame | None = None,
) -> Load:
    """Write the records of each URL's latest usable fetch as Snappy Parquet, partitioned by period.

    Unusable fetches are logged and remain in the ``catalog``, which is built here unless one from
    ``build_shared_catalog`` is passed in. Unless ``force`` is set, an existing partition is reloaded
    only if its source file content or the layout has changed.
    """
    table = get_dataset_table(archives.sparkSession, layout, out_dir)
    dataset_filter = col("dataset") == layout.dataset
    fetches = archives.filter(dataset_filter).withColumnsRenamed(ARCHIVE_PERIOD)
    if catalog is None:
        catalog_path = f"{table.side_path}/catalog"
        catalog = update_catalog(
            fetches, catalog_path, layout.member_pattern, force=force
        )
    catalog = catalog.filter(dataset_filter)
    log_unusable_fetches(catalog, layout.dataset)
    latest_fetches = get_latest_usable_fetches(catalog)
    fingerprints, row_estimates = compute_period_metadata(
        catalog, latest_fetches, layout.partition_by, repr(layout)
    )

    def parse_partitions(partition_filter: Column) -> DataFrame:
        files = fetches.filter(partition_filter).select(
            "fetch_id", *layout.partition_by, "content"
        )
        return parse_archive_records(
            files, latest_fetches.filter(partition_filter), layout
        )

    stored = build_periods(table, fingerprints, row_estimates, parse_partitions, force)
    if layout.check:
        layout.check(stored)
    return Load(catalog, stored, fingerprints, row_estimates)


def load_records(
    spark: SparkSession,
    data_dir: str,
    layout: Layout,
    out_dir: str | None,
    force: bool,
    null_tokens: Sequence[str],
) -> DataFrame:
    """Load one dataset from the archives in ``data_dir`` and return its stored records."""
    archives = read_table(spark, data_dir, "source_archives")
    layout = layout.with_null_tokens(null_tokens)
    return load_dataset(
        archives, layout, resolve_output_dir(spark, out_dir), force
    ).records
