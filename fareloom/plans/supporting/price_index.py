"""Monthly consumer price indexes (CPI), used to adjust nominal fares for inflation."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnotnull, lit, substr

from fareloom.errors import MissingDataError
from fareloom.functions.cells import parse_real, split_fields
from fareloom.functions.periods import SERIES_YEARS, YearSpan, calendar_parts
from fareloom.operators.narrowing import downcast_doubles
from fareloom.scratch import resolve_output_dir
from fareloom.sources.store import StoredTable
from fareloom.sources.tables import read_table
from fareloom.sources.text_files import dated_series

log = logging.getLogger(__name__)

# Series ID to output column: one series from a dated text file and three from the flat file.
DATED_SERIES = {"CPIAUCSL": "cpi_all_items_fred"}
FLAT_FILE_SERIES = {
    "CUUR0000SA0": "cpi_all_items",
    "CUSR0000SA0": "cpi_all_items_sa",
    "CUSR0000SETG01": "cpi_air_transport",
}

_OBSERVATION_COLUMNS = ("series_id", "year", "month", "value")


def flat_file_observations(lines: DataFrame) -> DataFrame:
    """Parse valid monthly observations of ``FLAT_FILE_SERIES``, skipping annual and semiannual lines.

    Nearly all lines belong to other series, so a single anchored regex filters them out before
    any line is split.
    """
    line_pattern = rf"\A\s*({'|'.join(FLAT_FILE_SERIES)})[ \t]+\+?\d+[ \t]+M\d+[ \t]"
    matched_df = lines.filter(
        ~col("line_no").eqNullSafe(1) & col("line_text").rlike(line_pattern)
    )
    fields = split_fields(col("line_text"))
    observations_df = matched_df.select(
        get(fields, 0),
        get(fields, 1).try_cast("smallint"),
        substr(get(fields, 2), lit(2)).try_cast("tinyint"),
        parse_real(get(fields, 3)),
    ).toDF(*_OBSERVATION_COLUMNS)
    return observations_df.filter(col("month").between(1, 12) & isnotnull("value"))


def dated_observations(files: DataFrame) -> DataFrame:
    """Return the monthly observations of ``DATED_SERIES``, including those with a null value."""
    observations_df = dated_series(files, list(DATED_SERIES))
    return observations_df.withColumns(calendar_parts("date")).select(
        *_OBSERVATION_COLUMNS
    )


def build_monthly_indexes(
    source_dfs: Sequence[DataFrame], years: YearSpan = SERIES_YEARS
) -> DataFrame:
    """Build a table with one row per month found in any source and one column per series.

    Revised values are averaged with the originals. Pivoting the union of the sources produces their
    full outer join in a single aggregation.
    """
    series_columns = DATED_SERIES | FLAT_FILE_SERIES
    observations_df = reduce(DataFrame.unionByName, source_dfs).filter(years.holds())
    pivoted = observations_df.groupBy("year", "month").pivot(
        "series_id", list(series_columns)
    )
    return pivoted.avg("value").withColumnsRenamed(series_columns)


def get_index_table(spark: SparkSession, out_dir: str) -> StoredTable:
    """Return the output table for the monthly price indexes."""
    return StoredTable(spark, f"{out_dir}/cpi")


def _read_available_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    parsers = {
        "price_index_lines": flat_file_observations,
        "support_files": dated_observations,
    }
    source_dfs = []
    for table_name, parse in parsers.items():
        try:
            observations_df = parse(read_table(spark, data_dir, table_name))
        except AnalysisException as error:
            log.warning("Price indexes: %s cannot be read: %s", table_name, error)
            continue
        if observations_df.isEmpty():
            log.warning("Price indexes: %s holds none of the wanted series", table_name)
        else:
            source_dfs.append(observations_df)
    if not source_dfs:
        raise MissingDataError("Neither source of price indexes is available.")
    return source_dfs


def run_cpi_monthly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    force: bool = False,
    years: YearSpan = SERIES_YEARS,
) -> DataFrame:
    """Build and write the monthly price indexes from whichever sources are available."""

    def build() -> DataFrame:
        return downcast_doubles(
            build_monthly_indexes(_read_available_sources(spark, data_dir), years)
        )

    return get_index_table(spark, resolve_output_dir(spark, out_dir)).ensure(
        build, repr(years), force
    )
