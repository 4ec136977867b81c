"""Population by metro area and year, unpivoted from files with one column per year."""

import logging
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, regexp_extract

from fareloom.errors import MissingDataError
from fareloom.functions.cells import parse_integer
from fareloom.functions.periods import SERIES_YEARS, YearSpan
from fareloom.scratch import resolve_output_dir
from fareloom.sources.store import StoredTable
from fareloom.sources.tables import read_table
from fareloom.sources.text_files import DelimitedFile, read_preferred_file

log = logging.getLogger(__name__)

METRO_FILE = "metro_pop.csv"

# Area types to include, identified by code in the metro file and by name in the annual vintages.
METRO_CODE = "M1"
AREA_TYPES = ("Metropolitan Statistical Area", "Micropolitan Statistical Area")

# Estimates are rebased at each census, so no vintage is used across this boundary.
CENSUS_YEAR = 2020

# Headers of the annual estimate columns. The metro file may have extra text around the year.
_VINTAGE_HEADER_PATTERN = r"POPESTIMATE(\d{4})"
_METRO_HEADER_PATTERN = r"POPESTIMATE\w*?(\d{4})\w*"


def metro_population(files: DataFrame) -> DataFrame:
    """Return one row per metropolitan area and year with a non-null population."""
    source = read_preferred_file(
        files.filter(col("file_name") == METRO_FILE), "metro population"
    )
    return (
        _unpivot_area_years(source, [METRO_CODE], _METRO_HEADER_PATTERN)
        .filter(isnotnull("population"))
        .withColumn("cbsa", parse_integer(col("cbsa"), "int"))
    )


def combine_population_vintages(
    files: DataFrame, years: YearSpan = SERIES_YEARS
) -> DataFrame:
    """Union annual metro and micro area populations from the pre- and post-census vintages.

    Years before the census use the final pre-census vintage; the rest use the latest fetched
    vintage up to ``years.end``. If one period has no vintage, log a warning and use the other.
    """
    vintage, year = col("vintage"), col("year")
    periods = []
    if years.start < CENSUS_YEAR:
        periods.append((vintage == CENSUS_YEAR - 1, year < CENSUS_YEAR, "before"))
    if years.end >= CENSUS_YEAR:
        periods.append(
            (vintage.between(CENSUS_YEAR, years.end), year >= CENSUS_YEAR, "since")
        )

    vintage_files = files.filter(col("dataset") == "population")
    period_dfs = []
    for is_candidate, in_period, label in periods:
        description = f"population {label} {CENSUS_YEAR}"
        try:
            source = read_preferred_file(
                vintage_files.filter(is_candidate), description, -vintage
            )
        except MissingDataError as error:
            log.warning("%s", error)
        else:
            estimates = _unpivot_area_years(source, AREA_TYPES, _VINTAGE_HEADER_PATTERN)
            period_dfs.append(estimates.filter(in_period & years.holds()))
    if not period_dfs:
        raise MissingDataError("No population vintage can be read.")
    unioned_df = reduce(DataFrame.unionByName, period_dfs)
    return unioned_df.withColumnsRenamed({"cbsa": "cbsa_code", "name": "cbsa_name"})


def _unpivot_area_years(
    source: DelimitedFile, area_types: Sequence[str], header_pattern: str
) -> DataFrame:
    """Unpivot the file's year columns, excluding county and division rows."""
    wide_df = source.read(lambda header: header.strip().upper())
    if "LSAD" in wide_df.columns:
        wide_df = wide_df.filter(col("LSAD").isin(*area_types))
    year_columns = [
        name for name in wide_df.columns if re.fullmatch(header_pattern, name)
    ]
    if not year_columns:
        raise MissingDataError(f"{source.name} has no population columns.")
    return wide_df.unpivot(["CBSA", "NAME"], year_columns, "header", "cell").select(
        col("CBSA").alias("cbsa"),
        col("NAME").alias("name"),
        regexp_extract("header", header_pattern, 1).cast("smallint").alias("year"),
        parse_integer(col("cell")).alias("population"),
    )


def store_population_vintages(
    files: DataFrame, out_dir: str, years: YearSpan, force: bool
) -> DataFrame:
    """Materialize the combined population table."""
    table = StoredTable(files.sparkSession, f"{out_dir}/msa_population")
    return table.ensure(
        lambda: combine_population_vintages(files, years), repr(years), force
    )


def run_metro_population(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, force: bool = False
) -> DataFrame:
    """Materialize the population of each metropolitan area by year."""
    files = read_table(spark, data_dir, "support_files")
    table = StoredTable(spark, f"{resolve_output_dir(spark, out_dir)}/metro_population")
    return table.ensure(lambda: metro_population(files), force=force)


def run_metro_population_vintages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    force: bool = False,
    years: YearSpan = SERIES_YEARS,
) -> DataFrame:
    """Materialize annual metro and micro area populations across two vintages."""
    files = read_table(spark, data_dir, "support_files")
    return store_population_vintages(
        files, resolve_output_dir(spark, out_dir), years, force
    )
