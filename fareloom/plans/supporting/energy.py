"""Jet fuel and crude oil prices, which shift airline costs but not passenger preferences."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, collect_set, trim

from fareloom.errors import MissingDataError
from fareloom.functions.cells import parse_date, parse_real
from fareloom.functions.periods import QUARTER, SERIES_YEARS, YearSpan, calendar_parts
from fareloom.scratch import resolve_output_dir
from fareloom.sources.store import StoredTable
from fareloom.sources.tables import read_table
from fareloom.sources.text_files import dated_series, read_preferred_file

log = logging.getLogger(__name__)

WEEKLY_FUEL_SHEET = "jet_fuel_weekly.csv"

# Series IDs: weekly Gulf Coast jet fuel in dollars per gallon, daily Brent crude per barrel.
JET_FUEL_SERIES = "WJFUELUSGULF"
ENERGY_SERIES = (JET_FUEL_SERIES, "DCOILBRENTEU")


def fuel_quarterly(files: DataFrame) -> DataFrame:
    """Average weekly jet fuel prices by quarter, omitting quarters with no prices."""
    candidates = files.filter(col("file_name") == WEEKLY_FUEL_SHEET)
    source = read_preferred_file(candidates, "weekly fuel prices", title_lines=2)
    weekly_prices = source.read_by_position("week", "price").select(
        parse_date(trim("week")).alias("week"), parse_real(col("price")).alias("price")
    )
    return (
        weekly_prices.dropna()
        .withColumns(calendar_parts("week"))
        .groupBy(*QUARTER)
        .agg(avg("price").alias("jet_fuel_qtr_avg"))
    )


def parse_energy_prices(
    files: DataFrame,
    years: YearSpan = SERIES_YEARS,
    series_ids: tuple[str, ...] = ENERGY_SERIES,
) -> DataFrame:
    """Return all price observations for ``series_ids`` in ``years``, including null values.

    Log a warning for each series with no dated rows. Raise ``MissingDataError`` if all are empty.
    """
    observations = dated_series(files, series_ids)
    found_ids = observations.agg(collect_set("series_id")).first()[0]
    for series_id in sorted(set(series_ids) - set(found_ids)):
        log.warning("Series %s has no data", series_id)
    if not found_ids:
        raise MissingDataError(f"None of the series {', '.join(series_ids)} has data.")
    prices = observations.withColumnRenamed("date", "price_date")
    return prices.withColumns(calendar_parts("price_date")).filter(years.holds())


def jet_fuel_prices(files: DataFrame, years: YearSpan = SERIES_YEARS) -> DataFrame:
    """Return the jet fuel series with ``value`` renamed to ``fuel_price_per_gal``."""
    prices = parse_energy_prices(files, years, (JET_FUEL_SERIES,))
    return prices.drop("series_id").withColumnRenamed("value", "fuel_price_per_gal")


def fuel_table(spark: SparkSession, out_dir: str) -> StoredTable:
    """Return the output table for quarterly fuel prices."""
    return StoredTable(spark, f"{out_dir}/fuel_quarterly")


def store_energy_prices(
    files: DataFrame, out_dir: str, years: YearSpan, force: bool
) -> DataFrame:
    """Materialize the table of all energy price series."""
    table = StoredTable(files.sparkSession, f"{out_dir}/energy_prices_full")
    return table.ensure(lambda: parse_energy_prices(files, years), repr(years), force)


def store_jet_fuel_prices(
    files: DataFrame, out_dir: str, years: YearSpan, force: bool
) -> DataFrame:
    """Materialize the jet fuel price table."""
    table = StoredTable(files.sparkSession, f"{out_dir}/jet_fuel_prices")
    return table.ensure(lambda: jet_fuel_prices(files, years), repr(years), force)


def run_fuel_quarterly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, force: bool = False
) -> DataFrame:
    """Materialize quarterly averages of the weekly jet fuel price."""
    files = read_table(spark, data_dir, "support_files")
    table = fuel_table(spark, resolve_output_dir(spark, out_dir))
    return table.ensure(lambda: fuel_quarterly(files), force=force)


def run_energy_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    force: bool = False,
    years: YearSpan = SERIES_YEARS,
) -> DataFrame:
    """Materialize the combined jet fuel and crude price table and a separate jet fuel table."""
    files = read_table(spark, data_dir, "support_files")
    out_dir = resolve_output_dir(spark, out_dir)
    prices = store_energy_prices(files, out_dir, years, force)
    try:
        store_jet_fuel_prices(files, out_dir, years, force)
    except MissingDataError:
        log.warning("No jet fuel table is written")
    return prices
