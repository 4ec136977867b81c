"""Lookup tables for airport, city, carrier, state and aircraft codes."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fareloom.concurrency import run_concurrently
from fareloom.errors import MissingDataError
from fareloom.scratch import resolve_output_dir
from fareloom.sources.store import StoredTable
from fareloom.sources.tables import read_table
from fareloom.sources.text_files import read_preferred_file

log = logging.getLogger(__name__)

CODE_LOOKUPS = ("airport_id", "city_market_id", "carrier", "state")


def lookup(files: DataFrame, dataset: str) -> DataFrame:
    """Read all lookup columns as strings from the primary source, falling back to a mirror."""
    candidates = files.filter(col("dataset") == dataset)
    source = read_preferred_file(candidates, f"lookup {dataset}", col("source_rank"))
    return source.read(lambda header: header.strip().upper().replace(" ", "_"))


def select_code_descriptions(lookup_df: DataFrame) -> DataFrame:
    """Select ``code`` and ``description`` from a lookup, filling missing columns with nulls."""
    null_col = lit(None).cast("string")
    columns = [
        name if name in lookup_df.columns else null_col
        for name in ("CODE", "DESCRIPTION")
    ]
    return lookup_df.select(columns).toDF("code", "description")


def parse_aircraft_types(files: DataFrame) -> DataFrame:
    """Return aircraft type codes and descriptions. Codes keep leading zeros and may repeat."""
    return select_code_descriptions(lookup(files, "aircraft_type"))


def store_lookup(
    files: DataFrame, out_dir: str, dataset: str, force: bool
) -> DataFrame:
    """Materialize a code lookup as a table named after ``dataset``."""
    table = StoredTable(files.sparkSession, f"{out_dir}/{dataset}")
    return table.ensure(lambda: lookup(files, dataset), force=force)


def store_aircraft_types(files: DataFrame, out_dir: str, force: bool) -> DataFrame:
    """Materialize the aircraft type lookup."""
    table = StoredTable(files.sparkSession, f"{out_dir}/aircraft_type_lookup")
    return table.ensure(lambda: lookup(files, "aircraft_type"), force=force)


def run_code_lookups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, force: bool = False
) -> DataFrame:
    """Materialize each readable lookup and return the union of their codes and descriptions."""
    files = read_table(spark, data_dir, "support_files")
    out_dir = resolve_output_dir(spark, out_dir)

    def try_build_lookup(dataset: str) -> DataFrame | None:
        try:
            lookup_df = store_lookup(files, out_dir, dataset, force)
        except MissingDataError as error:
            log.warning("%s", error)
            return None
        return select_code_descriptions(lookup_df).select(
            lit(dataset).alias("lookup_name"), "*"
        )

    results = run_concurrently(
        spark, [partial(try_build_lookup, dataset) for dataset in CODE_LOOKUPS]
    )
    lookup_dfs = [result for result in results if result is not None]
    if not lookup_dfs:
        raise MissingDataError("No code lookup can be read.")
    return reduce(DataFrame.unionByName, lookup_dfs)


def run_aircraft_type_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, force: bool = False
) -> DataFrame:
    """Materialize the aircraft type lookup and return its codes and descriptions."""
    files = read_table(spark, data_dir, "support_files")
    return select_code_descriptions(
        store_aircraft_types(files, resolve_output_dir(spark, out_dir), force)
    )
