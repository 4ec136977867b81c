"""Mapping of counties to metro areas (CBSA delineation)."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fareloom.scratch import resolve_output_dir
from fareloom.sources.store import StoredTable
from fareloom.sources.tables import read_table
from fareloom.sources.text_files import read_preferred_file

# Downloads smaller than this are error pages rather than delineation files.
MIN_EDITION_BYTES = 10_000

# Footnotes after the data rows start with one of these words.
_FOOTNOTE_PATTERN = r"\A(Source|Notes)"


def parse_metro_delineation(files: DataFrame) -> DataFrame:
    """Parse the latest complete vintage into one row of strings per county, dropping footnotes."""
    source = read_preferred_file(
        files.filter(col("dataset") == "delineation"),
        "metro delineation",
        -col("vintage"),
        title_lines=2,
        min_bytes=MIN_EDITION_BYTES,
    )
    records = source.read(lambda header: re.sub(r"[ /-]", "_", header.strip().lower()))
    first_col = col(f"`{records.columns[0]}`")
    return records.filter(first_col.isNotNull() & ~first_col.rlike(_FOOTNOTE_PATTERN))


def store_delineation(files: DataFrame, out_dir: str, force: bool) -> DataFrame:
    """Materialize the CBSA delineation table."""
    table = StoredTable(files.sparkSession, f"{out_dir}/cbsa_delineation")
    return table.ensure(lambda: parse_metro_delineation(files), force=force)


def run_metro_delineation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, force: bool = False
) -> DataFrame:
    """Materialize the mapping of counties to metro areas."""
    files = read_table(spark, data_dir, "support_files")
    return store_delineation(files, resolve_output_dir(spark, out_dir), force)
