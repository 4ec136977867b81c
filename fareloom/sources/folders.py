"""Read downloaded files into DataFrames that match the input table schemas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    element_at,
    lit,
    make_valid_utf8,
    nullif,
    raise_error,
    regexp_extract,
    split,
    when,
    xxhash64,
)

from fareloom.functions.cells import parse_integer, parse_real, parse_text
from fareloom.sources.schemas import TABLE_SCHEMAS, get_column_types

# Matches the last year in a file name and an optional quarter suffix: 2019, 2019_1, 2019_Q1 or 2019q1.
_FILENAME_PERIOD_PATTERN = r".*(?<!\d)((?:19|20)\d\d)(?:(?:_Q?|q)([1-4]))?(?!\d)"

# Maps ``airports`` column names to CSV headers, where they differ.
_AIRPORT_HEADERS = {"airport_type": "type", "airport_name": "name"}

_PARSERS = {"string": parse_text, "bigint": parse_integer, "double": parse_real}


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<dataset>/*.zip`` as ``source_archives``, parsing periods from the file names.

    An overwritten file becomes a new fetch of the same URL. A name without a year raises an error.
    """
    year = _extract_period_part(1).cast("smallint")
    missing_year_error = raise_error(concat(lit("No year in the name of "), "path"))
    return spark.read.load(f"{folder}/*/*.zip", "binaryFile").select(
        xxhash64("path", "modificationTime", "length").alias("fetch_id"),
        col("path").alias("url"),
        _folder_name().alias("dataset"),
        coalesce(year, missing_year_error).alias("year"),
        _extract_period_part(2).cast("tinyint").alias("quarter"),
        col("modificationTime").alias("fetched_at"),
        lit(None).cast("string").alias("content_type"),
        "content",
    )


def read_support_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<dataset>/*`` as ``support_files``.

    ``vintage`` is the year in the file name, if any. Names starting with ``mirror`` get ``source_rank`` 2.
    """
    file_name = col("_metadata.file_name")
    return spark.read.load(f"{folder}/*/*", "binaryFile").select(
        file_name,
        _folder_name().alias("dataset"),
        _extract_period_part(1).cast("smallint").alias("vintage"),
        when(file_name.startswith("mirror"), 2)
        .otherwise(1)
        .cast("tinyint")
        .alias("source_rank"),
        "content",
    )


def read_flat_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files of any size as ``price_index_lines``, replacing invalid UTF-8 with U+FFFD.

    Files are read in parallel splits, so ``line_no`` is always null.
    """
    return spark.read.text(path).select(
        "_metadata.file_name",
        lit(None).cast("bigint").alias("line_no"),
        make_valid_utf8("value").alias("line_text"),
    )


def read_airport_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file as ``airports``. Columns are matched by header, and missing columns are null."""
    raw_df = spark.read.csv(path, header=True, escape='"')

    def parse_column(name: str, sql_type: str) -> Column:
        header = _AIRPORT_HEADERS.get(name, name)
        raw_column = col(header) if header in raw_df.columns else lit("")
        return _PARSERS[sql_type](raw_column).alias(name)

    column_types = get_column_types(TABLE_SCHEMAS["airports"])
    return raw_df.select(
        [parse_column(name, sql_type) for name, sql_type in column_types.items()]
    )


def _folder_name() -> Column:
    return element_at(split("path", "/"), -2)


def _extract_period_part(group_index: int) -> Column:
    return nullif(
        regexp_extract("_metadata.file_name", _FILENAME_PERIOD_PATTERN, group_index),
        lit(""),
    )
