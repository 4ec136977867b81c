"""Read yearly Parquet files with schema drift in their columns and numeric type widths."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from fareloom.errors import MissingDataError
from fareloom.sources.filesystem import Folder
from fareloom.sources.tables import nan_to_null


def read_yearly_files(
    spark: SparkSession, folder: str, prefix: str, schema: str
) -> DataFrame:
    """Read every file or directory named ``<prefix>_YYYY[.parquet]`` in one scan, adding ``year``.

    Schema merging fails on mixed numeric widths, so ``schema`` must specify each column's widest type.
    The Parquet reader upcasts narrower types and returns null for columns missing from a file.
    """
    name_pattern = rf"{re.escape(prefix)}_(\d{{4}})(?:\.parquet)?"
    source_dir = Folder(spark, folder)
    file_names = [
        name for name in source_dir.find("*") if re.fullmatch(name_pattern, name)
    ]
    if not file_names:
        raise MissingDataError(f"No {prefix}_YYYY files are stored in {folder}.")
    df = spark.read.schema(schema).parquet(
        *(f"{source_dir.path}/{name}" for name in file_names)
    )
    year = regexp_extract("_metadata.file_path", rf".*/{name_pattern}(?:/[^/]+)?\z", 1)
    return nan_to_null(df.select(year.cast("smallint").alias("year"), "*"))
