"""Batch and streaming readers for the input tables in a data directory.

The inputs use NaN for missing values, but Spark sorts NaN above every number and propagates it
through sums. It is converted to null once, on read, so the rest of the library only handles nulls.
"""

from collections.abc import Collection, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nanvl
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareloom.sources.schemas import TABLE_SCHEMAS

# Process a backlog in micro-batches of this size, so an interruption loses only one batch of work.
MAX_BATCH_BYTES = 512 * 1024**3


def nan_to_null(df: DataFrame, keep_nan: Collection[str] = ()) -> DataFrame:
    """Replace NaN with null in all floating-point columns except those in ``keep_nan``."""
    cleaned_columns = {
        name: nanvl(name, lit(None).cast(sql_type))
        for name, sql_type in df.dtypes
        if sql_type in ("float", "double") and name not in keep_nan
    }
    return df.withColumns(cleaned_columns) if cleaned_columns else df


def read_table(
    spark: SparkSession, data_dir: str, name: str, keep_nan: Collection[str] = ()
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema.

    Columns in ``keep_nan`` are left unchanged so filters on them can be pushed down to the scan.
    """
    raw_df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )
    return nan_to_null(raw_df, keep_nan)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table, reading at most ``files_per_batch`` files per micro-batch."""
    rate_limit = {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    if files_per_batch is not None:
        rate_limit = {"maxFilesPerTrigger": files_per_batch}
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(**rate_limit)
    # Use a glob pattern so the path can be either a single file or a directory.
    return nan_to_null(reader.parquet(f"{data_dir}/{{{name}.parquet}}"))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows that has a known size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
