"""Helpers for downcasting numeric columns to narrower storage types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from fareloom.functions.cells import INTEGER_BITS


def downcast_doubles(df: DataFrame) -> DataFrame:
    """Cast every double column to a 32-bit float; meant as the last step before a write."""
    return df.withColumns(
        {
            name: col(name).cast("float")
            for name, sql_type in df.dtypes
            if sql_type == "double"
        }
    )


def profile_integer_ranges(
    df: DataFrame, period_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return the null count, value range and narrowest types for each period and integer column.

    ``period_type`` fits that period's values and ``table_type`` fits those of all periods. Write
    the table with ``table_type`` so that all its files share one schema.
    """
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count_if(col(name).isNull()).alias("n_null"),
            F.min(name).cast("bigint").alias("min_value"),
            F.max(name).cast("bigint").alias("max_value"),
        )
        for name in columns
    ]
    profiles_df = df.groupBy(period_col).agg(array(*profiles).alias("profiles"))
    window = Window.partitionBy("column_name")
    table_min = F.min("min_value").over(window)
    table_max = F.max("max_value").over(window)
    return profiles_df.select(period_col, inline("profiles")).withColumns(
        {
            "period_type": _select_narrowest_type(col("min_value"), col("max_value")),
            "table_type": _select_narrowest_type(table_min, table_max),
        }
    )


def _select_narrowest_type(min_value: Column, max_value: Column) -> Column:
    candidate_types = []
    for sql_type, bits in INTEGER_BITS.items():
        limit = 2 ** (bits - 1)
        in_range = min_value.isNull() | (
            (min_value >= -limit) & (max_value <= limit - 1)
        )
        candidate_types.append(when(in_range, sql_type))
    return coalesce(*candidate_types)
