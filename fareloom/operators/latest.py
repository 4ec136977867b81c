"""Deduplication that keeps the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ranked by ``order_cols`` descending with nulls last.

    Null keys are treated as equal. Spark plans the row-number filter as a window group limit on
    both sides of the shuffle, so each task emits at most one row per key, even for hot keys.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, order_cols))
    ranked_df = df.withColumn("_place", row_number().over(window))
    return ranked_df.filter(col("_place") == 1).drop("_place")
