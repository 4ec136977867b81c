"""As-of join: match each row to another table's latest row from the same or an earlier period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lead, least, sequence

from fareloom.sizing import measure_and_broadcast_if_small


def asof_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Left-join each row to the latest ``right`` row with the same keys at or before its period.

    ``period_col`` is an integer index of calendar periods, such as quarters, and ``right`` must be
    unique per key and period. The result includes ``periods_old``, the age of the matched row.

    Each right row is forward-filled until the next row for its key. This turns the range join into
    an equi-join, which avoids sorting the left side or comparing all pairs of rows within a key.
    """
    window = Window.partitionBy(*keys).orderBy(period_col)
    valid_from = col(period_col)
    valid_until = coalesce(lead(period_col).over(window) - 1, valid_from)
    forward_filled_df = (
        right.withColumn("_until", valid_until)
        .withColumn("_covered", explode(sequence(valid_from, "_until")))
        .withColumnRenamed(period_col, "_since")
    )
    max_periods = measure_and_broadcast_if_small(
        right.groupBy(*keys).agg(F.max(period_col).alias("_newest"))
    )
    return (
        left.join(max_periods, list(keys), "left")
        .withColumn("_covered", least(period_col, "_newest"))
        .join(forward_filled_df, [*keys, "_covered"], "left")
        .withColumn("periods_old", col(period_col) - col("_since"))
        .drop("_since", "_until", "_covered", "_newest")
    )
