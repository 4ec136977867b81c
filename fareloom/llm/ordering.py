"""Global prefix sums over sort keys of any type, without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from fareloom.scratch import materialize
from fareloom.sources.tables import literal_table


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the sum of the integer ``weight`` over all preceding rows.

    Rows are range-partitioned by ``order_by``. One total per shuffle partition is collected to
    the driver and used to offset the running sums of later partitions.
    """
    ranged_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    offsets, total = [], 0
    for partition_id, subtotal in sorted(
        ranged_df.groupBy("_range").agg(F.sum(weight)).collect()
    ):
        offsets.append((partition_id, total))
        total += subtotal
    offsets_df = literal_table(df.sparkSession, offsets, "_range int, _carried long")
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranged_df.join(broadcast(offsets_df), "_range")
        .withColumn(output_col, col("_carried") + F.sum(weight).over(window) - weight)
        .drop("_range", "_carried")
    )
