"""Skew-tolerant running totals and lags for groups of any size.

A window sorts each group in a single task, which becomes a straggler when one group holds a large
share of the rows. This module first splits oversized groups into *buckets*, consecutive ranges of
the sort column. The window runs per bucket, and one summary row per bucket propagates the result
across bucket boundaries. All other groups use a plain window.

Keys must not be null. The input is read several times, so it should already be materialized.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    coalesce,
    col,
    count,
    floor,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from fareloom.functions.numeric import clip
from fareloom.scratch import materialize, materialize_with_count

# Maximum number of rows from one group that a single task should sort.
MAX_GROUP_ROWS = 250_000

# Values are rarely uniformly distributed, so use more buckets than the group size alone requires.
_OVERPARTITION_FACTOR = 32

BUCKET_COLUMN = "_slice"


def split_skewed_groups(
    rows: DataFrame, keys: Sequence[str], order: str, max_rows: int = MAX_GROUP_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into groups within ``max_rows`` and oversized groups (None if there are none).

    Oversized groups get a ``BUCKET_COLUMN`` that increases with the numeric ``order`` column. Each
    is split into equal-width ranges, and any range with over ``max_rows`` rows is split again, so
    any distribution is handled. ``BUCKET_COLUMN`` is an array of the bucket indices at each level.
    Rows with equal values cannot be split across buckets.
    """
    bucket_keys = [*keys, BUCKET_COLUMN]
    bucketed_df = rows.withColumn(BUCKET_COLUMN, array().cast("array<bigint>"))
    oversized = _find_oversized_groups(bucketed_df, bucket_keys, order, max_rows)
    if oversized is None:
        return rows, None
    unskewed_df = rows.join(oversized, list(keys), "left_anti").select(rows.columns)
    bucketed_df = _assign_range_buckets(bucketed_df.join(oversized, bucket_keys), order)
    while (
        oversized := _find_oversized_groups(bucketed_df, bucket_keys, order, max_rows)
    ) is not None:
        bucketed_df = _assign_range_buckets(
            bucketed_df.join(oversized, bucket_keys, "left"), order
        )
    return unskewed_df, bucketed_df


def _find_oversized_groups(
    rows: DataFrame, bucket_keys: list[str], order: str, max_rows: int
) -> DataFrame | None:
    """Return the splittable oversized groups or buckets with their finite value bounds, or None."""
    finite_value = when(F.abs(order) < float("inf"), col(order))
    bounds = rows.groupBy(bucket_keys).agg(
        (ceil(count("*") / max_rows) * _OVERPARTITION_FACTOR).alias("_parts"),
        F.min(finite_value).alias("_low"),
        F.max(finite_value).alias("_high"),
    )
    oversized, n_oversized = materialize_with_count(
        bounds.filter(
            (col("_parts") > _OVERPARTITION_FACTOR) & (col("_low") < col("_high"))
        )
    )
    return oversized if n_oversized else None


def _assign_range_buckets(rows: DataFrame, order: str) -> DataFrame:
    """Append a bucket index to ``BUCKET_COLUMN`` for rows joined to an oversized group's bounds."""
    offset, width = (
        (col(name) - col("_low")).cast("double") for name in (order, "_high")
    )
    # Finite values map to [0, 1]. Nulls and infinities fall outside it, preserving sort order.
    position = coalesce(clip(offset / width, -1, 2), lit(-2))
    bucket_idx = floor(position * col("_parts"))
    bucket_path = when(bucket_idx.isNull(), col(BUCKET_COLUMN)).otherwise(
        array_append(BUCKET_COLUMN, bucket_idx)
    )
    return rows.withColumn(BUCKET_COLUMN, bucket_path).drop("_parts", "_low", "_high")


def running_totals_in_place(
    rows: DataFrame, keys: Sequence[str], order: str, weights: Sequence[str]
) -> DataFrame:
    """Like ``with_running_totals``, but use a plain window for groups known to fit in one task."""
    window = Window.partitionBy(*keys).orderBy(order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {f"{weight}_through": F.sum(weight).over(running_window) for weight in weights}
        | {f"{weight}_total": F.sum(weight).over(full_window) for weight in weights}
    )


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    weights: Sequence[str],
    max_rows: int = MAX_GROUP_ROWS,
    partition_keys: Sequence[str] = (),
) -> DataFrame:
    """Add each group's cumulative sum as ``<weight>_through`` and its total as ``<weight>_total``.

    Rows that tie on ``order`` accumulate one at a time, in arbitrary order. Weights must not be
    null. ``partition_keys``, a subset of ``keys``, lets a downstream aggregation on those keys
    reuse the window's shuffle.
    """
    unskewed_df, bucketed_df = split_skewed_groups(rows, keys, order, max_rows)
    if partition_keys:
        unskewed_df = unskewed_df.repartition(*partition_keys)
    unskewed_totals = running_totals_in_place(unskewed_df, keys, order, weights)
    if bucketed_df is None:
        return unskewed_totals

    bucket_keys = [*keys, BUCKET_COLUMN]
    offset_cols, adjusted_cols = {}, {}
    for weight in weights:
        cumulative_col = f"{weight}_through"
        total_col = f"{weight}_total"
        offset_cols[f"_{cumulative_col}"] = col(cumulative_col) - col(weight)
        offset_cols[f"_{total_col}"] = col(total_col)
        adjusted_cols[cumulative_col] = col(f"_{cumulative_col}") + col(cumulative_col)
        adjusted_cols[total_col] = col(f"_{total_col}")
    bucket_sums = bucketed_df.groupBy(bucket_keys).agg(
        *(F.sum(weight).alias(weight) for weight in weights)
    )
    bucket_offsets = running_totals_in_place(
        bucket_sums, keys, BUCKET_COLUMN, weights
    ).withColumns(offset_cols)
    return unskewed_totals.unionByName(
        running_totals_in_place(bucketed_df, bucket_keys, order, weights)
        .join(
            materialize(bucket_offsets.select(*bucket_keys, *offset_cols)), bucket_keys
        )
        .withColumns(adjusted_cols)
        .drop(BUCKET_COLUMN, *offset_cols)
    )


def with_previous_row(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str],
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add a ``previous`` struct of the preceding row's ``columns``, null for a group's first row.

    ``order`` must be non-null and unique within each group.
    """
    bucket_keys = [*keys, BUCKET_COLUMN]
    row_struct = struct(*columns)

    def with_lag(df: DataFrame, window_keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*window_keys).orderBy(order)
        return df.withColumn("previous", lag(row_struct).over(window))

    unskewed_df, bucketed_df = split_skewed_groups(rows, keys, order, max_rows)
    if bucketed_df is None:
        return with_lag(unskewed_df, keys)
    bucket_last_rows = bucketed_df.groupBy(bucket_keys).agg(
        max_by(row_struct, order).alias("_end")
    )
    prev_last_row = lag("_end").over(Window.partitionBy(*keys).orderBy(BUCKET_COLUMN))
    return with_lag(unskewed_df, keys).unionByName(
        with_lag(bucketed_df, bucket_keys)
        .join(
            bucket_last_rows.select(*bucket_keys, prev_last_row.alias("_carried")),
            bucket_keys,
        )
        .withColumn("previous", coalesce("previous", "_carried"))
        .drop(BUCKET_COLUMN, "_carried")
    )
