"""Null-aware numeric expressions and aggregates."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    log,
    rint,
    shiftright,
    try_divide,
    when,
)


def clip(value: Column, lower: float, upper: float | None = None) -> Column:
    """Clip ``value`` to a range. Unlike ``greatest`` and ``least``, this preserves nulls."""
    clipped = when(value < lower, lower)
    if upper is not None:
        clipped = clipped.when(value > upper, upper)
    return clipped.otherwise(value)


def floored_log(value: Column, floor: float) -> Column:
    """Return the natural logarithm of ``value`` after clipping it to a minimum of ``floor``."""
    return log(clip(value, floor))


def round_half_even(value: Column, digits: int) -> Column:
    """Round to ``digits`` decimal places with ties to even, using binary floating point.

    ``bround`` uses a double's decimal representation, so it breaks some ties differently.
    """
    scale = float(10**digits)
    return rint(value * scale) / scale


def indicator(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return coalesce(condition, lit(False)).cast("tinyint")


def total(value: Column | str) -> Column:
    """Aggregate function: return the sum of non-null values, or 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Aggregate function: return the weighted mean of ``value_col``, which must have no nulls."""
    return try_divide(F.sum(col(value_col) * col(weight_col)), F.sum(weight_col))


def count_distinct_tinyints(value_col: str) -> Column:
    """Aggregate function: return the exact distinct count of a ``tinyint`` column.

    Tracks the 256 possible values in a bitmap of four 64-bit words. This avoids an extra shuffle
    and, unlike ``count_distinct``, is supported in streaming aggregations.
    """
    bit_index = col(value_col).cast("int") + 128
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), bit_index.bitwiseAND(63)
    )
    bitmap_words = [
        bit_or(when(shiftright(bit_index, 6) == i, bit_mask).otherwise(0))
        for i in range(4)
    ]
    return reduce(add, map(bit_count, bitmap_words))
