"""Exact medians, weighted quantiles and Gini coefficients per group.

Spark's ``percentile`` keeps a whole group in one aggregation buffer and always interpolates.
This module reduces each group to a frequency table, one row per distinct value, with running
totals. Every statistic is then a plain ``min`` or ``sum`` over that table. Ranks are compared as
integers, so rounding cannot affect a quantile that falls exactly on a boundary.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, try_divide, when

from fareloom.operators import ordered
from fareloom.scratch import materialize


class _FrequencyRow(NamedTuple):
    """A frequency table row: value, weight, cumulative weight (``through``) and group total."""

    value: Column
    weight: Column
    through: Column
    total: Column


@dataclass(frozen=True)
class LowerQuantile:
    """The smallest value whose cumulative weight is at least ``percent`` of the total."""

    column: str
    percent: int
    weight: str | None = None

    def aggregate(self, row: _FrequencyRow) -> Column:
        """Build the aggregate expression over a group's frequency table."""
        return F.min(when(row.through * 100 >= row.total * self.percent, row.value))


@dataclass(frozen=True)
class InterpolatedQuantile:
    """The value interpolated at zero-based rank ``percent / 100 * (n - 1)`` of ``n`` sorted values.

    At 50 percent this is the usual median. Weights are frequency weights (row repeat counts).
    """

    column: str
    percent: int
    weight: str | None = None

    def aggregate(self, row: _FrequencyRow) -> Column:
        """Build the aggregate expression over a group's frequency table."""
        scaled_rank = (row.total - 1) * self.percent
        lower = F.min(when(row.through * 100 > scaled_rank, row.value))
        upper = F.min(when(row.through * 100 >= scaled_rank + 100, row.value))
        fraction = F.min(when(row.value.isNotNull(), scaled_rank % 100)) / 100
        return when(upper == lower, lower).otherwise(lower + (upper - lower) * fraction)


@dataclass(frozen=True)
class Gini:
    """Half the relative mean absolute difference, computed from ranks rather than all pairs."""

    column: str
    weight: str | None = None

    def aggregate(self, row: _FrequencyRow) -> Column:
        """Build the aggregate expression over a group's frequency table."""
        weighted_value = row.value * row.weight
        rank_factor = 2 * row.through - row.weight - row.total
        gini = try_divide(
            F.sum(weighted_value * rank_factor), F.sum(weighted_value * row.total)
        )
        return when(F.min(row.value) == F.max(row.value), 0.0).otherwise(gini)


Statistic = LowerQuantile | InterpolatedQuantile | Gini


def compute_group_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    statistics: Mapping[str, Statistic],
    sums: Mapping[str, Column] | None = None,
    max_group_rows: int = ordered.MAX_GROUP_ROWS,
) -> DataFrame:
    """Return one row per group with the named ``statistics`` and the sums of the named expressions.

    Keys must not be null and weights must be positive integers. Null values are skipped, and a
    statistic with no non-null values is null.

    Duplicate values are pre-aggregated before any shuffle. Groups with over ``max_group_rows``
    distinct values are then summed per range bucket, so no task sorts an entire skewed group.
    """
    sums = dict(sums or {})
    if not statistics:
        return rows.groupBy(*keys).agg(
            *(F.sum(expr).alias(name) for name, expr in sums.items())
        )

    measures = list(
        dict.fromkeys(statistic.column for statistic in statistics.values())
    )
    weights = {
        stat.weight: f"_weight_{stat.weight or 'rows'}" for stat in statistics.values()
    }
    sum_exprs = {f"_sum_{name}": expr for name, expr in sums.items()}
    projected_df = rows.select(
        *keys,
        array(*(col(measure).cast("double") for measure in measures)).alias("_values"),
        *(
            (col(weight) if weight else lit(1)).alias(name)
            for weight, name in weights.items()
        ),
        *(expr.alias(name) for name, expr in sum_exprs.items()),
    )

    group_keys = [*keys, "_measure"]
    weight_cols = list(weights.values())
    frequency_df = materialize(
        _aggregate_by_value(
            _unpivot_measures(projected_df, weight_cols, sum_exprs), group_keys
        )
    )
    frequency_df = ordered.with_running_totals(
        frequency_df,
        group_keys,
        "_value",
        weight_cols,
        max_group_rows,
        partition_keys=keys,
    )

    def build_aggregate(statistic: Statistic) -> Column:
        weight = weights[statistic.weight]
        value = when(col("_measure") == measures.index(statistic.column), col("_value"))
        row = _FrequencyRow(
            value, col(weight), col(f"{weight}_through"), col(f"{weight}_total")
        )
        return statistic.aggregate(row)

    return frequency_df.groupBy(*keys).agg(
        *(
            build_aggregate(statistic).alias(name)
            for name, statistic in statistics.items()
        ),
        *(F.sum(f"_sum_{name}").alias(name) for name in sums),
    )


def _unpivot_measures(
    rows: DataFrame, weights: Iterable[str], sum_cols: Iterable[str]
) -> DataFrame:
    """Unpivot to one row per input row and measure, giving null values zero weight.

    ``sum_cols`` are kept only on the first measure to avoid double counting.
    """
    has_value = col("_value").isNotNull()
    is_first_measure = col("_measure") == 0
    long_df = rows.select("*", posexplode("_values").alias("_measure", "_value")).drop(
        "_values"
    )
    return long_df.withColumns(
        {name: when(has_value, col(name)).otherwise(0) for name in weights}
        | {name: when(is_first_measure, col(name)) for name in sum_cols}
    )


def _aggregate_by_value(cells: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Aggregate to one row per group and distinct value, summing all other columns."""
    value_keys = [*group_keys, "_value"]
    sum_exprs = [
        F.sum(name).alias(name) for name in cells.columns if name not in value_keys
    ]
    return cells.groupBy(value_keys).agg(*sum_exprs)
