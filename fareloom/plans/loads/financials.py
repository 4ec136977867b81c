"""Combine the four finance schedules into annual financial ratios per carrier."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, try_divide, when

from fareloom.concurrency import run_concurrently
from fareloom.plans.loads.finance import BALANCE_SHEET, EXPENSES, FUEL, OPERATIONS
from fareloom.plans.loads.loader import (
    get_dataset_table,
    load_dataset,
    build_shared_catalog,
)
from fareloom.scratch import resolve_output_dir
from fareloom.sources.tables import read_table

# The ratios of each schedule, defined as (numerator, denominator) column pairs.
_SCHEDULE_RATIOS = (
    (
        OPERATIONS,
        {
            "revenue_per_asm": ("op_revenues", "avail_seat_miles"),
            "cost_per_asm": ("op_expenses", "avail_seat_miles"),
            "labor_share": ("labor", "op_expenses"),
            "fuel_share": ("fuel_oil", "op_expenses"),
        },
    ),
    (
        EXPENSES,
        {
            "flying_share": ("flying_ops", "total_op_exp"),
            "maintenance_share": ("maintenance", "total_op_exp"),
        },
    ),
    (FUEL, {"fuel_price": ("tdomt_cost", "tdomt_gallons")}),
    (
        BALANCE_SHEET,
        {
            "net_margin": ("net_income", "op_revenues"),
            "leverage": ("tot_liabilities", "tot_assets"),
        },
    ),
)


def compute_carrier_financials(spark: SparkSession, finance_dir: str) -> DataFrame:
    """Compute ratios for each year and carrier in any of the four schedules in ``finance_dir``.

    Each is a ratio of sums over the rows where both numerator and denominator are non-null.
    """
    ratio_dfs = [
        get_dataset_table(spark, layout, finance_dir)
        .read()
        .dropna(subset=["year", "unique_carrier"])
        .groupBy("year", col("unique_carrier").alias("carrier"))
        .agg(
            *(
                _ratio_of_sums(*operands).alias(name)
                for name, operands in ratios.items()
            )
        )
        for layout, ratios in _SCHEDULE_RATIOS
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), ratio_dfs
    )
    return combined.groupBy("year", "carrier").agg(
        count("*").cast("int").alias("n_schedules"),
        *(F.max(name).alias(name) for _, ratios in _SCHEDULE_RATIOS for name in ratios),
    )


def _ratio_of_sums(numerator: str, denominator: str) -> Column:
    has_both = isnotnull(numerator) & isnotnull(denominator)
    return try_divide(
        *(F.sum(when(has_both, col(name))) for name in (numerator, denominator))
    )


def run_carrier_financials(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load any missing finance schedules, then compute annual financial ratios per carrier."""
    out_dir = resolve_output_dir(spark, out_dir)
    finance_dir = f"{out_dir}/finance"
    missing_layouts = [
        layout
        for layout, _ in _SCHEDULE_RATIOS
        if not get_dataset_table(spark, layout, finance_dir).exists()
    ]
    if missing_layouts:
        archives = read_table(spark, data_dir, "source_archives")
        load = partial(
            load_dataset,
            archives,
            catalog=build_shared_catalog(archives, missing_layouts, out_dir),
        )
        run_concurrently(
            spark, [partial(load, layout, finance_dir) for layout in missing_layouts]
        )
    return compute_carrier_financials(spark, finance_dir)
