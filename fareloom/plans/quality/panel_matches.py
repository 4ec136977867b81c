"""Join match rates for the analysis panel.

The panel's left joins retain products with no capacity or fuel price. A late filing or a changed
carrier code therefore shows up only as nulls, which later exclude the product from estimation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, try_divide, when

from fareloom.functions.numeric import total
from fareloom.functions.periods import QUARTER
from fareloom.plans.panel.analysis import read_or_build_panel


def compute_panel_match_rates(panel: DataFrame) -> DataFrame:
    """Compute passenger-weighted capacity and fuel cost match rates by carrier and quarter.

    The capacity rate covers only nonstop products, since connecting ones may have no capacity.
    """
    passengers = col("passengers")
    nonstop_pax = when(col("n_connections") == 0, passengers)
    pax_with_capacity = total(when(isnotnull("seats"), nonstop_pax))
    pax_with_fuel_cost = total(when(isnotnull("fuel_cost_iv"), passengers))
    return panel.groupBy(*QUARTER, "op_carrier").agg(
        count("*").alias("n_products"),
        F.sum(passengers).alias("passengers"),
        try_divide(pax_with_capacity, F.sum(nonstop_pax)).alias("capacity_share"),
        try_divide(pax_with_fuel_cost, F.sum(passengers)).alias("fuel_cost_share"),
    )


def run_panel_match_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the panel's capacity and fuel cost match rates by carrier and quarter."""
    return compute_panel_match_rates(read_or_build_panel(spark, data_dir, out_dir))
