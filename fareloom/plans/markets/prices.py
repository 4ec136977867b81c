"""Compute inflation-adjusted fares, fare dispersion and year-over-year fare changes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    lag,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from fareloom.functions.periods import QUARTER, SERIES_YEARS, YearSpan, quarter_of_month
from fareloom.operators.order_statistics import (
    Gini,
    LowerQuantile,
    compute_group_statistics,
)
from fareloom.plans.panel.fares import (
    MARKET_QUARTER,
    PRODUCT_KEY,
    aggregate_fare_products,
    read_fare_rows,
)
from fareloom.plans.supporting.price_index import (
    flat_file_observations,
    build_monthly_indexes,
)
from fareloom.scratch import materialize_with_metrics
from fareloom.sources.tables import read_table

BASE_YEAR = 2019


def with_deflator(
    df: DataFrame, indexes: DataFrame, base_year: int = BASE_YEAR
) -> DataFrame:
    """Add each quarter's ``cpi`` and the ``deflator`` that converts to ``base_year`` prices.

    Uses the air transport CPI, averaged over the months with non-null values.
    """
    cpi = col("cpi_air_transport")
    monthly_cpi, metrics = materialize_with_metrics(
        indexes.select("year", quarter_of_month().alias("quarter"), cpi),
        base=avg(when(col("year") == base_year, cpi)),
    )
    # Safe to broadcast: one row per calendar quarter, regardless of ticket volume.
    quarterly_cpi = broadcast(monthly_cpi.groupBy(*QUARTER).agg(avg(cpi).alias("cpi")))
    deflator = try_divide(lit(metrics["base"]).cast("double"), "cpi")
    return df.join(quarterly_cpi, list(QUARTER), "left").withColumn(
        "deflator", deflator
    )


def compute_real_fares(
    products: DataFrame, indexes: DataFrame, base_year: int = BASE_YEAR
) -> DataFrame:
    """Convert each product's median and mean fare to ``base_year`` prices."""
    deflator = col("deflator")
    return with_deflator(products, indexes, base_year).select(
        *PRODUCT_KEY,
        "wtd_median_fare",
        "cpi",
        (col("wtd_median_fare") * deflator).alias("real_median_fare"),
        (col("avg_fare") * deflator).alias("real_avg_fare"),
    )


def compute_fare_dispersion(fares: DataFrame) -> DataFrame:
    """Compute passenger-weighted fare percentiles and Gini per carrier, market and quarter."""
    keys = [*MARKET_QUARTER, "op_carrier"]
    statistics = {
        **{
            f"p{p}_fare": LowerQuantile("market_fare", p, "passengers")
            for p in (10, 50, 90)
        },
        "gini": Gini("market_fare", "passengers"),
    }
    dispersion = compute_group_statistics(
        fares, keys, statistics, sums={"passengers": col("passengers")}
    )
    return dispersion.select(*keys, "passengers", *statistics)


def compute_yearly_fare_change(products: DataFrame) -> DataFrame:
    """Compute year-over-year fare indexes per carrier and quarter.

    Only products sold in the same quarter of both years are included.
    ``base_weighted`` is the Laspeyres index, ``current_weighted`` the Paasche index, and
    ``fare_index`` their geometric mean, the Fisher index.
    """
    product_window = Window.partitionBy(
        "quarter", "market_id", "op_carrier", "n_connections"
    )
    observation = struct("year", col("wtd_median_fare").alias("price"), "passengers")
    period_cols = {
        "new": observation,
        "old": lag(observation).over(product_window.orderBy("year")),
    }

    def compute_price_index(weight_period: str) -> Column:
        quantity = col(f"{weight_period}.passengers")
        return F.sum(col("new.price") * quantity) / F.sum(col("old.price") * quantity)

    return (
        products.withColumns(period_cols)
        .filter(col("old.year") == col("year") - 1)
        .groupBy(*QUARTER, "op_carrier")
        .agg(
            count("*").alias("n_products"),
            compute_price_index("old").alias("base_weighted"),
            compute_price_index("new").alias("current_weighted"),
        )
        .withColumn("fare_index", sqrt(col("base_weighted") * col("current_weighted")))
    )


def run_real_fares(
    spark: SparkSession,
    data_dir: str,
    base_year: int = BASE_YEAR,
    years: YearSpan = SERIES_YEARS,
) -> DataFrame:
    """Deflate the panel's fares using the air transport price index for ``years``."""
    products = aggregate_fare_products(
        read_fare_rows(spark, data_dir), "wtd_median_fare"
    )
    observations = flat_file_observations(
        read_table(spark, data_dir, "price_index_lines")
    )
    return compute_real_fares(
        products, build_monthly_indexes([observations], years), base_year
    )


def run_fare_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fare dispersion within each carrier, market and quarter."""
    return compute_fare_dispersion(read_fare_rows(spark, data_dir))


def run_fare_change_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each carrier's fares against the same quarter of the previous year."""
    return compute_yearly_fare_change(
        aggregate_fare_products(read_fare_rows(spark, data_dir), "wtd_median_fare")
    )
