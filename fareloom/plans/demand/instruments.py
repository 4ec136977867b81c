"""Price instruments: variables that shift a product's fare without directly affecting demand."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    avg,
    coalesce,
    col,
    count,
    desc_nulls_first,
    explode,
    isnotnull,
    lag,
    last,
    least,
    lit,
    size,
    sort_array,
    try_divide,
    when,
)

from fareloom.functions.geo import market_id
from fareloom.functions.periods import QUARTER, quarter_index, quarter_of_month
from fareloom.operators.asof import asof_join
from fareloom.plans.panel.fares import (
    CITY_PAIR,
    MARKET_QUARTER,
    PRODUCT_KEY,
    aggregate_fare_products,
    read_fare_rows,
)
from fareloom.scratch import materialize
from fareloom.sources.tables import read_table

RIVAL_COLUMNS = (
    "n_own_other",
    "n_rival",
    "n_rival_nonstop",
    "n_rival_lcc",
    "own_other_miles",
    "rival_miles",
    "nearest_rival_gap",
)

# Use decimals for sums that are later subtracted, so that equal totals cancel exactly.
_EXACT_DECIMAL_TYPE = "decimal(26, 10)"


def with_rival_instruments(products: DataFrame) -> DataFrame:
    """Add ``RIVAL_COLUMNS``, which describe the other products in the same market and quarter.

    Rival sums are the market total minus the carrier's own total, which avoids a self-join.
    """
    market_window = Window.partitionBy(*MARKET_QUARTER)
    carrier_window = Window.partitionBy(*MARKET_QUARTER, "op_carrier")
    characteristics = {
        "products": lit(1),
        "nonstop": (col("n_connections") == 0).cast("int"),
        "lcc": col("is_lcc"),
        "miles": coalesce("mkt_miles", lit(0)).try_cast(_EXACT_DECIMAL_TYPE),
    }
    market_totals = {
        f"market_{name}": F.sum(expr).over(market_window)
        for name, expr in characteristics.items()
    }
    carrier_totals = {
        f"own_{name}": F.sum(expr).over(carrier_window)
        for name, expr in characteristics.items()
    }

    def sum_over_rivals(name: str) -> Column:
        return col(f"market_{name}") - col(f"own_{name}")

    instruments = {
        "n_own_other": col("own_products") - 1,
        "n_rival": sum_over_rivals("products"),
        "n_rival_nonstop": sum_over_rivals("nonstop"),
        "n_rival_lcc": sum_over_rivals("lcc"),
        "own_other_miles": (col("own_miles") - characteristics["miles"]).cast("double"),
        "rival_miles": sum_over_rivals("miles").cast("double"),
        "nearest_rival_gap": least("gap_below", "gap_above"),
    }
    enriched = _with_rival_gap(
        products.withColumns(market_totals), "gap_below", asc_nulls_first
    )
    enriched = _with_rival_gap(enriched, "gap_above", desc_nulls_first).withColumns(
        carrier_totals
    )
    return enriched.withColumns(instruments).select(*products.columns, *RIVAL_COLUMNS)


def _with_rival_gap(
    products: DataFrame, output_col: str, sort_order: Callable[[str], Column]
) -> DataFrame:
    """Add the ``mkt_miles`` gap to the nearest preceding rival product in the given sort order.

    That rival is the row just before the current run of consecutive products from the same carrier.
    """
    sort_keys = [sort_order("mkt_miles"), sort_order("op_carrier")]
    miles_window = Window.partitionBy(*MARKET_QUARTER).orderBy(sort_keys)
    is_run_start = lag("op_carrier").over(miles_window) != col("op_carrier")
    with_run_starts = products.withColumn(
        output_col, when(is_run_start, lag("mkt_miles").over(miles_window))
    )
    nearest_rival_miles = last(output_col, ignorenulls=True).over(miles_window)
    return with_run_starts.withColumn(
        output_col, F.abs(col("mkt_miles") - nearest_rival_miles)
    )


def compute_other_market_fares(fare_rows: DataFrame) -> DataFrame:
    """For each market, compute the carrier's same-quarter mean fare in markets sharing no city.

    Uses inclusion-exclusion: take all of the carrier's markets, subtract those involving each
    city, then add back the markets between the two cities, which were subtracted twice.
    """
    carrier_quarter_keys = [*QUARTER, "op_carrier"]
    markets = materialize(
        fare_rows.groupBy(*carrier_quarter_keys, *CITY_PAIR).agg(
            F.sum("passengers").alias("passengers"),
            F.sum(col("market_fare") * col("passengers")).alias("revenue"),
        )
    )
    origin, dest = map(col, CITY_PAIR)
    both_cities = sort_array(array_distinct(array(origin, dest)))
    city_sets = array_distinct(array(array(), array(origin), array(dest), both_cities))
    exploded_markets = markets.withColumn("cities", explode(city_sets))
    city_set_totals = exploded_markets.groupBy(*carrier_quarter_keys, "cities").agg(
        count("*").alias("set_markets"),
        F.sum("passengers").alias("set_passengers"),
        F.sum(col("revenue").cast(_EXACT_DECIMAL_TYPE)).alias("set_revenue"),
    )

    def sum_other_markets(name: str) -> Column:
        return F.sum(when(size("cities") == 1, -col(name)).otherwise(col(name)))

    other_fare = try_divide(
        sum_other_markets("set_revenue").cast("double"),
        sum_other_markets("set_passengers"),
    )
    return (
        exploded_markets.join(city_set_totals, [*carrier_quarter_keys, "cities"])
        .groupBy(*QUARTER, market_id().alias("market_id"), "op_carrier")
        .agg(
            F.max(col("revenue") / col("passengers")).alias("own_fare"),
            sum_other_markets("set_markets").alias("n_other_markets"),
            sum_other_markets("set_passengers").alias("other_pax"),
            other_fare.alias("other_fare"),
        )
    )


def join_cost_shifters(products: DataFrame, filings: DataFrame) -> DataFrame:
    """Join each product to its carrier's latest filed unit costs as of that quarter."""
    unit_costs = (
        filings.filter(col("asm") > 0)
        .dropna(subset=["unique_carrier", "total_cost", "fuel_cost"])
        .groupBy(
            col("unique_carrier").alias("op_carrier"), quarter_index().alias("period")
        )
        .agg(
            (F.sum("total_cost") / F.sum("asm")).alias("cost_per_asm"),
            (F.sum("fuel_cost") / F.sum("asm")).alias("fuel_cost_per_asm"),
        )
    )
    products_with_period = products.withColumn("period", quarter_index())
    return asof_join(products_with_period, unit_costs, ["op_carrier"], "period").select(
        *PRODUCT_KEY,
        col("periods_old").alias("quarters_old"),
        "cost_per_asm",
        "fuel_cost_per_asm",
        (col("cost_per_asm") * col("mkt_distance")).alias("seat_cost"),
    )


def compute_carrier_fuel_prices(filings: DataFrame) -> DataFrame:
    """Compute each carrier's quarterly domestic fuel price as the mean of its monthly prices."""
    return (
        filings.filter(isnotnull("tdomt_cost") & (col("tdomt_gallons") > 0))
        .groupBy(col("unique_carrier").alias("op_carrier"), "year", "month")
        .agg((F.sum("tdomt_cost") / F.sum("tdomt_gallons")).alias("price"))
        .groupBy("op_carrier", "year", quarter_of_month().alias("quarter"))
        .agg(count("*").alias("n_months"), avg("price").alias("carrier_fuel_price"))
    )


def compute_route_fuel_cost(products: DataFrame, filings: DataFrame) -> DataFrame:
    """Return each product's quarterly carrier fuel price and that price multiplied by distance."""
    return products.join(
        compute_carrier_fuel_prices(filings), [*QUARTER, "op_carrier"], "left"
    ).select(
        *PRODUCT_KEY,
        coalesce("n_months", lit(0)).cast("int").alias("n_months"),
        "carrier_fuel_price",
        (col("carrier_fuel_price") * col("mkt_distance")).alias("carrier_fuel_iv"),
    )


def run_rival_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's instruments from same-carrier and rival products in its market."""
    products = aggregate_fare_products(read_fare_rows(spark, data_dir), "mkt_miles")
    return with_rival_instruments(products).select(*PRODUCT_KEY, *RIVAL_COLUMNS)


def run_other_market_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's mean fare in markets that share no city with a given market."""
    return compute_other_market_fares(read_fare_rows(spark, data_dir))


def run_panel_cost_shifters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each carrier's latest known unit costs to the panel, scaled by distance."""
    products = aggregate_fare_products(read_fare_rows(spark, data_dir), "mkt_distance")
    return join_cost_shifters(products, read_table(spark, data_dir, "carrier_costs"))


def run_route_fuel_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cost instrument from each carrier's own filed fuel price times distance."""
    products = aggregate_fare_products(read_fare_rows(spark, data_dir), "mkt_distance")
    return compute_route_fuel_cost(
        products, read_table(spark, data_dir, "fuel_filings")
    )
