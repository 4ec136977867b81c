"""The analysis panel: products enriched with capacity, a cost instrument and market structure."""

import hashlib
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    dense_rank,
    lit,
    sort_array,
    struct,
    try_divide,
)

from fareloom.carriers import FOCUS_CARRIERS
from fareloom.concurrency import run_concurrently
from fareloom.errors import MissingDataError
from fareloom.functions.numeric import floored_log, indicator, total
from fareloom.functions.periods import QUARTER
from fareloom.operators.narrowing import downcast_doubles
from fareloom.plans.panel.capacity import (
    CAPACITY_KEY,
    capacity_table,
    run_capacity_panel,
)
from fareloom.plans.panel.fares import MARKET_QUARTER, fare_table, run_fare_panel
from fareloom.plans.supporting.energy import fuel_table, run_fuel_quarterly
from fareloom.scratch import resolve_output_dir
from fareloom.sources.store import Period, StoredTable, in_periods
from fareloom.sources.tables import literal_table

log = logging.getLogger(__name__)

_CAPACITY_COLUMNS = ("seats", "dep_performed", "weekly_freq", "load_factor")

# Columns joined from the capacity and fuel tables.
SUPPLY_COLUMNS = (*_CAPACITY_COLUMNS, "jet_fuel_qtr_avg")

# Columns that depend on the other products in the same market.
STRUCTURE_COLUMNS = ("ua_aa_overlap", "n_carriers", "mkt_total_pax", "share_inside")

# Output column -> (source column, floor that keeps the logarithm finite).
_LOG_TRANSFORMS = {
    "ln_fare": ("wtd_median_fare", 1),
    "ln_distance": ("mkt_distance", 1),
    "ln_freq": ("weekly_freq", 0.01),
}

_CAPACITY_SCHEMA = """
    year smallint, quarter tinyint, carrier string, market_id string,
    seats bigint, dep_performed bigint, weekly_freq double, load_factor double
"""
_FUEL_SCHEMA = "year smallint, quarter tinyint, jet_fuel_qtr_avg double"


def with_capacity(products: DataFrame, capacity: DataFrame) -> DataFrame:
    """Left join nonstop capacity on carrier, market and quarter; unmatched products get nulls."""
    carrier_capacity = capacity.select(*CAPACITY_KEY, *_CAPACITY_COLUMNS)
    carrier_capacity = carrier_capacity.withColumnRenamed("carrier", "op_carrier")
    joined = products.join(carrier_capacity, [*MARKET_QUARTER, "op_carrier"], "left")
    return joined.select(*products.columns, *_CAPACITY_COLUMNS)


def with_fuel_cost(products: DataFrame, fuel: DataFrame) -> DataFrame:
    """Add quarterly fuel price and a price-times-distance instrument (shifts cost, not demand)."""
    instrument = col("jet_fuel_qtr_avg") * col("mkt_distance")
    # Safe to broadcast: one row per calendar quarter, regardless of ticket volume.
    joined = products.join(broadcast(fuel), list(QUARTER), "left")
    return joined.select(
        *products.columns, "jet_fuel_qtr_avg", instrument.alias("fuel_cost_iv")
    )


def enrich_products(
    fares: DataFrame, capacity: DataFrame, fuel: DataFrame
) -> DataFrame:
    """Add the product-level columns: capacity, fuel cost and log transforms."""
    log_columns = {
        name: floored_log(col(source), floor)
        for name, (source, floor) in _LOG_TRANSFORMS.items()
    }
    return with_fuel_cost(with_capacity(fares, capacity), fuel).withColumns(log_columns)


def with_market_structure(products: DataFrame) -> DataFrame:
    """Add market structure columns to enriched products, which must cover complete markets.

    The overlap flag is computed over all periods of a market, the other columns per quarter. Both
    windows share one shuffle by market. A market has at most one product per carrier, quarter and
    number of connections, so window partitions stay small regardless of ticket volume.
    """
    market_window = Window.partitionBy("market_id")
    quarter_window = Window.partitionBy("market_id", *QUARTER)
    has_first, has_second = (
        bool_or(col("op_carrier") == code).over(market_window)
        for code in FOCUS_CARRIERS
    )
    panel = (
        products.withColumn("ua_aa_overlap", indicator(has_first & has_second))
        .withColumn(
            "carrier_no", dense_rank().over(quarter_window.orderBy("op_carrier"))
        )
        .withColumn(
            "n_carriers", F.max("carrier_no").over(quarter_window).cast("bigint")
        )
        .withColumn("mkt_total_pax", F.sum("passengers").over(quarter_window))
        .withColumn("share_inside", try_divide("passengers", "mkt_total_pax"))
    )
    base_columns = [name for name in products.columns if name not in _LOG_TRANSFORMS]
    return downcast_doubles(
        panel.select(*base_columns, *STRUCTURE_COLUMNS, *_LOG_TRANSFORMS)
    )


def analysis_panel(fares: DataFrame, capacity: DataFrame, fuel: DataFrame) -> DataFrame:
    """Build one row per fare panel row, computing in doubles and then downcasting to floats."""
    return with_market_structure(enrich_products(fares, capacity, fuel))


def summarize_panel(panel: DataFrame) -> DataFrame:
    """Return a one-row summary of the panel's size and its period, market and carrier coverage."""
    markets = panel.groupBy("market_id").agg(
        count("*").alias("n_rows"), F.max("ua_aa_overlap").alias("ua_aa_overlap")
    )
    counts = markets.agg(
        struct(
            total("n_rows").alias("n_rows"),
            count("*").alias("n_markets"),
            total("ua_aa_overlap").alias("n_overlap_markets"),
        )
    )
    coverage = panel.agg(
        sort_array(collect_set(col("year").cast("int"))).alias("years"),
        sort_array(collect_set(col("quarter").cast("int"))).alias("quarters"),
        sort_array(collect_set("op_carrier")).alias("carriers"),
    )
    return coverage.withColumn("counts", counts.scalar()).select(
        "counts.n_rows",
        lit(len(panel.columns)).alias("n_columns"),
        "years",
        "quarters",
        "counts.n_markets",
        "carriers",
        "counts.n_overlap_markets",
    )


def get_processed_dir(out_dir: str) -> str:
    """Return the directory of the cleaned tables that the panel is built from."""
    return f"{out_dir}/processed"


def get_panel_table(spark: SparkSession, out_dir: str) -> StoredTable:
    """Return the analysis panel table, partitioned by year."""
    return StoredTable(spark, f"{out_dir}/final/analysis_panel", ["year"])


def store_analysis_panel(
    spark: SparkSession, out_dir: str, quarters: Sequence[Period] | None = None
) -> DataFrame:
    """Build and store the panel from the cleaned tables, unless it is already up to date.

    ``quarters`` filters the input fares, so it also affects which markets are overlap markets.
    """
    processed_dir = get_processed_dir(out_dir)
    fares, capacity, fuel = (
        get_table(spark, processed_dir)
        for get_table in (fare_table, capacity_table, fuel_table)
    )
    if not fares.exists():
        raise MissingDataError(
            f"No fare data is stored at {fares.path}; build it first."
        )
    periods = list(fares.stamps() if quarters is None else quarters)
    input_writes = [
        {
            period: write
            for period, write in fares.last_writes().items()
            if period in periods
        }
    ]
    input_writes += [capacity.last_writes(), fuel.last_writes()]
    fingerprint = repr([sorted(map(repr, writes.items())) for writes in input_writes])

    def build() -> DataFrame:
        return analysis_panel(
            fares.read().filter(in_periods(QUARTER, periods)),
            _read_or_empty(capacity, _CAPACITY_SCHEMA),
            _read_or_empty(fuel, _FUEL_SCHEMA),
        )

    return get_panel_table(spark, out_dir).ensure(
        build, hashlib.sha256(fingerprint.encode()).hexdigest()
    )


def _read_or_empty(table: StoredTable, schema: str) -> DataFrame:
    if table.exists():
        return table.read()
    log.warning("Nothing is stored at %s; its panel columns will be null", table.path)
    return literal_table(table.spark, [], schema)


def run_analysis_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the fare, capacity and fuel tables and combine them into the analysis panel."""
    out_dir = resolve_output_dir(spark, out_dir)
    processed_dir = get_processed_dir(out_dir)
    run_concurrently(
        spark,
        [
            lambda: run_fare_panel(spark, data_dir, processed_dir),
            lambda: run_capacity_panel(spark, data_dir, processed_dir),
            lambda: run_fuel_quarterly(spark, data_dir, processed_dir),
        ],
    )
    return store_analysis_panel(spark, out_dir)


def read_or_build_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    """Read the panel from ``out_dir``, building it from the inputs only if it does not exist."""
    out_dir = resolve_output_dir(spark, out_dir)
    table = get_panel_table(spark, out_dir)
    return (
        table.read() if table.exists() else run_analysis_panel(spark, data_dir, out_dir)
    )


def run_panel_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the size and coverage of the stored analysis panel."""
    return summarize_panel(read_or_build_panel(spark, data_dir, out_dir))
