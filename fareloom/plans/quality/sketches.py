"""Single-pass profiling of the raw ticket sample using fixed-size sketches per group."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from fareloom.functions.geo import market_id
from fareloom.functions.numeric import total
from fareloom.functions.periods import QUARTER, period_label
from fareloom.scratch import resolve_output_dir
from fareloom.sources.store import StoredTable
from fareloom.sources.tables import read_table

FARE_PERCENTILES = {"p01": 0.01, "p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of each quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14

# This many counters keep the error in a market's count below 0.05% of the total rows.
_MAX_TRACKED_MARKETS = 6_000

# Every task emits a sketch for each of a few groups, so pre-merge them in this many buckets.
_NUM_MERGE_BUCKETS = 256


def _get_merge_bucket() -> Column:
    return spark_partition_id() % _NUM_MERGE_BUCKETS


def estimate_fare_quantiles(markets: DataFrame) -> DataFrame:
    """Estimate fare percentiles per carrier and quarter, before any fare rule is applied."""
    probabilities = list(FARE_PERCENTILES.values())
    estimates = percentile_approx("market_fare", probabilities, _QUANTILE_ACCURACY)
    return (
        markets.filter(isnotnull("operating_carrier") & isnotnull("market_fare"))
        .groupBy(*QUARTER, "operating_carrier")
        .agg(
            count("*").alias("n_rows"),
            *(
                estimates[index].alias(name)
                for index, name in enumerate(FARE_PERCENTILES)
            ),
        )
    )


def quarter_sketches(markets: DataFrame) -> DataFrame:
    """Compute quarterly row counts and HyperLogLog sketches of itineraries and airport pairs."""
    columns = {
        "itineraries": F.col("itin_id"),
        "airport_pairs": xxhash64("origin", "dest"),
    }
    sketches = (
        hll_sketch_agg(col, _HLL_PRECISION).alias(name) for name, col in columns.items()
    )
    return (
        markets.withColumn("part", _get_merge_bucket())
        .groupBy(*QUARTER, "part")
        .agg(count("*").alias("n_rows"), *sketches)
        .groupBy(*QUARTER)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(hll_union_agg(name).alias(name) for name in columns),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge ``quarter_sketches`` to estimate distinct counts by quarter, year and ``all``."""
    agg_exprs = [
        total("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("itineraries")).alias("n_itineraries"),
        hll_sketch_estimate(hll_union_agg("airport_pairs")).alias("n_airport_pairs"),
    ]
    periods = explode(array(period_label(), F.col("year").cast("string")))
    period_counts = (
        sketches.withColumn("period", periods).groupBy("period").agg(*agg_exprs)
    )
    return period_counts.unionByName(
        sketches.agg(lit("all").alias("period"), *agg_exprs)
    )


def find_heavy_hitter_markets(
    markets: DataFrame, min_share: float = 0.003
) -> DataFrame:
    """Return markets estimated to account for at least ``min_share`` of a year's records."""
    market_key = market_id("origin_city_market_id", "dest_city_market_id").alias(
        "market_id"
    )
    sketch = expr(f"approx_top_k_accumulate(market_id, {_MAX_TRACKED_MARKETS})")
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(counters), {_MAX_TRACKED_MARKETS})"
    )
    return (
        markets.select("year", market_key)
        .dropna()
        .withColumn("part", _get_merge_bucket())
        .groupBy("year", "part")
        .agg(sketch.alias("counters"), count("*").alias("year_rows"))
        .groupBy("year")
        .agg(top_k.alias("frequent"), F.sum("year_rows").alias("year_rows"))
        .select("year", inline("frequent").alias("market_id", "est_rows"), "year_rows")
        .filter(F.col("est_rows") >= min_share * F.col("year_rows"))
    )


def run_approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fare quantiles over the raw sample to help set and monitor the fare bounds."""
    return estimate_fare_quantiles(read_table(spark, data_dir, "survey_markets"))


def run_approx_survey_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write quarterly sketches and use them to estimate distinct itineraries and airport pairs."""
    table = StoredTable(spark, f"{resolve_output_dir(spark, out_dir)}/quarter_sketches")
    sketches = quarter_sketches(read_table(spark, data_dir, "survey_markets"))
    return estimate_distinct_counts(table.write(sketches))


def run_heavy_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each year's heavy-hitter markets by share of records."""
    return find_heavy_hitter_markets(read_table(spark, data_dir, "survey_markets"))
