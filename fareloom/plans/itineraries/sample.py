"""Deterministic sampling of complete itineraries for trial runs."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, pmod, xxhash64

from fareloom.concurrency import run_concurrently
from fareloom.scratch import resolve_output_dir
from fareloom.sources.store import StoredTable
from fareloom.sources.tables import read_table

_HASH_RANGE = 2**53

_COUNT_COLUMN_BY_TABLE = {
    "survey_tickets": "n_tickets",
    "survey_markets": "n_markets",
    "survey_coupons": "n_coupons",
}


def is_sampled(rate: float, seed: int) -> Column:
    """Return a predicate that is true if a row's itinerary is in the sample.

    Sampling uses a hash of ``itin_id``, so every table selects the same itineraries without a join.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"The sampling rate must lie between 0 and 1, not {rate}.")
    return pmod(xxhash64(lit(seed), "itin_id"), lit(_HASH_RANGE)) < int(
        rate * _HASH_RANGE
    )


def run_itinerary_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rate: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write samples of the three survey tables and return their row counts per itinerary."""
    out_dir = resolve_output_dir(spark, out_dir)
    sample_filter = is_sampled(rate, seed)

    def write_sample(table_name: str) -> DataFrame:
        sample = read_table(spark, data_dir, table_name).filter(sample_filter)
        stored = StoredTable(spark, f"{out_dir}/sample/{table_name}").write(sample)
        return stored.select("itin_id", lit(table_name).alias("source"))

    samples = run_concurrently(
        spark, [partial(write_sample, name) for name in _COUNT_COLUMN_BY_TABLE]
    )
    counts = [
        count_if(col("source") == name).alias(count_column)
        for name, count_column in _COUNT_COLUMN_BY_TABLE.items()
    ]
    return reduce(DataFrame.unionByName, samples).groupBy("itin_id").agg(*counts)
