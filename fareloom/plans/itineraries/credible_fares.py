"""Filter market fares using data quality checks that are only possible at the ticket level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from fareloom.functions.periods import QUARTER
from fareloom.operators.order_statistics import LowerQuantile, compute_group_statistics
from fareloom.scratch import materialize
from fareloom.sources.tables import read_table

_MARKET_COLUMNS = (
    "mkt_id",
    "itin_id",
    *QUARTER,
    "origin",
    "dest",
    "ticketing_carrier",
    "passengers",
    "market_fare",
)


def filter_credible_tickets(tickets: DataFrame, trim_percent: int = 1) -> DataFrame:
    """Return the ``itin_id`` and yield of credible, non-bulk tickets, excluding yield outliers.

    Outliers fall outside the exact lower and upper ``trim_percent`` quantiles for their quarter.
    """
    fare_per_mile = col("itin_yield")
    is_eligible = (
        (col("dollar_cred") == 1) & (col("bulk_fare") == 0) & (fare_per_mile > 0)
    )
    eligible = materialize(
        tickets.filter(is_eligible)
        .select("itin_id", *QUARTER, fare_per_mile)
        .distinct()
    )
    bounds = compute_group_statistics(
        eligible,
        QUARTER,
        {
            "lowest": LowerQuantile("itin_yield", trim_percent),
            "highest": LowerQuantile("itin_yield", 100 - trim_percent),
        },
    )
    # Safe to broadcast: one row per calendar quarter, regardless of ticket volume.
    return (
        eligible.join(broadcast(bounds), list(QUARTER))
        .filter(fare_per_mile.between(col("lowest"), col("highest")))
        .select("itin_id", fare_per_mile)
    )


def filter_credible_market_fares(markets: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return non-bulk market records that have a credible ticket, with the ticket's yield."""
    trips = markets.filter(col("bulk_fare") == 0).select(*_MARKET_COLUMNS).distinct()
    return trips.join(filter_credible_tickets(tickets), "itin_id").select(
        *_MARKET_COLUMNS, "itin_yield"
    )


def run_credible_market_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market fares whose ticket is credible, non-bulk and not a yield outlier."""
    return filter_credible_market_fares(
        read_table(spark, data_dir, "survey_markets"),
        read_table(spark, data_dir, "survey_tickets"),
    )
