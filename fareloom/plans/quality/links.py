"""Integrity checks for missing, duplicate or inconsistent ticket, market and coupon records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnull, lit

from fareloom.functions.numeric import count_distinct_tinyints
from fareloom.sizing import repartition_by_keys
from fareloom.sources.tables import read_table


def find_integrity_violations(
    tickets: DataFrame, markets: DataFrame, coupons: DataFrame
) -> DataFrame:
    """Return one row per invalid itinerary and ``problem``, with the discrepancy count in ``n``.

    The tables are unioned and aggregated rather than joined, so duplicates cause no fan-out and
    use no extra memory. Nearly every trip is its own group, so the partition count scales with the
    row count. In the union, only tickets have a null ``mkt_id`` and only coupons have ``seq_num``.
    """
    unioned_df = (
        coupons.select("itin_id", "mkt_id", "seq_num")
        .unionByName(markets.select("itin_id", "mkt_id"), allowMissingColumns=True)
        .unionByName(tickets.select("itin_id", "coupons"), allowMissingColumns=True)
    )
    n_rows = unioned_df.count()
    repartitioned_df = repartition_by_keys(unioned_df, n_rows, "itin_id", "mkt_id")
    trip_counts = repartitioned_df.groupBy("itin_id", "mkt_id").agg(
        count_if(isnull("seq_num")).alias("own_rows"),
        count("seq_num").alias("coupon_rows"),
        count_distinct_tinyints("seq_num").alias("legs"),
        F.max("coupons").alias("stated_legs"),
    )
    is_ticket = isnull("mkt_id")
    n_parent_rows = col("own_rows")
    n_legs = col("legs")
    checks = {
        "no_ticket": 1 - count_if(is_ticket),
        "no_market": count_if(n_parent_rows == 0),
        "no_coupons": count_if(~is_ticket & (n_legs == 0)),
        "coupon_count": F.max("stated_legs") - F.sum(n_legs),
        "repeated": F.sum(
            greatest(n_parent_rows - 1, lit(0)) + col("coupon_rows") - n_legs
        ),
    }
    by_itinerary = repartition_by_keys(trip_counts, n_rows, "itin_id").groupBy(
        "itin_id"
    )
    violation_counts = by_itinerary.agg(
        *(expr.alias(name) for name, expr in checks.items())
    )
    return violation_counts.unpivot("itin_id", list(checks), "problem", "n").filter(
        col("n") != 0
    )


def run_survey_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itineraries with integrity violations across the ticket, market and coupon tables."""
    table_names = ("survey_tickets", "survey_markets", "survey_coupons")
    return find_integrity_violations(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
