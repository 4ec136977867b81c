"""Measure the two focus carriers' market overlap and the effect of a merger on concentration."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    min_by,
    row_number,
    struct,
    when,
)

from fareloom.carriers import FOCUS_CARRIERS
from fareloom.functions.numeric import total
from fareloom.plans.panel.fares import CITY_PAIR, MARKET_QUARTER, read_fare_rows
from fareloom.sizing import measure_and_broadcast_if_small


def _passengers_for_carriers(*carriers: str) -> Column:
    return when(col("op_carrier").isin(*carriers), col("passengers"))


def filter_focus_carrier_markets(
    fares: DataFrame, focus: Sequence[str] = FOCUS_CARRIERS
) -> DataFrame:
    """Keep all carriers' fare rows in markets that a focus carrier serves in any period.

    ``fares`` is the output of ``filter_fare_rows``.
    """
    is_focus = col("op_carrier").isin(*focus)
    focus_markets = measure_and_broadcast_if_small(
        fares.filter(is_focus).select(*CITY_PAIR).distinct()
    )
    return fares.join(focus_markets, list(CITY_PAIR), "left_semi").select(
        "mkt_id",
        *MARKET_QUARTER,
        col("op_carrier").alias("operating_carrier"),
        "passengers",
        "market_fare",
        is_focus.alias("is_focus"),
    )


def compute_market_concentration(
    fares: DataFrame, focus: tuple[str, str] = FOCUS_CARRIERS
) -> DataFrame:
    """Compute the HHI per market and quarter, before and after merging the ``focus`` carriers.

    The Herfindahl-Hirschman index (HHI) uses percentage shares, so a monopoly scores 10,000.
    Merging two carriers adds twice the product of their shares.
    """
    passengers = col("passengers")
    total_pax = F.sum(passengers)
    first_share, second_share = (
        100 * (total(_passengers_for_carriers(code)) / total_pax) for code in focus
    )
    return (
        fares.groupBy(*MARKET_QUARTER, "op_carrier")
        .agg(total_pax.alias("passengers"))
        .groupBy(*MARKET_QUARTER)
        .agg(
            total_pax.alias("total_pax"),
            count("*").alias("n_carriers"),
            min_by("op_carrier", struct(-passengers, "op_carrier")).alias("leader"),
            (10_000 * (F.sum(F.pow(passengers, 2)) / F.pow(total_pax, 2))).alias("hhi"),
            (2 * first_share * second_share).alias("hhi_delta"),
        )
        .withColumn("hhi_combined", col("hhi") + col("hhi_delta"))
    )


def find_top_overlap_markets(fares: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each year's ``top_n`` overlap markets by the focus carriers' combined passengers."""
    focus_pax_aggs = {
        f"{code.lower()}_pax": F.sum(_passengers_for_carriers(code))
        for code in FOCUS_CARRIERS
    }
    is_focus = col("op_carrier").isin(*FOCUS_CARRIERS)
    carrier_totals = fares.groupBy("year", "market_id", "op_carrier").agg(
        F.sum("passengers").alias("passengers"),
        bool_or(col("n_connections") == 0).alias("flies_nonstop"),
    )
    markets = carrier_totals.groupBy("year", "market_id").agg(
        *(passengers.alias(name) for name, passengers in focus_pax_aggs.items()),
        (F.sum(_passengers_for_carriers(*FOCUS_CARRIERS)) / F.sum("passengers")).alias(
            "combined_share"
        ),
        count_if(~is_focus).alias("n_rivals"),
        (count_if(is_focus & col("flies_nonstop")) == 2).alias("both_nonstop"),
    )
    first_pax, second_pax = map(col, focus_pax_aggs)
    rank_window = Window.partitionBy("year").orderBy(
        (first_pax + second_pax).desc(), "market_id"
    )
    return (
        markets.dropna(subset=list(focus_pax_aggs))
        .select(
            "year", row_number().over(rank_window).alias("place"), *markets.columns[1:]
        )
        .filter(col("place") <= top_n)
    )


def run_focus_carrier_markets(
    spark: SparkSession, data_dir: str, focus: Sequence[str] = FOCUS_CARRIERS
) -> DataFrame:
    """Extract the ticket records of every market in which a focus carrier is present."""
    return filter_focus_carrier_markets(read_fare_rows(spark, data_dir), focus)


def run_market_concentration(
    spark: SparkSession, data_dir: str, focus: tuple[str, str] = FOCUS_CARRIERS
) -> DataFrame:
    """Measure concentration per market and quarter, and its increase if two carriers merge."""
    return compute_market_concentration(read_fare_rows(spark, data_dir), focus)


def run_top_overlap_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each year's 20 largest markets served by both focus carriers."""
    return find_top_overlap_markets(read_fare_rows(spark, data_dir))
