"""Completeness check of fetched archives against the periods expected by a given date."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from fareloom.functions.content import has_zip_signature
from fareloom.functions.periods import ALL_QUARTERS, YearSpan, period_label
from fareloom.sources.tables import literal_table, read_table

# Datasets by publication schedule.
QUARTERLY_DATASETS = ("coupon", "market", "ticket")
TRAFFIC_DATASETS = ("segment", "traffic")
FINANCE_DATASETS = ("p12", "p52", "p7", "p1")

DEFAULT_AS_OF = date(2024, 8, 15)


def iter_expected_periods(
    years: YearSpan, as_of: date
) -> Iterator[tuple[str, int, int | None]]:
    """Yield each dataset, year and quarter (None for annual files) due by ``as_of``.

    Ticket data is due after the quarter ends, annual traffic files from April of the same year,
    and financial schedules after the year ends.
    """
    current_quarter = (as_of.year, (as_of.month + 2) // 3)
    for year in range(years.start, years.end + 1):
        for quarter in ALL_QUARTERS:
            if (year, quarter) < current_quarter:
                yield from ((dataset, year, quarter) for dataset in QUARTERLY_DATASETS)
        if (year, 4) <= (as_of.year, as_of.month):
            yield from ((dataset, year, None) for dataset in TRAFFIC_DATASETS)
        if year < as_of.year:
            yield from ((dataset, year, None) for dataset in FINANCE_DATASETS)


def coverage_gaps(archives: DataFrame, years: YearSpan, as_of: date) -> DataFrame:
    """Label each expected period ``present``, ``failed`` (no fetch was a ZIP) or ``missing``."""
    period = period_label().alias("period")
    expected_periods = literal_table(
        archives.sparkSession,
        iter_expected_periods(years, as_of),
        "dataset string, year smallint, quarter tinyint",
    )
    fetch_counts = (
        archives.filter(years.holds())
        .withColumn(
            "quarter", when(col("dataset").isin(*QUARTERLY_DATASETS), col("quarter"))
        )
        .groupBy("dataset", period)
        .agg(
            count("*").alias("n_fetches"), count_if(has_zip_signature()).alias("n_zips")
        )
    )
    status = (
        when(col("n_fetches") == 0, "missing")
        .when(col("n_zips") == 0, "failed")
        .otherwise("present")
    )
    coverage = expected_periods.select("dataset", period).join(
        fetch_counts, ["dataset", "period"], "left"
    )
    return coverage.fillna(0).withColumn("status", status)


def run_coverage_gaps(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    start_year: int = 2019,
    end_year: int | None = None,
) -> DataFrame:
    """Report coverage from ``start_year`` to ``end_year`` (default: the year of ``as_of``)."""
    years = YearSpan(start_year, as_of.year if end_year is None else end_year)
    return coverage_gaps(read_table(spark, data_dir, "source_archives"), years, as_of)
