"""Audit of the market records rejected by the fare rules."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from fareloom.functions.numeric import total
from fareloom.functions.periods import QUARTER
from fareloom.plans.panel.fares import STANDARD_RULES, FareRules
from fareloom.scratch import resolve_output_dir
from fareloom.sources.store import StoredTable
from fareloom.sources.tables import read_table

OUTCOME_KEPT = "kept"


def with_filter_outcome(
    markets: DataFrame, rules: FareRules = STANDARD_RULES
) -> DataFrame:
    """Add an ``outcome`` column with the name of the first failed rule, or ``kept``."""
    failures = [
        when(~predicate.eqNullSafe(True), name)
        for name, predicate in rules.tests().items()
    ]
    return markets.withColumn("outcome", coalesce(*failures, lit(OUTCOME_KEPT)))


def summarize_filter_outcomes(labeled_df: DataFrame) -> DataFrame:
    """Count rows and passengers by quarter and outcome, with the share of the quarter's rows."""
    counts = labeled_df.groupBy(*QUARTER, "outcome").agg(
        count("*").alias("n_rows"), total("passengers").alias("passengers")
    )
    quarter_row_count = F.sum("n_rows").over(Window.partitionBy(*QUARTER))
    return counts.withColumn("row_share", col("n_rows") / quarter_row_count)


def run_fare_filter_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: FareRules = STANDARD_RULES,
) -> DataFrame:
    """Quarantine rejected records with their rejection reason and summarize all outcomes."""
    labeled_df = with_filter_outcome(
        read_table(spark, data_dir, "survey_markets"), rules
    )
    quarantine = StoredTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/fare_quarantine"
    )
    quarantine.write(
        labeled_df.filter(col("outcome") != OUTCOME_KEPT).withColumnRenamed(
            "outcome", "reason"
        )
    )
    return summarize_filter_outcomes(labeled_df)
