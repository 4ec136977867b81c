"""Reconciliation of the expanded ticket sample with carrier-reported traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, try_divide, when

from fareloom.carriers import SAMPLE_EXPANSION
from fareloom.functions.numeric import total
from fareloom.functions.periods import QUARTER
from fareloom.plans.itineraries.linkage import COUPON_KEY
from fareloom.plans.panel.capacity import filter_carrier_segments
from fareloom.sources.tables import read_table

_LEG_KEY = [*QUARTER, "carrier", "origin", "dest"]


def reconcile_traffic(coupons: DataFrame, segments: DataFrame) -> DataFrame:
    """Full outer join expanded survey and reported passenger totals on carrier, leg and quarter."""
    total_pax = total("passengers")
    survey_df = (
        coupons.withColumnRenamed("operating_carrier", "carrier")
        .filter(isnotnull("carrier"))
        .select(*COUPON_KEY, *_LEG_KEY, "passengers")
        .distinct()
        .groupBy(_LEG_KEY)
        .agg((total_pax * SAMPLE_EXPANSION).alias("survey_pax"))
    )
    traffic_df = (
        filter_carrier_segments(segments)
        .groupBy(_LEG_KEY)
        .agg(total_pax.alias("traffic_pax"))
    )
    found_in = (
        when(isnull("traffic_pax"), "survey")
        .when(isnull("survey_pax"), "traffic")
        .otherwise("both")
    )
    return survey_df.join(traffic_df, _LEG_KEY, "full").withColumns(
        {"found_in": found_in, "ratio": try_divide("survey_pax", "traffic_pax")}
    )


def run_survey_traffic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the expanded ticket sample with reported traffic on every flight leg."""
    return reconcile_traffic(
        read_table(spark, data_dir, "survey_coupons"),
        read_table(spark, data_dir, "traffic_segments"),
    )
