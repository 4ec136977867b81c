"""Cluster similar markets to identify comparison markets for the overlap markets."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, log, stddev_pop

from fareloom.functions.numeric import indicator, weighted_mean
from fareloom.operators.kmeans import fit_centres, nearest_centre
from fareloom.plans.panel.fares import build_carrier_flags, read_fare_rows
from fareloom.scratch import materialize_with_metrics, resolve_output_dir
from fareloom.sources.store import StoredTable
from fareloom.sources.tables import literal_table

N_CLUSTERS = 8
FEATURES = ("ln_pax", "ln_fare", "nonstop_share", "lcc_share")

# A standard deviation up to this value is rounding error, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def build_market_features(fares: DataFrame) -> DataFrame:
    """Compute each market's size, fare level, and nonstop and low-cost shares over all periods."""
    flags = {
        "is_nonstop": indicator(col("n_connections") == 0),
        **build_carrier_flags(),
    }
    return (
        fares.withColumns(flags)
        .groupBy("market_id")
        .agg(
            log(F.sum("passengers")).alias("ln_pax"),
            log(weighted_mean("market_fare", "passengers")).alias("ln_fare"),
            weighted_mean("is_nonstop", "passengers").alias("nonstop_share"),
            weighted_mean("is_lcc", "passengers").alias("lcc_share"),
        )
    )


def cluster_markets(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the markets with their k-means ``cluster_id``, and the centres in original units.

    Features are standardized first. Clusters are initialized from the eight octants formed by
    splitting size, fare and nonstop share at their means.
    """
    markets, metrics = materialize_with_metrics(
        features,
        means=array(*map(avg, FEATURES)),
        spreads=array(*map(stddev_pop, FEATURES)),
    )
    means, stddevs = (
        np.array(metrics[name], dtype=float) for name in ("means", "spreads")
    )
    standardized = {
        f"z_{name}": (col(name) - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        for name, mean, stddev in zip(
            FEATURES, means.tolist(), stddevs.tolist(), strict=True
        )
    }
    points = markets.withColumns(standardized)
    feature_cols = list(standardized)
    octant = sum(
        indicator(col(name) > 0) * 2**bit for bit, name in enumerate(feature_cols[:3])
    )
    centres = fit_centres(points, feature_cols, N_CLUSTERS, octant)

    centre_rows = [(i, *centre) for i, centre in enumerate(means + stddevs * centres)]
    schema = ", ".join(["cluster_id int", *(f"{name} double" for name in FEATURES)])
    return (
        points.select(
            *markets.columns, nearest_centre(feature_cols, centres).alias("cluster_id")
        ),
        literal_table(features.sparkSession, centre_rows, schema).coalesce(1),
    )


def run_market_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster markets by size, fares and competition, and write the cluster centres."""
    markets, centres = cluster_markets(
        build_market_features(read_fare_rows(spark, data_dir))
    )
    StoredTable(spark, f"{resolve_output_dir(spark, out_dir)}/cluster_centres").write(
        centres
    )
    return markets
