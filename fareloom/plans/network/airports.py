"""Airport graph analysis: centrality and catchment areas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, min_by, struct

from fareloom.carriers import SCHEDULED_CLASSES
from fareloom.operators.graph import connected_components
from fareloom.operators.pagerank import pagerank
from fareloom.operators.proximity import build_proximity_edges
from fareloom.scratch import materialize
from fareloom.sources.tables import read_table

CATCHMENT_MILES = 50.0


def compute_airport_centrality(segments: DataFrame) -> DataFrame:
    """Compute yearly airport PageRank, weighted by scheduled seats. Scores sum to 1 per year."""
    is_flight = (col("seats") > 0) & (col("origin") != col("dest"))
    edges = (
        segments.filter(col("service_class").isin(*SCHEDULED_CLASSES) & is_flight)
        .groupBy("year", col("origin").alias("src"), col("dest").alias("dst"))
        .agg(F.sum("seats").alias("weight"))
    )
    return pagerank(edges, ["year"]).withColumnRenamed("node", "airport")


def build_airport_catchments(
    airports: DataFrame, markets: DataFrame, radius_miles: float = CATCHMENT_MILES
) -> DataFrame:
    """Assign airports to catchments and sum departing passengers per airport and catchment.

    Two airports are connected if they serve the same city or lie within ``radius_miles`` of each
    other. A catchment is a connected component, identified by its smallest airport code.
    """
    location = struct(
        "city_market_id",
        col("latitude_deg").alias("lat"),
        col("longitude_deg").alias("lon"),
    )
    nodes = materialize(
        airports.filter(isnotnull("iata_code"))
        .groupBy(col("iata_code").alias("node"))
        .agg(min_by(location, "ident").alias("listed"))
        .select("node", "listed.*")
    )
    min_node_per_city = nodes.groupBy("city_market_id").agg(F.min("node").alias("dst"))
    city_edges = nodes.withColumnRenamed("node", "src").join(
        min_node_per_city, "city_market_id"
    )
    edges = city_edges.select("src", "dst").unionByName(
        build_proximity_edges(nodes, radius_miles)
    )

    departing_pax = (
        markets.groupBy("origin").agg(F.sum("passengers")).toDF("node", "passengers")
    )
    members = materialize(
        nodes.join(connected_components(edges), "node", "left")
        .join(departing_pax, "node", "left")
        .select(
            col("node").alias("iata_code"),
            coalesce("component", "node").alias("catchment"),
            coalesce("passengers", lit(0)).alias("passengers"),
        )
    )
    catchment_totals = members.groupBy("catchment").agg(
        count("*").alias("n_airports"),
        F.sum("passengers").alias("catchment_passengers"),
    )
    return members.join(catchment_totals, "catchment").select(
        "iata_code", "catchment", "n_airports", "passengers", "catchment_passengers"
    )


def run_airport_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute airport centrality as a data-driven counterpart to the list of hubs."""
    return compute_airport_centrality(read_table(spark, data_dir, "traffic_segments"))


def run_airport_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into catchment areas, a wider market definition than the city."""
    return build_airport_catchments(
        read_table(spark, data_dir, "airports"),
        read_table(spark, data_dir, "survey_markets"),
    )
