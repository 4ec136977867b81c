"""Grid-based spatial join that builds edges between nearby geographic points."""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor

from fareloom.functions.geo import (
    EARTH_RADIUS_MILES,
    earth_centred_miles,
    great_circle_miles,
)

_GRID_CELL_COLUMNS = ["cube_x", "cube_y", "cube_z"]

# Offsets to all grid cells within one cell diagonal, covering each cell pair in one direction only.
_NEIGHBOR_OFFSETS = [
    offset for offset in itertools.product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
]


def build_proximity_edges(points: DataFrame, max_miles: float) -> DataFrame:
    """Build ``src``, ``dst`` edges that connect points at most ``max_miles`` apart.

    ``points`` has a unique ``node`` with its ``lat`` and ``lon``. Points are bucketed into cubic
    grid cells whose diagonal is that distance, so all points in a cell are within range of each
    other and link to one anchor node. A point also links to the anchor of a neighboring cell if any
    point in that cell is within range. This gives the same connected components as linking every
    pair in range, but a dense area yields only a few edges per point.
    """
    chord = (
        2
        * EARTH_RADIUS_MILES
        * math.sin(min(max_miles / EARTH_RADIUS_MILES, math.pi) / 2)
    )
    cell_size = chord / math.sqrt(3)
    coordinates = zip(
        _GRID_CELL_COLUMNS, earth_centred_miles("lat", "lon"), strict=True
    )
    bucketed_points = points.dropna(subset=["lat", "lon"]).select(
        "node",
        "lat",
        "lon",
        *(floor(coord / cell_size).alias(name) for name, coord in coordinates),
    )
    distinct_points = bucketed_points.groupBy(*_GRID_CELL_COLUMNS, "lat", "lon").agg(
        F.min("node").alias("node")
    )

    offsets_sql = ", ".join(f"array{offset}" for offset in _NEIGHBOR_OFFSETS)
    probes = distinct_points.withColumn(
        "step", explode(expr(f"array({offsets_sql})"))
    ).select(
        "node",
        col("lat").alias("probe_lat"),
        col("lon").alias("probe_lon"),
        *(
            (col(name) + col("step")[axis]).alias(name)
            for axis, name in enumerate(_GRID_CELL_COLUMNS)
        ),
    )
    same_cell = [
        col(f"probe.{name}") == col(f"spot.{name}") for name in _GRID_CELL_COLUMNS
    ]
    is_in_range = (
        great_circle_miles("probe_lat", "probe_lon", "lat", "lon") <= max_miles
    )
    matched_probes = probes.alias("probe").join(
        distinct_points.alias("spot"), [*same_cell, is_in_range], "left_semi"
    )

    anchors = distinct_points.groupBy(*_GRID_CELL_COLUMNS).agg(
        F.min("node").alias("dst")
    )
    node_cells = bucketed_points.select("node", *_GRID_CELL_COLUMNS).unionByName(
        matched_probes.select("node", *_GRID_CELL_COLUMNS)
    )
    return node_cells.join(anchors, _GRID_CELL_COLUMNS).select(
        col("node").alias("src"), "dst"
    )
