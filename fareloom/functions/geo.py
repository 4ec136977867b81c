"""Market identifiers and geospatial expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, col, concat, cos, lit, radians, sin, sqrt

EARTH_RADIUS_MILES = 3958.8


def market_id(
    origin_col: str = "origin_mkt_id", dest_col: str = "dest_mkt_id"
) -> Column:
    """Build a directional market id by joining two city ids with ``_``; null if either is null."""
    return concat(
        col(origin_col).cast("string"), lit("_"), col(dest_col).cast("string")
    )


def great_circle_miles(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the haversine distance in miles between two points given in degrees."""
    sin_half_dlat = sin(radians(col(lat_b) - col(lat_a)) / 2)
    sin_half_dlon = sin(radians(col(lon_b) - col(lon_a)) / 2)
    cos_lat_product = cos(radians(lat_a)) * cos(radians(lat_b))
    haversine = sin_half_dlat * sin_half_dlat + cos_lat_product * (
        sin_half_dlon * sin_half_dlon
    )
    half_angle = atan2(sqrt(F.abs(haversine)), sqrt(F.abs(1 - haversine)))
    return 2 * EARTH_RADIUS_MILES * half_angle


def earth_centred_miles(lat: str, lon: str) -> list[Column]:
    """Convert to Earth-centred x, y, z, avoiding discontinuities at the antimeridian and poles."""
    xy_radius = cos(radians(lat)) * EARTH_RADIUS_MILES
    return [
        xy_radius * cos(radians(lon)),
        xy_radius * sin(radians(lon)),
        sin(radians(lat)) * EARTH_RADIUS_MILES,
    ]
