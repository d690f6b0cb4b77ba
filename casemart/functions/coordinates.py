"""Validation and conversion of request coordinates."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, log, radians, sqrt, tan

from casemart.schemas import COORDINATE_COLUMNS

EARTH_RADIUS_METERS = 6_378_137.0


def is_finite(value: Column) -> Column:
    """Return whether a value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < math.inf


def has_place() -> Column:
    """Return whether a request has valid coordinates. The source encodes unknown values as 0."""
    x, y = col("coord_x"), col("coord_y")
    return coalesce(is_finite(x) & is_finite(y) & (x != 0) & (y != 0), lit(False))


def normalize_signed_zeros() -> dict[str, Column]:
    """Return a ``withColumns`` mapping that converts -0.0 to 0.0 in the four coordinate columns."""
    return {col_name: expr(f"{col_name} + 0d") for col_name in COORDINATE_COLUMNS}


def length(dx: Column, dy: Column) -> Column:
    """Return the Euclidean length of the vector ``(dx, dy)``."""
    return sqrt(dx * dx + dy * dy)


def to_web_mercator(longitude: Column, latitude: Column) -> tuple[Column, Column]:
    """Project longitude and latitude in degrees to spherical Web Mercator coordinates in meters."""
    northing = log(tan(math.pi / 4 + radians(latitude) / 2))
    return EARTH_RADIUS_METERS * radians(longitude), EARTH_RADIUS_METERS * northing
