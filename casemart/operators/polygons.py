"""Point-in-polygon join, implemented as an equi-join on grid cells.

Each ring is indexed on a grid scaled to its extent, so it covers a bounded number of cells
whether it is a block or a county. Cells are thin horizontal strips that intersect few edges. Each
point probes one cell per grid resolution and is tested only against the edges in its strip.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    floor,
    forall,
    greatest,
    least,
    log,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from casemart.functions.coordinates import is_finite
from casemart.storage.scratch import materialize

_CELL_KEY = ["_side", "_column", "_strip"]
_STRIPS_PER_SIDE = 8


def join_points_to_polygons(
    points: DataFrame, x_col: str, y_col: str, areas: DataFrame, area_id_col: str
) -> DataFrame:
    """Add the minimum id and ``match_count`` of the areas whose ``boundary`` contains each point.

    ``points`` must have no duplicate rows. Containment follows the planar even-odd rule. Rings
    with fewer than four vertices or a missing coordinate never match.
    """
    point_x, point_y = col(x_col), col(y_col)
    ring_index = materialize(
        _index_rings_by_cell(
            _compute_ring_bounds(areas.select(area_id_col, "boundary")), area_id_col
        ),
        "rings",
    )
    probes = (
        points.withColumn("_side", ring_index.agg(collect_set("_side")).scalar())
        .withColumn("_side", explode_outer("_side"))
        .withColumns({"_column": _column(point_x), "_strip": _strip(point_y)})
    )
    cell_conditions = [
        col(f"probe.{name}") == col(f"ring.{name}") for name in _CELL_KEY
    ]
    within_x_bounds = point_x.between(col("_x0"), col("_x1"))
    matched_area_id = when(
        _contains_point(col("_edges"), point_x, point_y), col(area_id_col)
    )
    return (
        probes.alias("probe")
        .join(ring_index.alias("ring"), [*cell_conditions, within_x_bounds], "left")
        .select(*points.columns, matched_area_id.alias(area_id_col))
        .groupBy(*points.columns)
        .agg(
            F.min(area_id_col).alias(area_id_col),
            count(area_id_col).alias("match_count"),
        )
    )


def _compute_ring_bounds(areas: DataFrame) -> DataFrame:
    """Drop invalid rings and add each remaining ring's bounding box and grid cell ``_side``."""
    has_finite_coords = forall(
        "boundary", lambda vertex: is_finite(vertex["x"]) & is_finite(vertex["y"])
    )
    extent = greatest(col("_x1") - col("_x0"), col("_y1") - col("_y0"))
    return (
        areas.where((size("boundary") >= 4) & has_finite_coords)
        .withColumns(
            {
                "_x0": array_min("boundary.x"),
                "_x1": array_max("boundary.x"),
                "_y0": array_min("boundary.y"),
                "_y1": array_max("boundary.y"),
            }
        )
        .where(extent > 0)
        .withColumn("_side", F.pow(4.0, floor(log(4.0, extent))))
    )


def _index_rings_by_cell(rings: DataFrame, area_id_col: str) -> DataFrame:
    """Return one row per ring and bounding-box cell, with the ``_edges`` in that cell's strip."""
    ring_cols = [area_id_col, "_side", "_x0", "_x1"]
    start, end = col("start"), col("end")
    min_y = least(start["y"], end["y"])
    max_y = greatest(start["y"], end["y"])
    slope = (end["x"] - start["x"]) / (end["y"] - start["y"])
    edge = struct(
        "start.*", slope.alias("slope"), min_y.alias("low"), max_y.alias("high")
    )
    return (
        rings.select("*", posexplode("boundary").alias("position", "start"))
        .selectExpr(
            *ring_cols, "start", "boundary[(position + 1) % size(boundary)] as end"
        )
        .where(start["y"] != end["y"])
        .withColumn("_strip", explode(sequence(_strip(min_y), _strip(max_y))))
        .groupBy(*ring_cols, "_strip")
        .agg(collect_list(edge).alias("_edges"))
        .withColumn(
            "_column", explode(sequence(_column(col("_x0")), _column(col("_x1"))))
        )
    )


def _column(x: Column) -> Column:
    return floor(x / col("_side"))


def _strip(y: Column) -> Column:
    return floor(y / col("_side") * _STRIPS_PER_SIDE)


def _contains_point(edges: Column, x: Column, y: Column) -> Column:
    """Return whether a ray cast from the point in the +x direction crosses an odd number of edges."""

    def intersects_ray(edge: Column) -> Column:
        spans_y = (edge["low"] <= y) & (y < edge["high"])
        return spans_y & (x < edge["x"] + (y - edge["y"]) * edge["slope"])

    return size(F.filter(edges, intersects_ray)) % 2 == 1
