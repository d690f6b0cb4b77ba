"""Bounding boxes and grids for spatiotemporal proximity search without all-pairs comparison.

Points are aggregated into bounding *boxes* that store their extent, count, and first and last
point. These summaries are enough to accept or prune most pairs of boxes. Only unresolved boxes
are subdivided and compared again, so a million reports from one address need no more comparisons
than a single report.

A points DataFrame has a :func:`point` and a ``kind``. Only points of the same kind are compared.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    rint,
    struct,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from casemart.functions.coordinates import length
from casemart.functions.keys import fingerprint
from casemart.functions.times import floor_to_multiple
from casemart.operators.skew import join_lookup
from casemart.storage.scratch import materialize

TILE_KEY = ["tile", "kind"]

_CELLS_PER_TILE = 16
_PERIODS_PER_TILE = 4
_PARTS_PER_AXIS = 4
_SMALL_BOX_MAX_POINTS = 32


def point(t: Column, point_id: Column, x: Column, y: Column) -> Column:
    """Build a point struct with an integer time and a unique ``id``. Points sort by time, then id."""
    return struct(t.alias("t"), point_id.alias("id"), x.alias("x"), y.alias("y")).alias(
        "point"
    )


def distance(left: Column, right: Column) -> Column:
    """Return the planar distance between two points."""
    return length(left["x"] - right["x"], left["y"] - right["y"])


def point_to_box(point_col: Column) -> Column:
    """Return the bounding box of a single point."""
    bounds = {
        "x0": point_col["x"],
        "x1": point_col["x"],
        "y0": point_col["y"],
        "y1": point_col["y"],
    }
    fields = bounds | {"first": point_col, "last": point_col}
    return struct(*(value.alias(name) for name, value in fields.items()))


def is_small(box: Column) -> Column:
    """Return whether a box has few enough points to compare them individually."""
    return box["size"] <= _SMALL_BOX_MAX_POINTS


def box_distance(left: Column, right: Column) -> Column:
    """Return the minimum distance between two bounding boxes."""

    def axis_gap(min_field: str, max_field: str) -> Column:
        return greatest(
            left[min_field] - right[max_field],
            right[min_field] - left[max_field],
            lit(0.0),
        )

    return length(axis_gap("x0", "x1"), axis_gap("y0", "y1"))


@dataclass(frozen=True)
class TileGrid:
    """A spatiotemporal grid that turns a proximity search into an equi-join.

    A box is replicated to all tiles within ``margin`` around it and ``window`` after it. The padded
    box must fit within a tile's ``side`` and ``span``, which limits it to eight copies.
    """

    side: float
    margin: float
    span: int = 1
    window: int = 0

    def own(self, df: DataFrame, point_col: Column) -> DataFrame:
        """Add the :data:`TILE_KEY` of the tile that contains ``point_col``."""
        spatial_indices = (_index(point_col[axis], self.side) for axis in "xy")
        return df.withColumn(
            "tile",
            xxhash64(
                "kind", *spatial_indices, floor_to_multiple(point_col["t"], self.span)
            ),
        )

    def around(self, df: DataFrame, box: Column) -> DataFrame:
        """Replicate each row to every tile its padded box overlaps, adding the :data:`TILE_KEY`."""

        def axis_indices(axis: str) -> list[Column]:
            bounds = box[f"{axis}0"] - self.margin, box[f"{axis}1"] + self.margin
            return [_index(bound, self.side) for bound in bounds]

        time_bounds = box["first"]["t"], box["last"]["t"] + self.window
        time_buckets = [floor_to_multiple(time, self.span) for time in time_bounds]
        tile_bounds = {
            "tile_x": axis_indices("x"),
            "tile_y": axis_indices("y"),
            "tile_t": time_buckets,
        }
        for name, endpoints in tile_bounds.items():
            df = df.withColumn(name, explode(array_distinct(array(*endpoints))))
        return df.withColumn("tile", xxhash64("kind", *tile_bounds)).drop(*tile_bounds)


@dataclass(frozen=True)
class ProximityThreshold:
    """Points are neighbors if they are at most ``radius`` apart in space and ``window`` in time."""

    radius: float
    window: int = 0

    @property
    def cell_side(self) -> float:
        """The largest power-of-two side whose cell diagonal fits the radius; division by it is exact."""
        return 2.0 ** math.floor(math.log2(self.radius / math.sqrt(2)))

    def in_cells(self, points: DataFrame) -> DataFrame:
        """Add the ``key`` of each point's grid cell. All points in a cell are mutual neighbors."""
        point_col, side = col("point"), self.cell_side
        period = floor_to_multiple(point_col["t"], self.window + 1)
        return _with_box_key(
            points,
            "kind",
            _index(point_col["x"], side),
            _index(point_col["y"], side),
            period,
        )

    @property
    def cell_tiles(self) -> TileGrid:
        """A grid with a fixed number of cells per tile, which bounds the join fan-out."""
        side = self.cell_side * _CELLS_PER_TILE
        span = (self.window + 1) * _PERIODS_PER_TILE
        return TileGrid(side, self.radius + self.cell_side, span, self.window)

    @property
    def point_tiles(self) -> TileGrid:
        """A grid for individual points with the same time. The margin allows for rounding error."""
        return TileGrid(side=3 * self.radius, margin=1.01 * self.radius)

    def reaches(self, earlier: Column, later: Column) -> Column:
        """Return whether the ``earlier`` and ``later`` points are neighbors."""
        within_window = later["t"] - earlier["t"] <= self.window
        return within_window & (distance(earlier, later) <= self.radius)

    def may_reach(self, earlier: Column, later: Column) -> Column:
        """Return whether a point in the ``earlier`` box could have a neighbor in the ``later`` box."""
        within_window = later["first"]["t"] - earlier["last"]["t"] <= self.window
        return within_window & (box_distance(earlier, later) <= self.radius)


def aggregate_boxes(
    keyed_points: DataFrame, group_col: str, *extra_aggs: Column
) -> DataFrame:
    """Aggregate points into one ``box`` per ``key`` and ``group_col``, plus any ``extra_aggs``."""
    box = expr(
        """struct(key, count(*) as size, min(point) as first, max(point) as last,
                  min(point.x) as x0, max(point.x) as x1, min(point.y) as y0, max(point.y) as y1)"""
    )
    return (
        keyed_points.groupBy("key", group_col)
        .agg(box.alias("box"), *extra_aggs)
        .drop("key")
    )


def split(keyed_points: DataFrame, boxes: DataFrame, *, in_time: bool) -> DataFrame:
    """Subdivide the given boxes and return their points, each with the ``key`` of its child box.

    A large box is split on a grid over its extent. A small box is split by distinct position and,
    with ``in_time``, also by time. ``parent`` holds each point's previous key.
    """
    point_col, box = col("point"), col("box")

    def child_position(axis: str) -> Column:
        low, high = box[f"{axis}0"], box[f"{axis}1"]
        grid_index = floor(
            try_divide(point_col[axis] - low, high - low) * _PARTS_PER_AXIS
        )
        max_index = lit(_PARTS_PER_AXIS - 1)
        return when(is_small(box), point_col[axis]).otherwise(
            least(grid_index, max_index)
        )

    time_key = when(lit(in_time) & is_small(box), point_col["t"])
    extents = boxes.select(
        "box.key", box.dropFields("first", "last").alias("box")
    ).distinct()
    parent_boxes = materialize(extents, "boxes")
    matched_points = join_lookup(keyed_points, parent_boxes, ["key"]).selectExpr(
        "point", "box", "key as parent"
    )
    rekeyed_points = _with_box_key(
        matched_points, "parent", child_position("x"), child_position("y"), time_key
    )
    return materialize(rekeyed_points.drop("box"), "members")


def expand_to_child_boxes(
    df: DataFrame, box_col: str, child_boxes: DataFrame
) -> DataFrame:
    """Expand each row into one row per child box, replacing the box in ``box_col``.

    ``child_boxes`` is the output of :func:`split`, aggregated into boxes within each ``parent``.
    """
    parent_df = df.withColumn("parent", col(box_col)["key"]).drop(box_col)
    return parent_df.join(child_boxes.withColumnRenamed("box", box_col), "parent").drop(
        "parent"
    )


def _with_box_key(
    points: DataFrame, group_col: str, *position_cols: Column
) -> DataFrame:
    keyed_points = points.withColumn("key", struct(*position_cols))
    return keyed_points.withColumn("key", unhex(fingerprint(group_col, "key")))


def _index(coordinate: Column, side: float) -> Column:
    """Return the grid index as a double, so large coordinates cannot overflow it."""
    return rint(coordinate / side) + 0.0
