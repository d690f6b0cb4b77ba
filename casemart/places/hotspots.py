"""Hotspot detection using grid heatmaps, density-based clustering and monthly streaks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    struct,
    try_add,
    when,
)

from casemart.functions.coordinates import has_place
from casemart.functions.labels import most_frequent
from casemart.functions.times import month_index, month_start
from casemart.operators.boxes import ProximityThreshold, point
from casemart.operators.proximity import (
    find_connected_components,
    find_sparse_neighbors,
)
from casemart.operators.sessions import sessionize
from casemart.schemas import LOCATION_COLUMNS
from casemart.storage.scratch import materialize

_CELL_KEY = ["cell_x", "cell_y"]


def count_by_location(requests: DataFrame) -> DataFrame:
    """Return each distinct valid location with its ``row_count``."""
    return (
        requests.where(has_place())
        .groupBy(*LOCATION_COLUMNS)
        .agg(count("*").alias("row_count"))
    )


def build_heatmap_grid(requests: DataFrame, cell_size: float = 250.0) -> DataFrame:
    """Count requests per grid cell and surrounding 3x3 block, and flag strict local maxima.

    Each cell's count is exploded to its eight neighbors to avoid a self-join.
    """
    cell_columns = [
        floor(col(axis) / cell_size).alias(name)
        for axis, name in zip(LOCATION_COLUMNS, _CELL_KEY)
    ]
    cell_counts = (
        requests.where(has_place())
        .groupBy(*cell_columns, "subject_name")
        .count()
        .groupBy(*_CELL_KEY)
        .agg(
            F.sum("count").alias("rows"),
            most_frequent("subject_name", "count").alias("subject"),
        )
    )
    offsets = explode(lit([-1, 0, 1]))
    is_center = expr("dx = 0 and dy = 0")
    row_count = col("rows")
    center_count = F.max(when(is_center, row_count))
    max_neighbor_count = F.max(when(is_center, 0).otherwise(row_count))
    target_cell = [
        try_add(name, offset).alias(name)
        for name, offset in zip(_CELL_KEY, ["dx", "dy"])
    ]
    return (
        cell_counts.withColumn("dx", offsets)
        .withColumn("dy", offsets)
        .groupBy(*target_cell)
        .agg(
            center_count.alias("rec_count"),
            F.sum(row_count).alias("block_count"),
            (center_count > max_neighbor_count).alias("is_peak"),
            F.max(when(is_center, col("subject"))).alias("top_subject"),
        )
        .where("rec_count is not null")
    )


def find_monthly_streaks(requests: DataFrame, min_months: int = 3) -> DataFrame:
    """Find streaks of consecutive months with requests for the same location and subject."""
    group_keys = [*LOCATION_COLUMNS, "subject_name"]
    open_events = (
        requests.dropna(subset=["case_id", "subject_name", "open_datetime"])
        .where(has_place())
        .withColumn("month", month_index(col("open_datetime")))
    )
    first_month = col("first")
    last_month = col("last")
    return (
        sessionize(open_events, group_keys, "month", gap=2, member="case_id")
        .select(
            *group_keys,
            month_start(first_month).alias("first_month"),
            month_start(last_month).alias("last_month"),
            (last_month - first_month + 1).alias("month_count"),
            col("members").alias("case_count"),
        )
        .where(col("month_count") >= min_months)
    )


def find_dbscan_clusters(
    requests: DataFrame, radius: float = 50.0, min_samples: int = 20
) -> DataFrame:
    """Run exact DBSCAN on locations weighted by row count.

    A location is a *core point* if at least ``min_samples`` rows lie within ``radius`` of it.
    Connected core points form a cluster, labeled by its minimum core point. Non-core points take
    the minimum label among their core neighbors, if any.
    """
    threshold = ProximityThreshold(radius)
    point_column = point(lit(0), struct(*LOCATION_COLUMNS), *map(col, LOCATION_COLUMNS))
    points = count_by_location(requests).select(
        lit("place").alias("kind"), point_column, "row_count"
    )
    points = materialize(points, "places")

    non_core_points = materialize(
        _find_non_core_points(points, threshold, min_samples), "outer"
    )
    core_points = find_connected_components(
        points.join(non_core_points, "point", "left_anti"), threshold
    )
    core_points = materialize(core_points.drop("cluster_size"), "core")
    border_labels = (
        find_sparse_neighbors(non_core_points, core_points, threshold)
        .groupBy(col("center").alias("point"))
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    labeled_points = core_points.withColumn("is_core", lit(True)).unionByName(
        non_core_points.join(border_labels, "point", "left").withColumn(
            "is_core", lit(False)
        )
    )
    return labeled_points.selectExpr(
        "point.id.*",
        "row_count",
        "is_core",
        "cluster_id.coord_x as cluster_x",
        "cluster_id.coord_y as cluster_y",
    )


def _find_non_core_points(
    points: DataFrame, threshold: ProximityThreshold, min_samples: int
) -> DataFrame:
    """Return the non-core (border and noise) points.

    All points in a cell with at least ``min_samples`` rows are core, so they need no distance
    computation. The neighbor search covers only sparse cells, each of which has fewer than
    ``min_samples`` points.
    """
    cell_points = threshold.in_cells(points)
    dense_cells = cell_points.groupBy("key").agg(F.sum("row_count").alias("rows"))
    dense_cells = materialize(dense_cells.where(col("rows") >= min_samples), "heavy")
    center_count = when(col("center") == col("point"), col("row_count"))
    return (
        find_sparse_neighbors(
            cell_points.join(dense_cells, "key", "left_anti"), points, threshold
        )
        .groupBy("kind", "center")
        .agg(
            F.sum("row_count").alias("rows_around"),
            F.max(center_count).alias("row_count"),
        )
        .where(col("rows_around") < min_samples)
        .selectExpr("kind", "center as point", "row_count")
    )
