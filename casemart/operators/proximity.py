"""Exact proximity searches that prune and subdivide boxes (see :mod:`casemart.operators.boxes`)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    when,
)

from casemart.operators.boxes import (
    TILE_KEY,
    ProximityThreshold,
    point_to_box,
    distance,
    is_small,
    split,
    aggregate_boxes,
    expand_to_child_boxes,
)
from casemart.operators.components import connected_components
from casemart.operators.counts import union_all
from casemart.operators.key_sets import KeySet
from casemart.operators.ordered import lead_non_null, prepare_ordered_groups
from casemart.operators.skew import salted_join
from casemart.operators.upserts import materialize_distinct_keys, filter_by_keys
from casemart.storage.scratch import materialize, materialize_result


def find_earliest_neighbors(
    points: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Return the earliest preceding neighbor, as ``first``, of each ``point`` that has one.

    A box needs no further search if its first point is a neighbor or it starts after the best
    match so far. Among the other candidates, a large box that starts before the time window is
    advanced to its first point at or after the window start, and the rest are subdivided.
    """
    return materialize_result(
        points.sparkSession,
        lambda: _find_earliest_neighbors(points, threshold),
        "nearby",
    )


def _find_earliest_neighbors(
    points: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    point_col, box = col("point"), col("box")
    is_candidate = threshold.may_reach(box, point_to_box(point_col)) & (
        box["first"] < col("best")
    )
    is_match = threshold.reaches(box["first"], point_col)
    earliest_match = F.min(when(is_match, box["first"])).over(
        Window.partitionBy(point_col["id"])
    )
    needs_advance = ~is_small(box) & (
        box["first"]["t"] < point_col["t"] - threshold.window
    )
    # Prune a child box during the join if its previous sibling's first point is already a neighbor.
    prev_sibling_first = lag(box["first"]).over(
        Window.partitionBy("parent").orderBy(box["first"])
    )
    is_dominated = coalesce(threshold.reaches(col("rival"), point_col), lit(False))

    keyed_points = materialize(threshold.in_cells(points), "members")
    tiles = threshold.cell_tiles
    cells = tiles.around(aggregate_boxes(keyed_points, "kind"), box)
    probes = salted_join(tiles.own(keyed_points, point_col), cells, TILE_KEY).select(
        point_col, box, point_col.alias("best")
    )
    match_dfs = []
    while True:
        candidates = probes.where(is_candidate).withColumn(
            "best", least("best", earliest_match)
        )
        probes = materialize(candidates.where(box["first"] <= col("best")), "probes")
        match_dfs.append(probes.where(is_match).select("point", "best"))
        unresolved_df = probes.where(~is_match)
        unresolved_count, advance_count = unresolved_df.agg(
            count("*"), count_if(needs_advance)
        ).first()
        if not unresolved_count:
            return (
                union_all(match_dfs).groupBy("point").agg(F.min("best").alias("first"))
            )
        if advance_count:
            advanced_df = _join_first_in_window(
                unresolved_df.where(needs_advance), keyed_points, threshold.window
            )
            probes = unresolved_df.where(~needs_advance).unionByName(advanced_df)
        else:
            keyed_points = split(
                keyed_points, unresolved_df.select("box"), in_time=True
            )
            child_boxes = materialize(
                aggregate_boxes(keyed_points, "parent").withColumn(
                    "rival", prev_sibling_first
                ),
                "parts",
            )
            probes = (
                expand_to_child_boxes(unresolved_df, "box", child_boxes)
                .where(~is_dominated)
                .drop("rival")
            )


def find_connected_components(
    points: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Cluster points that are transitively connected through neighbors.

    Adds ``cluster_id``, the minimum id in each point's cluster, and ``cluster_size``. Points in a
    cell are already connected, so the graph uses cells as nodes, each with bounded degree. A lone
    point in an isolated cell is a singleton cluster and can skip the join.
    """
    keyed_points = materialize(threshold.in_cells(points), "members")
    cell_boxes = aggregate_boxes(
        keyed_points, "kind", F.min("point.id").alias("least_id")
    )
    cells = materialize(
        cell_boxes.withColumn("node", monotonically_increasing_id()), "cells"
    )

    edges = materialize_result(
        points.sparkSession, lambda: _links(keyed_points, cells, threshold), "links"
    )
    cell_components = cells.join(connected_components(edges), "node", "left")
    cell_components = cell_components.where(
        "component is not null or box.size > 1"
    ).selectExpr(
        "box.key", "box.size", "least_id", "coalesce(component, node) as component"
    )
    cell_components = materialize(cell_components, "grouped")
    clusters = cell_components.groupBy("component").agg(
        F.min("least_id").alias("cluster_id"), F.sum("size").alias("cluster_size")
    )
    clusters = materialize(clusters, "clusters")
    cell_labels = cell_components.select("key", "component").join(clusters, "component")
    candidates, singletons = KeySet.of(cell_components.select("key")).sift(keyed_points)
    clustered_points = salted_join(
        candidates, cell_labels, ["key"], "left", sized_by=keyed_points
    )
    return clustered_points.unionByName(singletons, allowMissingColumns=True).select(
        *points.columns,
        coalesce("cluster_id", "point.id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def find_sparse_neighbors(
    sparse_points: DataFrame, points: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Return the rows of ``points`` within the radius of each ``center`` from ``sparse_points``.

    Requires a bounded number of centers per cell, which bounds the join fan-out for each point.
    All points must have the same time.
    """
    point_col = col("point")
    center = col("center")
    tiles = threshold.point_tiles
    centers = tiles.around(
        sparse_points.select("kind", point_col.alias("center")), point_to_box(center)
    )
    return (
        salted_join(tiles.own(points, point_col), centers, TILE_KEY)
        .where(distance(center, point_col) <= threshold.radius)
        .select("center", *points.columns)
    )


def _join_first_in_window(
    probes: DataFrame, keyed_points: DataFrame, lookback: int
) -> DataFrame:
    """Set each box's ``first`` to its earliest point at most ``lookback`` before the probe point.

    This is an as-of join: probes and points are unioned and ordered by time within each box.
    """
    probe_events = probes.selectExpr(
        "*", "box.key", f"point.t - {lookback} as t", "false as is_member"
    )
    box_points = filter_by_keys(
        keyed_points, materialize_distinct_keys(probe_events, ["key"])
    )
    timelines = probe_events.unionByName(
        box_points.selectExpr("key", "point", "point.t", "true as is_member"),
        allowMissingColumns=True,
    )
    ordered_groups = prepare_ordered_groups(
        timelines, ["key"], ["t", "is_member", "point.id"]
    )
    as_of_df = ordered_groups.adding(
        entry=lead_non_null("if(is_member, point, null)")
    ).rows
    updated_box = col("box").withField("first", col("entry"))
    return (
        as_of_df.where("not is_member")
        .withColumn("box", updated_box)
        .select(probes.columns)
    )


def _links(
    keyed_points: DataFrame, cells: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Return the edges (``source``, ``target``) between cells that contain neighboring points.

    The earlier box's last point and the later box's first point are closest in time, so they are
    tested first. If they are not neighbors but other points could be, both boxes are subdivided.
    """
    earlier, later = col("earlier"), col("later")
    is_connected = distance(earlier["last"], later["first"]) <= threshold.radius

    sources = cells.selectExpr("kind", "node as source", "box as earlier")
    targets = cells.selectExpr("kind", "node as target", "box as later")
    pairs = (
        threshold.cell_tiles.own(targets, later["first"])
        .join(threshold.cell_tiles.around(sources, earlier), TILE_KEY)
        .where(earlier["first"] < later["first"])
        .drop(*TILE_KEY)
    )
    edge_dfs = []
    while True:
        pairs = materialize(pairs.where(threshold.may_reach(earlier, later)), "pairs")
        edge_dfs.append(pairs.where(is_connected).select("source", "target").distinct())
        unresolved_df = pairs.where(~is_connected).join(
            edge_dfs[-1], ["source", "target"], "left_anti"
        )
        if unresolved_df.isEmpty():
            return union_all(edge_dfs)
        boxes = unresolved_df.select(explode(array(earlier, later)).alias("box"))
        keyed_points = split(keyed_points, boxes, in_time=False)
        child_boxes = aggregate_boxes(keyed_points, "parent")
        pairs = expand_to_child_boxes(
            expand_to_child_boxes(unresolved_df, "earlier", child_boxes),
            "later",
            child_boxes,
        )
