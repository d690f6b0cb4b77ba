"""Test operators against brute-force results, with the large-data thresholds lowered."""

import math
from collections import Counter
from itertools import combinations, groupby
from random import Random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from casemart.operators import skew
from casemart.operators.boxes import ProximityThreshold, point
from casemart.operators.components import connected_components
from casemart.operators.counts import find_changed_keys, compute_table_checksum
from casemart.operators.ordered import (
    lead_non_null,
    prepare_ordered_groups,
    lag_non_null,
    sum_preceding,
)
from casemart.operators.proximity import (
    find_connected_components,
    find_earliest_neighbors,
)
from casemart.operators.sessions import sessionize
from casemart.storage import files
from casemart.storage.scratch import get_shared_dir
from tests.support.plans import as_if_large, get_physical_plan, recording_stages
from tests.support.rows import bag, collect_as_dict, frame


def make_numeric_df(spark, column_names: str, rows):
    columns = dict.fromkeys(column_names.split(), "bigint")
    return frame(spark, columns, (dict(zip(columns, row)) for row in rows))


def compute_expected_components(edges) -> set[frozenset]:
    components: dict[int, frozenset] = {}
    for src, dst in edges:
        if dst not in components.get(src, ()):
            merged = frozenset(
                {*components.get(src, [src]), *components.get(dst, [dst])}
            )
            components |= dict.fromkeys(merged, merged)
    return set(components.values())


@pytest.mark.parametrize(
    "hot_rows, max_hot_keys",
    [(10_000, 1000), (60, 1000), (5, 2)],
    ids=["no hot group", "some hot groups", "too many to name"],
)
def test_window_functions_match_brute_force(spark, monkeypatch, hot_rows, max_hot_keys):
    monkeypatch.setattr(skew, "HOT_ROWS", hot_rows)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", max_hot_keys)
    rng = Random(1)
    rows = [
        (rng.choice([5, 5, None, rng.randrange(12)]), ts, ts if ts % 37 == 9 else None)
        for ts in range(600)
    ]
    expected = set()
    for group, ts, value in rows:
        non_null = [(t, v) for g, t, v in rows if g == group and v is not None]
        before = [v for t, v in non_null if t < ts]
        after = [v for t, v in non_null if t > ts]
        expected.add(
            (group, ts, value, sum(before), [None, *before][-1], [*after, None][0])
        )

    ordered = prepare_ordered_groups(
        make_numeric_df(spark, "g at value", rows), ["g"], ["at"]
    )
    assert (ordered.sliced is None) == (hot_rows > len(rows))
    result = ordered.adding(
        sum=sum_preceding("value"),
        last=lag_non_null("value"),
        next=lead_non_null("value"),
    )
    assert bag(result.rows) == Counter(expected)


def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 500)
    key_expr = "case when id % 2 = 0 then 7 when id % 101 != 0 then id % 300 end as key"
    skewed_df = spark.range(6000, numPartitions=48).selectExpr(key_expr)
    lookup_df = spark.range(200).selectExpr("id as key", "-id as value")
    assert list(skew.find_hot_keys(skewed_df).values()) == [
        pytest.approx(3000, rel=0.15)
    ]

    with as_if_large(spark):
        joined_df = skew.salted_join(skewed_df, lookup_df, ["key"], "left")
        rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row[:2] for row in rows) == bag(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 4


@pytest.mark.parametrize("bound, is_broadcast", [(200, True), (199, False)])
def test_join_lookup_broadcasts_only_within_row_threshold(
    spark, monkeypatch, bound, is_broadcast
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", bound)
    df = spark.range(900).selectExpr("id % 300 as key")
    lookup_df = spark.range(200).selectExpr("id as key", "-id as value")
    with as_if_large(spark):
        joined_df = skew.join_lookup(df, lookup_df, ["key"], "left")
        assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast
        assert bag(joined_df) == bag(df.join(lookup_df, "key", "left"))


def test_table_comparison_detects_inserts_deletes_and_updates(spark):
    rows = [(1, 1, 1), (2, None, 5), (3, 3, 3), (None, 0, 0)]
    before_df, reordered_df = (
        make_numeric_df(spark, "id a b", data) for data in (rows, rows[::-1])
    )
    after_df = make_numeric_df(
        spark, "id a b", [(1, 1, 1), (2, 5, None), (4, 3, 3), (None, 0, 0)]
    )
    assert (
        compute_table_checksum(before_df).first()
        == compute_table_checksum(reordered_df).first()
    )
    assert (
        compute_table_checksum(before_df).first()
        != compute_table_checksum(after_df).first()
    )
    assert set(bag(find_changed_keys(before_df, after_df, ["id"]))) == {
        (2,),
        (3,),
        (4,),
    }


def test_sessionize_matches_brute_force(spark):
    rng, gap = Random(2), 10
    events = sorted(
        (rng.randrange(3), rng.randrange(-400, 400), rng.randrange(4))
        for _ in range(500)
    )
    expected = set()
    for group, group_events in groupby(events, key=lambda event: event[0]):
        sessions = []
        for _, ts, member in group_events:
            if not sessions or ts - sessions[-1][-1][0] >= gap:
                sessions.append([])
            sessions[-1].append((ts, member))
        expected |= {
            (group, session[0][0], session[-1][0], len({m for _, m in session}))
            for session in sessions
        }

    sessions_df = sessionize(
        make_numeric_df(spark, "g at member", events), ["g"], "at", gap, "member"
    )
    assert bag(sessions_df) == Counter(expected)


@pytest.mark.parametrize("hot_rows", [10_000, 10], ids=["no hub", "salted hubs"])
def test_connected_components_on_chain_star_and_random_edges(
    spark, monkeypatch, hot_rows
):
    monkeypatch.setattr(skew, "HOT_ROWS", hot_rows)
    rng = Random(3)
    chain_edges = [(node, node + 1) for node in range(900)]
    star_edges = [(-1, -leaf) for leaf in range(2, 100)]
    random_edges = [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(80)]
    edges = chain_edges + star_edges + random_edges * 2
    scratch_paths_before = files.matching(spark, get_shared_dir(spark), "*")
    labels_df = connected_components(make_numeric_df(spark, "source target", edges))
    assert compute_expected_components(
        collect_as_dict(labels_df, "node", "component").items()
    ) == compute_expected_components(edges)
    assert (
        len(files.matching(spark, get_shared_dir(spark), "*"))
        == len(scratch_paths_before) + 1
    )


PROXIMITY_LIMITS = ProximityThreshold(radius=50.0, window=100)


@pytest.fixture(scope="module")
def crowd():
    """Return (t, id, x, y) points: a hotspot, two dense clusters barely in range, and sparse points."""
    rng = Random(4)

    def generate_points(count: int, x: float, spread: float, duration: int):
        return [
            (
                rng.randrange(duration),
                x + rng.uniform(0, spread),
                rng.uniform(0, spread),
            )
            for _ in range(count)
        ]

    boundary_points = [(5000, -900.0, 0.0), (5100, -870.0, 40.0), (5201, -870.0, 40.0)]
    points = (
        generate_points(200, -200, 0, 400)
        + generate_points(150, 0, 14, 150)
        + generate_points(150, 62, 14, 150)
    )
    points += generate_points(150, 100, 500, 900) + boundary_points
    rng.shuffle(points)
    return sorted((t, point_id, x, y) for point_id, (t, x, y) in enumerate(points))


def brute_force_nearby_pairs(points):
    return [
        (earlier[1], later[1])
        for earlier, later in combinations(points, 2)
        if later[0] - earlier[0] <= PROXIMITY_LIMITS.window
        and math.dist(earlier[2:], later[2:]) <= PROXIMITY_LIMITS.radius
    ]


def make_points_df(spark, points):
    columns = {"t": "bigint", "id": "bigint", "x": "double", "y": "double"}
    df = frame(spark, columns, (dict(zip(columns, row)) for row in points))
    return df.select(lit("report").alias("kind"), point(*map(col, columns)))


@pytest.mark.parametrize("hot_rows", [10_000, 60], ids=["no hot cell", "hot cells"])
def test_earliest_neighbors_match_brute_force(spark, crowd, monkeypatch, hot_rows):
    monkeypatch.setattr(skew, "HOT_ROWS", hot_rows)
    expected = {
        later: earlier for earlier, later in reversed(brute_force_nearby_pairs(crowd))
    }
    assert (
        collect_as_dict(
            find_earliest_neighbors(make_points_df(spark, crowd), PROXIMITY_LIMITS),
            "point.id",
            "first.id",
        )
        == expected
    )


def test_proximity_clusters_match_brute_force(spark, crowd):
    clusters = compute_expected_components(
        [*brute_force_nearby_pairs(crowd), *((row[1], row[1]) for row in crowd)]
    )
    expected = {
        (member, min(cluster), len(cluster))
        for cluster in clusters
        for member in cluster
    }
    clusters_df = find_connected_components(
        make_points_df(spark, crowd), PROXIMITY_LIMITS
    )
    assert bag(clusters_df, "point.id", "cluster_id", "cluster_size") == Counter(
        expected
    )


@pytest.mark.parametrize(
    "broadcast_rows", [10_000, -1], ids=["few clusters", "many clusters"]
)
def test_isolated_points_are_labeled_without_being_shuffled(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    isolated_points = [
        (0, point_id, 500.0 * point_id, 0.0) for point_id in range(4, 1000)
    ]
    paired_points = [
        (0, 0, 0.0, 0.0),
        (1, 1, 0.0, 0.0),
        (0, 2, 500.0, 0.0),
        (1, 3, 549.0, 0.0),
    ]
    with as_if_large(spark):
        clusters_df = find_connected_components(
            make_points_df(spark, isolated_points + paired_points), PROXIMITY_LIMITS
        )
        with recording_stages(spark) as stages:
            labels = bag(clusters_df, "point.id", "cluster_id", "cluster_size")
    singleton_labels = [(point_id, point_id, 1) for point_id in range(4, 1000)]
    assert labels == Counter(
        [(0, 0, 2), (1, 0, 2), (2, 2, 2), (3, 2, 2), *singleton_labels]
    )
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 100
