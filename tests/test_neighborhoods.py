"""Tests for neighborhood assignment and metrics against hand-computed results.

The polygons are synthetic: area 1 is L-shaped with an uncovered notch, area 2 is a rectangle that
overlaps the base of the L, and area 3 is disjoint from both.
"""

import math

import pytest

from casemart.places import neighborhoods
from casemart.schemas import NEIGHBORHOOD_SCHEMA
from tests.support.rows import (
    SNOW,
    bag,
    closed,
    frame,
    to_multiset,
    make_request,
    requests,
)

BOUNDARY_RINGS = {
    1: [(0, 0), (4, 0), (4, 2), (2, 2), (2, 4), (0, 4)],
    2: [(3, -1), (6, -1), (6, 1.5), (3, 1.5)],
    3: [(9, 9), (10, 9), (10, 10)],
}
POPULATION = {1: 500, 2: 0, 3: None}
IN_FIRST, IN_BOTH, IN_SECOND, IN_NOTCH, NOWHERE = (
    {"geometry_x": x, "geometry_y": y}
    for x, y in [(1, 2), (3.5, 1), (5, 0), (3, 3), (math.nan, 1)]
)


@pytest.fixture
def areas(spark):
    def make_area(area_id: int) -> dict:
        ring = [
            {"x": x, "y": y}
            for x, y in [*BOUNDARY_RINGS[area_id], BOUNDARY_RINGS[area_id][0]]
        ]
        return {
            "neighborhood_id": area_id,
            "population": POPULATION[area_id],
            "boundary": ring,
        }

    return frame(spark, NEIGHBORHOOD_SCHEMA, map(make_area, BOUNDARY_RINGS))


def test_points_are_assigned_to_containing_area_with_lowest_id(spark, areas):
    points = [
        IN_FIRST,
        IN_FIRST,
        IN_BOTH,
        IN_SECOND,
        IN_NOTCH,
        NOWHERE,
        {"geometry_x": None},
    ]
    assigned_df = neighborhoods.assign_neighborhoods(
        requests(spark, *(make_request(1, **point) for point in points)), areas
    )
    assert bag(assigned_df, *neighborhoods.NEIGHBORHOOD_LOOKUP.columns) == to_multiset(
        (1, 2, 1, 1, 2), (3.5, 1, 1, 2, 1), (5, 0, 2, 1, 1), (3, 3, None, 0, 1)
    )


def test_scorecard_deduplicates_cases_and_includes_every_area(spark, areas):
    rows = [
        make_request(1, **IN_SECOND),
        closed(1, 30, **IN_FIRST),
        make_request(2, **IN_BOTH, **SNOW),
    ]
    rows += [
        make_request(3, **IN_SECOND),
        make_request(None, **IN_FIRST),
        make_request(4, **IN_NOTCH),
    ]
    assert bag(
        neighborhoods.build_scorecard(requests(spark, *rows), areas)
    ) == to_multiset(
        (1, 2, 1, 4.0, 30.0, "Sidewalks"),
        (2, 1, 1, None, None, "Streets"),
        (3, 0, 0, None, None, None),
    )


def test_service_equity_uses_per_type_resolution_targets(spark, areas, category_map):
    potholes = [
        closed(n, n, **(IN_FIRST if n <= 5 else IN_SECOND)) for n in range(1, 11)
    ]
    other_requests = [
        closed(11, 9999, **IN_FIRST, **SNOW),
        make_request(12, **IN_FIRST),
    ]
    history = requests(spark, *potholes, *other_requests)
    actual = sorted(
        neighborhoods.compute_service_equity(history, category_map, areas).collect()
    )
    assert actual == [
        pytest.approx((1, 6, 0, 0.5, 0.0)),
        pytest.approx((2, 5, 1, 0.5, 2.0)),
    ]
