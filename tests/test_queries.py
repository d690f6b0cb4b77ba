"""Test every catalog query on generated, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from casemart.catalog import discover_queries
from casemart.specifications import load_specifications
from casemart.storage.scratch import materialize
from tests.support.comparing import assert_matches_specification
from tests.support.plans import get_physical_plan, recording_writes

QUERIES = discover_queries()
SPECIFICATIONS = load_specifications()
DATASETS = ["small", "odd", "empty"]
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")

# Approximate and ML queries have no exact expected result. Separate tests check their error bounds.
QUERIES_WITHOUT_SPEC = {
    "approx_distinct_locations",
    "approx_heavy_locations",
    "approx_resolution_percentiles",
    "monthly_volume_forecast",
    "resolution_time_model",
    "seasonal_pattern_groups",
    "service_zone_clusters",
    "slow_closure_classifier",
    "unusual_request_detection",
}


@pytest.fixture(scope="module")
def write_plans():
    """Capture the plans of tables that the queries publish or materialize while running."""
    with recording_writes() as plans:
        yield plans


@pytest.fixture(scope="module")
def outcome(request, spark, data_dirs, write_plans):
    """Yield a getter for a query's rows and final plan. Selected queries are small, so they run concurrently."""

    def run_query(dataset: str, name: str):
        result_df = QUERIES[name](spark, data_dirs[dataset])
        return result_df.toArrow(), get_physical_plan(result_df)

    selected_params = dict.fromkeys(
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    pool = ThreadPoolExecutor(6)
    futures = {params: pool.submit(run_query, *params) for params in selected_params}
    yield lambda dataset, name: futures[dataset, name].result()
    pool.shutdown(cancel_futures=True)


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"`{name}`" not in guide] == []


@pytest.mark.parametrize("name", SPECIFICATIONS)
@pytest.mark.parametrize("tables", DATASETS)
def test_query_matches_its_specification(outcome, data_dirs, tables, name):
    result, _ = outcome(tables, name)
    assert_matches_specification(result, SPECIFICATIONS[name], data_dirs[tables])


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SPEC))
@pytest.mark.parametrize("tables", ["empty"])
def test_query_without_spec_returns_no_rows_for_empty_input(outcome, tables, name):
    result, _ = outcome(tables, name)
    assert result.num_rows == 0


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["small"])
def test_plans_have_no_cross_joins_or_python_udfs(outcome, write_plans, tables, name):
    """Queries run concurrently, so each test also drains and checks all write plans not yet checked."""
    _, final_plan = outcome(tables, name)
    plans = [final_plan, *(write_plans.pop() for _ in range(len(write_plans)))]
    assert [
        plan
        for plan in plans
        if any(operator in plan for operator in UNSCALABLE_OPERATORS)
    ] == []


def test_write_plans_are_captured(spark):
    with recording_writes() as plans:
        materialize(spark.range(2).join(spark.range(3), "id"), "joined")
    assert any("Range (0, 3" in plan and "Join" in plan for plan in plans)
