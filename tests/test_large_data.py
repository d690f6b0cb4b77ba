"""End-to-end query tests for column pruning and code paths that only run on large data."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from casemart.catalog import discover_queries
from casemart.operators import skew
from casemart.plans.category_upkeep import suggest_types
from casemart.schemas import CATEGORY_NAME_COLUMNS, LOCATION_COLUMNS
from casemart.sources.inputs import Inputs
from casemart.specifications import load_specifications
from tests.support.comparing import assert_matches_specification
from tests.support.plans import as_if_large
from tests.support.stopping import losing_shuffles

QUERIES = discover_queries()
QUERIES_WITH_LARGE_DATA_PATHS = [
    "blocked_run_impact",
    "blocked_run_replay",
    "case_reopen_rates",
    "case_transfer_matrix",
    "case_version_history",
    "density_hotspot_clusters",
    "full_vs_incremental_reconciliation",
    "idempotent_rerun",
    "incident_clusters",
    "initial_backfill_load",
    "late_row_audit",
    "merge_change_feed",
    "merged_run_rollback",
    "monthly_report_refresh",
    "nearby_duplicate_reports",
    "overdue_open_cases",
    "repeat_after_closure",
    "request_quarantine_split",
    "source_warehouse_drift",
    "star_request_details",
    "stored_history_rebuild",
    "stream_location_sessions",
    "stream_monthly_report",
    "stream_page_ingest",
    "stream_pull_completion",
    "stream_status_transitions",
    "warehouse_incremental_build",
]


@pytest.fixture(scope="module")
def as_on_a_cluster(spark, data_dirs):
    """Run queries with most keys treated as skewed, broadcasts off and simulated shuffle loss."""

    def run_query(name: str):
        return QUERIES[name](spark, data_dirs["odd"]).toArrow()

    with (
        pytest.MonkeyPatch.context() as patch,
        as_if_large(spark),
        losing_shuffles(spark, seconds=1.0),
        ThreadPoolExecutor(4) as pool,
    ):
        patch.setattr(skew, "HOT_ROWS", 3)
        patch.setattr(skew, "BROADCAST_ROWS", -1)
        return {
            name: pool.submit(run_query, name) for name in QUERIES_WITH_LARGE_DATA_PATHS
        }


def test_chunked_category_list_gives_the_same_suggestions(spark, data_dirs):
    inputs = Inputs(spark, data_dirs["small"])
    suggestions = suggest_types(
        inputs.history, inputs.category_map, entries_per_sheet=7
    ).toArrow()
    specification = load_specifications()["new_category_suggestions"]
    assert_matches_specification(suggestions, specification, inputs.data_dir)


@pytest.mark.parametrize(
    "name, columns",
    [
        ("monthly_category_report", [*CATEGORY_NAME_COLUMNS, "open_datetime"]),
        ("category_volume_breakdown", CATEGORY_NAME_COLUMNS),
        ("check_open_after_closed", ["case_id", "open_datetime", "closed_datetime"]),
        ("grid_hotspots", ["subject_name", *LOCATION_COLUMNS]),
        ("approx_heavy_locations", LOCATION_COLUMNS),
    ],
)
def test_history_is_scanned_once_with_column_pruning(
    spark, data_dirs, capsys, name, columns
):
    QUERIES[name](spark, data_dirs["small"]).explain("formatted")
    scans = re.findall(
        r"raw_requests.*?ReadSchema: struct<(.*?)>", capsys.readouterr().out, re.S
    )
    assert [re.findall(r"(\w+):", scan) for scan in scans] == [columns]
