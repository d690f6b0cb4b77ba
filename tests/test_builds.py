"""Tests for full and incremental star schema builds and their data quality gate."""

from datetime import date, datetime

from casemart.models.categories import DIM_CATEGORIES
from casemart.models.dates import DIM_CASE_DATES
from casemart.models.facts import FACT_CASES
from casemart.models.geography import DIM_GEOGRAPHY
from casemart.models.report import MONTHLY_REPORT
from casemart.models.staging import STAGING_VIEW, Run
from casemart.plans import (
    category_upkeep,
    full_build,
    incremental_build,
    report_refresh,
)
from casemart.plans.incremental_build import (
    apply_run,
    read_case_details,
    merge_runs_sequentially,
)
from casemart.quality.checks import ERROR, Check
from casemart.quality.gate import CHECK_RESULTS, check_results
from tests.support.rows import (
    POTHOLE_BY_APP,
    SNOW,
    UNMAPPED_CATEGORY,
    bag,
    collect_as_dict,
    closed,
    entries,
    entry,
    make_request,
    requests,
)
from tests.support.stopping import stop_before_release


def make_run(spark, day: int, *rows) -> Run:
    return Run.of(requests(spark, *rows), date(2023, 1, day))


def get_star_schema_parts(warehouse):
    return [warehouse.latest().parts[table.name] for table in full_build.TABLES]


def test_rebuild_counts_duplicates_merges_channels_and_drops_unmapped(
    spark, warehouse, category_map
):
    rows = [
        make_request(1),
        make_request(1),
        make_request(None, coord_x=None, **POTHOLE_BY_APP),
    ]
    history_df = requests(spark, *rows, make_request(2, **UNMAPPED_CATEGORY))
    assert full_build.rebuild(warehouse, history_df, category_map)
    assert bag(warehouse.read(MONTHLY_REPORT)) == {
        (2022, 3, "Streets", "Repair", "Pothole", "Pothole", 3): 1
    }
    assert spark.table(STAGING_VIEW).count() == 4
    warnings_df = warehouse.read(CHECK_RESULTS).where("outcome != 'pass'")
    assert collect_as_dict(warnings_df, "check_name", "outcome") == dict.fromkeys(
        ["unique_case_id", "not_null_case_id", "new_category"], "warn"
    )


def test_blocked_or_crashed_rebuild_preserves_previous_tables(
    spark, warehouse, category_map
):
    full_build.rebuild(warehouse, requests(spark, make_request(1)), category_map)
    before = get_star_schema_parts(warehouse)

    invalid_df = requests(spark, make_request(2, case_status=9))
    assert not full_build.rebuild(warehouse, invalid_df, category_map)
    with stop_before_release(1):
        full_build.rebuild(warehouse, requests(spark, make_request(3)), category_map)

    assert get_star_schema_parts(warehouse) == before
    assert bag(full_build.read_request_details(warehouse.latest()), "case_id") == {
        (1,): 1
    }
    assert bag(warehouse.read(CHECK_RESULTS), "release", "blocked") == {
        (1, False): 6,
        (2, True): 6,
    }


def test_later_run_replaces_a_case_even_with_an_older_version(
    spark, warehouse, category_map
):
    stale_row = make_request(
        1, open_datetime=datetime(2021, 5, 5), coord_x=5.0, **UNMAPPED_CATEGORY
    )
    assert apply_run(
        warehouse, make_run(spark, 1, closed(1, 60), make_request(2)), category_map
    )
    assert apply_run(warehouse, make_run(spark, 2, stale_row), category_map)

    cases_df = read_case_details(warehouse.latest())
    assert set(bag(cases_df, "case_id", "type_name", "case_status", "coord_x")) == {
        (1, "Fallen tree", 1, 5.0),
        (2, "Pothole", 1, 1000.0),
    }
    assert collect_as_dict(warehouse.read(DIM_CASE_DATES), "case_id", "open_year") == {
        1: 2021,
        2: 2022,
    }
    assert collect_as_dict(
        warehouse.read(MONTHLY_REPORT), "open_year", "rec_count"
    ) == {2021: 1, 2022: 1}

    changes_df = incremental_build.summarize_table_changes(
        {"a": warehouse.release(1), "b": warehouse.latest()}
    )
    assert collect_as_dict(changes_df, "table_name", "rows_changed") == {
        DIM_CATEGORIES.name: 1,
        DIM_CASE_DATES.name: 1,
        DIM_GEOGRAPHY.name: 1,
        FACT_CASES.name: 1,
        MONTHLY_REPORT.name: 2,
    }


def test_run_does_not_rewrite_unaffected_partitions_or_existing_locations(
    spark, warehouse, category_map
):
    request_2015 = make_request(1, open_datetime=datetime(2015, 1, 1))
    apply_run(
        warehouse, make_run(spark, 1, request_2015, make_request(2)), category_map
    )
    before = warehouse.latest()
    apply_run(
        warehouse,
        make_run(spark, 2, closed(2, 5), make_request(3, coord_x=5.0)),
        category_map,
    )
    after = warehouse.latest()

    for table in (FACT_CASES, DIM_CASE_DATES):
        reused_paths = set(before.folders(table)) & set(after.folders(table))
        assert reused_paths == {before.partitions(table)["open_year=2015"]}
    assert bag(spark.read.parquet(after.folders(DIM_GEOGRAPHY)[-1]), "coord_x") == {
        (5.0,): 1
    }
    assert collect_as_dict(after.read(MONTHLY_REPORT), "open_year", "rec_count") == {
        2015: 1,
        2022: 2,
    }


def test_blocked_or_crashed_run_leaves_tables_unchanged(spark, warehouse, category_map):
    apply_run(warehouse, make_run(spark, 1, make_request(1)), category_map)
    before = get_star_schema_parts(warehouse)
    invalid_run = make_run(spark, 2, closed(1, 5), make_request(2, case_status=9))
    assert not apply_run(warehouse, invalid_run, category_map)
    with stop_before_release(1):
        apply_run(warehouse, make_run(spark, 3, make_request(3)), category_map)
    assert get_star_schema_parts(warehouse) == before


def test_mapping_new_category_renames_it_without_rewriting_facts(
    spark, warehouse, category_map
):
    apply_run(
        warehouse,
        make_run(spark, 1, make_request(1, **UNMAPPED_CATEGORY)),
        category_map,
    )
    before = warehouse.latest()
    assert bag(read_case_details(before), "type_name", "source") == {
        ("Fallen tree", "NEW"): 1
    }

    with warehouse.publishing() as draft:
        category_upkeep.restate_categories(
            draft, entries(spark, entry(UNMAPPED_CATEGORY, "Tree"))
        )
    assert bag(read_case_details(warehouse.latest()), "type_name", "source") == {
        ("Tree", None): 1
    }
    assert warehouse.latest().parts[FACT_CASES.name] == before.parts[FACT_CASES.name]


def test_report_refresh_drops_groups_with_zero_count(spark, warehouse, category_map):
    runs = [
        make_run(spark, 1, make_request(1), make_request(2, open_datetime=None)),
        make_run(spark, 2, make_request(1, **SNOW), make_request(3, **SNOW)),
    ]
    release = merge_runs_sequentially(
        warehouse, runs, report_refresh.refresh_report, category_map
    )
    assert set(
        bag(release.read(MONTHLY_REPORT), "open_year", "type_name", "rec_count")
    ) == {
        (None, "Pothole", 1),
        (2022, "Snow", 2),
    }


def test_quality_gate_accepts_custom_checks(spark, category_map):
    df = requests(spark, make_request(1, title=""), make_request(2)).selectExpr(
        "*", "'today' as batch"
    )
    results_df = check_results(
        df, category_map, "today", [Check("has_title", ERROR, "title = ''")]
    )
    assert bag(results_df) == {("today", "has_title", "error", 1, "error", True): 1}
