"""Tests for scheduled landing zone loads: watermarks, failed years, blocked runs and restarts."""

import json
from datetime import date, timedelta
from itertools import count

import pytest

from casemart import schemas
from casemart.command_line import EXIT_INCOMPLETE, main
from casemart.models.facts import FACT_CASES
from casemart.models.staging import STAGING, Run
from casemart.plans import corrections, incremental_build, journal, lake, load
from casemart.plans.category_upkeep import CATEGORY_LIST
from casemart.sources.landing import Landing
from casemart.storage.namespace import Namespace
from tests.support.plans import get_physical_plan
from tests.support.rows import (
    NOON,
    UNMAPPED_CATEGORY,
    bag,
    collect_as_dict,
    closed,
    frame,
    meta_json,
    millis,
    page_json,
    make_request,
    requests,
)
from tests.support.stopping import stop_before_release

MONDAY = date(2023, 8, 7)
TUESDAY = date(2023, 8, 8)
LAST_EDITED_AT = NOON + timedelta(hours=1, milliseconds=500)


@pytest.fixture
def landed(spark, tmp_path):
    """Return a factory for landing zones with one pull per year.

    The count response for ``incomplete_year`` reports one more record than its page contains.
    """
    landing_ids = count()

    def make_landing_zone(
        records: dict[int, list[dict]], edited_at=LAST_EDITED_AT, incomplete_year=None
    ) -> Landing:
        responses = [
            dict.fromkeys(["feed_year", "pull_id", "fetch_id"], year)
            | {
                "result_offset": 0,
                "fetched_at": NOON,
                "meta_json": meta_json(edited_at, 100),
                "count_json": json.dumps(
                    {"count": len(rows) + (year == incomplete_year)}
                ),
                "page_json": page_json(*rows),
            }
            for year, rows in records.items()
        ]
        landing = Landing(spark, str(tmp_path / f"landing-{next(landing_ids)}"))
        landing.add(
            layers=frame(spark, schemas.LAYER_RESPONSE_SCHEMA, responses),
            counts=frame(spark, schemas.COUNT_RESPONSE_SCHEMA, responses),
            pages=frame(spark, schemas.PAGE_RESPONSE_SCHEMA, responses),
        )
        return landing

    return make_landing_zone


def read_case_statuses(warehouse):
    return collect_as_dict(warehouse.read(FACT_CASES), "case_id", "case_status")


def read_logged_counts(warehouse):
    return bag(warehouse.read(load.LOAD_LOG), "feed_year", "record_cnt")


def test_incremental_load_ingests_only_records_after_watermark(
    warehouse, landed, category_map
):
    first_landing = landed({2022: [make_request(1), make_request(2), make_request(3)]})
    assert load.run_load(warehouse, first_landing, category_map, MONDAY)

    boundary_record = closed(
        2, 60, last_update_datetime=LAST_EDITED_AT - timedelta(milliseconds=1)
    )
    second_landing = landed(
        {2022: [closed(1, 60), boundary_record]}, LAST_EDITED_AT + timedelta(days=1)
    )
    assert load.run_load(warehouse, second_landing, category_map, TUESDAY)

    assert read_case_statuses(warehouse) == {1: 1, 2: 0, 3: 1}
    assert bag(warehouse.read(STAGING), "case_id") == {(2,): 1}
    assert read_logged_counts(warehouse) == {(2022, 3): 1, (2022, 1): 1}


def test_failed_and_unselected_years_are_not_loaded_or_logged(spark, warehouse, landed):
    landing = landed(
        {2019: []} | {2020 + n: [make_request(n)] for n in range(3)},
        incomplete_year=2021,
    )
    outcomes = load.load_years(warehouse, landing, MONDAY, years=[2019, 2021, 2022])
    expected = {2019: "loaded", 2021: "failed", 2022: "loaded"}
    assert collect_as_dict(outcomes, "feed_year", "outcome") == expected
    assert read_logged_counts(warehouse) == {(2019, 0): 1, (2022, 1): 1}
    assert bag(warehouse.read(STAGING), "case_id") == {(2,): 1}

    audit = warehouse.read(load.LOAD_LOG).where("feed_year = 2022").first()
    assert audit.data_last_edit_date == millis(LAST_EDITED_AT)
    assert audit.job_runtime == audit.job_end - audit.job_start > 0
    assert warehouse.latest().folders(lake.LAKE) == [audit.pq_path]


def test_each_audit_row_points_to_its_parquet_directory(spark, warehouse, landed):
    first_landing = landed(
        {2020: [], 2021: [make_request(1)], 2022: [make_request(2), make_request(2)]}
    )
    second_landing = landed(
        {2022: [closed(n, 90) for n in range(3)]}, LAST_EDITED_AT + timedelta(hours=1)
    )
    for landing in (first_landing, second_landing):
        load.load_years(warehouse, landing, MONDAY)

    assert read_logged_counts(warehouse) == {
        (2020, 0): 1,
        (2021, 1): 1,
        (2022, 2): 1,
        (2022, 3): 1,
    }
    for audit in warehouse.read(load.LOAD_LOG).where("record_cnt > 0").collect():
        records = spark.read.parquet(audit.pq_path)
        assert records.count() == audit.record_cnt
        assert all(path.endswith(".gz.parquet") for path in records.inputFiles())


def test_pages_are_filtered_to_changed_years_before_parsing(spark, landed):
    pulls = spark.range(2021, 2023).selectExpr(
        "id as pull_id",
        "id as feed_year",
        "id = 2022 as needs_load",
        "timestamp_ntz'2000' as cutoff",
    )
    pages = load.get_latest_valid_pages(
        landed({2021: [make_request(1)], 2022: [make_request(2)]}).read("pages"), pulls
    )
    plan_lines = get_physical_plan(pages).splitlines()
    (join_index,) = (index for index, line in enumerate(plan_lines) if "Join" in line)
    assert (
        max(index for index, line in enumerate(plan_lines) if "from_json" in line)
        < join_index
    )
    assert bag(pages, "feed_year", "page_rows", "delta_rows") == {(2022, 1, 1): 1}


def test_unchanged_year_is_skipped_and_staging_is_truncated(warehouse, landed):
    landing = landed({2022: [make_request(1)]})
    load.load_years(warehouse, landing, MONDAY)
    assert bag(load.load_years(warehouse, landing, TUESDAY), "outcome") == {
        ("skipped",): 1
    }
    assert warehouse.read(STAGING).isEmpty()
    assert read_logged_counts(warehouse) == {(2022, 1): 1}


def test_blocked_load_does_not_advance_watermark(warehouse, landed, category_map):
    invalid_landing = landed({2022: [make_request(1), make_request(2, case_status=9)]})
    assert not load.run_load(warehouse, invalid_landing, category_map, MONDAY)
    assert read_case_statuses(warehouse) == read_logged_counts(warehouse) == {}

    assert load.run_load(
        warehouse,
        landed({2022: [make_request(1), make_request(2)]}),
        category_map,
        TUESDAY,
    )
    assert read_case_statuses(warehouse) == {1: 1, 2: 1}
    assert lake.list_run_dates(warehouse.latest()) == [TUESDAY]


def test_load_command_returns_incomplete_exit_code_for_failed_year(
    warehouse, tmp_path, landed, category_map, caplog
):
    warehouse.publish(CATEGORY_LIST, category_map)
    landing = landed(
        {2021: [make_request(1)], 2022: [make_request(2), make_request(2)]},
        incomplete_year=2021,
    )
    path_args = ["--warehouse", str(tmp_path / "warehouse"), "--landing", landing.path]
    assert main(["load", *path_args]) == EXIT_INCOMPLETE
    assert read_case_statuses(warehouse) == {2: 1}
    assert "year 2021: failed" in caplog.text
    assert "check unique_case_id: warn, 1 failing" in caplog.text


@pytest.mark.parametrize("release", [2, 3, 4], ids=["staging", "merging", "recording"])
def test_restart_does_not_lose_or_duplicate_records(
    warehouse, landed, category_map, release
):
    landing = landed(
        {2021: [make_request(1), make_request(None)], 2022: [closed(2, 5)]}
    )
    with stop_before_release(release):
        load.run_load(warehouse, landing, category_map, MONDAY)
    assert read_logged_counts(warehouse) == {}

    assert load.run_load(warehouse, landing, category_map, MONDAY)
    assert read_case_statuses(warehouse) == {1: 1, 2: 0}
    assert read_logged_counts(warehouse) == {(2021, 2): 1, (2022, 1): 1}
    assert bag(warehouse.read(lake.LAKE), "case_id") == {(1,): 1, (2,): 1, (None,): 1}


def test_restore_recovers_live_tables_and_watermarks(
    spark, warehouse, landed, category_map
):
    def land_and_load(run_date: date, offset_hours: int, *rows: dict) -> bool:
        landing = landed(
            {2022: list(rows)}, LAST_EDITED_AT + timedelta(hours=offset_hours)
        )
        return load.run_load(warehouse, landing, category_map, run_date)

    warehouse.publish(CATEGORY_LIST, category_map)
    assert land_and_load(
        MONDAY,
        0,
        make_request(1),
        make_request(2, coord_x=5.0, **UNMAPPED_CATEGORY),
        make_request(None),
    )
    assert land_and_load(MONDAY, 1, closed(2, 90), closed(4, 90))
    assert not land_and_load(TUESDAY, 2, closed(1, 150), closed(3, 150, case_status=9))
    backdated_run = Run.of(requests(spark, make_request(4)), MONDAY - timedelta(days=9))
    assert incremental_build.apply_run(warehouse, backdated_run, category_map)
    assert land_and_load(TUESDAY + timedelta(days=60), 3, closed(5, 200))
    lake.archive_expired(warehouse)
    journal.compact_expired(warehouse, lake.RETENTION_DAYS)
    warehouse.compact()

    restored = Namespace.scratch(spark)
    corrections.restore_from_lake(restored, warehouse.latest())
    assert read_case_statuses(restored) == {1: 1, 2: 0, 4: 1, 5: 0}
    assert restored.read(journal.JOURNAL).count() == 6
    for table in (*incremental_build.TABLES, load.LOAD_LOG, CATEGORY_LIST):
        assert bag(restored.read(table)) == bag(warehouse.read(table)), table.name
