"""Tests for data lake writes, retention, stored history and backlog loading."""

from datetime import date
from itertools import pairwise

from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from casemart.models.report import MONTHLY_REPORT
from casemart.plans import case_load, history, lake
from casemart.schemas import LANDED_REQUEST_SCHEMA
from tests.support.plans import as_if_large, get_physical_plan
from tests.support.rows import (
    NOON,
    bag,
    collect_as_dict,
    closed,
    frame,
    make_request,
    requests,
)
from tests.support.stopping import stop_before_release

JANUARY, FEBRUARY, MARCH, APRIL = (
    date(2023, month, 2 * month) for month in range(1, 5)
)


def make_delivery_df(spark, run_date: date, *rows, year: int = 2022):
    delivery_metadata = {"run_date": run_date, "feed_year": year}
    return frame(
        spark, LANDED_REQUEST_SCHEMA, (row | delivery_metadata for row in rows)
    )


def land_delivery(warehouse, *args, **kwargs):
    with warehouse.publishing() as draft:
        lake.write_to_lake(draft, make_delivery_df(warehouse.spark, *args, **kwargs))


def contents(warehouse):
    return bag(lake.read_all_tiers(warehouse.latest()), "case_id", "run_date", "tier")


def test_rerun_overwrites_only_its_own_partitions(warehouse):
    land_delivery(warehouse, JANUARY, make_request(1))
    land_delivery(warehouse, FEBRUARY, make_request(2), year=2021)
    land_delivery(warehouse, FEBRUARY, make_request(3))
    land_delivery(warehouse, FEBRUARY, make_request(4))
    assert bag(warehouse.read(lake.LAKE), "case_id") == {(1,): 1, (2,): 1, (4,): 1}
    assert lake.list_run_dates(warehouse.latest()) == [JANUARY, FEBRUARY]


def test_archiving_is_atomic_idempotent_and_incremental(warehouse):
    land_delivery(
        warehouse,
        JANUARY,
        closed(1, 5),
        make_request(1),
        make_request(None),
        make_request(None),
    )
    land_delivery(warehouse, MARCH, make_request(1))
    before = contents(warehouse)
    with stop_before_release(1):
        lake.archive_expired(warehouse)
    assert contents(warehouse) == before

    null_key_rows = {(None, JANUARY, "archive"): 2}
    case_in_both_tiers = {(1, JANUARY, "archive"): 1, (1, MARCH, "recent"): 1}
    for _ in range(2):
        lake.archive_expired(warehouse)
        assert contents(warehouse) == null_key_rows | case_in_both_tiers

    land_delivery(warehouse, APRIL, make_request(2))
    lake.archive_expired(warehouse)
    assert contents(warehouse) == null_key_rows | {
        (1, MARCH, "archive"): 1,
        (2, APRIL, "recent"): 1,
    }


def test_history_is_overwritten_partitioned_by_year_and_clustered_by_case(
    spark, warehouse
):
    rows = (
        make_request(n, open_datetime=NOON.replace(year=2020 + n % 2))
        for n in range(200)
    )
    raw_df = requests(spark, *rows)
    with as_if_large(spark):
        history.store_history(warehouse, raw_df)
        history.store_history(warehouse, raw_df)
    assert bag(warehouse.read(history.RAW_HISTORY).drop("open_year")) == bag(raw_df)

    year_df = warehouse.read(history.RAW_HISTORY).where("open_year = 2021")
    assert "PartitionFilters: [isnotnull(open_year" in get_physical_plan(year_df)
    file_stats_df = year_df.groupBy(input_file_name()).agg(
        F.min("case_id"), F.max("case_id")
    )
    id_ranges = sorted(row[1:] for row in file_stats_df.collect())
    assert len(id_ranges) > 1
    assert all(previous[1] < current[0] for previous, current in pairwise(id_ranges))


def test_history_updates_are_idempotent_and_included_in_rebuild(
    spark, warehouse, category_map
):
    earlier = NOON.replace(year=2020)
    raw_rows = [
        make_request(1, open_datetime=earlier),
        closed(1, 5),
        make_request(2),
        make_request(2),
        make_request(None),
    ]
    history.store_history(warehouse, requests(spark, *raw_rows))
    changes = make_delivery_df(spark, JANUARY, make_request(1), make_request(None))
    changes = changes.union(
        make_delivery_df(spark, FEBRUARY, closed(2, 5), make_request(3, case_status=9))
    )
    for _ in range(2):
        assert history.update_history(warehouse, changes) == [FEBRUARY]

    stored_rows = bag(warehouse.read(history.RAW_HISTORY), "case_id", "case_status")
    assert stored_rows == {(1, 1): 1, (2, 1): 2, (None, 1): 2}
    assert list(warehouse.latest().partitions(history.RAW_HISTORY)) == [
        "open_year=2022"
    ]
    assert history.rebuild_from_history(warehouse, category_map)
    assert collect_as_dict(
        warehouse.read(MONTHLY_REPORT), "open_year", "rec_count"
    ) == {2022: 5}
    assert bag(history.reconcile_monthly_counts(warehouse.latest())) == {
        (2022, 3, 5, 1, 5, 1, 1): 1
    }


def test_backlog_resumes_from_stored_state_without_repeating_steps(spark, warehouse):
    runs = {
        JANUARY: make_delivery_df(spark, JANUARY, make_request(1), make_request(2)),
        FEBRUARY: make_delivery_df(spark, FEBRUARY, closed(1, 5)),
    }

    def read_state():
        cases, audit = map(
            warehouse.read, (case_load.LOADED_CASES, case_load.RUN_AUDIT)
        )
        return collect_as_dict(cases, "case_id", "case_status"), collect_as_dict(
            audit, "run_date", "record_cnt"
        )

    case_load.load_runs(warehouse, runs, stop_after=(FEBRUARY, case_load.stage))
    assert read_state() == ({1: 1, 2: 1}, {JANUARY: 2})
    case_load.load_runs(warehouse, runs, stop_after=(FEBRUARY, case_load.publish))
    assert read_state() == ({1: 0, 2: 1}, {JANUARY: 2})
    case_load.load_runs(warehouse, runs)
    assert read_state() == ({1: 0, 2: 1}, {JANUARY: 2, FEBRUARY: 1})
    assert warehouse.latest().number == len(runs) * len(case_load.STEPS)
