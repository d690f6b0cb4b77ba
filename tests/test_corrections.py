"""Tests for run replay and rollback, compared with a star schema built without the bad data."""

from datetime import date, datetime

import pytest

from casemart.models.dates import DIM_CASE_DATES
from casemart.models.facts import FACT_CASES
from casemart.models.report import MONTHLY_REPORT
from casemart.models.staging import Run
from casemart.operators.counts import union_all
from casemart.plans import journal
from casemart.plans.corrections import (
    STATUS_QUARANTINE,
    replay_blocked_run,
    roll_back_run,
)
from casemart.plans.incremental_build import apply_run, apply_runs, read_case_details
from casemart.storage.namespace import Namespace
from tests.support.rows import (
    SNOW,
    UNMAPPED_CATEGORY,
    bag,
    collect_as_dict,
    closed,
    make_request,
    requests,
)
from tests.support.stopping import stop_before_release

FIRST, SECOND, THIRD = (date(2023, month, 1) for month in (1, 2, 3))
DATE_AND_LOCATION_UPDATE = {"open_datetime": datetime(2019, 7, 1), "coord_x": 5.0}
RUNS = {
    FIRST: [closed(1, 5), make_request(2), make_request(None)],
    SECOND: [
        make_request(1, **DATE_AND_LOCATION_UPDATE),
        closed(2, 99),
        make_request(3, **UNMAPPED_CATEGORY),
        make_request(None, **DATE_AND_LOCATION_UPDATE),
    ],
    THIRD: [make_request(2, **SNOW), make_request(4)],
}
INVALID_REQUESTS = [make_request(1, case_status=9), make_request(None, case_status=-1)]


def build_from_runs(warehouse: Namespace, runs: dict, category_map) -> list[Run]:
    run_dfs = (
        Run.of(requests(warehouse.spark, *rows), run_date).rows
        for run_date, rows in runs.items()
    )
    return apply_runs(warehouse, union_all(run_dfs), category_map)


def contents(warehouse: Namespace) -> list:
    tables = map(warehouse.read, (FACT_CASES, DIM_CASE_DATES, MONTHLY_REPORT))
    return [*map(bag, tables), bag(read_case_details(warehouse.latest()))]


def test_replay_matches_build_without_invalid_rows(spark, warehouse, category_map):
    baseline = Namespace.scratch(spark)
    assert build_from_runs(baseline, RUNS, category_map) == []
    (blocked_run,) = build_from_runs(
        warehouse, RUNS | {SECOND: RUNS[SECOND] + INVALID_REQUESTS}, category_map
    )
    with stop_before_release(1):
        replay_blocked_run(warehouse, blocked_run, category_map)
    run_date_by_case = collect_as_dict(
        warehouse.read(FACT_CASES), "case_id", "run_date"
    )
    assert run_date_by_case == {1: FIRST, 2: THIRD, 4: THIRD}

    for _ in range(2):
        assert replay_blocked_run(warehouse, blocked_run, category_map)
    assert warehouse.latest().number == 2
    assert contents(warehouse) == contents(baseline)
    quarantined = bag(
        warehouse.read(STATUS_QUARANTINE), "case_id", "case_status", "run_date"
    )
    assert quarantined == {(1, 9, SECOND): 1, (None, -1, SECOND): 1}
    current_df = journal.standing_cases(warehouse.read(journal.JOURNAL))
    assert collect_as_dict(current_df, "case_id", "run_date") == {
        1: SECOND,
        2: THIRD,
        3: SECOND,
        4: THIRD,
    }


def test_rollback_matches_build_without_the_run(spark, warehouse, category_map):
    baseline = Namespace.scratch(spark)
    build_from_runs(
        baseline,
        {run_date: RUNS[run_date] for run_date in (FIRST, THIRD)},
        category_map,
    )
    for run_date, rows in RUNS.items():
        apply_run(warehouse, Run.of(requests(spark, *rows), run_date), category_map)
    with stop_before_release(1):
        roll_back_run(warehouse, SECOND)
    assert warehouse.read(FACT_CASES).count() == 4

    for _ in range(2):
        roll_back_run(warehouse, SECOND)
    assert warehouse.latest().number == 4
    assert collect_as_dict(warehouse.read(FACT_CASES), "case_id", "case_status") == {
        1: 0,
        2: 1,
        4: 1,
    }
    assert contents(warehouse) == contents(baseline)

    journal.compact_expired(warehouse, retention_days=30)
    with pytest.raises(ValueError, match="past the retention"):
        roll_back_run(warehouse, FIRST)
