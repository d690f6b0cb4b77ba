"""Tests for case change tracking, using hand-computed expected results for one small scenario.

Case 1 is closed in January, and its original version is redelivered in February. Case 2 is
redelivered unchanged in January, transferred to another department and closed in February, and
reopened in March. Case 3 is inserted in March with an invalid status that blocks that run.
"""

from datetime import date, timedelta

import pytest

from casemart.changes import merges, timelines
from casemart.models.staging import union_history_and_changes
from casemart.schemas import LANDED_REQUEST_SCHEMA
from tests.support.rows import (
    NOON,
    SNOW,
    bag,
    closed,
    frame,
    to_multiset,
    make_request,
    requests,
)

JANUARY, FEBRUARY, MARCH = (date(2023, month, 1) for month in (1, 2, 3))
CLOSURE_COLUMNS = "case_status,closed_datetime,last_update_datetime"


def at_minute(minutes: int):
    return NOON + timedelta(minutes=minutes)


@pytest.fixture
def history(spark):
    return requests(
        spark,
        make_request(1),
        make_request(2),
        make_request(2),
        make_request(4),
        make_request(None),
    )


@pytest.fixture
def changes(spark):
    runs = {
        JANUARY: [closed(1, 10), make_request(1), make_request(2), make_request(None)],
        FEBRUARY: [make_request(1), closed(2, 20, **SNOW)],
        MARCH: [
            make_request(2, last_update_datetime=at_minute(50), **SNOW),
            make_request(3, case_status=9),
        ],
    }
    rows = (
        row | {"run_date": run_date, "feed_year": 2022}
        for run_date in runs
        for row in runs[run_date]
    )
    return frame(spark, LANDED_REQUEST_SCHEMA, rows)


def test_change_feed(history, changes):
    assert bag(merges.change_feed(history, changes)) == to_multiset(
        (JANUARY, 1, "update", CLOSURE_COLUMNS, 1, 0),
        (JANUARY, 2, "unchanged", None, 1, 1),
        (FEBRUARY, 1, "update", CLOSURE_COLUMNS, 0, 1),
        (
            FEBRUARY,
            2,
            "update",
            f"subject_name,reason_name,type_name,title,{CLOSURE_COLUMNS}",
            1,
            0,
        ),
        (MARCH, 2, "update", CLOSURE_COLUMNS, 0, 1),
        (MARCH, 3, "insert", None, None, 9),
    )


def test_finds_stale_cases_after_merge(history, changes):
    stale_df = merges.find_stale_merged_cases(history, changes)
    assert bag(stale_df) == to_multiset(
        (1, FEBRUARY, NOON, at_minute(10), CLOSURE_COLUMNS)
    )


def test_finds_cases_in_blocked_run(history, changes):
    blocked_df = merges.find_cases_in_blocked_runs(
        union_history_and_changes(history, changes)
    )
    assert bag(blocked_df) == to_multiset(
        (2, MARCH, "outdated", CLOSURE_COLUMNS), (3, MARCH, "missing", None)
    )


def test_counts_cases_after_each_run(history, changes):
    assert bag(merges.count_cases_after_each_run(history, changes)) == to_multiset(
        (JANUARY, "Streets", 3, 2, 1),
        (FEBRUARY, "Streets", 2, 2, 0),
        (FEBRUARY, "Sidewalks", 1, 0, 1),
        (MARCH, "Streets", 3, 2, 0),
        (MARCH, "Sidewalks", 1, 1, 0),
    )


def test_summarizes_late_arrivals(changes):
    assert bag(
        merges.summarize_late_arrivals(changes).drop("feed_year")
    ) == to_multiset(
        (JANUARY, 4, 0, 0, 306), (FEBRUARY, 2, 1, 1, 337), (MARCH, 2, 0, 0, 365)
    )


def test_merge_versions_handles_out_of_order_rows(warehouse, history, changes):
    for batch_df in (changes.where(changes.run_date > JANUARY), changes, history):
        with warehouse.publishing() as draft:
            timelines.merge_versions(draft, batch_df)
    assert bag(
        warehouse.read(timelines.CASE_VERSIONS).drop("type_name")
    ) == to_multiset(
        (1, 1, 1, "Streets", NOON, at_minute(10), False),
        (1, 2, 0, "Streets", at_minute(10), None, True),
        (2, 1, 1, "Streets", NOON, at_minute(20), False),
        (2, 2, 0, "Sidewalks", at_minute(20), at_minute(50), False),
        (2, 3, 1, "Sidewalks", at_minute(50), None, True),
        (3, 1, 9, "Streets", NOON, None, True),
        (4, 1, 1, "Streets", NOON, None, True),
    )


def test_transfers_reopenings_and_transitions(history, changes, category_map):
    requests_df = union_history_and_changes(history, changes)
    assert bag(timelines.count_subject_transfers(requests_df)) == to_multiset(
        ("Streets", "Sidewalks", 1, 1, 1)
    )
    assert bag(
        timelines.summarize_reopenings(requests_df, category_map)
    ) == to_multiset(
        ("Streets", "Pothole", 1, 0, 0.0, None), ("Sidewalks", "Snow", 1, 1, 1.0, 30.0)
    )
    assert bag(timelines.status_transitions(requests_df)) == to_multiset(
        (1, at_minute(10), "closed", NOON),
        (2, at_minute(20), "closed", NOON),
        (2, at_minute(50), "reopened", at_minute(20)),
    )
