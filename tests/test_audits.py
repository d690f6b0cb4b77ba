"""Tests for audits and distribution drift between runs, using hand-computed expected results."""

from datetime import date
from decimal import Decimal

from casemart.quality import audits, shift
from casemart.schemas import DELIVERED_REQUEST_SCHEMA, LOAD_LOG_SCHEMA
from tests.support.rows import (
    POTHOLE_BY_APP,
    SNOW,
    UNMAPPED_CATEGORY,
    bag,
    frame,
    to_multiset,
    make_request,
)


def test_star_integrity_detects_missing_unused_and_duplicate_rows(spark):
    def make_keys_df(*values):
        return frame(spark, {"key": "bigint"}, ({"key": value} for value in values))

    staging_df = make_keys_df(*range(6))
    facts_df = make_keys_df(1, 1, 2, 3)
    locations_df = make_keys_df(1, 2, 2, 4)
    result_df = audits.audit_star_integrity(
        staging_df, facts_df, places=(locations_df, ["key"])
    )
    assert bag(result_df) == to_multiset(
        ("staging", 6, 4, 2, 0), ("places", 4, 3, 1, 2)
    )


def test_reconciles_lake_with_latest_log_entry_per_file(spark):
    log_entries = [
        ("twice", 1, 9),
        ("twice", 2, 2),
        ("empty", 1, 0),
        ("lost", 1, 3),
        ("short", 1, 2),
    ]
    rows = (
        {"pq_path": path, "job_end": Decimal(end), "record_cnt": n}
        for path, end, n in log_entries
    )
    paths = ["twice", "twice", "short", "stray"]
    lake_df = frame(spark, {"pq_path": "string"}, ({"pq_path": path} for path in paths))
    assert bag(
        audits.reconcile_lake_with_log(frame(spark, LOAD_LOG_SCHEMA, rows), lake_df)
    ) == to_multiset(
        ("twice", 2, 2, 2, "ok"),
        ("empty", 1, 0, 0, "ok"),
        ("lost", 1, 3, 0, "lost"),
        ("short", 1, 2, 1, "count_differs"),
        ("stray", 0, None, 1, "unlogged"),
    )


def test_daily_loads_split_at_midnight_and_never_lower_the_watermark(spark):
    def make_log_entry(
        start: str, runtime_seconds: int, record_count: int, edited_at: str
    ) -> dict:
        raw_values = {
            "job_start": start,
            "job_runtime": runtime_seconds,
            "data_last_edit_date": edited_at,
        }
        decimals = {name: Decimal(value) for name, value in raw_values.items()}
        return decimals | {"feed_year": 2022, "record_cnt": record_count}

    log = [
        make_log_entry("0", 1, 10, "5"),
        make_log_entry("0", 1, 10, "5"),
        make_log_entry("86399.9", 3, 20, "7.9"),
    ]
    log += [make_log_entry("86400", 0, 5, "6")]
    assert bag(
        audits.summarize_daily_loads(frame(spark, LOAD_LOG_SCHEMA, log))
    ) == to_multiset(
        (2022, date(1970, 1, 1), 2, 30, 4, 3, 7.5, 7),
        (2022, date(1970, 1, 2), 1, 5, 0, 0, None, 7),
    )


def test_distribution_drift_compares_each_run_with_all_previous_runs(
    spark, category_map
):
    missing_location = POTHOLE_BY_APP | {"coord_x": 0.0}
    runs = {
        1: [{}],
        2: [{}, {}, SNOW],
        3: [SNOW, SNOW, UNMAPPED_CATEGORY, missing_location],
    }
    rows = (
        make_request(1, run_date=date(2023, month, 1), **overrides)
        for month in runs
        for overrides in runs[month]
    )
    drift_df = shift.compute_distribution_drift(
        frame(spark, DELIVERED_REQUEST_SCHEMA, rows), category_map
    )
    assert bag(drift_df, "run_date") == {(date(2023, 2, 1),): 5, (date(2023, 3, 1),): 5}
    assert bag(
        drift_df.where("month(run_date) = 3").drop("run_date", "row_count")
    ) == to_multiset(
        ("subject_name", 0.5, "Parks", 0.25),
        ("source", 0.25, "App", 0.25),
        ("case_status", 0.0, "1", 0.0),
        ("has_place", 0.25, "false", 0.25),
        ("is_listed", 0.25, "false", 0.25),
    )
