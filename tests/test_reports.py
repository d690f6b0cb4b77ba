"""Test volume and resolution reports against hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest

from casemart.models.report import MONTHLY_REPORT
from casemart.models.staging import Run
from casemart.plans.incremental_build import apply_run
from casemart.reports import dashboard, resolution, volume
from tests.support.rows import (
    NOON,
    POTHOLE_BY_APP,
    SNOW,
    UNMAPPED_CATEGORY,
    bag,
    collect_as_dict,
    to_multiset,
    make_request,
    requests,
)

JANUARY = datetime(2021, 1, 31, 23, 59)
MARCH = datetime(2021, 3, 1)
NEXT_JANUARY = datetime(2022, 1, 1)


def cases(spark, *overrides: dict):
    """Build a DataFrame with one case per dict of overrides to the default request."""
    return requests(
        spark,
        *(make_request(case_id, **values) for case_id, values in enumerate(overrides))
    )


def lasting(minutes: float | None, opened: datetime = NOON, **values) -> dict:
    closed = None if minutes is None else opened + timedelta(minutes=minutes)
    return {
        "open_datetime": opened,
        "closed_datetime": closed,
        "case_status": int(not closed),
    } | values


@pytest.fixture
def listed(spark):
    """Return three pothole cases (one via the app) and three snow cases (one with a null open time)."""
    pothole_cases = [{"open_datetime": JANUARY}, {"open_datetime": MARCH}]
    snow_cases = [
        SNOW | {"open_datetime": ts} for ts in (NEXT_JANUARY, NEXT_JANUARY, None)
    ]
    return cases(
        spark,
        *pothole_cases,
        POTHOLE_BY_APP | {"open_datetime": NEXT_JANUARY},
        *snow_cases
    )


@pytest.fixture(params=["requests", "stored report"])
def counts(request, listed, warehouse, category_map):
    """Return monthly counts from requests or the stored report. Both must yield the same volume reports."""
    if request.param == "requests":
        return volume.count_monthly_requests(listed, category_map)
    apply_run(warehouse, Run.of(listed), category_map)
    return warehouse.read(MONTHLY_REPORT)


def test_volume_reports(counts, category_map):
    levels = ("subject", "reason", "type", "title")
    name_counts_df = volume.count_names_per_level(counts, category_map)
    assert bag(name_counts_df) == to_multiset(*((level, 2, 2, 0) for level in levels))
    assert bag(volume.compute_volume_breakdown(counts)) == to_multiset(
        (0, None, None, None, 6, 1.0, 1.0),
        (1, "Streets", None, None, 3, 0.5, 0.5),
        (2, "Streets", "Repair", None, 3, 0.5, 1.0),
        (3, "Streets", "Repair", "Pothole", 3, 0.5, 1.0),
        (1, "Sidewalks", None, None, 3, 0.5, 0.5),
        (2, "Sidewalks", "Winter", None, 3, 0.5, 1.0),
        (3, "Sidewalks", "Winter", "Snow", 3, 0.5, 1.0),
    )

    top_subjects_df = volume.get_top_categories(counts).where(
        "category_level = 'subject'"
    )
    expected_by_period = {"all": "Sidewalks", "2021": "Streets", "2022": "Sidewalks"}
    assert (
        collect_as_dict(top_subjects_df, "period", "subject_name") == expected_by_period
    )

    monthly_df = volume.compute_monthly_volume(counts)
    assert monthly_df.count() == 3 * 13
    assert bag(monthly_df.where("open_year = 2022 or open_month = 3")) == to_multiset(
        (2021, 3, None, 1, 2, None, None),
        (2021, 3, "Streets", 1, 2, None, None),
        (2021, 3, "Sidewalks", 0, 0, None, None),
        (2022, 1, None, 3, 3, 1, 2.0),
        (2022, 1, "Streets", 1, 1, 1, 0.0),
        (2022, 1, "Sidewalks", 2, 2, 0, None),
    )

    seasonality_df = volume.seasons(counts).where(
        "type_name = 'Pothole' and open_month <= 4"
    )
    assert bag(
        seasonality_df, "open_month", "rec_count", "month_share", "month_rank"
    ) == to_multiset((1, 2, 2 / 3, 1), (2, 0, 0.0, 3), (3, 1, 1 / 3, 2), (4, 0, 0.0, 3))


def test_dashboard_includes_unmapped_and_null_categories(
    spark, listed, warehouse, category_map
):
    unmapped_df = requests(
        spark,
        make_request(8, **UNMAPPED_CATEGORY),
        make_request(9, subject_name=None, type_name=None),
    )
    apply_run(warehouse, Run.of(listed.union(unmapped_df)), category_map)
    panels_df = dashboard.panels(warehouse)
    assert all("/monthly_report/" in path for path in panels_df.inputFiles())

    panel_filter = (
        "panel in ('total', 'subject') or panel = 'season' and type_name = 'Snow'"
    )
    assert bag(panels_df.where(panel_filter)) == to_multiset(
        ("total", None, None, None, None, 8, 3, 3, 1.0, 1),
        ("subject", "Streets", None, None, None, 3, 1, 1, 0.375, 1),
        ("subject", "Sidewalks", None, None, None, 3, 1, 1, 0.375, 1),
        ("subject", "Parks", None, None, None, 1, 1, 1, 0.125, 3),
        ("subject", None, None, None, None, 1, 0, 0, 0.125, 3),
        ("season", "Sidewalks", "Snow", None, 1, 2, 1, 1, 2 / 3, 1),
        ("season", "Sidewalks", "Snow", None, None, 1, 1, 1, 1 / 3, 2),
    )


def test_channel_mix_groups_by_standard_type(spark, category_map):
    mix_df = volume.compute_channel_mix(
        cases(spark, {}, {}, {}, POTHOLE_BY_APP, UNMAPPED_CATEGORY), category_map
    )
    assert collect_as_dict(mix_df, "source", "channel_share") == {
        None: 0.75,
        "App": 0.25,
    }


def test_weekday_hour_counts_respect_daylight_saving(spark, category_map):
    open_times = [
        datetime(2022, 3, 13, 7, 59),
        datetime(2022, 3, 13, 8),
        datetime(2022, 3, 14, 5),
        None,
    ]
    cases_df = cases(spark, *({"open_datetime": ts} for ts in open_times))
    hourly_df = volume.count_by_weekday_hour(cases_df, category_map)
    assert bag(hourly_df, "local_weekday", "local_hour") == to_multiset(
        (7, 1), (7, 3), (1, 0)
    )


def test_spike_requires_full_lookback_window_and_threshold_is_inclusive(
    spark, category_map
):
    daily_counts = [9, 1, 1, 3, 5, 0, 0, 2]
    open_times = [
        NOON + timedelta(day)
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    cases_df = cases(spark, *({"open_datetime": ts} for ts in open_times))
    spikes_df = volume.detect_volume_spikes(cases_df, category_map, days=2)
    assert bag(spikes_df, "open_date", "rec_count", "prior_count") == to_multiset(
        (date(2022, 3, 4), 3, 2)
    )


def test_resolution_times_exclude_open_cases_and_negative_durations(
    spark, category_map
):
    cases_df = cases(spark, *map(lasting, [0, 10, 10.9, 60, None, -0.5]))
    assert bag(
        resolution.summarize_resolution_times(cases_df, category_map)
    ) == to_multiset((2022, "Streets", "Pothole", 4, 20.0, 10, 60, 60))


def test_prior_year_resolution_target_is_inclusive(spark, category_map):
    prior_year_cases = [lasting(minutes, MARCH) for minutes in range(10, 110, 10)]
    cases_df = cases(
        spark, *prior_year_cases, *map(lasting, [90, 91, None]), lasting(5, **SNOW)
    )
    assert bag(
        resolution.benchmark_against_prior_year(cases_df, category_map)
    ) == to_multiset(("Pothole", 2022, 90, 2, 1, 0.5, 1))


def test_overdue_cases_are_ranked_by_age_then_id(spark, category_map):
    open_cases = [
        lasting(None, NOON - timedelta(minutes=age)) for age in (31, 30, 99, 31)
    ]
    overdue_df = resolution.find_overdue_cases(
        cases(spark, *open_cases, lasting(30)), category_map, str(NOON)
    )
    assert bag(overdue_df, "case_id", "age_minutes", "queue_position") == to_multiset(
        (2, 99, 1), (0, 31, 2), (3, 31, 3)
    )


def test_daily_backlog_covers_every_day_through_last_open_date(spark):
    minutes_per_day = 24 * 60
    last_opened = NOON + timedelta(3)
    cases_df = cases(
        spark,
        *map(lasting, [0, minutes_per_day, None, -1]),
        lasting(minutes_per_day, last_opened)
    )
    backlog_df = resolution.compute_daily_backlog(cases_df).selectExpr(
        "day(report_date) as day", "*"
    )
    assert bag(
        backlog_df, "day", "opened_count", "closed_count", "backlog"
    ) == to_multiset((1, 3, 1, 2), (2, 0, 1, 1), (3, 0, 0, 1), (4, 1, 0, 2))


def test_backlog_aging_at_age_bucket_and_month_boundaries(spark):
    a_week_before_april = datetime(2022, 3, 25)
    cases_df = cases(
        spark,
        lasting(None, a_week_before_april),
        lasting(7 * 24 * 60 + 1, a_week_before_april - timedelta(minutes=1)),
        lasting(7 * 24 * 60 - 1, a_week_before_april),
    )
    assert bag(
        resolution.compute_backlog_aging(cases_df, "2022-05-01").drop("subject_name")
    ) == to_multiset(
        (date(2022, 3, 31), 0, 1), (date(2022, 3, 31), 7, 1), (date(2022, 4, 30), 30, 1)
    )


def test_survival_curve_censors_cases_still_open_at_cutoff(spark):
    minutes_per_day = 24 * 60
    cutoff = NOON + timedelta(4)
    recent_open_case = lasting(None, cutoff - timedelta(1))
    cases_df = cases(
        spark,
        *map(
            lasting, [minutes_per_day - 1, 4 * minutes_per_day, 4 * minutes_per_day + 1]
        ),
        recent_open_case,
        lasting(0, cutoff)
    )
    assert bag(
        resolution.compute_survival_curve(cases_df, str(cutoff)).drop("subject_name")
    ) == to_multiset((0, 4, 1, 0, 0.75), (1, 3, 0, 1, 0.75), (4, 2, 1, 1, 0.375))
