"""Tests comparing sketch-based estimates with exact results."""

import math

import numpy as np
import pandas as pd
import pytest

from casemart.reports import queries
from casemart.schemas import LOCATION_COLUMNS


@pytest.fixture(params=["odd", "small", "large"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


@pytest.fixture
def history(data_dir):
    return pd.read_parquet(f"{data_dir}/raw_requests.parquet")


@pytest.fixture
def located(history):
    return history[
        (np.isfinite(history[LOCATION_COLUMNS]) & (history[LOCATION_COLUMNS] != 0)).all(
            axis=1
        )
    ]


def test_distinct_location_counts_are_within_five_percent(spark, data_dir, located):
    rows = located.dropna(subset=["open_datetime", "subject_name"])
    year = rows.open_datetime.dt.year
    groups = {(None, None): rows} | dict(list(rows.groupby([year, "subject_name"])))
    groups |= {(key, None): group for key, group in rows.groupby(year)}
    groups |= {(None, key): group for key, group in rows.groupby("subject_name")}

    estimates = queries.approx_distinct_locations(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for estimate in estimates:
        group = groups[estimate.open_year, estimate.subject_name]
        assert estimate.row_count == len(group)
        exact_count = len(group.drop_duplicates(LOCATION_COLUMNS))
        assert estimate.approx_places == pytest.approx(exact_count, rel=0.05, abs=2)


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir, history):
    rows = history[history.closed_datetime >= history.open_datetime].dropna(
        subset="subject_name"
    )
    minutes = (rows.closed_datetime - rows.open_datetime) // pd.Timedelta(minutes=1)
    groups = {None: minutes} | dict(list(minutes.groupby(rows.subject_name)))

    estimates = queries.approx_resolution_percentiles(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for estimate in estimates:
        durations = sorted(groups[estimate.subject_name])
        row_count = estimate.row_count
        assert row_count == len(durations)
        for percentile in (50, 90, 99):
            min_rank = max(math.floor((percentile - 0.5) * row_count / 100), 1)
            max_rank = min(math.ceil((percentile + 0.5) * row_count / 100), row_count)
            assert (
                durations[min_rank - 1]
                <= estimate[f"p{percentile}_minutes"]
                <= durations[max_rank - 1]
            )


def test_heavy_hitters_include_frequent_locations_and_exclude_rare_ones(
    spark, data_dir, located
):
    shares = located.groupby(LOCATION_COLUMNS).size() / len(located)
    heavy_hitters = (
        queries.approx_heavy_locations(spark, data_dir)
        .toPandas()
        .set_index(LOCATION_COLUMNS)
    )
    assert heavy_hitters.index.is_unique
    assert set(shares.index[shares >= 0.002]) <= set(heavy_hitters.index)
    assert set(heavy_hitters.index) <= set(shares.index[shares >= 0.001])
    assert (heavy_hitters.total_rows == len(located)).all()
    assert (
        heavy_hitters.approx_rows / len(located) - shares[heavy_hitters.index]
    ).abs().max() <= 0.001
