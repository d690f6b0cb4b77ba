"""Tests for model accuracy on held-out cases and for data leakage."""

from datetime import datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from casemart.learning import anomalies, forecast, grouping, intake, queries
from casemart.learning.metrics import MODEL_METRICS
from casemart.schemas import CATEGORY_NAME_COLUMNS, LOCATION_COLUMNS
from casemart.sources.inputs import Inputs
from tests.support.rows import (
    SNOW,
    bag,
    collect_as_dict,
    closed,
    make_request,
    requests,
)


def read_request_history(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/raw_requests.parquet").dropna(
        subset="open_datetime"
    )


def read_mapped_request_history(data_dir: str) -> pd.DataFrame:
    return read_request_history(data_dir).merge(
        pd.read_parquet(f"{data_dir}/category_map.parquet"), on=CATEGORY_NAME_COLUMNS
    )


def test_resolution_model_beats_median_baseline_and_reports_its_error(
    spark, warehouse, data_dirs
):
    inputs = Inputs(spark, data_dirs["medium"])
    history = read_request_history(data_dirs["medium"])
    scored = intake.train_resolution_model(
        warehouse, inputs.history, inputs.category_map
    ).toPandas()
    assert scored.case_id.is_unique
    assert scored.predicted_minutes.between(0, 1e9).all()

    train_df = history[
        history.closed_datetime.between(history.open_datetime, datetime(2022, 1, 1))
    ]
    median_minutes = (
        train_df.closed_datetime - train_df.open_datetime
    ).median() // timedelta(minutes=1)
    log_actual = np.log1p(scored.actual_minutes)
    log_mae = (np.log1p(scored.predicted_minutes) - log_actual).abs().mean()
    assert log_mae <= 0.85 * (np.log1p(median_minutes) - log_actual).abs().mean()
    metrics = collect_as_dict(warehouse.read(MODEL_METRICS), "metric", "value")
    assert metrics["model_log_error"] == pytest.approx(log_mae)

    same_intake_df = requests(spark, closed(1, 5), closed(2, 50_000), make_request(3))
    features_df = intake.build_intake_features(same_intake_df, inputs.category_map)
    predictions = bag(
        intake.predict_minutes(warehouse.latest(), features_df), "predicted_minutes"
    )
    assert list(predictions.values()) == [3], "how a case ends plays no part"


def test_slow_closure_classifier_meets_auc_threshold_and_is_calibrated(
    spark, data_dirs
):
    scored = queries.slow_closure_classifier(spark, data_dirs["medium"]).toPandas()
    n_positive = scored.is_slow.sum()
    n_negative = (~scored.is_slow).sum()
    rank_sum = scored.slow_probability.rank()[scored.is_slow].sum()
    assert (rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    ) >= 0.72
    assert scored.slow_probability.mean() == pytest.approx(
        scored.is_slow.mean(), abs=0.07
    )


def test_models_score_edge_cases(spark, data_dirs):
    durations = queries.resolution_time_model(spark, data_dirs["odd"]).toPandas()
    risks = queries.slow_closure_classifier(spark, data_dirs["odd"]).toPandas()
    assert len(risks) and set(risks.case_id) < set(durations.case_id)
    assert durations.predicted_minutes.between(0, 1e9).all()
    assert risks.slow_probability.between(0, 1).all()


@pytest.mark.parametrize("tables, share_of_baseline", [("medium", 1.0), ("large", 0.6)])
def test_forecast_beats_prior_year_mean_baseline(
    spark, data_dirs, tables, share_of_baseline
):
    history = read_mapped_request_history(data_dirs[tables])
    year = history.open_datetime.dt.year
    forecasts = queries.monthly_volume_forecast(spark, data_dirs[tables]).toPandas()
    assert len(forecasts) == 12 * history[year < 2022].subject_name.nunique()
    assert forecasts.actual_count.sum() == (year == 2022).sum()

    baseline = (
        forecasts.subject_name.map(
            history[year == 2021].subject_name.value_counts()
        ).fillna(0)
        / 12
    )
    error = (forecasts.forecast_count - forecasts.actual_count).abs().sum()
    assert error < share_of_baseline * (baseline - forecasts.actual_count).abs().sum()


def test_forecast_has_no_leakage_from_target_year(spark, category_map):
    train_rows = [
        make_request(n, open_datetime=datetime(2020 + n % 2, 1 + n % 5, 9))
        for n in range(40)
    ]
    target_year_rows = [make_request(99), make_request(98, **SNOW)]
    without_target_year, with_target_year = (
        collect_as_dict(
            forecast.forecast_year(df, category_map, 2022),
            "open_month",
            "forecast_count",
        )
        for df in (
            requests(spark, *train_rows),
            requests(spark, *train_rows, *target_year_rows),
        )
    )
    assert sorted(without_target_year) == list(range(1, 13))
    assert min(without_target_year.values()) >= 0
    assert with_target_year == pytest.approx(without_target_year)


@pytest.mark.parametrize("tables", ["odd", "small", "medium", "large"])
def test_zone_centers_approximate_demand_weighted_centroids(spark, data_dirs, tables):
    locations = queries.service_zone_clusters(spark, data_dirs[tables]).toPandas()
    coords = locations[LOCATION_COLUMNS].to_numpy()
    weights = locations.row_count.to_numpy()
    centers = (
        locations[["zone_id", "center_x", "center_y"]]
        .drop_duplicates()
        .sort_values("zone_id")
    )
    assert list(centers.pop("zone_id")) == list(range(8))

    sq_distances = ((coords[:, None] - centers.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(coords)), locations.zone_id]
    variance = np.average(
        ((coords - np.average(coords, 0, weights)) ** 2).sum(axis=1), weights=weights
    )
    assert assigned_sq_distances == pytest.approx(sq_distances.min(axis=1))
    assert np.average(assigned_sq_distances, weights=weights) <= 0.3 * variance
    for zone_id, center in enumerate(centers.to_numpy()):
        in_zone = locations.zone_id == zone_id
        centroid_distance = np.linalg.norm(
            np.average(coords[in_zone], 0, weights[in_zone]) - center
        )
        assert centroid_distance <= 0.02 * variance**0.5


@pytest.mark.parametrize(
    "tables, unexplained", [("small", 0.85), ("medium", 0.85), ("large", 0.55)]
)
def test_seasonal_clusters_explain_profile_variance(
    spark, data_dirs, tables, unexplained
):
    history = read_mapped_request_history(data_dirs[tables])
    profiles = pd.crosstab(
        history.std_type_name, history.open_datetime.dt.month, normalize="index"
    )
    assignments = queries.seasonal_pattern_groups(spark, data_dirs[tables]).toPandas()
    assignments = assignments.set_index("type_name").loc[profiles.index]
    assert set(assignments.group_id) == set(range(5))
    assert list(assignments.peak_month) == list(profiles.idxmax(axis=1))

    cluster_sq_errors = (
        profiles - profiles.groupby(assignments.group_id).transform("mean")
    ) ** 2
    overall_sq_errors = (profiles - profiles.mean()) ** 2
    assert (
        cluster_sq_errors.to_numpy().sum()
        <= unexplained * overall_sq_errors.to_numpy().sum()
    )


def test_each_distinct_profile_gets_its_own_cluster_when_fewer_than_k(
    spark, category_map
):
    july = datetime(2022, 7, 1)
    same_profile_clusters = grouping.cluster_by_seasonality(
        requests(spark, make_request(1), make_request(2, **SNOW)), category_map
    )
    assert collect_as_dict(same_profile_clusters, "type_name", "group_id") == {
        "Pothole": 0,
        "Snow": 0,
    }
    different_months_df = requests(
        spark, make_request(1, open_datetime=july), make_request(2, **SNOW)
    )
    assert (
        len(
            bag(
                grouping.cluster_by_seasonality(different_months_df, category_map),
                "group_id",
            )
        )
        == 2
    )


def test_injected_anomalies_rank_first_with_expected_main_aspect(spark, category_map):
    rng = Random(6)

    def make_snow_request(
        case_id: int, month: int | None = None, hours: int = 24, **overrides
    ) -> dict:
        opened_at = datetime(2022, month or rng.choice([1, 2, 12]), 5)
        timestamps = {
            "open_datetime": opened_at,
            "closed_datetime": opened_at + timedelta(hours=hours),
        }
        return (
            make_request(case_id, **SNOW, **timestamps, coord_x=rng.uniform(1, 3999))
            | overrides
        )

    outliers = [
        make_snow_request(-1, month=7),
        make_snow_request(-2, hours=9000),
        make_snow_request(-3, coord_x=90_000.0),
        make_snow_request(-4, subject_name="Animals"),
    ]
    cases = requests(spark, *map(make_snow_request, range(300)), *outliers)
    ranked = (
        anomalies.score_case_anomalies(cases, category_map)
        .orderBy("anomaly_rank")
        .collect()
    )
    assert [row.anomaly_rank for row in ranked] == list(range(1, 305))
    assert {row.case_id: row.main_aspect for row in ranked[:4]} == {
        -1: "season",
        -2: "duration",
        -3: "place",
        -4: "category",
    }
