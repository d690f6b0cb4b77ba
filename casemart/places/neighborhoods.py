"""Aggregate requests by neighborhood. Points in overlapping polygons are assigned the lowest id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from casemart.functions.coordinates import is_finite
from casemart.functions.labels import most_frequent
from casemart.functions.times import resolution_minutes
from casemart.models.cases import standardize_cases
from casemart.operators.percentiles import (
    build_histogram,
    percentile,
    group_cumulative_frequencies,
    share_above_percentile,
)
from casemart.operators.polygons import join_points_to_polygons
from casemart.operators.versions import get_latest_per_case
from casemart.reports.resolution import TARGET_PERCENT
from casemart.schemas import STATUS_OPEN, request_columns
from casemart.storage.namespace import Table
from casemart.storage.scratch import materialize

_POINT_COLUMNS = ["geometry_x", "geometry_y"]

NEIGHBORHOOD_LOOKUP = Table(
    "neighborhood_lookup",
    request_columns(*_POINT_COLUMNS)
    | dict.fromkeys(["neighborhood_id", "match_count", "row_count"], "bigint"),
)


def assign_neighborhoods(requests: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Assign a neighborhood to each request point, deduplicating points before the spatial join."""
    points = (
        _clean_coordinates(requests)
        .groupBy(*_POINT_COLUMNS)
        .agg(count("*").alias("row_count"))
    )
    return join_points_to_polygons(
        points, *_POINT_COLUMNS, neighborhoods, "neighborhood_id"
    )


def build_scorecard(requests: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Compute each neighborhood's case counts, case rate, mean resolution time and top subject."""
    measures = {
        "case_count": count("*"),
        "open_count": count_if(col("case_status") == STATUS_OPEN),
        "resolved_count": count(resolution_minutes()),
        "total_minutes": F.sum(resolution_minutes().cast("double")),
    }
    sums = [F.sum(name).alias(name) for name in measures]
    points = (
        _clean_coordinates(get_latest_per_case(requests))
        .groupBy(*_POINT_COLUMNS, "subject_name")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    totals = (
        join_points_to_polygons(
            points, *_POINT_COLUMNS, neighborhoods, "neighborhood_id"
        )
        .groupBy("neighborhood_id", "subject_name")
        .agg(*sums)
        .groupBy("neighborhood_id")
        .agg(*sums, most_frequent("subject_name", "case_count").alias("top_subject"))
    )
    return (
        neighborhoods.join(totals, "neighborhood_id", "left")
        .fillna(0, ["case_count", "open_count"])
        .selectExpr(
            "neighborhood_id",
            "case_count",
            "open_count",
            "if(population > 0, 1000d * case_count / population, null) as cases_per_1000",
            "try_divide(total_minutes, resolved_count) as mean_minutes",
            "top_subject",
        )
    )


def compute_service_equity(
    requests: DataFrame, category_map: DataFrame, neighborhoods: DataFrame
) -> DataFrame:
    """Compare each neighborhood's late case count with that expected for its request type mix.

    A resolved case is late if it exceeded the citywide target for its type. A ``late_ratio``
    above 1 therefore indicates slower service after controlling for request type.
    """
    cases = standardize_cases(
        requests, category_map, "open_datetime", "closed_datetime", *_POINT_COLUMNS
    )
    cases = cases.select(
        "type_name", resolution_minutes().alias("minutes"), *_POINT_COLUMNS
    )
    cases = materialize(cases.dropna(subset=["type_name", "minutes"]), "cases")
    targets = group_cumulative_frequencies(
        build_histogram(cases, ["type_name"], "minutes"), ["type_name"], "minutes"
    ).agg(
        percentile("minutes", TARGET_PERCENT).alias("target_minutes"),
        share_above_percentile(TARGET_PERCENT).alias("late_share"),
    )
    measures = {
        "resolved_count": count("*"),
        "late_count": count_if(col("minutes") > col("target_minutes")),
        "expected_late": F.sum("late_share"),
    }
    points = (
        _clean_coordinates(cases)
        .join(materialize(targets, "targets"), "type_name")
        .groupBy(*_POINT_COLUMNS)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    return (
        join_points_to_polygons(
            points, *_POINT_COLUMNS, neighborhoods, "neighborhood_id"
        )
        .where("neighborhood_id is not null")
        .groupBy("neighborhood_id")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumn("late_ratio", try_divide("late_count", "expected_late"))
    )


def _clean_coordinates(requests: DataFrame) -> DataFrame:
    x, y = map(col, _POINT_COLUMNS)
    valid_requests = requests.where(is_finite(x) & is_finite(y))
    return valid_requests.withColumns(
        {name: col(name) + 0.0 for name in _POINT_COLUMNS}
    )
