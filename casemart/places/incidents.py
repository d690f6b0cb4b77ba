"""Match related cases: duplicate reports, incident clusters and repeats after closure."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, make_dt_interval

from casemart.functions.coordinates import has_place
from casemart.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    elapsed,
    epoch_micros,
    integer_divide,
)
from casemart.models.cases import standardize_cases
from casemart.operators.boxes import ProximityThreshold, distance, point
from casemart.operators.ordered import lead_non_null, prepare_ordered_groups
from casemart.operators.proximity import (
    find_connected_components,
    find_earliest_neighbors,
)
from casemart.schemas import LOCATION_COLUMNS
from casemart.storage.scratch import materialize

INCIDENT_THRESHOLD = ProximityThreshold(radius=50.0, window=24 * MICROS_PER_HOUR)


def find_duplicate_reports(
    requests: DataFrame,
    category_map: DataFrame,
    threshold: ProximityThreshold = INCIDENT_THRESHOLD,
) -> DataFrame:
    """Match cases to the earliest prior case of the same type within ``threshold``."""
    cases = standardize_cases(
        requests, category_map, "open_datetime", *LOCATION_COLUMNS
    )
    current, earliest = col("point"), col("first")
    return find_earliest_neighbors(_to_report_points(cases), threshold).select(
        current["id"].alias("case_id"),
        earliest["id"].alias("first_case_id"),
        distance(current, earliest).alias("distance"),
        integer_divide(current["t"] - earliest["t"], MICROS_PER_SECOND).alias(
            "gap_seconds"
        ),
    )


def cluster_incidents(
    requests: DataFrame,
    category_map: DataFrame,
    threshold: ProximityThreshold = INCIDENT_THRESHOLD,
) -> DataFrame:
    """Group all cases into incidents: connected components of same-type cases within ``threshold``."""
    cases = standardize_cases(
        requests, category_map, "open_datetime", *LOCATION_COLUMNS
    )
    cases = materialize(
        cases.select("case_id", "type_name", "open_datetime", *LOCATION_COLUMNS),
        "cases",
    )
    clustered = find_connected_components(
        _to_report_points(cases), threshold
    ).selectExpr(
        "point.id as case_id",
        "cluster_id as incident_id",
        "cluster_size as incident_size",
    )
    singletons = cases.where(~_has_matching_fields()).selectExpr(
        "case_id", "case_id as incident_id", "1L as incident_size"
    )
    return clustered.unionByName(singletons)


def find_repeats_after_closure(
    requests: DataFrame, category_map: DataFrame, window_days: int = 30
) -> DataFrame:
    """Find closed cases followed within ``window_days`` by a case of the same type and location.

    This is a sort-based as-of join: open and close events are ordered together per type and
    location, and each close event is matched to the next open event.
    """
    group_keys = ["type_name", *LOCATION_COLUMNS]
    time_columns = ["open_datetime", "closed_datetime"]
    cases = standardize_cases(
        requests, category_map, *time_columns, *LOCATION_COLUMNS
    ).where(_has_matching_fields())
    events = materialize(
        cases.select(*group_keys, "case_id", *time_columns), "cases"
    ).selectExpr(
        *group_keys,
        "case_id",
        """stack(2, open_datetime, false,
                    if(closed_datetime >= open_datetime, closed_datetime, null), true)
           as (time, is_closing)""",
    )
    event_time = col("time")
    next_case = col("follower")
    # Open events sort first on ties, so a close event only matches strictly later ones.
    order_columns = ["time", "is_closing", "case_id"]
    ordered_events = prepare_ordered_groups(
        events.where(event_time.isNotNull()), group_keys, order_columns
    )
    next_open_event = lead_non_null("if(is_closing, null, struct(time, case_id))")
    events_with_next = ordered_events.adding(follower=next_open_event).rows
    is_within_window = next_case["time"] - event_time <= make_dt_interval(
        lit(window_days)
    )
    return events_with_next.where(col("is_closing") & is_within_window).select(
        "case_id",
        "type_name",
        next_case["case_id"].alias("next_case_id"),
        elapsed("MINUTE", event_time, next_case["time"]).alias("gap_minutes"),
    )


def _has_matching_fields() -> Column:
    return col("type_name").isNotNull() & col("open_datetime").isNotNull() & has_place()


def _to_report_points(cases: DataFrame) -> DataFrame:
    point_column = point(
        epoch_micros(col("open_datetime")), col("case_id"), *map(col, LOCATION_COLUMNS)
    )
    return cases.where(_has_matching_fields()).select(
        col("type_name").alias("kind"), point_column
    )
