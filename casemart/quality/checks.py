"""Data quality checks for staged requests, and queries that list their failures."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    least,
    when,
)

from casemart.functions.coordinates import is_finite, length, to_web_mercator
from casemart.functions.keys import digest
from casemart.schemas import (
    STATUS_CLOSED,
    COORDINATE_COLUMNS,
    CATEGORY_NAME_COLUMNS,
    STATUS_OPEN,
    REQUEST_SCHEMA,
)

WARN = "warn"
ERROR = "error"

# Row-level failure conditions. A row passes if a null status or timestamp makes the condition null.
MISSING_CASE_ID = "case_id is null"
UNKNOWN_STATUS = f"case_status not in ({STATUS_CLOSED}, {STATUS_OPEN})"
STATUS_CLOSED_MISMATCH = (
    f"case_status = if(closed_datetime is null, {STATUS_CLOSED}, {STATUS_OPEN})"
)
OPENED_AFTER_CLOSING = "open_datetime > closed_datetime"
UNLISTED_CATEGORY = "is_listed is null"

MAX_LONGITUDE = 180
MAX_LATITUDE = 85
MAX_OFFSET_METERS = 1


@dataclass(frozen=True)
class Check:
    """A data quality check. A failure with severity :data:`ERROR` blocks the batch.

    Each row that matches the SQL ``condition`` is a failure. If ``per`` is set, matching rows are
    grouped by those columns instead, and each group larger than ``tolerated_rows`` is one failure.
    """

    name: str
    severity: str
    condition: str
    per: Sequence[str] = ()
    tolerated_rows: int = 0


STAGING_CHECKS = (
    Check(
        "unique_case_id", WARN, "case_id is not null", per=["case_id"], tolerated_rows=1
    ),
    Check("not_null_case_id", WARN, MISSING_CASE_ID),
    Check("accepted_case_status", ERROR, UNKNOWN_STATUS, per=["case_status"]),
    Check("status_closed_mismatch", WARN, STATUS_CLOSED_MISMATCH),
    Check("open_after_closed", WARN, OPENED_AFTER_CLOSING),
    Check("new_category", WARN, UNLISTED_CATEGORY, per=CATEGORY_NAME_COLUMNS),
)


def with_is_listed(requests: DataFrame, category_map: DataFrame) -> DataFrame:
    """Add ``is_listed`` for checks: true if the map has the four category names, else null."""
    return requests.join(
        category_map.selectExpr(*CATEGORY_NAME_COLUMNS, "true as is_listed"),
        CATEGORY_NAME_COLUMNS,
        "left",
    )


def find_duplicate_case_ids(requests: DataFrame, group_column: str) -> DataFrame:
    """Return the case ids that occur more than once for the same ``group_column`` value."""
    counts = (
        requests.where("case_id is not null").groupBy(group_column, "case_id").count()
    )
    return counts.where("count > 1").drop("count")


def find_unknown_statuses(requests: DataFrame, group_column: str) -> DataFrame:
    """Return statuses other than closed and open, with a row count and sample case id per group."""
    return (
        requests.where(UNKNOWN_STATUS)
        .groupBy(group_column, "case_status")
        .agg(count("*").alias("row_count"), F.min("case_id").alias("min_case_id"))
    )


def summarize_duplicate_versions(requests: DataFrame) -> DataFrame:
    """Count the rows and distinct versions of each duplicated case id."""
    return (
        requests.where("case_id is not null")
        .groupBy("case_id", digest(*REQUEST_SCHEMA).alias("version"))
        .count()
        .groupBy("case_id")
        .agg(F.sum("count").alias("row_count"), count("*").alias("version_count"))
        .where("row_count > 1")
    )


def find_invalid_coordinates(requests: DataFrame) -> DataFrame:
    """Return requests whose location is missing, invalid, or differs between coordinate systems."""
    coordinates = array(*COORDINATE_COLUMNS)
    longitude = col("geometry_x")
    latitude = col("geometry_y")
    x, y = to_web_mercator(longitude, latitude)
    offset = length(col("coord_x") - x, col("coord_y") - y)
    failure_reason = (
        when(coalesce(*COORDINATE_COLUMNS).isNull(), "missing")
        .when(~_all_coordinates_finite(), "incomplete")
        .when(array_contains(coordinates, 0.0), "zero")
        .when(
            (F.abs(longitude) > MAX_LONGITUDE) | (F.abs(latitude) > MAX_LATITUDE),
            "out_of_range",
        )
        .when(offset > MAX_OFFSET_METERS, "mismatch")
    )
    return (
        requests.withColumn("problem", failure_reason)
        .where("problem is not null")
        .withColumn("offset_m", when(col("problem") == "mismatch", offset))
        .select("case_id", "object_id", "problem", "offset_m")
    )


def _all_coordinates_finite() -> Column:
    return least(
        *(is_finite(col(name)).eqNullSafe(True) for name in COORDINATE_COLUMNS)
    )
