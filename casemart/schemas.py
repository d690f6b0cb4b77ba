"""Explicit schemas for the input tables. The library never relies on schema inference."""

from collections.abc import Mapping

Columns = Mapping[str, str]
"""Column names mapped to Spark SQL types, in table order."""

# Timestamps are UTC. coord_* are Web Mercator meters; geometry_* are longitude and latitude.
REQUEST_SCHEMA = {
    "case_id": "bigint",
    "object_id": "bigint",
    "subject_name": "string",
    "reason_name": "string",
    "type_name": "string",
    "title": "string",
    "open_datetime": "timestamp_ntz",
    "case_status": "bigint",
    "closed_datetime": "timestamp_ntz",
    "coord_x": "double",
    "coord_y": "double",
    "last_update_datetime": "timestamp_ntz",
    "geometry_x": "double",
    "geometry_y": "double",
}
CATEGORY_NAME_COLUMNS = ["subject_name", "reason_name", "type_name", "title"]
TIMESTAMP_COLUMNS = ["open_datetime", "closed_datetime", "last_update_datetime"]
COORDINATE_COLUMNS = ["coord_x", "coord_y", "geometry_x", "geometry_y"]
LOCATION_COLUMNS = ["coord_x", "coord_y"]

# Valid values of case_status.
STATUS_CLOSED = 0
STATUS_OPEN = 1

DELIVERED_REQUEST_SCHEMA = REQUEST_SCHEMA | {"run_date": "date"}
LANDED_REQUEST_SCHEMA = DELIVERED_REQUEST_SCHEMA | {"feed_year": "bigint"}
REQUEST_CHANGE_SCHEMA = LANDED_REQUEST_SCHEMA | {"pq_path": "string"}

# job_start and job_end are epoch seconds, job_runtime is seconds, and data_last_edit_date is
# epoch milliseconds.
LOAD_LOG_SCHEMA = {
    "job_start": "decimal(38,9)",
    "job_end": "decimal(38,9)",
    "job_runtime": "decimal(38,9)",
    "feed_year": "bigint",
    "max_record_cnt": "bigint",
    "record_cnt": "bigint",
    "data_last_edit_date": "decimal(38,9)",
    "pq_path": "string",
}

LAYER_RESPONSE_SCHEMA = {"feed_year": "bigint", "meta_json": "string"}
COUNT_RESPONSE_SCHEMA = {
    "pull_id": "bigint",
    "feed_year": "bigint",
    "fetched_at": "timestamp_ntz",
    "count_json": "string",
}
PAGE_RESPONSE_SCHEMA = {
    "fetch_id": "bigint",
    "pull_id": "bigint",
    "feed_year": "bigint",
    "result_offset": "bigint",
    "fetched_at": "timestamp_ntz",
    "page_json": "string",
}

CATEGORY_ENTRY_SCHEMA = dict.fromkeys(
    [*CATEGORY_NAME_COLUMNS, "std_type_name", "std_title", "source"], "string"
)
TEXT_LINE_SCHEMA = {"line_no": "bigint", "line_text": "string"}

NEIGHBORHOOD_SCHEMA = {
    "neighborhood_id": "bigint",
    "neighborhood_name": "string",
    "population": "bigint",
    "boundary": "array<struct<x:double,y:double>>",
}


def request_columns(*names: str) -> dict[str, str]:
    """Return the named subset of the request schema, for defining derived tables."""
    return {name: REQUEST_SCHEMA[name] for name in names}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def to_cast_exprs(columns: Columns) -> list[str]:
    """Build ``selectExpr`` expressions that select these columns and cast them to their types."""
    return [
        f"cast({name} as {data_type}) as {name}" for name, data_type in columns.items()
    ]
