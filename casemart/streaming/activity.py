"""Streaming jobs that monitor requests: unknown categories, rolling volume, bursts per location."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    sequence,
    struct,
    to_date,
    window,
    year,
)
from pyspark.sql.streaming import DataStreamWriter

from casemart.functions.coordinates import has_place
from casemart.functions.keys import CATEGORY_KEY, category_key
from casemart.functions.times import MICROS_PER_HOUR, epoch_micros, from_epoch_micros
from casemart.operators.sessions import sessionize
from casemart.operators.upserts import filter_by_keys, filter_new_rows
from casemart.schemas import CATEGORY_NAME_COLUMNS, LOCATION_COLUMNS, request_columns
from casemart.storage.namespace import Draft, Namespace, Release, Table
from casemart.storage.scratch import materialize
from casemart.streaming.runner import build_exactly_once_writer

WINDOW_DAYS = 7

# Session inactivity gap. At one day, a location's openings on the same date always share a session.
_SESSION_GAP_MICROS = 24 * MICROS_PER_HOUR

CATEGORY_ALERTS = Table(
    "category_alerts",
    CATEGORY_KEY
    | request_columns(*CATEGORY_NAME_COLUMNS)
    | dict.fromkeys(["first_run_date", "last_run_date"], "date")
    | dict.fromkeys(["row_count", "min_case_id"], "bigint"),
    key=list(CATEGORY_KEY),
)

# The subject is wrapped in a struct to make joins on it null-safe.
COUNTED_OPENINGS = Table(
    "counted_openings",
    request_columns("case_id", "open_datetime")
    | {"subject": "struct<subject_name:string>"},
)
_WINDOW_SCHEMA = {
    "window_start": "timestamp_ntz",
    "window_end": "timestamp_ntz",
    "subject_name": "string",
}
ROLLING_VOLUME = Table("rolling_volume", _WINDOW_SCHEMA | {"opened_count": "bigint"})

PLACED_OPENINGS = Table(
    "placed_openings", request_columns(*LOCATION_COLUMNS, "case_id", "open_datetime")
)
_SESSION_SCHEMA = request_columns(*LOCATION_COLUMNS) | {
    "first_open": "timestamp_ntz",
    "last_open": "timestamp_ntz",
    "case_count": "bigint",
}
LOCATION_SESSIONS = Table(
    "location_sessions",
    _SESSION_SCHEMA | {"first_year": "bigint"},
    key=[*LOCATION_COLUMNS, "first_open"],
    partition_by=["first_year"],
)


def track_new_categories(
    warehouse: Namespace,
    history: DataFrame,
    changes: DataFrame,
    category_map: DataFrame,
) -> DataStreamWriter:
    """Maintain :data:`CATEGORY_ALERTS`: categories in neither the category map nor the history.

    Only unknown combinations reach the streaming aggregate, so its state stays small.
    """
    category_names = struct(*CATEGORY_NAME_COLUMNS).alias("names")
    known_categories = materialize(
        history.select(category_names)
        .union(category_map.select(category_names))
        .distinct(),
        "known",
    )
    alerts = (
        changes.select("*", category_names)
        .join(known_categories, "names", "left_anti")
        .groupBy(*CATEGORY_NAME_COLUMNS)
        .agg(
            F.min("run_date").alias("first_run_date"),
            F.max("run_date").alias("last_run_date"),
            count("*").alias("row_count"),
            F.min("case_id").alias("min_case_id"),
        )
        .select("*", *category_key())
    )
    return build_exactly_once_writer(
        alerts,
        warehouse,
        CATEGORY_ALERTS.name,
        lambda draft, updated_alerts: draft.upsert(
            CATEGORY_ALERTS, materialize(updated_alerts, "alerts")
        ),
    )


def count_rolling_volume(warehouse: Namespace, changes: DataFrame) -> DataStreamWriter:
    """Maintain :data:`ROLLING_VOLUME`: openings per subject in 7-day windows sliding by UTC day."""
    return build_exactly_once_writer(
        _filter_valid_openings(changes),
        warehouse,
        ROLLING_VOLUME.name,
        _update_rolling_volume,
    )


def detect_bursts(warehouse: Namespace, changes: DataFrame) -> DataStreamWriter:
    """Maintain :data:`LOCATION_SESSIONS`: openings at the same location less than a day apart."""
    return build_exactly_once_writer(
        changes, warehouse, LOCATION_SESSIONS.name, extend_sessions
    )


def read_bursts(release: Release) -> DataFrame:
    """Return the stored sessions that have more than one case."""
    return (
        release.read(LOCATION_SESSIONS).where("case_count > 1").select(*_SESSION_SCHEMA)
    )


def extend_sessions(draft: Draft, rows: DataFrame) -> None:
    """Append a batch's openings and recompute only the sessions within one calendar day of them."""
    existing_openings = draft.read(PLACED_OPENINGS)
    located_openings = (
        _filter_valid_openings(rows)
        .where(has_place())
        .select(*PLACED_OPENINGS.columns)
        .distinct()
    )
    batch_openings = draft.append(PLACED_OPENINGS, located_openings)

    open_date = to_date("open_datetime")
    candidate_sessions = filter_by_keys(
        draft.read(LOCATION_SESSIONS), batch_openings.select(*LOCATION_COLUMNS)
    )
    nearby_days = _explode_date_range(
        batch_openings, open_date - 1, open_date + 1
    ).select(*LOCATION_COLUMNS, "day")
    session_bounds = to_date("first_open"), to_date("last_open")
    affected_sessions = (
        filter_by_keys(
            _explode_date_range(candidate_sessions, *session_bounds), nearby_days
        )
        .drop("day")
        .distinct()
    )
    affected_sessions = materialize(affected_sessions, "adjoining")

    affected_days = _explode_date_range(affected_sessions, *session_bounds).select(
        *LOCATION_COLUMNS, "day"
    )
    affected_openings = filter_by_keys(
        existing_openings.withColumn("day", open_date), affected_days
    ).drop("day")
    recomputed_sessions = _build_location_sessions(
        affected_openings.unionByName(batch_openings)
    )
    draft.exchange(
        LOCATION_SESSIONS,
        affected_sessions.select(*LOCATION_SESSIONS.key),
        recomputed_sessions,
    )


def _explode_date_range(
    rows: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    return rows.withColumn("day", explode(sequence(start_date, end_date)))


def _build_location_sessions(openings: DataFrame) -> DataFrame:
    with_micros = openings.withColumn("micros", epoch_micros(col("open_datetime")))
    sessions = sessionize(
        with_micros, LOCATION_COLUMNS, "micros", _SESSION_GAP_MICROS, "case_id"
    ).select(
        *LOCATION_COLUMNS,
        from_epoch_micros(col("first")).alias("first_open"),
        from_epoch_micros(col("last")).alias("last_open"),
        col("members").alias("case_count"),
    )
    return sessions.withColumn("first_year", year("first_open"))


def _filter_valid_openings(changes: DataFrame) -> DataFrame:
    return changes.dropna(subset=["case_id", "open_datetime"])


def _update_rolling_volume(draft: Draft, rows: DataFrame) -> None:
    columns = list(COUNTED_OPENINGS.columns)
    batch_openings = (
        rows.withColumn("subject", struct("subject_name")).select(columns).distinct()
    )
    new_openings = filter_new_rows(
        draft.read(COUNTED_OPENINGS), materialize(batch_openings, "openings"), columns
    )
    new_openings = draft.append(COUNTED_OPENINGS, new_openings)
    day_start = col("open_datetime").cast("date").cast("timestamp_ntz").alias("day")
    volume_deltas = (
        new_openings.groupBy(day_start, "subject.subject_name")
        .agg(count("*").alias("opened_count"))
        .withColumn("week", window("day", f"{WINDOW_DAYS} days", "1 day"))
        .withColumns({"window_start": col("week.start"), "window_end": col("week.end")})
        .select(*ROLLING_VOLUME.columns)
    )
    volume = (
        draft.read(ROLLING_VOLUME)
        .unionByName(volume_deltas)
        .groupBy(*_WINDOW_SCHEMA)
        .agg(F.sum("opened_count").alias("opened_count"))
    )
    draft.replace(ROLLING_VOLUME, volume)
