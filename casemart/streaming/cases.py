"""Streaming jobs that maintain case tables from the change stream.

The latest version of a case takes precedence regardless of arrival order: unlike in a batch run,
a late-arriving row never overwrites a newer one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, max_by, struct, year
from pyspark.sql.streaming import DataStreamWriter

from casemart.changes.timelines import EDIT_KEY, status_edits, status_transitions
from casemart.functions.times import epoch_micros, open_year
from casemart.models.report import (
    MONTHLY_REPORT,
    count_monthly_by_raw_names,
    apply_report_changes,
    build_report_from_raw_counts,
    compute_report_changes,
)
from casemart.operators.skew import join_lookup
from casemart.operators.upserts import materialize_distinct_keys, filter_by_keys
from casemart.operators.versions import VERSION_ORDER_COLUMNS, get_latest_per_case
from casemart.schemas import REQUEST_SCHEMA, request_columns
from casemart.session import run_concurrently
from casemart.storage.namespace import Draft, Namespace, Table
from casemart.storage.scratch import materialize
from casemart.streaming.runner import build_exactly_once_writer

CURRENT_CASES, REPORTED_CASES = (
    Table(
        name,
        REQUEST_SCHEMA | {"open_year": "bigint"},
        key=["case_id"],
        partition_by=["open_year"],
    )
    for name in ("current_cases", "reported_cases")
)
LIVE_REPORT = Table("live_report", MONTHLY_REPORT.columns)

STATUS_EDITS = Table("status_edits", request_columns(*EDIT_KEY, "case_status"))
STATUS_TRANSITIONS = Table(
    "status_transitions",
    {
        "case_id": "bigint",
        "changed_at": "timestamp_ntz",
        "transition": "string",
        "previous_update": "timestamp_ntz",
        "changed_year": "bigint",
    },
    key=["case_id", "changed_at"],
    partition_by=["changed_year"],
)


def maintain_current_cases(
    warehouse: Namespace, history: DataFrame, changes: DataFrame
) -> DataStreamWriter:
    """Upsert changes into :data:`CURRENT_CASES`, backfilling from the history on the first run."""

    def process_batch(draft: Draft, rows: DataFrame) -> None:
        updates = _find_newer_versions(draft.read(CURRENT_CASES), rows)
        draft.upsert(CURRENT_CASES, _with_open_year(updates.select("case_id", "new.*")))

    if not warehouse.latest().has(CURRENT_CASES):
        warehouse.publish(CURRENT_CASES, _with_open_year(get_latest_per_case(history)))
    return build_exactly_once_writer(
        changes, warehouse, CURRENT_CASES.name, process_batch
    )


def maintain_live_report(
    warehouse: Namespace,
    history: DataFrame,
    changes: DataFrame,
    category_map: DataFrame,
) -> DataStreamWriter:
    """Maintain :data:`LIVE_REPORT`, regrouping cases whose category or date changes."""

    def process_batch(draft: Draft, rows: DataFrame) -> None:
        updates = _find_newer_versions(draft.read(REPORTED_CASES), rows)
        old_versions = updates.where("old is not null").select("old.*")
        new_versions = updates.select("case_id", "new.*")
        report_changes = compute_report_changes(
            draft.read(LIVE_REPORT), old_versions, new_versions, category_map
        )
        run_concurrently(
            draft.spark,
            lambda: draft.upsert(REPORTED_CASES, _with_open_year(new_versions)),
            lambda: draft.replace(LIVE_REPORT, apply_report_changes(report_changes)),
        )

    if not warehouse.latest().has(LIVE_REPORT):
        with warehouse.publishing() as initial_draft:
            initial_draft.replace(
                REPORTED_CASES, _with_open_year(get_latest_per_case(history))
            )
            counts = count_monthly_by_raw_names(initial_draft.read(REPORTED_CASES))
            initial_draft.replace(
                LIVE_REPORT, build_report_from_raw_counts(counts, category_map)
            )
    return build_exactly_once_writer(
        changes, warehouse, LIVE_REPORT.name, process_batch
    )


def track_status_transitions(
    warehouse: Namespace, changes: DataFrame
) -> DataStreamWriter:
    """Maintain :data:`STATUS_TRANSITIONS`. Late edits update or retract adjacent transitions."""
    return build_exactly_once_writer(
        changes, warehouse, STATUS_TRANSITIONS.name, revise_transitions
    )


def revise_transitions(draft: Draft, rows: DataFrame) -> None:
    """Append a batch's edits and recompute transitions only in each case's affected time range.

    Map-side aggregation reduces a case's edits before that range to the last one, and those after
    it to the first, which avoids shuffling a long timeline.
    """
    edit_micros = epoch_micros(col("last_update_datetime"))
    batch_edits = draft.append(STATUS_EDITS, status_edits(rows))
    affected_ranges = batch_edits.groupBy("case_id").agg(
        F.min(edit_micros).alias("first"), F.max(edit_micros).alias("last")
    )
    case_edits = join_lookup(
        draft.read(STATUS_EDITS), materialize(affected_ranges, "stretches"), ["case_id"]
    )

    range_start = col("first")
    range_end = col("last")
    clamped_micros = greatest(range_start - 1, least(edit_micros, range_end + 1))
    nearest_edit = max_by(
        struct(*STATUS_EDITS.columns),
        struct(-F.abs(edit_micros - clamped_micros), "case_status"),
    )
    grouped_edits = case_edits.groupBy(
        "case_id", clamped_micros, (edit_micros >= range_start).alias("is_revised")
    )
    edits = materialize(
        grouped_edits.agg(nearest_edit.alias("edit")).select("edit.*", "is_revised"),
        "edits",
    )

    affected_keys = (
        edits.where("is_revised").select(*EDIT_KEY).toDF(*STATUS_TRANSITIONS.key)
    )
    transitions = status_transitions(edits).withColumn(
        "changed_year", year("changed_at")
    )
    draft.exchange(STATUS_TRANSITIONS, affected_keys, transitions)


def _find_newer_versions(stored_cases: DataFrame, rows: DataFrame) -> DataFrame:
    """Return new or updated cases with their ``new`` version and ``old`` stored version, if any."""
    version = struct(*VERSION_ORDER_COLUMNS)
    incoming = get_latest_per_case(rows).select("case_id", version.alias("new"))
    existing = filter_by_keys(
        stored_cases, materialize_distinct_keys(rows, ["case_id"])
    )
    joined = incoming.join(
        existing.select("case_id", version.alias("old")), "case_id", "left"
    )
    return materialize(joined.where("old is null or new > old"), "upgrades")


def _with_open_year(cases: DataFrame) -> DataFrame:
    return cases.select("*", open_year())
