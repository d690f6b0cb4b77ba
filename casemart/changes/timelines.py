"""Per-case edit timelines, ordered by event time regardless of arrival time.

The number of edits per case is unbounded, so all ordering goes through
:func:`~casemart.operators.ordered.prepare_ordered_groups`, which splits a long timeline across
multiple tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    struct,
    try_divide,
)

from casemart.functions.times import elapsed
from casemart.models.categories import standardize_names
from casemart.operators.ordered import (
    Ordered,
    lead_non_null,
    prepare_ordered_groups,
    lag_non_null,
    sum_preceding,
)
from casemart.operators.upserts import materialize_distinct_keys, filter_by_keys
from casemart.operators.versions import get_ordering_columns, get_latest_per_case
from casemart.schemas import (
    STATUS_CLOSED,
    CATEGORY_NAME_COLUMNS,
    STATUS_OPEN,
    request_columns,
)
from casemart.session import run_concurrently
from casemart.storage.namespace import Draft, Table
from casemart.storage.scratch import materialize

EDIT_KEY = ["case_id", "last_update_datetime"]
_TRACKED_COLUMNS = ["case_status", "subject_name", "type_name"]

# Store every edit, not just those that start a version: a late-arriving row can split an existing
# version, and the edit after it then starts a new one.
CASE_EDITS = Table(
    "case_edits",
    request_columns("case_id", *get_ordering_columns(_TRACKED_COLUMNS)),
    key=EDIT_KEY,
)
CASE_VERSIONS = Table(
    "case_versions",
    {"case_id": "bigint", "version_no": "bigint"}
    | request_columns(*_TRACKED_COLUMNS)
    | {
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
    },
    key=["case_id", "version_no"],
)


def edits(requests: DataFrame, columns: list[str]) -> DataFrame:
    """Deduplicate to one row per case ID and update time, dropping rows where either is null."""
    timestamped_rows = requests.where("last_update_datetime is not null")
    return get_latest_per_case(timestamped_rows, columns, per=["last_update_datetime"])


def build_timelines(case_edits: DataFrame, source_rows: DataFrame) -> Ordered:
    """Order each case's edits by update time. ``source_rows`` bounds the edit count per case."""
    case_ids = source_rows.select("case_id").dropna()
    return prepare_ordered_groups(
        case_edits, ["case_id"], ["last_update_datetime"], sized_by=case_ids
    )


def build_case_versions(case_edits: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions of each case's status, subject and type, numbered from 1."""
    states = case_edits.select(*EDIT_KEY, struct(*_TRACKED_COLUMNS).alias("state"))
    versions = (
        build_timelines(states, case_edits)
        .adding(state_before=lag_non_null("state"))
        .where("state is distinct from state_before")
        .adding(
            earlier_versions=sum_preceding("1"),
            valid_to=lead_non_null("last_update_datetime"),
        )
    )
    return versions.rows.selectExpr(
        "case_id",
        "earlier_versions + 1 as version_no",
        "state.*",
        "last_update_datetime as valid_from",
        "valid_to",
        "valid_to is null as is_current",
    )


def merge_versions(draft: Draft, requests: DataFrame) -> None:
    """Upsert incoming rows into the edit history and recompute the affected cases' versions."""
    columns = list(CASE_EDITS.columns)
    if not draft.has(CASE_EDITS):
        draft.replace(CASE_EDITS, edits(requests, columns))
        draft.replace(CASE_VERSIONS, build_case_versions(draft.read(CASE_EDITS)))
        return
    affected_keys = materialize_distinct_keys(requests, ["case_id"])
    combined_rows = requests.select(columns).unionByName(
        filter_by_keys(draft.read(CASE_EDITS), affected_keys)
    )
    merged_edits = materialize(edits(combined_rows, columns), "edits")
    run_concurrently(
        draft.spark,
        lambda: draft.exchange(CASE_EDITS, affected_keys, merged_edits),
        lambda: draft.exchange(
            CASE_VERSIONS, affected_keys, build_case_versions(merged_edits)
        ),
    )


def count_subject_transfers(requests: DataFrame) -> DataFrame:
    """Count case transfers for each pair of source and destination subjects."""
    subject_edits = edits(
        requests.where("subject_name is not null"), ["subject_name", "case_status"]
    )
    previous_state = lag_non_null("struct(subject_name, case_status)")
    lagged_edits = (
        build_timelines(subject_edits, requests).adding(earlier=previous_state).rows
    )
    return (
        lagged_edits.where("earlier.subject_name != subject_name")
        .groupBy(
            col("earlier.subject_name").alias("from_subject"),
            col("subject_name").alias("to_subject"),
        )
        .agg(
            count("*").alias("transfer_count"),
            count_distinct("case_id").alias("case_count"),
            count_if(col("earlier.case_status") == STATUS_OPEN).alias(
                "while_open_count"
            ),
        )
    )


def summarize_reopenings(requests: DataFrame, category_map: DataFrame) -> DataFrame:
    """Compute reopen rate and mean time to reopen by subject and standardized type at closure."""
    valid_rows = requests.where(col("case_status").isin(STATUS_CLOSED, STATUS_OPEN))
    closures = (
        build_timelines(
            edits(valid_rows, [*CATEGORY_NAME_COLUMNS, "case_status"]), valid_rows
        )
        .adding(status_before=lag_non_null("case_status"))
        .where("case_status is distinct from status_before")
        .adding(reopened_at=lead_non_null("last_update_datetime"))
        .rows.where(col("case_status") == STATUS_CLOSED)
    )
    minutes_to_reopen = elapsed(
        "MINUTE", col("last_update_datetime"), col("reopened_at")
    )
    counts = closures.groupBy(*CATEGORY_NAME_COLUMNS).agg(
        count("*").alias("closed"),
        count("reopened_at").alias("reopened"),
        F.sum(minutes_to_reopen.cast("double")).alias("minutes"),
    )
    return (
        standardize_names(counts, category_map)
        .groupBy("subject_name", "type_name")
        .agg(
            F.sum("closed").alias("closed_count"),
            F.sum("reopened").alias("reopened_count"),
            (F.sum("reopened") / F.sum("closed")).alias("reopen_rate"),
            try_divide(F.sum("minutes"), F.sum("reopened")).alias(
                "mean_minutes_to_reopen"
            ),
        )
    )


def status_edits(requests: DataFrame) -> DataFrame:
    """Return the status (closed or open) per case and update time. Conflicts resolve to open."""
    valid_rows = requests.dropna(subset=EDIT_KEY).where(
        col("case_status").isin(STATUS_CLOSED, STATUS_OPEN)
    )
    return valid_rows.groupBy(*EDIT_KEY).agg(F.max("case_status").alias("case_status"))


def status_transitions(requests: DataFrame) -> DataFrame:
    """Return the :func:`status_edits` that changed the status, labeled 'closed' or 'reopened'."""
    lagged_edits = build_timelines(status_edits(requests), requests).adding(
        previous_status=lag_non_null("case_status"),
        previous_update=lag_non_null("last_update_datetime"),
    )
    return lagged_edits.rows.where("previous_status != case_status").selectExpr(
        "case_id",
        "last_update_datetime as changed_at",
        f"if(case_status = {STATUS_CLOSED}, 'closed', 'reopened') as transition",
        "previous_update",
    )
