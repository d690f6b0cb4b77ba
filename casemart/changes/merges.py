"""Change data capture and audits for incremental merges.

Rows are first deduplicated to one per case and run, so the size of a case's window partition is
bounded by the number of runs.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    datediff,
    expr,
    lag,
    struct,
    when,
)

from casemart.functions.keys import digest
from casemart.functions.labels import list_differing_fields
from casemart.models.staging import union_history_and_changes
from casemart.operators.counts import fill_missing_counts, cross_join_calendar
from casemart.operators.skew import salted_join
from casemart.operators.upserts import materialize_distinct_keys, filter_by_keys
from casemart.operators.versions import (
    VERSION_ORDER_COLUMNS,
    max_struct,
    get_latest_per_case,
)
from casemart.quality.checks import UNKNOWN_STATUS
from casemart.quality.gate import with_batch_label
from casemart.schemas import STATUS_CLOSED, STATUS_OPEN, REQUEST_SCHEMA
from casemart.storage.namespace import Table
from casemart.storage.scratch import materialize

CHANGE_FEED = Table(
    "change_feed",
    {
        "run_date": "date",
        "case_id": "bigint",
        "merge_action": "string",
        "changed_columns": "string",
        "old_status": "bigint",
        "new_status": "bigint",
    },
    partition_by=["run_date"],
)

_CONTENT_COLUMNS = [name for name in REQUEST_SCHEMA if name != "case_id"]


def change_feed(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Label each case in each run as 'insert', 'update' (with changed columns) or 'unchanged'."""
    old, new = col("old"), col("new")
    merge_action = (
        when(old.isNull(), "insert")
        .when(col("changed_columns").isNull(), "unchanged")
        .otherwise("update")
    )
    changed_columns = when(
        old.isNotNull(), list_differing_fields(old, new, _CONTENT_COLUMNS)
    )
    return (
        _pair_consecutive_versions(
            _get_changed_case_rows(history, changes), _CONTENT_COLUMNS
        )
        .where("run_date is not null")
        .withColumn("changed_columns", changed_columns)
        .withColumn("merge_action", merge_action)
        .withColumns(
            {"old_status": old["case_status"], "new_status": new["case_status"]}
        )
        .select(*CHANGE_FEED.columns)
    )


def find_stale_merged_cases(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Return cases whose version from their last run differs from their latest version overall."""
    merged = col("merged")
    rebuilt = col("rebuilt")
    latest_versions = (
        _get_changed_case_rows(history, changes)
        .groupBy("case_id")
        .agg(
            max_struct(["run_date", *VERSION_ORDER_COLUMNS]).alias("merged"),
            max_struct(VERSION_ORDER_COLUMNS).alias("rebuilt"),
        )
    )
    comparison = latest_versions.select(
        "case_id",
        merged["run_date"].alias("merged_run_date"),
        merged["last_update_datetime"].alias("merged_update"),
        rebuilt["last_update_datetime"].alias("rebuilt_update"),
        list_differing_fields(merged, rebuilt, _CONTENT_COLUMNS).alias(
            "differing_columns"
        ),
    )
    return comparison.where("differing_columns is not null")


def find_cases_in_blocked_runs(requests: DataFrame) -> DataFrame:
    """Return cases that are 'missing' or 'outdated' because their last run was blocked."""
    batches = with_batch_label(requests)
    blocked_batches = batches.where(UNKNOWN_STATUS).selectExpr(
        "batch", "true as is_blocked"
    )
    flagged_rows = batches.join(
        materialize(blocked_batches.distinct(), "blocked"), "batch", "left"
    )
    flagged_rows = flagged_rows.where("case_id is not null")
    version = struct("run_date", *VERSION_ORDER_COLUMNS)
    latest_versions = (
        filter_by_keys(
            flagged_rows,
            materialize_distinct_keys(flagged_rows.where("is_blocked"), ["case_id"]),
        )
        .groupBy("case_id")
        .agg(
            F.max(version).alias("due"),
            F.max(when(col("is_blocked").isNull(), version)).alias("stored"),
        )
    )
    expected, stored = col("due"), col("stored")
    comparison = latest_versions.select(
        "case_id",
        expected["run_date"].alias("blocked_run_date"),
        when(stored.isNull(), "missing").otherwise("outdated").alias("impact"),
        when(
            stored.isNotNull(),
            list_differing_fields(stored, expected, _CONTENT_COLUMNS),
        ).alias("stale_columns"),
    )
    return comparison.where("impact = 'missing' or stale_columns is not null")


def count_cases_after_each_run(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Count total, open and closed cases per subject as of each run.

    An update contributes +1 for its new version and -1 for its old one, and the counts are the
    running sum of these deltas. The cases are scanned once, regardless of the number of runs.
    """
    versions = _pair_consecutive_versions(
        union_history_and_changes(history, changes), ["subject_name", "case_status"]
    )
    signed_rows = versions.selectExpr(
        "run_date", "stack(2, new, 1, old, -1) as (version, sign)"
    )
    sign = col("sign")
    status = col("version.case_status")
    measures = {
        "case_count": sign,
        "open_count": when(status == STATUS_OPEN, sign),
        "closed_count": when(status == STATUS_CLOSED, sign),
    }
    deltas = (
        signed_rows.where("version is not null")
        .groupBy("run_date", "version.subject_name")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
    )
    deltas = materialize(deltas, "steps")
    run_subject_grid = cross_join_calendar(
        deltas.select("subject_name").distinct(),
        changes.agg(collect_set("run_date")),
        "run_date",
    ).select("run_date", "subject_name")
    cumulative_window = Window.partitionBy("subject_name").orderBy("run_date")
    return (
        fill_missing_counts(deltas, run_subject_grid)
        .withColumns({name: F.sum(name).over(cumulative_window) for name in measures})
        .where("run_date is not null and case_count > 0")
    )


def summarize_late_arrivals(changes: DataFrame) -> DataFrame:
    """Return total, redelivered and stale row counts and the maximum lag per run and year."""
    version_key = ["case_id", "last_update_datetime", "content"]
    version_counts = (
        changes.withColumn("content", digest(*REQUEST_SCHEMA))
        .groupBy(*version_key, "run_date", "feed_year")
        .agg(count("*").alias("copies"))
    )
    version_counts = version_counts.withColumn(
        "first_run", F.min("run_date").over(Window.partitionBy(*version_key))
    )

    prior_runs_window = _case_run_window().rowsBetween(Window.unboundedPreceding, -1)
    prior_updates = (
        changes.where("case_id is not null")
        .groupBy("case_id", "run_date")
        .agg(F.max("last_update_datetime").alias("newest"))
        .select(
            "case_id",
            "run_date",
            F.max("newest").over(prior_runs_window).alias("known_update"),
        )
        .where("known_update is not null")
    )
    return (
        salted_join(
            version_counts,
            prior_updates,
            ["case_id", "run_date"],
            "left",
            sized_by=changes,
        )
        .groupBy("run_date", "feed_year")
        .agg(
            F.sum("copies").alias("row_count"),
            expr("sum(if(first_run < run_date, copies, 0)) as redelivered_rows"),
            expr(
                "sum(if(known_update > last_update_datetime, copies, 0)) as stale_rows"
            ),
            F.max(datediff("run_date", col("last_update_datetime").cast("date")))
            .cast("bigint")
            .alias("max_lag_days"),
        )
    )


def _pair_consecutive_versions(requests: DataFrame, columns: list[str]) -> DataFrame:
    """Return the ``new`` version and the preceding ``old`` version as structs, per case and run."""
    latest_per_run = get_latest_per_case(requests, columns, per=["run_date"])
    versions = latest_per_run.select(
        "case_id", "run_date", struct(*columns).alias("new")
    )
    return versions.withColumn("old", lag("new").over(_case_run_window()))


def _get_changed_case_rows(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Return all history and change rows for the cases that appear in ``changes``."""
    affected_history = filter_by_keys(
        history, materialize_distinct_keys(changes, ["case_id"])
    )
    return union_history_and_changes(affected_history, changes).where(
        "case_id is not null"
    )


def _case_run_window() -> WindowSpec:
    return Window.partitionBy("case_id").orderBy("run_date")
