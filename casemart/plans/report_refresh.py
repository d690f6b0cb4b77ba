"""Incremental refresh of the monthly report from a batch's count deltas, without a full recount."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from casemart.functions.times import open_year
from casemart.models.report import (
    MONTHLY_REPORT,
    REPORT_GROUP,
    apply_report_changes,
    compute_report_changes,
)
from casemart.models.staging import Run
from casemart.operators.upserts import filter_by_keys
from casemart.operators.versions import get_latest_per_case
from casemart.schemas import CATEGORY_NAME_COLUMNS, request_columns
from casemart.session import run_concurrently
from casemart.storage.namespace import Draft, Table
from casemart.storage.scratch import materialize

_COUNTED_CASE_COLUMNS = ["case_id", *CATEGORY_NAME_COLUMNS, "open_datetime"]

COUNTED_CASES = Table(
    "counted_cases",
    request_columns(*_COUNTED_CASE_COLUMNS) | {"open_year": "bigint"},
    key=["case_id"],
    partition_by=["open_year"],
)
REPORT_CHANGES = Table(
    "report_changes",
    {"batch": "string"} | REPORT_GROUP | {"old_count": "bigint", "new_count": "bigint"},
)


def refresh_report(draft: Draft, run: Run, category_map: DataFrame) -> None:
    """Move a run's cases from their old report groups to their new ones, and log changed counts."""
    cases = materialize(get_latest_per_case(run.rows, _COUNTED_CASE_COLUMNS), "cases")
    replaced_cases = filter_by_keys(draft.read(COUNTED_CASES), cases.select("case_id"))
    count_updates = compute_report_changes(
        draft.read(MONTHLY_REPORT), replaced_cases, cases, category_map
    )
    count_updates = materialize(count_updates, "moves")
    changed_counts = count_updates.where("old_count != new_count").withColumn(
        "batch", lit(run.name)
    )
    run_concurrently(
        draft.spark,
        lambda: draft.upsert(COUNTED_CASES, cases.select("*", open_year())),
        lambda: draft.replace(MONTHLY_REPORT, apply_report_changes(count_updates)),
        lambda: draft.append(REPORT_CHANGES, changed_counts),
    )
