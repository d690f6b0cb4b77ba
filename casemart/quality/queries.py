"""Data quality checks and audits over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from casemart.models.categories import find_unlisted_names
from casemart.models.staging import union_history_and_changes
from casemart.quality import audits, checks, gate, profile, quarantine, shift
from casemart.sources.inputs import Inputs
from casemart.storage.namespace import Namespace


def quality_gate_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six checks on the history and on every run, and report which batches are blocked."""
    inputs = Inputs(spark, data_dir)
    requests = gate.with_batch_label(
        union_history_and_changes(inputs.history, inputs.changes)
    )
    warehouse = Namespace.scratch(spark)
    with warehouse.publishing() as draft:
        gate.run_quality_gate(draft, requests, inputs.category_map)
    return warehouse.read(gate.CHECK_RESULTS).select(*gate.CHECK_RESULT_SCHEMA)


def check_duplicate_case_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate case ids in the history, with their row and distinct version counts."""
    return checks.summarize_duplicate_versions(Inputs(spark, data_dir).history)


def check_missing_case_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history rows with a null case id, which cannot be matched in a merge."""
    return Inputs(spark, data_dir).history.where(checks.MISSING_CASE_ID)


def check_status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's statuses other than closed and open. Only this failure blocks a build."""
    inputs = Inputs(spark, data_dir)
    requests = gate.with_batch_label(
        union_history_and_changes(inputs.history, inputs.changes)
    )
    return checks.find_unknown_statuses(requests, "batch")


def check_status_closed_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed requests without a closing time, and open requests with one."""
    failing = Inputs(spark, data_dir).history.where(checks.STATUS_CLOSED_MISMATCH)
    return failing.select("case_id", "case_status", "closed_datetime")


def check_open_after_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests whose closing time is earlier than their opening time."""
    failing = Inputs(spark, data_dir).history.where(checks.OPENED_AFTER_CLOSING)
    return failing.select("case_id", "open_datetime", "closed_datetime")


def check_new_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return combinations of the four category names that are missing from the category map."""
    inputs = Inputs(spark, data_dir)
    return find_unlisted_names(inputs.history, inputs.category_map)


def check_coordinate_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests whose location is missing, invalid, or differs between coordinate systems."""
    return checks.find_invalid_coordinates(Inputs(spark, data_dir).history)


def request_quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split incoming changes into clean and quarantine tables, and return the quarantined rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = Namespace.scratch(spark)
    quarantine.split_requests(warehouse, inputs.changes, inputs.category_map)
    return warehouse.read(quarantine.REQUEST_QUARANTINE).select(
        "run_date", "case_id", "object_id", "last_update_datetime", "reasons"
    )


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's null, distinct, top value and placeholder counts per year."""
    return profile.profile_columns(Inputs(spark, data_dir).history)


def run_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each run's drift from earlier runs in subjects, channels, statuses and locations."""
    inputs = Inputs(spark, data_dir)
    return shift.compute_distribution_drift(inputs.changes, inputs.category_map)


def lake_audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the load log with the lake to find lost or unlogged files and count mismatches."""
    inputs = Inputs(spark, data_dir)
    return audits.reconcile_lake_with_log(inputs.load_log, inputs.changes)


def load_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the load log by year and day: loads, records, runtime, throughput and watermark."""
    return audits.summarize_daily_loads(Inputs(spark, data_dir).load_log)
