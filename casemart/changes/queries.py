"""Case change history queries that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from casemart.changes import merges, timelines
from casemart.models.staging import union_history_and_changes
from casemart.sources.inputs import Inputs
from casemart.storage.namespace import Namespace


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a change feed that marks each case in each run as inserted, updated or unchanged."""
    inputs = Inputs(spark, data_dir)
    feed = merges.change_feed(inputs.history, inputs.changes)
    return Namespace.scratch(spark).publish(merges.CHANGE_FEED, feed)


def full_vs_incremental_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases where incremental merges kept an older version than a full rebuild would."""
    inputs = Inputs(spark, data_dir)
    return merges.find_stale_merged_cases(inputs.history, inputs.changes)


def blocked_run_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases to refetch because a blocked run would have inserted or updated them."""
    inputs = Inputs(spark, data_dir)
    return merges.find_cases_in_blocked_runs(
        union_history_and_changes(inputs.history, inputs.changes)
    )


def warehouse_as_of_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the warehouse's open and closed cases per subject as of each past run."""
    inputs = Inputs(spark, data_dir)
    return merges.count_cases_after_each_run(inputs.history, inputs.changes)


def late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivered rows, out-of-order rows and the maximum lag per run and year."""
    return merges.summarize_late_arrivals(Inputs(spark, data_dir).changes)


def case_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of case status and category, then merge in later changes."""
    inputs = Inputs(spark, data_dir)
    warehouse = Namespace.scratch(spark)
    for requests in (inputs.history, inputs.changes):
        with warehouse.publishing() as draft:
            timelines.merge_versions(draft, requests)
    return warehouse.read(timelines.CASE_VERSIONS)


def case_transfer_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count case transfers between subjects to show where cases are misrouted at intake."""
    inputs = Inputs(spark, data_dir)
    return timelines.count_subject_transfers(
        union_history_and_changes(inputs.history, inputs.changes)
    )


def case_reopen_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reopen rate per case type, an indicator of premature closure."""
    inputs = Inputs(spark, data_dir)
    return timelines.summarize_reopenings(
        union_history_and_changes(inputs.history, inputs.changes), inputs.category_map
    )
