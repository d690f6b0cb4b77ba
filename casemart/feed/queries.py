"""Feed queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from casemart.feed import drift, pulls, watermarks
from casemart.feed.documents import (
    PAGE_KEY,
    RECORD_KEY,
    parse_expected_counts,
    parse_layer_metadata,
    flatten_page_records,
)
from casemart.models.staging import union_history_and_changes
from casemart.schemas import REQUEST_SCHEMA
from casemart.sources.inputs import Inputs
from casemart.storage.namespace import Namespace


def changed_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each year changed since its last load, and its incremental load cutoff."""
    inputs = Inputs(spark, data_dir)
    return watermarks.get_year_load_states(inputs.layers, inputs.load_log).drop(
        "cutoff"
    )


def page_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages required by each pull with their fetch state: landed, failed or missing."""
    inputs = Inputs(spark, data_dir)
    pull_sizes_df = parse_expected_counts(inputs.counts).join(
        parse_layer_metadata(inputs.layers), "feed_year"
    )
    planned_pages_df = pulls.plan_pages(pull_sizes_df).select(
        *PAGE_KEY, "expected_rows"
    )
    return pulls.with_page_state(planned_pages_df, inputs.pages)


def feed_page_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each page's latest successful fetch into one row per record in the request schema."""
    return flatten_page_records(Inputs(spark, data_dir).pages).select(
        *RECORD_KEY, *REQUEST_SCHEMA
    )


def delta_since_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source records opened or updated since their year's last load."""
    inputs = Inputs(spark, data_dir)
    records_df = flatten_page_records(
        inputs.pages, ["case_id", "open_datetime", "last_update_datetime"]
    )
    return watermarks.filter_delta_records(records_df, inputs.load_log)


def pull_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each pull delivered the expected number of records with no duplicates."""
    inputs = Inputs(spark, data_dir)
    return pulls.reconcile_pulls(inputs.counts, inputs.pages)


def feed_page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failed fetches and report each failure reason and whether a retry succeeded."""
    failed_fetches_df = pulls.find_failed_fetches(Inputs(spark, data_dir).pages)
    quarantine_df = Namespace.scratch(spark).publish(
        pulls.PAGE_QUARANTINE, failed_fetches_df
    )
    return quarantine_df.select(
        "fetch_id", *PAGE_KEY, "reason", "error_code", "recovered"
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift from the load schema per year: extra, missing, null or mistyped attributes."""
    return drift.detect_attribute_drift(Inputs(spark, data_dir).pages)


def source_warehouse_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source records that differ from the warehouse but that incremental loads would miss."""
    inputs = Inputs(spark, data_dir)
    delivered_df = union_history_and_changes(inputs.history, inputs.changes)
    return drift.find_missed_updates(inputs.pages, inputs.load_log, delivered_df)
