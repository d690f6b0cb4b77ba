"""Queries that run each streaming job to completion on a replay of the stored input tables.

Every function returns its job's output table as of the last micro-batch.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from casemart.functions.keys import CATEGORY_KEY
from casemart.schemas import REQUEST_SCHEMA
from casemart.sources.inputs import Inputs
from casemart.storage.namespace import Namespace
from casemart.streaming import activity, cases, pages
from casemart.streaming.jobs import STREAM_JOBS
from casemart.streaming.runner import run_available_now, replayed


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming pages into a typed table, removing duplicates from retries or overlaps."""
    records = _replay_job(spark, data_dir, "page_ingest").read(pages.FEED_RECORDS)
    return records.select(*pages.FEED_RECORD_SCHEMA)


def stream_pull_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the count and page streams, and report each pull once all its rows have arrived."""
    return _replay_job(spark, data_dir, "pull_completion").read(pages.COMPLETED_PULLS)


def stream_case_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changes into the case table, never letting a late row overwrite a newer one."""
    return (
        _replay_job(spark, data_dir, "case_upsert")
        .read(cases.CURRENT_CASES)
        .select(*REQUEST_SCHEMA)
    )


def stream_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly report incrementally, regrouping cases whose category or date changes."""
    return _replay_job(spark, data_dir, "monthly_report").read(cases.LIVE_REPORT)


def stream_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record when each case is closed or reopened, even if its versions arrive out of order."""
    warehouse = _replay_job(spark, data_dir, "status_transitions")
    return warehouse.read(cases.STATUS_TRANSITIONS).drop("changed_year")


def stream_new_category_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect incoming categories that are in neither the category map nor the history."""
    alerts = _replay_job(spark, data_dir, "new_category_alerts").read(
        activity.CATEGORY_ALERTS
    )
    return alerts.drop(*CATEGORY_KEY)


def stream_sliding_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count openings per subject in sliding seven-day windows, deduplicating redelivered rows."""
    return _replay_job(spark, data_dir, "sliding_volume").read(activity.ROLLING_VOLUME)


def stream_location_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally detect bursts of requests at the same location."""
    return activity.read_bursts(
        _replay_job(spark, data_dir, "location_sessions").latest()
    )


def _replay_job(spark: SparkSession, data_dir: str, job_name: str) -> Namespace:
    inputs = Inputs(spark, data_dir)
    warehouse = Namespace.scratch(spark)
    run_available_now(
        STREAM_JOBS[job_name](warehouse, inputs, partial(replayed, inputs))
    )
    return warehouse
