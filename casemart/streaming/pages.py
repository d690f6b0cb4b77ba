"""Streaming jobs that process feed responses as they arrive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    expr,
    greatest,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from casemart.feed.documents import (
    PAGE_KEY,
    parse_expected_counts,
    extract_request_columns,
    with_features,
)
from casemart.feed.pulls import FAILED_FETCH_SCHEMA, with_failure_reason
from casemart.functions.coordinates import normalize_signed_zeros
from casemart.functions.keys import fingerprint
from casemart.operators.ordered import prepare_ordered_groups, sum_preceding
from casemart.operators.upserts import (
    materialize_distinct_keys,
    filter_by_keys,
    filter_new_rows,
)
from casemart.schemas import PAGE_RESPONSE_SCHEMA, REQUEST_SCHEMA
from casemart.session import run_concurrently
from casemart.storage.namespace import Draft, Namespace, Table
from casemart.storage.scratch import materialize
from casemart.streaming.runner import build_exactly_once_writer

FEED_RECORD_SCHEMA = {"feed_year": "bigint"} | REQUEST_SCHEMA
FEED_RECORDS = Table(
    "feed_records",
    FEED_RECORD_SCHEMA | {"digest": "string"},
    partition_by=["feed_year"],
)
BAD_FETCHES = Table("bad_fetches", FAILED_FETCH_SCHEMA)

PULL_EVIDENCE = Table(
    "pull_evidence",
    dict.fromkeys([*PAGE_KEY, "feed_year", "expected_rows", "page_rows"], "bigint")
    | {"fetched_at": "timestamp_ntz"},
)
PULL_PROGRESS = Table(
    "pull_progress",
    dict.fromkeys(["pull_id", "expected_rows", "landed_rows"], "bigint"),
    key=["pull_id"],
)
COMPLETED_PULLS = Table(
    "completed_pulls",
    dict.fromkeys(["pull_id", "feed_year", "expected_rows"], "bigint")
    | {"completed_at": "timestamp_ntz"},
    key=["pull_id"],
)


def ingest_pages(warehouse: Namespace, fetches: DataFrame) -> DataStreamWriter:
    """Append deduplicated records to :data:`FEED_RECORDS` and quarantine failed fetches."""
    return build_exactly_once_writer(
        fetches, warehouse, FEED_RECORDS.name, _ingest_batch
    )


def track_pulls(
    warehouse: Namespace, counts: DataFrame, fetches: DataFrame
) -> DataStreamWriter:
    """Maintain :data:`COMPLETED_PULLS`: when each pull first reached its expected row count.

    Counts and pages may arrive in any order, so both streams are reduced to small progress events.
    """
    expected_counts = parse_expected_counts(counts).where("expected_rows is not null")
    page_sizes = with_features(fetches).select(
        *PAGE_KEY, "fetched_at", array_size("features").alias("page_rows")
    )
    events = expected_counts.unionByName(
        page_sizes.where("page_rows > 0"), allowMissingColumns=True
    )
    return build_exactly_once_writer(
        events, warehouse, COMPLETED_PULLS.name, assess_pulls
    )


def assess_pulls(draft: Draft, events: DataFrame) -> None:
    """Update each pull's running total from a batch of events and record completion times.

    Only the batch's pages are compared with their earlier fetches. A pull's full event history is
    read when it reaches its expected count, and again only if a new event predates its completion.
    """
    existing_events = draft.read(PULL_EVIDENCE)
    batch_events = draft.append(PULL_EVIDENCE, events)
    previous_fetches = filter_by_keys(
        existing_events, batch_events.select(*PAGE_KEY)
    ).selectExpr(*PAGE_KEY, "page_rows as held")
    by_page = batch_events.unionByName(
        previous_fetches, allowMissingColumns=True
    ).groupBy(*PAGE_KEY)
    page_deltas = by_page.agg(
        F.max("expected_rows").alias("expected_rows"),
        expr("greatest(max(page_rows) - zeroifnull(max(held)), 0) as landed_rows"),
        F.min("fetched_at").alias("news_from"),
    )
    previous_progress = filter_by_keys(
        draft.read(PULL_PROGRESS), batch_events.select("pull_id")
    )
    by_pull = page_deltas.unionByName(
        previous_progress, allowMissingColumns=True
    ).groupBy("pull_id")
    progress = by_pull.agg(
        F.max("expected_rows").alias("expected_rows"),
        F.sum("landed_rows").alias("landed_rows"),
        F.min("news_from").alias("news_from"),
    )
    progress = materialize(progress, "progress")

    def update_completion_times() -> None:
        existing_completions = draft.read(COMPLETED_PULLS).select(
            "pull_id", "completed_at"
        )
        fully_fetched = progress.where("landed_rows >= expected_rows").join(
            existing_completions, "pull_id", "left"
        )
        affected_pulls = fully_fetched.where(
            "completed_at is null or news_from < completed_at"
        )
        affected_keys = materialize_distinct_keys(affected_pulls, ["pull_id"])
        completions = completed_pulls(
            filter_by_keys(draft.read(PULL_EVIDENCE), affected_keys)
        )
        draft.exchange(COMPLETED_PULLS, affected_keys, completions)

    run_concurrently(
        draft.spark,
        update_completion_times,
        lambda: draft.upsert(PULL_PROGRESS, progress),
    )


def completed_pulls(events: DataFrame) -> DataFrame:
    """Return pulls that reached their expected count, using each page's largest fetch so far."""
    page_sizes = (
        events.where("page_rows is not null")
        .groupBy(*PAGE_KEY, "page_rows")
        .agg(F.min("fetched_at").alias("landed_at"))
    )
    page_window = Window.partitionBy(*PAGE_KEY).orderBy("landed_at", "page_rows")
    previous_max = F.max("page_rows").over(
        page_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    page_deltas = page_sizes.withColumn(
        "gain", col("page_rows") - zeroifnull(previous_max)
    ).where("gain > 0")
    order_columns = ["landed_at", "result_offset", "page_rows"]
    ordered_deltas = prepare_ordered_groups(
        page_deltas, ["pull_id"], order_columns, sized_by=events.select("pull_id")
    )
    running_totals = ordered_deltas.adding(before=sum_preceding("gain")).rows

    pulls = events.where("expected_rows is not null").drop("result_offset", "page_rows")
    completing_fetches = pulls.join(running_totals, "pull_id").where(
        "expected_rows - before between 1 and gain"
    )
    return (
        completing_fetches.unionByName(
            pulls.where("expected_rows <= 0"), allowMissingColumns=True
        )
        .withColumn("completed_at", greatest("fetched_at", "landed_at"))
        .select(*COMPLETED_PULLS.columns)
    )


def _ingest_batch(draft: Draft, fetches: DataFrame) -> None:
    """Parse each fetch once, then append new distinct records and quarantine failed fetches."""
    is_failed = col("features").isNull()
    parsed = (
        with_features(fetches, list(REQUEST_SCHEMA))
        .withColumn("bad", when(is_failed, struct(*PAGE_RESPONSE_SCHEMA)))
        .selectExpr(
            "feed_year", "bad", "explode(coalesce(features, array(null))) as feature"
        )
        .select("feed_year", "bad", *extract_request_columns(list(REQUEST_SCHEMA)))
        .withColumns(normalize_signed_zeros())
        .distinct()
    )
    # Deduplicate by digest so that a batch reads only that column of the target table.
    parsed = materialize(
        parsed.withColumn("digest", fingerprint(*FEED_RECORD_SCHEMA)), "parsed"
    )
    new_records = filter_new_rows(
        draft.read(FEED_RECORDS), parsed.where("bad is null"), ["digest"]
    )
    failed_fetches = with_failure_reason(
        parsed.where("bad is not null").select("bad.*")
    )
    run_concurrently(
        draft.spark,
        lambda: draft.append(FEED_RECORDS, new_records),
        lambda: draft.append(BAD_FETCHES, failed_fetches),
    )
