"""Completeness checks for pulls. A pull is one count response and the pages that it covers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    when,
    zeroifnull,
)

from casemart.feed.documents import (
    ERROR_RESPONSE_SCHEMA,
    PAGE_KEY,
    parse_expected_counts,
    get_latest_valid_fetches,
    extract_request_columns,
    with_features,
)
from casemart.functions.documents import parse_bigint, with_parsed_json
from casemart.operators.upserts import materialize_distinct_keys
from casemart.schemas import PAGE_RESPONSE_SCHEMA
from casemart.storage.namespace import Table
from casemart.storage.scratch import materialize

FAILED_FETCH_SCHEMA = PAGE_RESPONSE_SCHEMA | {
    "reason": "string",
    "error_code": "bigint",
}
PAGE_QUARANTINE = Table(
    "page_quarantine", FAILED_FETCH_SCHEMA | {"recovered": "boolean"}
)

_PAGES_PER_BLOCK = 10_000


def plan_pages(pulls: DataFrame) -> DataFrame:
    """Generate one row per page from each pull's ``expected_rows`` and ``max_record_cnt``.

    ``max_record_cnt`` is the page size, and ``expected_rows`` becomes the per-page count. Offsets
    are generated in blocks that are repartitioned before being expanded, so no single task has to
    enumerate all pages of a very large pull.
    """
    total_rows = col("expected_rows")
    page_size = col("max_record_cnt")
    rows_per_block = least(page_size, total_rows) * _PAGES_PER_BLOCK
    block_end = least(col("block") + rows_per_block, total_rows)
    return (
        pulls.where((total_rows > 0) & (page_size > 0))
        .withColumn("block", explode(sequence(lit(0), total_rows - 1, rows_per_block)))
        .repartition(
            pulls.sparkSession.sparkContext.defaultParallelism, "pull_id", "block"
        )
        .withColumn(
            "result_offset", explode(sequence("block", block_end - 1, page_size))
        )
        .withColumn(
            "expected_rows", least(page_size, total_rows - col("result_offset"))
        )
        .drop("block")
    )


def with_page_state(planned_pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add each planned page's ``attempts`` and ``page_state``: missing, failed or landed."""
    fetch_stats = (
        with_features(fetches)
        .groupBy(*PAGE_KEY)
        .agg(
            count("*").alias("attempts"),
            collect_set(array_size("features")).alias("sizes"),
        )
    )
    state = (
        when(col("attempts").isNull(), "missing")
        .when(array_contains("sizes", col("expected_rows")), "landed")
        .otherwise("failed")
    )
    return planned_pages.join(fetch_stats, PAGE_KEY, "left").select(
        *planned_pages.columns,
        zeroifnull("attempts").alias("attempts"),
        state.alias("page_state"),
    )


def reconcile_pulls(count_responses: DataFrame, fetches: DataFrame) -> DataFrame:
    """Compare each pull's expected, received and distinct record counts to derive ``outcome``."""
    pages = get_latest_valid_fetches(with_features(fetches, ["object_id"]))
    features = pages.selectExpr(
        "pull_id", "posexplode_outer(features) as (position, feature)"
    )
    measures = {
        "page_count": count_if(zeroifnull("position") == 0),
        "received_rows": count("position"),
        "distinct_objects": count_distinct("object_id"),
    }
    received_counts = (
        features.select("pull_id", "position", *extract_request_columns(["object_id"]))
        .groupBy("pull_id")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    expected_rows = col("expected_rows")
    received_rows = col("received_rows")
    outcome = (
        when(expected_rows.isNull(), "no_count")
        .when(received_rows < expected_rows, "short")
        .when(received_rows > expected_rows, "excess")
        .when(col("distinct_objects") < received_rows, "repeats")
        .otherwise("complete")
    )
    return (
        parse_expected_counts(count_responses)
        .join(received_counts, "pull_id", "left")
        .fillna(0, list(measures))
        .select(
            "pull_id", "feed_year", "expected_rows", *measures, outcome.alias("outcome")
        )
    )


def with_failure_reason(failed_fetches: DataFrame) -> DataFrame:
    """Add each fetch's failure ``reason`` and the service's ``error_code``, if any."""
    parsed = with_parsed_json(
        failed_fetches, "page_json", ERROR_RESPONSE_SCHEMA, "answer"
    )
    # Wrap the payload in an array to distinguish valid JSON, even a bare null, from a parse error.
    wrapped = parsed.withColumn("values", concat(lit("["), "page_json", lit("]")))
    reason = (
        when(zeroifnull(octet_length("page_json")) == 0, "empty")
        .when(~array_size("values").eqNullSafe(1), "not_json")
        .when(col("answer.error").isNotNull(), "service_error")
        .otherwise("no_features")
    )
    return with_parsed_json(wrapped, "values", "array<string>", "values").select(
        *failed_fetches.columns,
        reason.alias("reason"),
        parse_bigint(col("answer.error.code")).alias("error_code"),
    )


def find_failed_fetches(fetches: DataFrame) -> DataFrame:
    """Return failed fetches, annotated by :func:`with_failure_reason`.

    ``recovered`` is true if another fetch of the same page succeeded.
    """
    is_valid = col("features").isNotNull()
    flagged_fetches = with_features(fetches).withColumns(
        {"is_good": is_valid, "page_json": when(~is_valid, col("page_json"))}
    )
    flagged_fetches = materialize(flagged_fetches.drop("features"), "verdicts")
    failed_fetches = flagged_fetches.where("not is_good").drop("is_good")
    valid_pages = materialize_distinct_keys(
        flagged_fetches.where("is_good"), [*PAGE_KEY, "is_good"]
    )
    return (
        with_failure_reason(failed_fetches)
        .join(valid_pages, PAGE_KEY, "left")
        .select(*FAILED_FETCH_SCHEMA, col("is_good").isNotNull().alias("recovered"))
    )
