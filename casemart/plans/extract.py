"""Extract changed years from the live service into a landing zone.

Extraction is resumable: a rerun on the same landing zone fetches only the missing responses.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
)

from casemart.feed.documents import (
    PAGE_KEY,
    get_expected_rows_per_pull,
    parse_layer_metadata,
)
from casemart.feed.pulls import plan_pages, with_page_state
from casemart.feed.watermarks import get_year_load_states
from casemart.operators.counts import union_all
from casemart.sources.landing import Landing
from casemart.sources.service import RequestFn, FeatureService, FetchPolicy, fetch


def extract(
    landing: Landing,
    service: FeatureService,
    years: Sequence[int],
    load_log: DataFrame,
    policy: FetchPolicy,
) -> list[int]:
    """Land each year's metadata, then the row count and all pages for each changed year.

    Returns the years that are still missing a valid response.
    """
    if years_missing_metadata := _find_years_missing_metadata(landing, years):
        requested_years = landing.spark.range(1).select(
            explode(lit(years_missing_metadata)).alias("feed_year")
        )
        # Register each pull first, so a load after an interruption doesn't treat its year as empty.
        landing.add(
            counts=_to_count_responses(
                requested_years.selectExpr("*", "null as fetched_at", "null as body")
            )
        )
        layers = _fetch_final_responses(requested_years, service.metadata, policy)
        landing.add(layers=layers.withColumnRenamed("body", "meta_json"))

    counts = _fetch_final_responses(
        _find_years_missing_counts(landing, load_log), service.count, policy
    )
    landing.add(counts=_to_count_responses(counts))
    land_pages(landing, find_missing_pages(landing, load_log), service.page, policy)

    missing_responses = _find_years_missing_counts(
        landing, load_log
    ), find_missing_pages(landing, load_log)
    incomplete_years_df = union_all(
        df.select("feed_year") for df in missing_responses
    ).distinct()
    incomplete_years = {row.feed_year for row in incomplete_years_df.collect()}
    return sorted(incomplete_years.union(_find_years_missing_metadata(landing, years)))


def get_page_states(landing: Landing, load_log: DataFrame) -> DataFrame:
    """Return the request parameters and state of every page in the changed years' pulls."""
    changed_years = _find_changed_years(landing, load_log)
    planned_pages = plan_pages(
        get_expected_rows_per_pull(landing.read("counts")).join(
            changed_years, "feed_year"
        )
    )
    page_requests = planned_pages.select(
        *PAGE_KEY, "feed_year", "cutoff_text", "expected_rows"
    )
    return with_page_state(page_requests, landing.read("pages"))


def find_missing_pages(landing: Landing, load_log: DataFrame) -> DataFrame:
    """Return the :func:`get_page_states` rows for pages that have not landed."""
    return get_page_states(landing, load_log).where("page_state != 'landed'")


def land_pages(
    landing: Landing,
    page_requests: DataFrame,
    request_fn: RequestFn,
    policy: FetchPolicy,
) -> None:
    """Fetch pages in parallel and land every attempt, giving later ones a higher ``fetch_id``."""
    max_fetch_id = landing.read("pages").agg(F.max("fetch_id")).first()[0] or 0
    attempts = fetch(page_requests, request_fn, policy, keep=[*PAGE_KEY, "feed_year"])
    attempts_with_ids = attempts.withColumn(
        "fetch_id", monotonically_increasing_id() + max_fetch_id + 1
    )
    landing.add(pages=attempts_with_ids.withColumnRenamed("body", "page_json"))


def _find_years_missing_metadata(landing: Landing, years: Sequence[int]) -> list[int]:
    valid_metadata = parse_layer_metadata(landing.read("layers")).dropna()
    return sorted(set(years) - {row.feed_year for row in valid_metadata.collect()})


def _find_years_missing_counts(landing: Landing, load_log: DataFrame) -> DataFrame:
    valid_counts = get_expected_rows_per_pull(landing.read("counts")).dropna()
    return _find_changed_years(landing, load_log).join(
        valid_counts, "feed_year", "left_anti"
    )


def _to_count_responses(responses: DataFrame) -> DataFrame:
    """Add ``pull_id`` and ``count_json``. Each year has one pull, so the year is its id."""
    return responses.selectExpr("*", "feed_year as pull_id", "body as count_json")


def _find_changed_years(landing: Landing, load_log: DataFrame) -> DataFrame:
    return get_year_load_states(landing.read("layers"), load_log).where("needs_load")


def _fetch_final_responses(
    years: DataFrame, request_fn: RequestFn, policy: FetchPolicy
) -> DataFrame:
    attempts = fetch(years, request_fn, policy, keep=["feed_year"])
    final_response = max_by(struct("fetched_at", "body"), "attempt").alias("final")
    return (
        attempts.groupBy("feed_year").agg(final_response).select("feed_year", "final.*")
    )
