"""Rebuild the star schema from the full history.

Every row with a mapped category becomes a fact, including duplicates. Unmapped rows are dropped.
"""

from pyspark.sql import DataFrame

from casemart.models.categories import DIM_CATEGORIES, build_listed_categories
from casemart.models.dates import DIM_DATES, build_date_dimension
from casemart.models.facts import FACT_REQUESTS, build_listed_facts
from casemart.models.geography import DIM_GEOGRAPHY, build_geography_dimension
from casemart.models.report import (
    MONTHLY_REPORT,
    fact_counts,
    build_report_from_fact_counts,
)
from casemart.models.staging import STAGING_VIEW, Run
from casemart.operators.skew import salted_join
from casemart.quality.audits import audit_star_integrity
from casemart.quality.gate import passes_gate
from casemart.session import run_concurrently
from casemart.storage.namespace import Draft, Namespace, Release

TABLES = (DIM_CATEGORIES, DIM_DATES, DIM_GEOGRAPHY, FACT_REQUESTS, MONTHLY_REPORT)


def rebuild(warehouse: Namespace, history: DataFrame, category_map: DataFrame) -> bool:
    """Validate the history, then overwrite all five tables in one release.

    Returns False if a blocking check fails. Check results are still saved; the tables are unchanged.
    """
    run = Run.of(history)
    run.rows.createOrReplaceTempView(STAGING_VIEW)
    with warehouse.publishing() as draft:
        if not passes_gate(draft, run, category_map):
            return False
        write_star_schema(draft, run.rows, category_map)
        counts = fact_counts(draft.read(FACT_REQUESTS))
        draft.replace(
            MONTHLY_REPORT,
            build_report_from_fact_counts(counts, draft.read(DIM_CATEGORIES)),
        )
    return True


def write_star_schema(draft: Draft, staged: DataFrame, category_map: DataFrame) -> None:
    """Write the three dimensions and the fact table concurrently, as the writes are independent."""
    run_concurrently(
        draft.spark,
        lambda: draft.replace(DIM_CATEGORIES, build_listed_categories(category_map)),
        lambda: draft.replace(DIM_DATES, build_date_dimension(staged)),
        lambda: draft.replace(DIM_GEOGRAPHY, build_geography_dimension(staged)),
        lambda: draft.replace(FACT_REQUESTS, build_listed_facts(staged, category_map)),
    )


def read_request_details(release: Release) -> DataFrame:
    """Join the fact table to its three dimensions, returning one row per fact."""
    facts = details = release.read(FACT_REQUESTS).drop("open_year")
    for dimension, join_key in (
        (DIM_GEOGRAPHY, ["geography_id"]),
        (DIM_DATES, ["date_id"]),
    ):
        details = salted_join(
            details, release.read(dimension), join_key, sized_by=facts
        )
    return details.join(release.read(DIM_CATEGORIES), list(DIM_CATEGORIES.key))


def audit_star_schema(release: Release, staged: DataFrame) -> DataFrame:
    """Run :func:`~casemart.quality.audits.audit_star_integrity` on a rebuilt star schema."""
    return audit_star_integrity(
        staged,
        release.read(FACT_REQUESTS),
        dim_categories=(release.read(DIM_CATEGORIES), DIM_CATEGORIES.key),
        dim_dates=(release.read(DIM_DATES), ["date_id"]),
        dim_geography=(release.read(DIM_GEOGRAPHY), DIM_GEOGRAPHY.key),
    )
