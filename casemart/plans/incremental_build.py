"""Incremental updates to the star schema.

A run's version of a case overwrites the stored one, even if its update time is older, and nothing
is ever deleted. Unlike a full rebuild, this keeps requests with unlisted categories.

A run rewrites only the fact and date partitions (by opening year) that contain changed cases.
Existing locations are not rewritten, and the report is built from incrementally updated counts.
"""

from collections.abc import Callable, Iterable, Mapping
from itertools import pairwise, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from casemart.functions.keys import digest
from casemart.models.categories import DIM_CATEGORIES, build_category_dimension
from casemart.models.dates import DIM_CASE_DATES, build_case_dates
from casemart.models.facts import FACT_CASES, build_facts
from casemart.models.geography import DIM_GEOGRAPHY, build_geography_dimension
from casemart.models.report import (
    FACT_COUNTS,
    MONTHLY_REPORT,
    REPORT_GROUP,
    update_fact_counts,
    build_report_from_fact_counts,
)
from casemart.models.staging import HISTORY, Run
from casemart.operators.counts import (
    find_changed_keys,
    compute_table_checksum,
    union_all,
)
from casemart.operators.key_sets import KeySet
from casemart.operators.skew import salted_join
from casemart.operators.versions import get_latest_per_case, deduplicate_cases
from casemart.plans import journal
from casemart.quality.gate import run_quality_gate, with_batch_label, passes_gate
from casemart.schemas import DELIVERED_REQUEST_SCHEMA, TIMESTAMP_COLUMNS
from casemart.session import run_concurrently
from casemart.storage.namespace import Draft, Namespace, Release
from casemart.storage.scratch import materialize

TABLES = (DIM_CATEGORIES, DIM_CASE_DATES, DIM_GEOGRAPHY, FACT_CASES, MONTHLY_REPORT)


def apply_run(
    warehouse: Namespace, run: Run, category_map: DataFrame, **notes: str
) -> bool:
    """Validate and merge one run and rewrite the report, in a single release with ``notes``.

    Returns False if a quality check blocks the run. In that case only the check results are saved.
    """
    with warehouse.publishing() as draft:
        accepted, cases = run_concurrently(
            draft.spark,
            lambda: passes_gate(draft, run, category_map),
            lambda: _get_latest_versions(run),
        )
        if accepted:
            merge_run(draft, run, category_map, cases)
            draft.notes.update(notes)
    return accepted


def apply_runs(
    warehouse: Namespace, delivered: DataFrame, category_map: DataFrame
) -> list[Run]:
    """Apply all runs in one pass, equivalent to :func:`apply_run` for each ``run_date`` in order.

    Returns the runs blocked by a quality check, in order.
    """
    batches = with_batch_label(delivered)
    with warehouse.publishing() as draft:
        blocked = run_quality_gate(draft, batches, category_map)
        accepted_rows = batches.where(~col("batch").isin(blocked)).drop("batch")
        merge_run(draft, Run(HISTORY, accepted_rows), category_map)
    blocked_names = sorted(blocked, key=lambda name: (name != HISTORY, name))
    return [
        Run(name, batches.where(col("batch") == name).drop("batch"))
        for name in blocked_names
    ]


def merge_runs_sequentially(
    warehouse: Namespace, runs: Iterable[Run], merge_fn: Callable, *args
) -> Release:
    """Publish ``merge_fn(draft, run, *args)`` for each run in order, without quality checks."""
    for run in runs:
        with warehouse.publishing() as draft:
            merge_fn(draft, run, *args)
    return warehouse.latest()


def merge_run(
    draft: Draft, run: Run, category_map: DataFrame, cases: DataFrame | None = None
) -> None:
    """Merge a run into the star schema and the report, and append it to the journal.

    ``cases`` holds the run's latest version of each case, if the caller has already computed it.
    """

    def merge() -> None:
        merge_cases(
            draft,
            run,
            _get_latest_versions(run) if cases is None else cases,
            category_map,
        )

    run_concurrently(
        draft.spark, merge, lambda: journal.append_entries(draft, run.rows)
    )


def merge_cases(
    draft: Draft, run: Run, cases: DataFrame, category_map: DataFrame
) -> None:
    """Update the dimensions from a run, then upsert its materialized ``cases`` as facts."""
    cases = _filter_changed_cases(draft, run, cases)
    case_ids = draft.key_set(FACT_CASES, cases.select("case_id"))
    replaced_facts = case_ids.matching(draft.read(FACT_CASES))
    affected_years, *_ = run_concurrently(
        draft.spark,
        lambda: _upsert_dates(draft, run, cases, case_ids),
        lambda: merge_categories(draft, run, category_map),
        lambda: merge_geography(draft, run),
        lambda: apply_count_deltas(draft, replaced_facts, build_facts(cases)),
    )
    # A case's fact and date rows share a partition year, so reuse the years found for the dates.
    run_concurrently(
        draft.spark,
        lambda: draft.exchange(
            FACT_CASES, case_ids, build_facts(cases), affected_years
        ),
        lambda: rewrite_report(draft),
    )


def apply_count_deltas(
    draft: Draft, removed_facts: DataFrame, added_facts: DataFrame
) -> None:
    """Adjust the report's underlying counts for the removed and added facts."""
    draft.replace(
        FACT_COUNTS,
        update_fact_counts(draft.read(FACT_COUNTS), removed_facts, added_facts),
    )


def rewrite_report(draft: Draft) -> None:
    """Aggregate the stored counts by current category name, without scanning the fact table."""
    draft.replace(
        MONTHLY_REPORT,
        build_report_from_fact_counts(
            draft.read(FACT_COUNTS), draft.read(DIM_CATEGORIES)
        ),
    )


def merge_categories(draft: Draft, run: Run, category_map: DataFrame) -> None:
    """Upsert the category list's entries and the run's unlisted category combinations."""
    draft.upsert(DIM_CATEGORIES, build_category_dimension(run.rows, category_map))


def merge_dates(draft: Draft, run: Run) -> None:
    """Upsert each case's timestamps. A case whose opening year changes moves to that partition."""
    cases = materialize(
        get_latest_per_case(run.rows, [*TIMESTAMP_COLUMNS, "run_date"], by_run=True),
        "cases",
    )
    _upsert_dates(
        draft, run, cases, draft.key_set(DIM_CASE_DATES, cases.select("case_id"))
    )


def merge_geography(draft: Draft, run: Run) -> None:
    """Insert the run's new locations. Locations are immutable, so existing ones are skipped."""
    draft.insert(DIM_GEOGRAPHY, build_geography_dimension(run.rows))


def read_cases_with_dates(release: Release) -> DataFrame:
    """Return the fact table joined to the date and category dimensions, one row per case."""
    cases = release.read(FACT_CASES).drop("date_id", "open_year", "run_date")
    cases_with_dates = cases.join(release.read(DIM_CASE_DATES), "case_id")
    return cases_with_dates.join(release.read(DIM_CATEGORIES), list(DIM_CATEGORIES.key))


def read_case_details(release: Release) -> DataFrame:
    """Return :func:`read_cases_with_dates` joined to the geography dimension."""
    locations = release.read(DIM_GEOGRAPHY)
    cases = release.read(FACT_CASES)
    return salted_join(
        read_cases_with_dates(release), locations, DIM_GEOGRAPHY.key, sized_by=cases
    )


def summarize_table_changes(releases: Mapping[str, Release]) -> DataFrame:
    """Summarize the changes to each of ``TABLES`` for every named ``release`` after the first.

    Returns each table's ``row_count`` and its ``rows_changed`` since the previous release. Checksums
    take one scan and no shuffle, so only tables whose checksums differ are compared key by key.
    """
    checksums = union_all(
        compute_table_checksum(release.read(table)).withColumns(
            {"release": lit(name), "table_name": lit(table.name)}
        )
        for name, release in releases.items()
        for table in TABLES
    )
    checksums = materialize(checksums, "checksums")
    checksum_lookup = {
        (row.release, row.table_name): row.checksum for row in checksums.collect()
    }

    rows_changed = lit(0).cast("bigint")
    for (before, after), table in product(pairwise(releases), TABLES):
        if checksum_lookup[before, table.name] != checksum_lookup[after, table.name]:
            old_rows, new_rows = (
                releases[name].read(table) for name in (before, after)
            )
            count = find_changed_keys(
                old_rows, new_rows, table.key or list(REPORT_GROUP)
            ).count()
            is_target_row = (col("release") == after) & (
                col("table_name") == table.name
            )
            rows_changed = when(is_target_row, count).otherwise(rows_changed)
    later_checksums = checksums.where(col("release") != next(iter(releases)))
    return later_checksums.select(
        "release", "table_name", "row_count", rows_changed.alias("rows_changed")
    )


def _get_latest_versions(run: Run) -> DataFrame:
    delivered = run.rows.select(*DELIVERED_REQUEST_SCHEMA)
    return deduplicate_cases(
        delivered, lambda df: get_latest_per_case(df, df.columns, by_run=True)
    )


def _filter_changed_cases(draft: Draft, run: Run, cases: DataFrame) -> DataFrame:
    """Filter the materialized ``cases`` to those that are new or differ from the stored version.

    A fact includes its date key, so comparing facts also detects date changes. It includes its run
    date too, so only facts with this run's date can match, and only their hashes are shuffled.
    """
    stored_facts = draft.read(FACT_CASES).where(col("run_date").eqNullSafe(run.day))
    if stored_facts.isEmpty():
        return cases
    row_hash = digest(*FACT_CASES.columns).alias("version")
    incoming, existing = (
        df.select("case_id", row_hash) for df in (build_facts(cases), stored_facts)
    )
    changed_ids = incoming.join(existing, incoming.columns, "left_anti").select(
        "case_id"
    )
    return materialize(
        KeySet.of(materialize(changed_ids, "changed")).matching(cases), "cases"
    )


def _upsert_dates(
    draft: Draft, run: Run, cases: DataFrame, case_ids: KeySet
) -> set[str]:
    """Upsert dates, appending rows with a null case id. Return the years that had rows removed."""
    rows = cases.union(run.rows.where("case_id is null").select(cases.columns))
    return draft.exchange(DIM_CASE_DATES, case_ids, build_case_dates(rows))
