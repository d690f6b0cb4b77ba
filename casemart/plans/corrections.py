"""Recover the incremental star schema from a blocked run, a bad run or lost data files.

Each correction is idempotent and published as one release, so readers never see partial results.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from casemart.models.dates import DIM_CASE_DATES, build_case_dates
from casemart.models.facts import FACT_CASES, build_facts
from casemart.models.report import FACT_COUNTS
from casemart.models.staging import HISTORY, Run
from casemart.operators.upserts import materialize_distinct_keys, filter_by_keys
from casemart.operators.versions import get_latest_per_case, deduplicate_cases
from casemart.plans import incremental_build, journal
from casemart.plans.category_upkeep import CATEGORY_LIST
from casemart.plans.journal import JOURNAL
from casemart.plans.load import LOAD_LOG
from casemart.quality.checks import UNKNOWN_STATUS
from casemart.quality.gate import passes_gate
from casemart.schemas import DELIVERED_REQUEST_SCHEMA
from casemart.session import run_concurrently
from casemart.storage.namespace import Namespace, Release, Table
from casemart.storage.scratch import materialize

STATUS_QUARANTINE = Table("status_quarantine", DELIVERED_REQUEST_SCHEMA)

_REPLAYED_KEY_PREFIX = "replayed_"


def replay_blocked_run(warehouse: Namespace, run: Run, category_map: DataFrame) -> bool:
    """Quarantine a blocked run's unknown-status rows and merge the rest as of the run date.

    Cases delivered by a later run are left unchanged. The remaining rows are revalidated; returns
    False if they still fail the quality gate. A run is replayed at most once.
    """
    replay_key = f"{_REPLAYED_KEY_PREFIX}{run.name}"
    if replay_key in warehouse.latest().notes:
        return True
    has_unknown_status = expr(UNKNOWN_STATUS).eqNullSafe(True)
    cleaned_run = Run(run.name, run.rows.where(~has_unknown_status))
    with warehouse.publishing() as draft:
        if not passes_gate(draft, cleaned_run, category_map):
            return False
        incoming_cases = get_latest_per_case(
            cleaned_run.rows, list(DELIVERED_REQUEST_SCHEMA)
        )
        superseded_ids = (
            journal.read_entries_after(draft, run.day).select("case_id").distinct()
        )
        cases = materialize(
            incoming_cases.join(superseded_ids, "case_id", "left_anti"), "cases"
        )
        run_concurrently(
            draft.spark,
            lambda: incremental_build.merge_cases(
                draft, cleaned_run, cases, category_map
            ),
            lambda: journal.append_entries(draft, cleaned_run.rows, backdated=True),
            lambda: draft.append(STATUS_QUARANTINE, run.rows.where(has_unknown_status)),
        )
        draft.notes[replay_key] = draft.number + 1
    return True


def roll_back_run(warehouse: Namespace, run_date: date) -> None:
    """Roll back all runs of ``run_date`` from the facts, date dimension and report.

    Only cases whose current version comes from that date change: each reverts to its latest
    remaining journal version, or is deleted. As usual, unreferenced geography and category rows
    are retained. Watermarks are unchanged. Raises ``ValueError`` if the run is past the journal's
    retention period.
    """
    if JOURNAL.partition(run_date) not in warehouse.latest().partitions(JOURNAL):
        return
    with warehouse.publishing() as draft:
        journal.remove_runs(draft, run_date)
        delete_keys = materialize(
            draft.spark.sql("select ? as run_date", [run_date]), "day"
        )
        removed_facts = draft.read(FACT_CASES).where(col("run_date") == run_date)
        remaining_versions = filter_by_keys(
            draft.read(JOURNAL), materialize_distinct_keys(removed_facts, ["case_id"])
        )
        restored_cases = materialize(
            journal.standing_cases(remaining_versions), "cases"
        )
        run_concurrently(
            draft.spark,
            lambda: draft.exchange(
                DIM_CASE_DATES, delete_keys, build_case_dates(restored_cases)
            ),
            lambda: draft.exchange(
                FACT_CASES, delete_keys, build_facts(restored_cases)
            ),
            lambda: incremental_build.apply_count_deltas(
                draft, removed_facts, build_facts(restored_cases)
            ),
        )
        incremental_build.rewrite_report(draft)


def restore_from_lake(target: Namespace, source: Release) -> None:
    """Rebuild the star schema from the journal and category list in ``source``.

    Nothing is re-extracted from the service. The target must be either the source's own namespace,
    whose star schema is replaced, or a namespace without one. In the latter case the journal,
    category list and load log are also copied, so the next load resumes from the same watermarks.
    """
    is_cross_namespace = target.path != source.path
    if is_cross_namespace and target.latest().has(FACT_CASES):
        raise ValueError(f"{target.path} already has a star schema")
    if not (source.has(JOURNAL) and source.has(CATEGORY_LIST)):
        raise ValueError(f"{source.path} lacks a journal or a category list")

    entries = source.read(JOURNAL)
    category_map = source.read(CATEGORY_LIST)
    with target.publishing() as draft:
        for table in (*incremental_build.TABLES, FACT_COUNTS):
            draft.clear(table)
        cases = deduplicate_cases(entries, journal.standing_cases)
        incremental_build.merge_cases(draft, Run(HISTORY, entries), cases, category_map)
        if is_cross_namespace:
            for table in (JOURNAL, CATEGORY_LIST, LOAD_LOG):
                draft.replace(table, source.read(table))
            prefixes_to_copy = (*journal.NOTES, _REPLAYED_KEY_PREFIX)
            draft.notes.update(
                item
                for item in source.notes.items()
                if item[0].startswith(prefixes_to_copy)
            )
