"""The journal: an ordered log, stored in the lake, of every row merged into the star schema.

The landed files don't determine the star schema's contents: a run may have been blocked, replaced
by another on the same day, or merged from another source. The journal is written in the same
release as the merge itself, so the star schema can always be rebuilt from it.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, greatest, isnull, lit

from casemart.operators.counts import union_all
from casemart.operators.versions import (
    VERSION_ORDER_COLUMNS,
    max_struct,
    find_duplicate_case_keys,
)
from casemart.schemas import (
    COORDINATE_COLUMNS,
    DELIVERED_REQUEST_SCHEMA,
    CATEGORY_NAME_COLUMNS,
)
from casemart.storage.namespace import Draft, Namespace, Release, Table

# ``as_of`` is a row's effective date: the later of its run date and that of any previously merged
# run. Runs with the same effective date are ordered by their ``entry`` sequence number.
JOURNAL = Table(
    "lake_journal",
    DELIVERED_REQUEST_SCHEMA | {"as_of": "date", "entry": "bigint"},
    partition_by=["run_date"],
    compression="zstd",
)

_ORDER_COLUMNS = ["as_of", "entry", "run_date", *VERSION_ORDER_COLUMNS, "case_id"]
_LAST_DAY, _FOLDED_UP_TO, _LAST_ENTRY = NOTES = (
    "journal_day",
    "journal_folded",
    "journal_entry",
)


def append_entries(
    draft: Draft, delivered: DataFrame, *, backdated: bool = False
) -> None:
    """Append rows, ordered after all existing entries or, if ``backdated``, at their own run date."""
    entry_number = draft.notes[_LAST_ENTRY] = draft.notes.get(_LAST_ENTRY, 0) + 1
    latest_date = greatest("run_date", _date_literal(draft.notes.get(_LAST_DAY)))
    entries = delivered.withColumns(
        {
            "as_of": col("run_date") if backdated else latest_date,
            "entry": lit(entry_number),
        }
    )
    observation = Observation()
    draft.append(
        JOURNAL, entries.observe(observation, F.max(latest_date).alias("last_day"))
    )
    if last_day := observation.get["last_day"]:
        draft.notes[_LAST_DAY] = last_day.isoformat()


def list_merged_dates(release: Release) -> list[date]:
    """Return the sorted dates of the merged runs."""
    return sorted(release.read(JOURNAL).agg(collect_set("run_date")).first()[0])


def read_entries_after(release: Release, cutoff: date | None) -> DataFrame:
    """Return entries effective after ``cutoff``. None means the history, which precedes all runs."""
    as_of = col("as_of")
    return release.read(JOURNAL).where(as_of > cutoff if cutoff else as_of.isNotNull())


def standing_cases(entries: DataFrame) -> DataFrame:
    """Return the latest of these journal entries for each case, according to merge order."""
    return _get_latest_per_key(entries.where("case_id is not null"), ["case_id"])


def remove_runs(draft: Draft, run_date: date) -> None:
    """Delete a date's runs. Raises ``ValueError`` if the journal is compacted through that date."""
    if run_date.isoformat() <= draft.notes.get(_FOLDED_UP_TO, ""):
        raise ValueError(f"the run of {run_date} is past the retention time")
    draft.drop_partitions(JOURNAL, [JOURNAL.partition(run_date)])


def compact_expired(warehouse: Namespace, retention_days: int) -> None:
    """Compact entries at least ``retention_days`` older than the newest to those a rebuild needs.

    Retains the latest row per case, per location and per category, plus rows with a null case id.
    A case's only row is always retained, so it is copied without deduplication.
    """
    notes = warehouse.latest().notes
    if _LAST_DAY not in notes:
        return
    cutoff = date.fromisoformat(notes[_LAST_DAY]) - timedelta(retention_days)
    if cutoff.isoformat() <= notes.get(_FOLDED_UP_TO, ""):
        return
    with warehouse.publishing(**{_FOLDED_UP_TO: cutoff.isoformat()}) as draft:
        entries = draft.read(JOURNAL)
        is_exempt = isnull("case_id") | (col("as_of") > cutoff).eqNullSafe(True)
        expired = entries.where(~is_exempt)
        duplicate_keys = find_duplicate_case_keys(expired)
        duplicate_rows, unique_rows = duplicate_keys.sift(expired)
        latest_dim_rows = union_all(
            _get_latest_per_key(expired, key)
            for key in (COORDINATE_COLUMNS, CATEGORY_NAME_COLUMNS)
        )
        duplicate_case_dim_rows, _ = duplicate_keys.sift(latest_dim_rows)
        retained = (
            _get_latest_per_key(duplicate_rows, ["case_id"])
            .unionByName(duplicate_case_dim_rows)
            .distinct()
        )
        compacted = retained.hint("rebalance", *JOURNAL.partition_by)
        draft.replace(
            JOURNAL, union_all([unique_rows, compacted, entries.where(is_exempt)])
        )


def _get_latest_per_key(entries: DataFrame, key_columns: list[str]) -> DataFrame:
    return (
        entries.groupBy(*key_columns)
        .agg(max_struct(_ORDER_COLUMNS).alias("last"))
        .select("last.*")
    )


def _date_literal(iso_date: str | None) -> Column:
    return lit(iso_date).cast("date")
